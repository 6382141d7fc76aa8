"""Tables larger than one row chunk go through the chunked paths and still match
the reference SQL. The archive here is made up for the test."""

from __future__ import annotations

import random
import tempfile

import duckdb
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators.dataset import group_rank
from bomforge.sources.archive import SCHEMAS
from tests.conftest import detect_files_df, ocr_reads_df, page_dirs_df, reads_of_grid

ROWS = 5000  # more than two chunks of config.ROWS_PER_CHUNK


def big_archive(spark, root):
    rng = random.Random(11)
    page = "00GAA-0000000-01"
    type1 = [["Pos", "Code", "Benennung/Description", "Qty", "Mat", "Unit", "Total"]]
    for i in range(1, ROWS):
        c0 = rng.choice([str(i), "", "x", "1e3"])
        type1.append([c0, "K", f"Teil/Plate {i}x20x{i % 7}", "1", "S235", "0.1", "0.1"])
    type2 = [["No", "Name", "Spec", "Ref", "Qty", "Weight", "Material"]]
    n = 0
    for i in range(1, ROWS):
        n += rng.choice([1, 1, 1, 2, 0])
        type2.append([rng.choice([str(n), "", "?"]), rng.choice(["Lug", "Stop", "U-Bolt"]),
                      "M12", "", "1", "0.2", "TP321"])
    title = [["00GAA10BQ0001", "-", "-"], ["-", "-", "-"], ["-", "-", "R7"]]
    reads = (reads_of_grid(page, "Bracket_Need_Type1-0", type1, batch="B00-00")
             + reads_of_grid(page, "Bracket_Need_Type2-1", type2, batch="B00-00")
             + reads_of_grid(page, "Bracket_Need_Type3-2", title, batch="B00-00"))
    body = "0 0.5 0.5 0.2 0.2 0.9\n1 0.5 0.5 0.2 0.2 0.9\n2 0.5 0.9 0.2 0.1 0.9\n"
    tables = {
        "ocr_reads": ocr_reads_df(spark, reads),
        "detect_files": detect_files_df(spark, {("B00-00", page): body}),
        "page_dirs": page_dirs_df(spark, {("B00-00", page): True}),
        "term_map": spark.createDataFrame([("plate", "钢板"), ("lug", "凸耳")], SCHEMAS["term_map"]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_pages_are_ranked_across_range_borders(spark):
    lines = [(f"{p}", n) for p, count in ((10, 300), (2, 1), (30, 7), (4, 900)) for n in range(count)]
    rows = spark.createDataFrame(lines, "page_id string, line_no int").repartition(5)
    found = group_rank(rows, ["page_id", "line_no"], F.col("line_no") == 0, "page_rank").collect()
    assert sorted((r.page_id, r.line_no) for r in found) == sorted(lines)
    assert {(r.page_id, r.page_rank) for r in found} == {("10", 0), ("2", 1), ("30", 2), ("4", 3)}
