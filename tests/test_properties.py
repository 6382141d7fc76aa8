"""Properties over generated inputs: Type 2 numbering, exact splits, partition independence.

All tables and paths are generated for the tests.
"""

from __future__ import annotations

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bomforge.functions.text import null_token_cells
from bomforge.operators import dataset as ds
from bomforge.operators import type2
from bomforge.operators.grid import assemble_cell_text, grid_rows
from bomforge.operators.tables import table_facts
from bomforge.plans.bom import BomBuild
from bomforge.sources.archive import SCHEMAS, Archive
from tests.conftest import ocr_reads_df, reads_of_grid
from tests.test_bom import reference_numbering, type2_table

ITEM_TEXTS = ["x", "", "1", "2", "3", "5", "8", "12", "2.5", "-1", "0", "7.", "1e3", " 4 ", "NA"]
SETTINGS = settings(max_examples=6, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(ITEM_TEXTS), min_size=1, max_size=12), min_size=1,
                max_size=12), st.integers(min_value=1, max_value=5))
def test_type2_numbers_follow_the_recurrence(spark, tables, chunk):
    reads = []
    for t, c0s in enumerate(tables):
        reads += reads_of_grid(f"P{t}", "Bracket_Need_Type2-0", type2_table(c0s))
    cells = assemble_cell_text(ocr_reads_df(spark, reads))
    rows = grid_rows(cells, table_facts(cells), "n_loaded_rows", ("type2_start", "n_loaded_rows"))
    body = type2.scan_body(rows.withColumn("cells", null_token_cells("cells")), size=chunk)
    items = type2.numbered_items(body)
    got = {}
    for r in items.orderBy("item_no").collect():
        got.setdefault(r.page_id, []).append((int(r.item_no), r.src_row, r.is_filled))
    for t, c0s in enumerate(tables):
        want = reference_numbering(c0s)
        assert got.get(f"P{t}") == want, c0s
        if want:
            assert [n for n, _, _ in want] == list(range(1, len(want) + 1))


@SETTINGS
@given(st.sets(st.text(alphabet="abc.", min_size=1, max_size=6), min_size=0, max_size=40),
       st.floats(min_value=0, max_value=1), st.floats(min_value=0, max_value=1),
       st.integers(min_value=0, max_value=99))
def test_splits_are_exact_disjoint_complete_and_partition_free(spark, stems, train, valid, seed):
    rows = []
    for s in sorted(stems):
        rows.append((f"raw/{s}.png", 10, None))
        rows.append((f"raw/{s}.txt", 0, None))
    files = spark.createDataFrame(rows, SCHEMAS["train_files"])
    a = ds.prepare_training_data(files.repartition(1), train, valid, seed)
    b = ds.prepare_training_data(files.repartition(7).orderBy(F.rand(seed)), train, valid, seed)
    got_a = sorted(tuple(r) for r in a.collect())
    assert got_a == sorted(tuple(r) for r in b.collect())
    n = len(stems)
    train_n = min(n, math.floor(n * train))
    valid_n = min(n - train_n, math.floor(n * valid))
    sizes = {s: sum(1 for r in got_a if r[4] == s) for s in ("train", "valid", "test")}
    assert sizes == {"train": train_n, "valid": valid_n, "test": n - train_n - valid_n}
    assert sorted(r[0] for r in got_a) == list(range(n))
    for s in ("train", "valid", "test"):
        assert sorted(r[5] for r in got_a if r[4] == s) == list(range(sizes[s]))


def test_bom_does_not_depend_on_partitioning_or_row_order(spark, data_dir):
    a = Archive(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["page_id", "line_no", "layout", "src_row", "item_no", "name", "name_zh"]
    one = BomBuild(a.page_dirs, a.detect_files, a.ocr_reads.repartition(1), a.term_map)
    many = BomBuild(a.page_dirs.repartition(5), a.detect_files.repartition(3),
                    a.ocr_reads.repartition(11).orderBy(F.rand(3)), a.term_map)
    assert sorted(one.bom_lines.select(*cols).collect()) == sorted(
        many.bom_lines.select(*cols).collect())
    assert sorted(one.page_status.collect()) == sorted(many.page_status.collect())


def test_a_bad_page_does_not_change_any_other_page(spark, data_dir):
    """Pages whose reads all failed or whose label file is garbage (made up here)
    get their own outcome and leave every other page's outcome and lines unchanged."""
    a = Archive(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["page_id", "line_no", "layout", "src_row", "item_no", "name", "name_zh"]
    base = BomBuild(a.page_dirs, a.detect_files, a.ocr_reads, a.term_map)
    bad_reads = reads_of_grid("99ZZZ-0000001-01", "Bracket_Need_Type1-0", [[None] * 7] * 3)
    bad_reads += reads_of_grid("99ZZZ-0000001-01", "Bracket_Need_Type3-1", [["x"] * 3] * 3)
    bad_files = spark.createDataFrame([
        ("results/B99-99/99ZZZ-0000001-01/detect/labels.txt", "0 .5 .5 .2 .2 .9\n2 .5 .5 .2 .2 .9",
         None),
        ("results/B99-99/99ZZZ-0000002-01/detect/labels.txt", "7 x\r\nnan\n\n", None)],
        SCHEMAS["detect_files"]).withColumn("written_at", F.current_timestamp())
    bad_dirs = spark.createDataFrame([
        (f"results/B99-99/99ZZZ-000000{i}-01", f"99ZZZ-000000{i}-01", "B99-99", True, None)
        for i in (1, 2)], SCHEMAS["page_dirs"]).withColumn("listed_at", F.current_timestamp())
    with_bad = BomBuild(a.page_dirs.unionByName(bad_dirs), a.detect_files.unionByName(bad_files),
                        a.ocr_reads.unionByName(ocr_reads_df(spark, bad_reads)), a.term_map)
    good = F.col("page_id").startswith("99ZZZ")
    assert sorted(base.bom_lines.select(*cols).collect()) == sorted(
        with_bad.bom_lines.where(~good).select(*cols).collect())
    assert sorted(base.page_status.collect()) == sorted(with_bad.page_status.where(~good).collect())
    bad = {r.page_id: r.status for r in with_bad.page_status.where(good).collect()}
    assert bad == {"99ZZZ-0000001-01": "type1_failed", "99ZZZ-0000002-01": "missing_table"}
