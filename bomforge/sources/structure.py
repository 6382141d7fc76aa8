"""Structure model files: one CSV of scored, labelled boxes per table.

A file is ``results/<batch>/<page_id>/recognize/<table name>/recognized.csv``
with the header ``scores,labels,box0,box1,box2,box3``; corners are x0, y0,
x1, y1 in pixels of the table's crop. Label 0 is the table, 1 a column, 2 a
row, 3 a column header and 5 a spanning cell. Boxes are in model order and a
box may be repeated exactly; ``box_idx`` keeps the file position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.functions import paths


def read_structure_boxes(structure_files: DataFrame) -> DataFrame:
    """One row per box line after the header, in file order, unfiltered."""
    parts = paths.structure_path_parts(F.col("path"))
    lines = F.transform(F.split(F.col("body"), "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    body = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))),
                    lambda x: F.trim(x) != F.lit(""))
    exploded = structure_files.select(
        parts["batch"].alias("batch"), parts["page_id"].alias("page_id"),
        parts["table_name"].alias("table_name"), parts["det_idx"].alias("det_idx"),
        F.posexplode(body).alias("box_idx", "_line"))
    f = F.split(F.col("_line"), ",", -1)
    num = [F.trim(F.get(f, i)).try_cast("double") for i in range(6)]
    return exploded.select(
        "batch", "page_id", "det_idx", "table_name",
        F.col("box_idx").cast("int").alias("box_idx"),
        num[0].alias("score"), num[1].cast("int").alias("label"),
        num[2].alias("x0"), num[3].alias("y0"), num[4].alias("x1"), num[5].alias("y1"))
