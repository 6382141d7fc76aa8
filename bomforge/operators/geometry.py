"""Pixel geometry: table regions on pages, structure bands and cell boxes.

Region corners are ``(cx ± w/2) * width`` and ``(cy ± h/2) * height``,
rounded half to even and not clamped to the page. Structure boxes are in
pixels of the table's crop; a column band spans x0 to x1, a row band y0 to
y1. A cell takes x from its column and y from its row, truncated toward zero.
Overlapping bands are not merged and spanning cells are not recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomforge import config

TK = ["page_id", "det_idx"]


def pixel_corners(width: F.Column, height: F.Column) -> list[F.Column]:
    half_w, half_h = F.col("w") / 2, F.col("h") / 2
    corner = [
        ("x0", (F.col("cx") - half_w) * width),
        ("y0", (F.col("cy") - half_h) * height),
        ("x1", (F.col("cx") + half_w) * width),
        ("y1", (F.col("cy") + half_h) * height),
    ]
    return [F.bround(c, 0).try_cast("int").alias(name) for name, c in corner]


def region_pixel_boxes(detections: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Detections with pixel corners from their page's size (NULL without one).

    ``sizes`` has ``keys``, width and height, one row per page key; it is a
    per-page summary, one row per page, so the join is many-to-one.
    """
    joined = detections.join(sizes, keys, "left")
    return joined.select(*detections.columns, *pixel_corners(F.col("width"), F.col("height")))


def flatten_structure(boxes: DataFrame, threshold: float = config.STRUCTURE_THRESHOLD) -> DataFrame:
    """Boxes scoring strictly above the threshold; file positions are kept."""
    return boxes.where(F.col("score") > F.lit(threshold))


def select_bands(kept_boxes: DataFrame) -> DataFrame:
    """Column bands (label 1, x extent) and row bands (label 2, y extent)."""
    is_col = F.col("label") == config.COLUMN_LABEL
    bands = kept_boxes.where(F.col("label").isin(config.COLUMN_LABEL, config.ROW_LABEL))
    return bands.select(
        *[c for c in ("batch", "page_id", "det_idx", "table_name") if c in kept_boxes.columns],
        "box_idx",
        F.when(is_col, F.lit("col")).otherwise(F.lit("row")).alias("axis"),
        F.when(is_col, F.col("x0")).otherwise(F.col("y0")).alias("lo"),
        F.when(is_col, F.col("x1")).otherwise(F.col("y1")).alias("hi"))


def rank_bands(bands: DataFrame) -> DataFrame:
    """band_idx from 0 per table and axis, by lo, ties in file order.

    A table has at most as many bands as its structure model predicts boxes,
    a small fixed bound, so one window partition per table and axis is small.
    """
    w = Window.partitionBy(*TK, "axis").orderBy("lo", "box_idx")
    return bands.withColumn("band_idx", (F.row_number().over(w) - 1).cast("int"))


def build_cell_grid(ranked_bands: DataFrame) -> DataFrame:
    """One pixel box per (row band, column band) pair of each table.

    This is the grid itself: every output row is a cell that is cut out and
    read. The number of pairs per table is bounded by the model's box count.
    """
    extra = [c for c in ("batch", "table_name") if c in ranked_bands.columns]
    rows = ranked_bands.where(F.col("axis") == "row").select(
        *TK, *extra, F.col("band_idx").alias("row_idx"),
        F.col("lo").alias("_y0"), F.col("hi").alias("_y1"))
    cols = ranked_bands.where(F.col("axis") == "col").select(
        *TK, F.col("band_idx").alias("col_idx"), F.col("lo").alias("_x0"), F.col("hi").alias("_x1"))
    cells = rows.join(cols, TK, "inner")
    return cells.select(
        *TK, *extra, "row_idx", "col_idx",
        F.col("_x0").cast("int").alias("x0"), F.col("_y0").cast("int").alias("y0"),
        F.col("_x1").cast("int").alias("x1"), F.col("_y1").cast("int").alias("y1"))


def cell_boxes_from_boxes(boxes: DataFrame,
                          threshold: float = config.STRUCTURE_THRESHOLD) -> DataFrame:
    """Structure boxes to cell boxes: filter, pick bands, rank them, pair them."""
    return build_cell_grid(rank_bands(select_bands(flatten_structure(boxes, threshold))))
