"""A stored bill of materials kept current as OCR reads arrive in increments.

The store is merge-on-read and append-only:

- ``cells``: the current read of every cell, as merged by each increment
  (partitioned by increment and page bucket, see ``streaming.current_cells``);
- ``lines/increment=<k>``: the lines of every page recomputed by increment k;
- ``pages/version=<k>``: one row per page with the increment whose lines
  are the page's current lines.

Applying an increment reads only that increment's reads, merges each cell's
latest read into the cell store, and recomputes every page with a read in it
from the latest version of all that page's cells (reading only those pages'
buckets). It writes those pages' lines under the increment and a new page
record in which those pages point at it. A page's current lines are
therefore always those of exactly one computation, and a page that stops
being ok points at an increment where it has no lines. Rerunning an
increment overwrites only its own folders, so a retried increment never
duplicates lines or cells.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.plans.bom import BomBuild
from bomforge.streaming.current_cells import CellStore, cells_as_reads, current_cell_updates

UPSERT_COLUMNS = (
    "page_id", "line_no", "layout", "src_row", "is_filled", "support_code", "title_ref",
    "reserved", "item_no", "name", "name_zh", "spec", "dim3", "quantity", "material", "material_class",
    "unit_weight", "total_weight",
)
UPSERT_SCHEMA = (
    "page_id string, line_no int, layout int, src_row int, is_filled boolean, "
    "support_code string, title_ref string, reserved string, item_no double, name string, name_zh string, "
    "spec string, dim3 string, quantity string, material string, material_class string, unit_weight string, "
    "total_weight string")


def _read_page(c: F.Column) -> F.Column:
    return paths.result_page(c)


def monthly_increments(ocr_reads: DataFrame) -> list[tuple[datetime, datetime]]:
    """(start, end) of every calendar month with reads, oldest first.

    One row per calendar month reaches the driver, a bound set by the time
    span of the archive, not by its size. Both bounds are instants computed
    by Spark, so they round-trip exactly as literals.
    """
    spark = ocr_reads.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Archive times are UTC: months are cut in UTC whatever the session's zone.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        months = ocr_reads.select(F.date_trunc("month", "read_at").alias("m")).distinct()
        bounds = months.select("m", (F.col("m") + F.expr("INTERVAL 1 MONTH")).alias("e"))
        return sorted((r.m, r.e) for r in bounds.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def apply_increment(store: str, k: int, start: datetime, end: datetime, page_dirs: DataFrame,
                    detect_files: DataFrame, ocr_reads: DataFrame, term_map: DataFrame,
                    previous_pages: DataFrame | None) -> DataFrame:
    """Apply the reads with start <= read_at < end as increment ``k``; return the page record."""
    spark = ocr_reads.sparkSession
    at = F.col("read_at")
    cells = CellStore(spark, f"{store}/cells")
    month = ocr_reads.where((at >= F.lit(start)) & (at < F.lit(end)))
    merged = cells.write_epoch("cells", current_cell_updates(month), k)
    changed = cells.write_epoch("changed", merged.select("page_id").distinct(), k)
    current = cells_as_reads(cells.latest_cells(changed))
    dets = (detect_files.withColumn("_page", _read_page(F.col("path")))
            .join(changed.withColumnRenamed("page_id", "_page"), "_page", "left_semi")
            .drop("_page"))
    dirs = page_dirs.join(changed, "page_id", "left_semi")
    build = BomBuild(dirs, dets, current, term_map)
    lines = build.bom_lines.select(*UPSERT_COLUMNS)
    lines.write.mode("overwrite").parquet(f"{store}/lines/increment={k}")

    applied = changed.select("page_id", F.lit(k).alias("increment"))
    if previous_pages is not None:
        applied = previous_pages.join(changed, "page_id", "left_anti").unionByName(applied)
    applied.write.mode("overwrite").parquet(f"{store}/pages/version={k}")
    return spark.read.parquet(f"{store}/pages/version={k}")


def current_lines(store: str, pages: DataFrame) -> DataFrame:
    """Each page's lines from the increment its record points at."""
    spark = pages.sparkSession
    lines = spark.read.option("basePath", f"{store}/lines").parquet(f"{store}/lines")
    return lines.join(pages, ["page_id", "increment"], "inner").select(*UPSERT_COLUMNS)


def upsert_by_month(store: str, page_dirs: DataFrame, detect_files: DataFrame,
                    ocr_reads: DataFrame, term_map: DataFrame) -> DataFrame:
    """Apply all reads month by month, oldest first, and return the stored lines."""
    pages = None
    for k, (start, end) in enumerate(monthly_increments(ocr_reads)):
        pages = apply_increment(store, k, start, end, page_dirs, detect_files, ocr_reads,
                                term_map, pages)
    if pages is None:
        return ocr_reads.sparkSession.createDataFrame([], UPSERT_SCHEMA)
    return current_lines(store, pages)
