"""Work still to do per page after a stopped run.

A page goes through detection, structure recognition and OCR, each stage
storing its output in the archive. After a stop, each page's first stage
whose stored output is missing tells a rerun what to process:

- ``detect``: the page has a scan but no label file;
- ``recognize``: a read-class detection has no structure file for its table;
- ``ocr``: the page's OCR folder is missing, or a cell of a recognised
  table has no read.

Every test is an anti-join on the archive's keys (page, table, cell), so the
work is spread by those keys; no page or table is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.operators import geometry as geo
from bomforge.sources import detections as det
from bomforge.sources import scans
from bomforge.sources.structure import read_structure_boxes

PAGE = ["batch", "page_id"]
DETECT, RECOGNIZE, OCR = "detect", "recognize", "ocr"


def pending_pages(page_files: DataFrame, detect_files: DataFrame, structure_files: DataFrame,
                  ocr_reads: DataFrame, page_dirs: DataFrame) -> DataFrame:
    """page_id, batch, stage and n_tables of every scanned page that needs work."""
    pages = scans.page_scans(page_files).select(*PAGE).distinct()
    labelled = detect_files.select(paths.result_batch(F.col("path")).alias("batch"),
                                   paths.result_page(F.col("path")).alias("page_id")).distinct()
    tables = det.filter_required_regions(detect_files).select(*PAGE, "table_name")
    structured = structure_files.select(
        *[c.alias(n) for n, c in paths.structure_path_parts(F.col("path")).items()
          if n in ("batch", "page_id", "table_name")]).distinct()

    # Tables without a structure file.
    no_structure = (tables.join(structured, [*PAGE, "table_name"], "left_anti")
                    .groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_recognize")))

    # Cells of recognised read-class tables that have no read at all.
    boxes = geo.cell_boxes_from_boxes(read_structure_boxes(structure_files)).join(
        tables, [*PAGE, "table_name"], "left_semi")
    cell = ["page_id", "table_name", "row_idx", "col_idx"]
    parts = paths.cell_path_parts(F.col("cell_path"))
    read_cells = ocr_reads.select(*[parts[c].alias(c) for c in cell]).distinct()
    unread = (boxes.select(*PAGE, *cell[1:]).join(read_cells, cell, "left_anti")
              .select(*PAGE, "table_name").distinct()
              .groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_ocr")))
    ocr_missing = page_dirs.where(~F.col("ocr_done")).select(*PAGE, F.lit(True).alias("_no_ocr"))

    p = (pages.join(labelled.withColumn("_labelled", F.lit(True)), PAGE, "left")
         .join(no_structure, PAGE, "left").join(unread, PAGE, "left")
         .join(ocr_missing, PAGE, "left"))
    stage = (F.when(F.col("_labelled").isNull(), F.lit(DETECT))
             .when(F.col("n_recognize") > 0, F.lit(RECOGNIZE))
             .when(F.col("_no_ocr") | (F.col("n_ocr") > 0), F.lit(OCR)))
    n = (F.when(F.col("stage") == DETECT, F.lit(0))
         .when(F.col("stage") == RECOGNIZE, F.col("n_recognize"))
         .otherwise(F.coalesce("n_ocr", F.lit(0))))
    staged = p.select("*", stage.alias("stage")).where(F.col("stage").isNotNull())
    return staged.select("page_id", "batch", "stage", n.cast("long").alias("n_tables"))
