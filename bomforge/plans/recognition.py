"""Finish a recognition run that stopped, calling models only where output is missing.

The archive's stored label files, structure files and OCR reads are the record of
finished work, as are the same tables in the run's own folder. Each stage looks up
what lacks its output, computes that alone and appends it to the run's folder
before the next stage starts. So a run that is started again with the same folder
goes on where it stopped.

Where a stage had to run, what later stages had stored before is out of date and
isn't used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.operators import geometry as geo
from bomforge.operators import grid
from bomforge.operators import inference as inf
from bomforge.plans.bom import materialize
from bomforge.plans.pipeline import Models
from bomforge.sources import detections as det
from bomforge.sources import scans as sc
from bomforge.sources.archive import SCHEMAS, Archive
from bomforge.sources.structure import read_structure_boxes

PAGE = ["batch", "page_id"]
TABLE = [*PAGE, "table_name"]


@dataclass
class RunFolder:
    """The output that one run, over all its attempts, has added to an archive."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/{name}")

    def add(self, name: str, rows: DataFrame | None = None) -> DataFrame:
        """Store further rows, or none to begin with, and return all."""
        rows = self.spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows
        rows.write.mode("append").parquet(f"{self.path}/{name}")
        return self.table(name)


def pages_of(files: DataFrame) -> DataFrame:
    path = F.col("path")
    return files.select(paths.result_batch(path).alias("batch"), paths.result_page(path).alias("page_id")).distinct()


def structured_tables(structure_files: DataFrame) -> DataFrame:
    parts = paths.structure_path_parts(F.col("path"))
    return structure_files.select(*[parts[c].alias(c) for c in TABLE]).distinct()


def with_tables(reads: DataFrame) -> DataFrame:
    parts = paths.cell_path_parts(F.col("cell_path"))
    return reads.select("*", *[parts[c].alias(c) for c in (*TABLE, "row_idx", "col_idx")])


def resume_recognition(archive: Archive, models: Models, folder: str, run_id: int = 1) -> DataFrame:
    """The text grid of every required table of an archive, finished where it wasn't.

    ``folder`` belongs to this run; all executors share it. Returns page_id,
    det_idx, table_name, row_idx, cells, is_new (whether any stage had to run for
    the table) and error. A table with neither cells nor reads has one row with
    one empty cell. If a stage had to run but failed as a whole, for want of a scan
    that can be decoded, say, there is one row with its error and NULL cells.
    """
    own = RunFolder(archive.spark, folder)

    # Detection, on the inbox scans of pages without a label file.
    detected = own.add("detect_files")
    inbox, origin = sc.page_scans(archive.page_files), sc.origin_scans(archive.origin_files)
    unlabelled = inbox.join(pages_of(archive.detect_files.union(detected)), PAGE, "left_anti")
    found = materialize(inf.detect_regions(unlabelled, models.detector, models.decode, models.profile))
    detected = own.add("detect_files", inf.detections_as_label_files(found))
    new_pages = pages_of(detected)
    regions = materialize(det.filter_required_regions(archive.detect_files.union(detected)))
    tables = regions.select("page_id", "det_idx", "batch", "table_name")

    def scans_of(wanted: DataFrame) -> DataFrame:
        """The scans of the pages of some tables; a page that was detected now has one in the inbox only."""
        scans = origin.join(new_pages, PAGE, "left_anti").union(inbox.join(new_pages, PAGE, "left_semi"))
        return scans.join(wanted.select(*PAGE).distinct(), PAGE, "left_semi")

    # Structure, for regions without a structure file.
    structured = own.add("structure_files")
    before = archive.structure_files.withColumns(
        {"batch": paths.result_batch(F.col("path")), "page_id": paths.result_page(F.col("path"))}).join(
        new_pages, PAGE, "left_anti").select(*structured.columns)
    missing = regions.join(structured_tables(before.union(structured)), TABLE, "left_anti")
    predicted = materialize(inf.recognize_structure(
        inf.crop_images(scans_of(missing), missing, None, models.decode, uncut=not models.profile), models.structure, models.profile))
    structured = own.add("structure_files", inf.structures_as_files(predicted, tables))
    new_tables = structured_tables(structured)

    # Text, for whole tables of which a cell was never read.
    read = own.add("ocr_reads")
    earlier = with_tables(archive.ocr_reads).join(new_pages, PAGE, "left_anti").join(new_tables, TABLE, "left_anti")
    cells = materialize(geo.cell_boxes_from_boxes(read_structure_boxes(before.union(structured))).join(
        regions.select(*TABLE), TABLE, "left_semi"))
    known = earlier.select(*TABLE, "row_idx", "col_idx").union(with_tables(read).select(*TABLE, "row_idx", "col_idx")).distinct()
    unread = materialize(cells.join(known, [*TABLE, "row_idx", "col_idx"], "left_anti").select(*TABLE).distinct())
    again = cells.join(unread, TABLE, "left_semi")
    images = inf.crop_images(scans_of(unread), regions.join(unread, TABLE, "left_semi"), again, models.decode, uncut=not models.profile)
    # A region's own image isn't read, but if there is none, that is the table's error.
    if models.profile:
        images = images.where("row_idx IS NOT NULL OR error IS NOT NULL")
    lines = materialize(inf.recognize_text(images, models.reader, models.profile))
    failed = materialize(predicted.where("error IS NOT NULL").select(*inf.TK, "error").union(
        lines.where("row_idx IS NULL").select(*inf.TK, "error")))
    readable = again.join(failed, inf.TK, "left_anti")
    read = own.add("ocr_reads", inf.lines_as_reads(lines.where("row_idx IS NOT NULL"), readable, tables, run_id))

    # Tables read now replace what was read of them before.
    now = with_tables(read).select(*TABLE).distinct()
    current = earlier.join(now, TABLE, "left_anti").select(*read.columns).union(read)
    grids = grid.grids_from_cells(materialize(grid.assemble_cell_text(current))).join(
        failed, inf.TK, "left_anti").select(*inf.TK, "row_idx", "cells")
    new = new_tables.union(now).distinct().withColumn("_new", F.lit(True))
    new_page = new_pages.withColumn("_new_page", F.lit(True))
    error = F.col("error").isNotNull()
    return (tables.join(grids, inf.TK, "left").join(failed, inf.TK, "left").join(new, TABLE, "left").join(new_page, PAGE, "left")
            .select("page_id", "det_idx", "table_name", F.coalesce("row_idx", F.lit(0)).alias("row_idx"),
                    F.when(error, None).when(F.col("row_idx").isNull(), F.array(F.lit(""))).otherwise(F.col("cells")).alias("cells"),
                    (error | F.coalesce("_new", "_new_page", F.lit(False))).alias("is_new"), "error"))
