"""From page scans to grids and bills of materials with caller-supplied models.

Stages, each storing its model output in the session's checkpoint folder so
that later branches never repeat inference:

1. detection, stored as label files in the archive's layout;
2. required regions, cut from the scans;
3. structure prediction per region, flattened to crop-pixel boxes;
4. row and column bands, ranked and crossed into cell boxes;
5. OCR per cell, stored as OCR reads in the archive's layout;
6. cell texts and grids; for a bill of materials, the stored detections and
   reads go through the same build as stored archives.

When only the bill of materials is wanted, regions that the build would
ignore (other classes, later tables of a class, pages without both a Type 1
list and a title block) are dropped before the structure model runs.

A page whose scan or detection failed is listed with its error and has no
tables; a table that failed is unreadable, with its error in its reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators import geometry as geo
from bomforge.operators import grid
from bomforge.operators import inference as inf
from bomforge.plans.bom import BomBuild, materialize
from bomforge.sources import detections as det
from bomforge.sources import scans as sc

TK = ["page_id", "det_idx"]


@dataclass
class Models:
    """The caller's decoder, factories of the three models, and the executors that the models need."""

    decode: inf.Decoder
    detector: inf.Factory
    structure: inf.Factory
    reader: inf.Factory
    profile: ResourceProfile | None = None


@dataclass
class Recognized:
    """Every stage's stored output of one pipeline run."""

    scans: DataFrame
    detections: DataFrame
    page_errors: DataFrame
    label_files: DataFrame
    regions: DataFrame
    cell_boxes: DataFrame
    lines: DataFrame
    ocr_reads: DataFrame
    cells: DataFrame
    grids: DataFrame


def _bom_regions(regions: DataFrame) -> DataFrame:
    """The regions the bill-of-materials build reads: first table per class of
    pages that have both a Type 1 list and a title block."""
    label = F.col("label_id")
    wanted = regions.where(label.isin(config.TYPE1_CLASS, config.TYPE2_CLASS, config.TITLE_CLASS))
    first = Window.partitionBy("page_id", "label_id").orderBy("det_idx")
    page = Window.partitionBy("page_id")
    both = (F.max((label == config.TYPE1_CLASS).cast("int")).over(page)
            + F.max((label == config.TITLE_CLASS).cast("int")).over(page)) == 2
    return (wanted.withColumn("_first", F.row_number().over(first) == 1)
            .withColumn("_both", both).where("_first AND _both").drop("_first", "_both"))


def recognize_pages(page_files: DataFrame, models: Models, run_id: int = 1,
                    only_bom: bool = False) -> Recognized:
    """Run detection, structure recognition and OCR over every scan of the inbox; a page has one."""
    scans = sc.page_scans(page_files)
    detections = materialize(inf.detect_regions(scans, models.detector, models.decode, models.profile))
    page_errors = detections.where("error IS NOT NULL").select("batch", "page_id", "error")
    label_files = inf.detections_as_label_files(detections)
    regions = det.filter_required_regions(label_files)
    if only_bom:
        regions = _bom_regions(regions)
    regions = materialize(regions)
    predicted = materialize(inf.recognize_structure(
        inf.crop_images(scans, regions, None, models.decode, uncut=not models.profile), models.structure, models.profile))
    boxes = inf.flatten_predictions(predicted)
    cell_boxes = materialize(geo.build_cell_grid(geo.rank_bands(geo.select_bands(boxes))))
    images = inf.crop_images(scans, regions, cell_boxes, models.decode, uncut=not models.profile)
    if models.profile:
        images = images.where("row_idx IS NOT NULL")
    lines = materialize(inf.recognize_text(images, models.reader, models.profile).where("row_idx IS NOT NULL"))
    tables = regions.select(*TK, "batch", "table_name")
    reads = inf.lines_as_reads(lines, cell_boxes, tables, run_id).union(
        inf.tables_without_cells_as_reads(tables, cell_boxes, predicted.where("error IS NOT NULL"), run_id))
    cells = grid.assemble_cell_text(reads)
    return Recognized(scans, detections, page_errors, label_files, regions, cell_boxes, lines, reads, cells,
                      grid.grids_from_cells(cells))


def bom_from_images(page_files: DataFrame, term_map: DataFrame, models: Models,
                    run_id: int = 1) -> tuple[BomBuild, Recognized]:
    """The whole pipeline: stamped bills of materials and page outcomes of every scan that could be searched.

    The others are in ``page_errors``.
    """
    r = recognize_pages(page_files, models, run_id, only_bom=True)
    pages = r.scans.select("batch", "page_id").distinct().join(r.page_errors, ["batch", "page_id"], "left_anti").select(
        F.concat(F.lit("results/"), "batch", F.lit("/"), "page_id").alias("dir_path"),
        "page_id", "batch", F.lit(True).alias("ocr_done"),
        F.current_timestamp().alias("listed_at"))
    return BomBuild(pages, r.label_files, r.ocr_reads, term_map), r
