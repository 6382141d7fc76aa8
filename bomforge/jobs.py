"""Jobs over one archive: each takes a Spark session and the archive root.

Every job reads the archive's stored tables (``bomforge.sources.archive``)
and returns a DataFrame; jobs that store output write under a fresh folder
in the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators import dataset as ds
from bomforge.operators import geometry as geo
from bomforge.operators import grid
from bomforge.operators import inference as inf
from bomforge.operators import tables as tb
from bomforge.operators import type1, type2
from bomforge.operators.glossary import bounded_broadcast, glossary_table, translate
from bomforge.operators.title import title_fields as title_fields_of
from bomforge.functions.text import classify_material as classify_material_of
from bomforge.functions.text import coerce_number, extract_dimension as extract_dimension_of
from bomforge.functions.text import extract_support_code as support_code_of
from bomforge.functions.text import null_token_cells
from bomforge.plans import resume, sinks, upsert
from bomforge.plans.bom import BomBuild, GridBuild, materialize
from bomforge.session import work_folder
from bomforge.sources import detections as det
from bomforge.sources import results, scans
from bomforge.sources.archive import Archive
from bomforge.sources.structure import read_structure_boxes as read_boxes
from bomforge.streaming import current_cells
from bomforge.streaming import page_status as stream_status

TK = ["page_id", "det_idx"]
TYPE1_PREFIX = config.TABLE_CLASSES[config.TYPE1_CLASS] + "-"
TYPE2_PREFIX = config.TABLE_CLASSES[config.TYPE2_CLASS] + "-"
TITLE_PREFIX = config.TABLE_CLASSES[config.TITLE_CLASS] + "-"

# Parameters of the training-data preparation.
TRAIN_RATIO = 0.7
VALID_RATIO = 0.2
SEED = 42


def _build(spark: SparkSession, root: str, with_pages: bool = True) -> BomBuild:
    a = Archive(spark, root)
    return BomBuild(a.page_dirs if with_pages else None, a.detect_files, a.ocr_reads, a.term_map)


def _grid_build(spark: SparkSession, root: str) -> GridBuild:
    a = Archive(spark, root)
    return GridBuild(None, None, a.ocr_reads, a.term_map)


def _cells(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Current cell texts, optionally of tables with a name prefix; reads of others are left out by the scan."""
    reads = Archive(spark, root).ocr_reads
    return grid.assemble_cell_text(reads.where(F.col("cell_path").contains(f"/ocr/{prefix}")) if prefix else reads)


def _loaded_grids(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Loaded grids of the tables with reads, optionally of one class by name prefix."""
    cells = _cells(spark, root, prefix)
    facts = tb.table_facts(cells)
    rows = grid.grid_rows(cells, facts, "n_loaded_rows", ("type2_start", "n_loaded_rows"))
    return rows.withColumn("cells", null_token_cells("cells"))


# -- sources -----------------------------------------------------------------
def scan_page_images(spark: SparkSession, root: str) -> DataFrame:
    """Page scans of the inbox (flat mode) with page id, batch, extension and size."""
    s = scans.scan_page_images(Archive(spark, root).page_files)
    return s.select("path", "page_id", "batch", "ext", "width", "height", "decoded")


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Inbox files that are not usable page scans, with the first reason."""
    return scans.scan_quarantine(Archive(spark, root).page_files)


def read_detections(spark: SparkSession, root: str) -> DataFrame:
    """Valid detection lines of every label file, with their line positions."""
    return det.read_detections(Archive(spark, root).detect_files).select(
        "page_id", "det_idx", "label_id", "cx", "cy", "w", "h", "conf")


def detection_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed detection lines with page, position, raw line and reason."""
    return det.detection_quarantine(Archive(spark, root).detect_files)


def label_detections(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank detection line with class name, table name and whether it is read."""
    return det.label_detections(Archive(spark, root).detect_files).select(
        "page_id", "det_idx", "label_id", "label_name", "table_name", "required", "error")


def filter_required_regions(spark: SparkSession, root: str) -> DataFrame:
    """Valid detections of the four read classes, named."""
    return det.filter_required_regions(Archive(spark, root).detect_files).select(
        "page_id", "det_idx", "label_id", "label_name", "table_name", "conf")


def first_table_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Per page and class, the detection with the lowest det_idx."""
    return tb.first_table_per_class(det.filter_required_regions(Archive(spark, root).detect_files))


def read_structure_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every stored structure box, in file order."""
    return read_boxes(Archive(spark, root).structure_files).drop("batch")


def flatten_structure(spark: SparkSession, root: str) -> DataFrame:
    """Structure boxes scoring above the threshold."""
    return geo.flatten_structure(read_boxes(Archive(spark, root).structure_files)).select(
        "page_id", "det_idx", "box_idx", "score", "label", "x0", "y0", "x1", "y1")


def select_bands(spark: SparkSession, root: str) -> DataFrame:
    """Column and row bands of the kept structure boxes."""
    boxes = geo.flatten_structure(read_boxes(Archive(spark, root).structure_files))
    return geo.select_bands(boxes).select("page_id", "det_idx", "box_idx", "axis", "lo", "hi")


def rank_bands(spark: SparkSession, root: str) -> DataFrame:
    """Bands numbered per table and axis by their low edge."""
    boxes = geo.flatten_structure(read_boxes(Archive(spark, root).structure_files))
    return geo.rank_bands(geo.select_bands(boxes)).select(
        "page_id", "det_idx", "axis", "band_idx", "box_idx", "lo", "hi")


def cell_boxes_from_structure_files(spark: SparkSession, root: str) -> DataFrame:
    """One pixel box per cell of each table, from its row and column bands."""
    boxes = read_boxes(Archive(spark, root).structure_files)
    return geo.cell_boxes_from_boxes(boxes).select(
        "page_id", "det_idx", "table_name", "row_idx", "col_idx", "x0", "y0", "x1", "y1")


def scan_cell_images(spark: SparkSession, root: str) -> DataFrame:
    """Batch, page, table, row and column of every cell image named in the reads."""
    return grid.scan_cell_images(Archive(spark, root).ocr_reads)


def import_results_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Take over the results folders below ``folder`` into ``store`` and report what each page has.

    ``store`` gets ``detections``, ``boxes`` and ``scans`` by batch, and the invalid
    detection lines with their file as ``quarantine``. A batch that is imported
    again is replaced in all of them. Returns page_id, batch, n_detections and
    n_invalid (lines of the label file, NULL without one), n_tables, n_boxes and
    has_scan.
    """
    labels, structures, origins = (read(spark, folder) for read in (
        results.label_files, results.structure_files, results.origin_files))
    path = F.col("path")

    def by_page(files: DataFrame, **counts: F.Column) -> DataFrame:
        page = {"batch": det.paths.result_batch(path), "page_id": det.paths.result_page(path)}
        return files.groupBy(*[c.alias(n) for n, c in page.items()]).agg(*[c.alias(n) for n, c in counts.items()])

    pages = by_page(labels, has_labels=F.lit(True)).join(
        by_page(structures, n_tables=F.count("*")), ["batch", "page_id"], "full").join(
        by_page(origins.select("path"), has_scan=F.lit(True)), ["batch", "page_id"], "full")
    pages = materialize(pages)
    batches = pages.select("batch").distinct()
    stored = {}
    for name, rows in {
            "detections": det.read_detections(labels), "boxes": read_boxes(structures), "scans": scans.origin_scans(origins),
            "quarantine": det.detection_quarantine(labels).withColumn("path", F.concat_ws(
                "/", F.lit("results"), "batch", "page_id", F.lit("detect/labels.txt")))}.items():
        sinks.write_stage(rows, f"{store}/{name}", batches)
        stored[name] = sinks.read_stage(spark, f"{store}/{name}", rows.schema).join(batches, "batch", "left_semi")

    def counted(name: str, out_col: str) -> DataFrame:
        return stored[name].groupBy("batch", "page_id").agg(F.count("*").alias(out_col))

    for name, out_col in (("detections", "n_detections"), ("quarantine", "n_invalid"), ("boxes", "n_boxes")):
        pages = pages.join(counted(name, out_col), ["batch", "page_id"], "left")
    zero = F.lit(0).cast("long")
    return pages.select(
        "page_id", "batch", *[F.when(F.col("has_labels"), F.coalesce(c, zero)).alias(c) for c in ("n_detections", "n_invalid")],
        *[F.coalesce(c, zero).alias(c) for c in ("n_tables", "n_boxes")], F.coalesce("has_scan", F.lit(False)).alias("has_scan"))


# -- geometry ------------------------------------------------------------------
def region_pixel_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Pixel corners of every valid detection on its page scan."""
    a = Archive(spark, root)
    sizes = scans.page_sizes(scans.scan_page_images(a.page_files), ["page_id"])
    dets = det.read_detections(a.detect_files)
    boxes = geo.region_pixel_boxes(dets, sizes.select("page_id", "width", "height"), ["page_id"])
    return boxes.select("page_id", "det_idx", "label_id", "x0", "y0", "x1", "y1")


def regions_from_detections(spark: SparkSession, root: str) -> DataFrame:
    """Pixel boxes of the required regions; NULL corners and an error without a usable scan.

    Malformed detection lines are stored in a quarantine table and the regions
    are stored per batch; the stored regions are returned.
    """
    a = Archive(spark, root)
    out = work_folder(spark, "regions")
    sinks.write_stage(det.detection_quarantine(a.detect_files), f"{out}/quarantine")
    sizes = scans.page_sizes(scans.scan_page_images(a.page_files), ["batch", "page_id"])
    dets = det.filter_required_regions(a.detect_files)
    joined = dets.join(sizes, ["batch", "page_id"], "left")
    error = F.when(F.col("width").isNull(), F.coalesce(F.col("scan_error"), F.lit("no_scan")))
    boxes = joined.select("*", *geo.pixel_corners(F.col("width"), F.col("height")),
                          error.alias("error"))
    cols = ["page_id", "det_idx", "label_id", "label_name", "x0", "y0", "x1", "y1", "error"]
    stored = boxes.select("batch", *cols)
    sinks.write_stage(stored, f"{out}/regions")
    return sinks.read_stage(spark, f"{out}/regions", stored.schema).select(*cols)


def attach_page_images(spark: SparkSession, root: str) -> DataFrame:
    """Each flat-mode scan with its page's detection counts, one row per scan."""
    a = Archive(spark, root)
    candidates = a.page_files.where(
        F.col("path").rlike(scans.FLAT_SCAN)
        & F.regexp_extract("path", r"\.([^.]*)$", 1).isin(*scans.SCAN_EXTENSIONS)).select(
        "path", F.regexp_extract("path", r"([^/]*)\.[^./]*$", 1).alias("page_id"))
    files = a.detect_files.select(det.paths.result_page(F.col("path")).alias("page_id")).distinct()
    dets = det.read_detections(a.detect_files).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("label_id").isin(*config.REQUIRED_CLASS_IDS), F.lit(1))).alias("_r"))
    per_page = files.join(dets, "page_id", "left").select(
        "page_id", F.lit(True).alias("has_labels"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_detections"),
        F.coalesce("_r", F.lit(0)).cast("long").alias("n_required"))
    out = candidates.join(per_page, "page_id", "left")
    return out.select("path", "page_id", F.coalesce("has_labels", F.lit(False)).alias("has_labels"),
                      "n_detections", "n_required")


def label_files_without_scan(spark: SparkSession, root: str) -> DataFrame:
    """Label files whose page has no flat-mode scan in its batch of the inbox."""
    a = Archive(spark, root)
    scanned = a.page_files.where(
        F.col("path").rlike(scans.FLAT_SCAN)
        & F.regexp_extract("path", r"\.([^.]*)$", 1).isin(*scans.SCAN_EXTENSIONS)).select(
        F.regexp_extract("path", scans.FLAT_SCAN, 1).alias("batch"),
        F.regexp_extract("path", r"([^/]*)\.[^./]*$", 1).alias("page_id"))
    files = a.detect_files.select(det.paths.result_page(F.col("path")).alias("page_id"), "path",
                                  F.regexp_extract("path", "^results/([^/]+)/", 1).alias("batch"))
    return files.join(scanned, ["batch", "page_id"], "left_anti").select("page_id", "path")


# -- cells and grids -------------------------------------------------------------
def assemble_cell_text(spark: SparkSession, root: str) -> DataFrame:
    """One text per cell from its current read."""
    return _cells(spark, root).select(*TK, "row_idx", "col_idx", "text", "run_id", "error")


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every cell's text read as a number, or NULL."""
    c = _cells(spark, root)
    return c.select(*TK, "row_idx", "col_idx", "text", coerce_number(F.col("text")).alias("value"))


def grid_extent(spark: SparkSession, root: str) -> DataFrame:
    """Grid size of every required table and every table with cells."""
    dets = det.filter_required_regions(Archive(spark, root).detect_files)
    return grid.grid_extent(dets, _cells(spark, root))


def grids_from_ocr_reads(spark: SparkSession, root: str) -> DataFrame:
    """Every table's text grid, stored per batch and read back."""
    grids = grid.grids_from_cells(materialize(_cells(spark, root)))
    out = work_folder(spark, "grids")
    stored = grids.select("batch", *TK, "table_name", "row_idx", "cells")
    sinks.write_stage(stored, out)
    back = sinks.read_stage(spark, out, stored.schema)
    return back.select(*TK, "table_name", "row_idx", "cells")


def load_grids(spark: SparkSession, root: str) -> DataFrame:
    """Grids as re-read from storage: tokens NULL, trailing empty rows gone."""
    return grid.load_grids_from_cells(_cells(spark, root)).select(*TK, "row_idx", "cells")


def write_stage(spark: SparkSession, root: str) -> DataFrame:
    """Store grids by batch, then rerun the even batches on earlier reads only."""
    reads = Archive(spark, root).ocr_reads
    out = work_folder(spark, "stage")
    # Both runs and the result need the cells or their batches.
    cells = materialize(grid.assemble_cell_text(reads))
    first = grid.grids_from_cells(cells).select("batch", *TK, "table_name", "row_idx", "cells")
    sinks.write_stage(first, out)
    batches = cells.select("batch").distinct()
    even = batches.where(F.regexp_extract("batch", r"-([0-9]+)$", 1).cast("int") % 2 == 0)
    cutoff = datetime(2026, 6, 1, tzinfo=timezone.utc)
    early = grid.assemble_cell_text(reads.where(F.col("read_at") < F.lit(cutoff)))
    second = grid.grids_from_cells(early).select(
        "batch", *TK, "table_name", "row_idx", "cells").join(even, "batch", "left_semi")
    sinks.write_stage(second, out, even)
    stored = sinks.read_stage(spark, out, first.schema).groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"))
    return batches.join(stored, "batch", "left").select(
        "batch", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def ocr_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reads, failures, cells and still-current reads of every OCR run."""
    reads = Archive(spark, root).ocr_reads
    per_cell = reads.groupBy("run_id", "cell_path").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("texts").isNull()).alias("_failed"),
        F.min("read_at").alias("_first"), F.max("read_at").alias("_last"))
    runs = per_cell.groupBy("run_id").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("_failed"), F.lit(1))).alias("n_failed"),
        F.min("_first").alias("first_read"), F.max("_last").alias("last_read"))
    current = grid.current_reads(reads).groupBy("run_id").agg(F.count(F.lit(1)).alias("_cur"))
    return runs.join(current, "run_id", "left").select(
        "run_id", "n_rows", "n_cells", "n_failed",
        F.coalesce("_cur", F.lit(0)).cast("long").alias("n_current"), "first_read", "last_read")


# -- cell text rules ---------------------------------------------------------------
def split_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Part-name word and rest of every Type 1 description cell."""
    rows = _loaded_grids(spark, root, TYPE1_PREFIX)
    name, spec = type1.split_description(type1.cell(2))
    return rows.select(*TK, "row_idx", name.alias("name"), spec.alias("spec"))


def extract_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Third number of the first AxBxC size of each Type 1 specification."""
    d = split_descriptions(spark, root).where(F.col("spec").isNotNull())
    return d.select(*TK, "row_idx", "spec", extract_dimension_of(F.col("spec")).alias("dim3"))


def classify_material(spark: SparkSession, root: str) -> DataFrame:
    """Material class of Type 1 c4 and Type 2 c6 of every grid row."""
    rows = _loaded_grids(spark, root)
    name = F.col("table_name")
    material = (F.when(name.startswith(TYPE1_PREFIX), type1.cell(4))
                .when(name.startswith(TYPE2_PREFIX), type1.cell(6)))
    picked = rows.where(name.startswith(TYPE1_PREFIX) | name.startswith(TYPE2_PREFIX)).select(
        *TK, "row_idx", material.alias("material"))
    return picked.select("*", classify_material_of(F.col("material")).alias("material_class"))


def extract_support_code(spark: SparkSession, root: str) -> DataFrame:
    """Support code cut from cell (0,0) of every title grid with at least one row."""
    cells = _cells(spark, root, TITLE_PREFIX)
    facts = tb.table_facts(cells).where("n_loaded_rows > 0")
    first = cells.where((F.col("row_idx") == 0) & (F.col("col_idx") == 0)).select(
        *TK, tb.null_tokens("text").alias("cell"))
    t = facts.select(*TK).join(first, TK, "left")
    return t.select(*TK, "cell", support_code_of(F.col("cell")).alias("support_code"))


def translate_names(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 names and Type 1 part-name words with their glossary translation."""
    a = Archive(spark, root)
    rows = _loaded_grids(spark, root)
    name = F.col("table_name")
    word, _ = type1.split_description(type1.cell(2))
    names = rows.where(name.startswith(TYPE1_PREFIX) | name.startswith(TYPE2_PREFIX)).select(
        *TK, "row_idx",
        F.when(name.startswith(TYPE1_PREFIX), word).otherwise(type1.cell(1)).alias("name"))
    names = names.where(F.col("name").isNotNull())
    glossary = bounded_broadcast(glossary_table(a.term_map))
    return translate(names, "name", glossary, "name_zh", "matched")


def glossary_misses(spark: SparkSession, root: str) -> DataFrame:
    """Untranslated part names with their occurrences and pages."""
    misses = translate_names(spark, root).where(~F.col("matched"))
    per_page = misses.groupBy("name", "page_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_page.groupBy("name").agg(F.sum("_n").cast("long").alias("n_occurrences"),
                                        F.count(F.lit(1)).alias("n_pages"))


# -- parts lists ---------------------------------------------------------------------
def type1_filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every Type 1 grid that look like part lines."""
    rows = _loaded_grids(spark, root, TYPE1_PREFIX)
    return type1.filter_rows(rows).select(*TK, "row_idx")


def type1_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every Type 1 grid that is wide enough, detected or not."""
    b = _grid_build(spark, root)
    return b.all_type1_lines.select(
        *TK, "src_row", "item_no", "name", "name_zh", "spec", "dim3", "quantity", "material",
        "material_class", "unit_weight", "total_weight")


def _type2_grid_rows(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_grids(spark, root, TYPE2_PREFIX)


def type2_skip_header(spark: SparkSession, root: str) -> DataFrame:
    """Where each Type 2 list's body starts."""
    facts = tb.table_facts(_cells(spark, root, TYPE2_PREFIX))
    return facts.select(*TK, F.col("type2_start").alias("start_row"),
                        F.coalesce(F.col("type2_start"), F.col("n_loaded_rows")).cast("long")
                        .alias("n_header"))


def type2_cut_footer(spark: SparkSession, root: str) -> DataFrame:
    """Where each Type 2 list's body ends."""
    body = type2.scan_body(_type2_grid_rows(spark, root))
    per = body.groupBy(*TK).agg(F.min("type2_start").alias("start_row"),
                                F.min("end_row").alias("end_row"),
                                F.count(F.lit(1)).alias("n_body"))
    return per.select(*TK, "start_row", "end_row", "n_body")


def type2_renumber(spark: SparkSession, root: str) -> DataFrame:
    """Repaired item numbers of every Type 2 body row."""
    body = type2.scan_body(_type2_grid_rows(spark, root))
    return body.select(*TK, "row_idx", "body_pos", "item_no", "gap")


def type2_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """One row per item number with fillers for skipped numbers."""
    body = type2.scan_body(_type2_grid_rows(spark, root))
    too_large = body.groupBy(*TK).agg(
        F.bool_or(F.col("gap") > F.lit(float(config.MAX_GAP))).alias("_big"),
        F.max("n_loaded_rows").alias("n_loaded_rows"))
    fine = too_large.where(~F.col("_big")).withColumn("_chunk", F.explode(F.sequence(
        F.lit(0), type2.chunk_of(F.greatest(F.col("n_loaded_rows") - 1, F.lit(0)))))).select(
        *TK, "_chunk")
    items = type2.numbered_items(body.join(fine, [*TK, "_chunk"], "inner"))
    return items.select(*TK, "item_no", "src_row", "is_filled")


def type2_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every accepted Type 2 grid, detected or not."""
    b = _grid_build(spark, root)
    return b.all_type2_lines.select(
        *TK, "item_no", "src_row", "is_filled", "name", "name_zh", "spec", "dim3", "quantity",
        "material", "material_class", "unit_weight", "total_weight")


def table_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and line count of every parts list and title block."""
    return _build(spark, root).table_status


def title_fields(spark: SparkSession, root: str) -> DataFrame:
    """Support code and title reference of each page's first title block."""
    b = _build(spark, root)
    firsts = b.tables.where((F.col("label_id") == config.TITLE_CLASS) & F.col("is_first"))
    return title_fields_of(firsts, b.cells).select(
        "page_id", "det_idx", "support_code", "title_ref", "too_small")


def eligible_pages(spark: SparkSession, root: str) -> DataFrame:
    """OCR'd pages, and whether they have both a Type 1 list and a title block."""
    a = Archive(spark, root)
    dets = det.read_detections(a.detect_files).groupBy("page_id").agg(
        F.bool_or(F.col("label_id") == config.TYPE1_CLASS).alias("_t1"),
        F.bool_or(F.col("label_id") == config.TITLE_CLASS).alias("_t3"))
    pages = a.page_dirs.where(F.col("ocr_done")).select("page_id")
    return pages.join(dets, "page_id", "left").select(
        "page_id", (F.coalesce("_t1", F.lit(False)) & F.coalesce("_t3", F.lit(False))).alias("eligible"))


def merge_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 then Type 2 lines of pages whose first Type 1 table is accepted."""
    m = _build(spark, root).merged
    return m.select("page_id", "layout", "det_idx", "src_row", "item_no", "is_filled", "name",
                    "quantity")


def stamp_title_fields(spark: SparkSession, root: str) -> DataFrame:
    """Merged lines of stampable pages with the page's title fields."""
    s = _build(spark, root).stamped
    return s.select("page_id", "layout", "det_idx", "src_row", "item_no", "is_filled",
                    "support_code", "title_ref")


def order_bom(spark: SparkSession, root: str) -> DataFrame:
    """Line numbers per page and the pages' export order."""
    lines = _build(spark, root).stamped.select(
        "page_id", F.col("line_no").cast("int").alias("line_no"), "layout", "src_row", "item_no")
    ranked = ds.group_rank(lines, ["page_id", "line_no"], F.col("line_no") == 0, "page_rank")
    return ranked.select("page_id", "line_no", "page_rank", "layout", "src_row", "item_no")


def bom_from_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every page's stamped bill of materials; lines, page outcomes and table
    statuses are stored per batch, and the stored lines are returned."""
    b = _build(spark, root)
    out = work_folder(spark, "bom")
    lines = b.lines_by_batch
    sinks.write_stage(lines, f"{out}/lines")
    sinks.write_stage(b.page_status_by_batch, f"{out}/page_status")
    sinks.write_stage(b.table_status_by_batch, f"{out}/table_status")
    back = sinks.read_stage(spark, f"{out}/lines", lines.schema)
    return back.select(*[c for c in lines.columns if c != "batch"])


def page_status(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per listed page."""
    return _build(spark, root).page_status


def export_bom(spark: SparkSession, root: str) -> DataFrame:
    """Stamped lines written as headerless CSV per batch and read back."""
    b = _build(spark, root)
    out = work_folder(spark, "export")
    sinks.export_bom(b.lines_by_batch, out)
    back = sinks.read_exported_bom(spark, out)
    return back.select("page_id", "line_no", *[c for c in config.EXPORT_COLUMNS
                                               if c not in ("page_id", "reserved")])


def type1_parts_by_drawing(spark: SparkSession, root: str) -> DataFrame:
    """Each drawing's Type 1 parts with Chinese name, material class and support code."""
    b = _build(spark, root, with_pages=False)
    lines = b.stamped.where(F.col("layout") == 1)
    return lines.select("page_id", "src_row", "support_code", "name", "name_zh", "spec",
                        "quantity", "material_class")


# -- training data -----------------------------------------------------------------
def pair_images_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training images with the label file beside them."""
    return ds.pair_images_labels(Archive(spark, root).train_files)


def assign_sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense sample ids of the paired images."""
    pairs = ds.pair_images_labels(Archive(spark, root).train_files)
    return ds.assign_sample_ids(pairs).select("sample_id", "image_path", "label_path")


def shuffle_samples(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random order of the samples."""
    samples = ds.assign_sample_ids(ds.pair_images_labels(Archive(spark, root).train_files))
    return ds.shuffle_samples(samples, SEED).select("sample_id", "image_path", "shuffle_rank")


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Exact train, valid and test sets of the shuffled samples."""
    samples = ds.assign_sample_ids(ds.pair_images_labels(Archive(spark, root).train_files))
    split = ds.split_dataset(ds.shuffle_samples(samples, SEED), TRAIN_RATIO, VALID_RATIO)
    return split.select("sample_id", "image_path", "split", "split_idx")


def prepare_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Paired, numbered, shuffled and split training samples, stored by split."""
    samples = ds.prepare_training_data(Archive(spark, root).train_files, TRAIN_RATIO,
                                       VALID_RATIO, SEED)
    samples = materialize(samples)
    out = work_folder(spark, "splits")
    sinks.write_dataset_splits(samples, f"{out}/samples")
    ds.dataset_counts(samples).write.parquet(f"{out}/counts")
    return samples


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples per split and in total."""
    samples = ds.prepare_training_data(Archive(spark, root).train_files, TRAIN_RATIO,
                                       VALID_RATIO, SEED)
    return ds.dataset_counts(samples)


def write_dataset_splits(spark: SparkSession, root: str) -> DataFrame:
    """Store the splits, replacing earlier ones, and count what was stored."""
    samples = ds.prepare_training_data(Archive(spark, root).train_files, TRAIN_RATIO,
                                       VALID_RATIO, SEED)
    out = work_folder(spark, "splits")
    sinks.write_dataset_splits(samples, out)
    return sinks.stored_split_counts(spark, out)


def build_cell_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (row band, column band) pair of each table as a truncated pixel box."""
    boxes = geo.flatten_structure(read_boxes(Archive(spark, root).structure_files))
    return geo.build_cell_grid(geo.rank_bands(geo.select_bands(boxes))).select(
        *TK, "row_idx", "col_idx", "x0", "y0", "x1", "y1")


def pivot_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each table's cells turned into dense rows, '' in the holes (not stored)."""
    return grid.grids_from_cells(_cells(spark, root)).select(*TK, "row_idx", "cells")


# -- recovery and incremental maintenance -------------------------------------------
def resume_pending_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per scanned page, the first stage whose stored output is missing."""
    a = Archive(spark, root)
    return resume.pending_pages(a.page_files, a.detect_files, a.structure_files, a.ocr_reads,
                                a.page_dirs)


def upsert_bom_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored bill of materials after applying the reads month by month."""
    a = Archive(spark, root)
    store = work_folder(spark, "bom-store")
    return upsert.upsert_by_month(store, a.page_dirs, a.detect_files, a.ocr_reads, a.term_map)


def stream_grids_from_ocr_reads(spark: SparkSession, root: str) -> DataFrame:
    """Grids maintained by a stream over the OCR reads, once every read has arrived."""
    store = work_folder(spark, "grid-stream")
    reads = current_cells.read_reads_stream(spark, f"{root.rstrip('/')}/ocr_reads.parquet")
    current_cells.maintain_grids(reads, store).awaitTermination()
    return current_cells.current_grids(spark, store)


def stream_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Page outcomes maintained by a stream over the OCR reads, once every read has arrived."""
    a = Archive(spark, root)
    store = work_folder(spark, "status-stream")
    reads = current_cells.read_reads_stream(spark, f"{root.rstrip('/')}/ocr_reads.parquet")
    stream_status.maintain_page_status(reads, store, a.page_dirs, a.detect_files,
                                       a.term_map).awaitTermination()
    return stream_status.current_page_status(spark, store)


# -- images ------------------------------------------------------------------------
def _images(a: Archive, pages: DataFrame, decode: inf.Decoder, uncut: bool = False) -> DataFrame | inf.UncutImages:
    """The stored regions and the cells of their structure files, cut from ``pages``."""
    cells = geo.cell_boxes_from_boxes(read_boxes(a.structure_files))
    return inf.crop_images(pages, det.filter_required_regions(a.detect_files), cells, decode, uncut=uncut)


def crop_images(spark: SparkSession, root: str, decode: inf.Decoder) -> DataFrame:
    """Raw RGB pixels of every stored region and of every cell of its structure file."""
    a = Archive(spark, root)
    return _images(a, scans.page_scans(a.page_files), decode).select(
        F.when(F.col("row_idx").isNull(), "region").otherwise("cell").alias("kind"), *inf.CELL,
        "width", "height", "pixels", "error")


def recognize_structure(spark: SparkSession, root: str, decode: inf.Decoder, structure: inf.Factory) -> DataFrame:
    """Boxes that a model predicts in every stored required region, or why it couldn't."""
    a = Archive(spark, root)
    images = inf.crop_images(scans.page_scans(a.page_files), det.filter_required_regions(a.detect_files), None, decode,
                             uncut=True)
    predicted = materialize(inf.recognize_structure(images, structure))
    return inf.flatten_predictions(predicted).withColumn("error", F.lit(None).cast("string")).unionByName(
        predicted.where("error IS NOT NULL").select(*TK, "error"), allowMissingColumns=True)


def recognize_text(spark: SparkSession, root: str, decode: inf.Decoder, reader: inf.Factory) -> DataFrame:
    """The text of every cell of the stored structure files, one row a line; failed cells give their error.

    Cells are cut from the scans kept beside the detections.
    """
    a = Archive(spark, root)
    images = _images(a, scans.origin_scans(a.origin_files), decode, uncut=True)
    return inf.recognize_text(images, reader).where("row_idx IS NOT NULL").drop("score")
