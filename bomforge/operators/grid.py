"""Cell texts and table grids from stored OCR reads.

A cell may be read several times: a later OCR run rereads whole tables, a
first run may stop mid-table, rows repeat exactly and arrive out of time
order. The current read of a cell is its read with the latest ``read_at``,
then the highest ``run_id``; it is found with one aggregation keyed by the
cell, so repeats and late rows need no ordering of the input.

Grids are built keyed by (table, row): a table's size comes from a partial
aggregation, its row skeleton is generated chunk by chunk, and the cells of
each row are collected by one shuffle on (table, row). No step puts a whole
table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions import paths
from bomforge.functions.text import null_token_cells
from bomforge.operators.chunks import explode_positions

TK = ["page_id", "det_idx"]
CELL_KEY = ["page_id", "det_idx", "row_idx", "col_idx"]


def parse_cell_paths(reads: DataFrame) -> DataFrame:
    """OCR reads with batch, page, table, row and column taken from the cell path."""
    parts = paths.cell_path_parts(F.col("cell_path"))
    return reads.select("*", *[c.alias(name) for name, c in parts.items()])


def scan_cell_images(reads: DataFrame) -> DataFrame:
    """One row per distinct cell image named in the reads, with its read count."""
    counted = reads.groupBy("cell_path").agg(F.count(F.lit(1)).alias("n_reads"))
    parsed = parse_cell_paths(counted)
    return parsed.select("cell_path", "batch", "page_id", "table_name", "label_name",
                         "det_idx", "row_idx", "col_idx", "n_reads")


def current_reads(reads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The current read of every cell, one row per cell.

    Columns: batch, page_id, det_idx, table_name, row_idx, col_idx, run_id,
    read_at, texts, error, failed, and the ``carry`` columns of the same read.
    """
    parsed = parse_cell_paths(reads).where(
        F.col("page_id").isNotNull() & F.col("det_idx").isNotNull()
        & F.col("row_idx").isNotNull() & F.col("col_idx").isNotNull())
    latest = F.max(F.struct(
        F.col("read_at"), F.col("run_id"), F.col("texts"), F.col("error"),
        F.col("batch"), F.col("table_name"), *[F.col(c) for c in carry])).alias("cur")
    picked = parsed.groupBy(*CELL_KEY).agg(latest)
    return picked.select(
        F.col("cur.batch").alias("batch"), "page_id", "det_idx",
        F.col("cur.table_name").alias("table_name"), "row_idx", "col_idx",
        F.col("cur.run_id").alias("run_id"), F.col("cur.read_at").alias("read_at"),
        F.col("cur.texts").alias("texts"), F.col("cur.error").alias("error"),
        F.col("cur.texts").isNull().alias("failed"), *[F.col(f"cur.{c}").alias(c) for c in carry])


def assemble_cell_text(reads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One text per cell from its current read, fragments joined with no separator.

    An empty fragment list gives ''; a failed current read gives NULL text
    and keeps its error. Fragments are not trimmed or normalised. The ``carry``
    columns are those of the current read.
    """
    return cells_from_current(current_reads(reads, carry), carry)


def cells_from_current(current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return current.select(
        "batch", "page_id", "det_idx", "table_name", "row_idx", "col_idx",
        F.when(~F.col("failed"), F.array_join("texts", "")).alias("text"),
        "run_id", "error", "failed", *carry)


def table_extents(cells: DataFrame) -> DataFrame:
    """Per table with cells: grid size, cell count, last non-empty row, failures.

    ``n_loaded_rows`` is the row count once trailing rows whose cells are all
    exactly '' are dropped (holes are '' too).
    """
    filled = F.col("failed") | (F.col("text") != F.lit(""))
    return cells.groupBy(*TK, "batch", "table_name").agg(
        (F.max("row_idx") + 1).alias("n_rows"),
        (F.max("col_idx") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.max(F.when(filled, F.col("row_idx"))) + 1, F.lit(0)).alias("n_loaded_rows"),
        F.bool_or("failed").alias("any_failed"),
    )


def grid_extent(tables: DataFrame, cells: DataFrame) -> DataFrame:
    """Grid size of every table: highest row and column index plus one, at least 1 by 1.

    ``tables`` holds page_id and det_idx of the tables that must be sized even
    without cells; every table with cells is sized as well.
    """
    ext = table_extents(cells).select(*TK, "n_rows", "n_cols", "n_cells")
    keys = tables.select(*TK).unionByName(ext.select(*TK)).distinct()
    return keys.join(ext, TK, "left").select(
        *TK,
        F.coalesce("n_rows", F.lit(1)).cast("int").alias("n_rows"),
        F.coalesce("n_cols", F.lit(1)).cast("int").alias("n_cols"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"))


def grid_rows(cells: DataFrame, tables: DataFrame, rows_col: str,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """Dense rows 0 .. rows_col - 1 of every table in ``tables``, holes filled with ''.

    ``tables`` has page_id, det_idx, batch, table_name, n_cols, ``rows_col``
    and the ``carry`` columns, one row per table; those columns are copied
    onto every row of the table through the row skeleton, so no join by table
    is needed later. The skeleton and the cells meet in one aggregation keyed
    by (table, row).
    """
    keep = ("batch", "table_name", "n_cols", *carry)
    skeleton = explode_positions(tables.select(*TK, *keep, rows_col), rows_col, TK)
    skeleton = skeleton.select(
        *TK, "row_idx", F.struct(*keep).alias("_t"),
        F.lit(None).cast("int").alias("col_idx"), F.lit(None).cast("string").alias("text"))
    filled = cells.select(
        *TK, "row_idx", F.lit(None).cast(skeleton.schema["_t"].dataType).alias("_t"),
        "col_idx", "text")
    rows = skeleton.unionByName(filled).groupBy(*TK, "row_idx").agg(
        F.max("_t").alias("_t"),
        F.map_from_entries(F.collect_list(F.when(
            F.col("col_idx").isNotNull(), F.struct("col_idx", "text")))).alias("_m"))
    # Only rows of the skeleton belong to the grid (a loaded grid has fewer rows).
    rows = rows.where(F.col("_t").isNotNull())
    m = F.col("_m")
    cells_arr = F.transform(
        F.sequence(F.lit(0), F.col("_t.n_cols") - 1),
        lambda c: F.when(F.map_contains_key(m, c), F.try_element_at(m, c)).otherwise(F.lit("")))
    return rows.select(F.col("_t.batch").alias("batch"), *TK,
                       F.col("_t.table_name").alias("table_name"), "row_idx",
                       cells_arr.alias("cells"), *[F.col(f"_t.{c}").alias(c) for c in carry])


def grids_from_cells(cells: DataFrame) -> DataFrame:
    """Each table's full text grid: one row per row index, cells of the grid's width."""
    return grid_rows(cells, table_extents(cells), "n_rows")


def load_grids_from_cells(cells: DataFrame, tokens=config.MISSING_TOKENS) -> DataFrame:
    """Grids as a spreadsheet reader gives them back.

    Trailing rows whose cells are all '' are removed (inner empty rows stay),
    then every missing-value token becomes NULL. The width is unchanged.
    """
    grids = grid_rows(cells, table_extents(cells), "n_loaded_rows")
    return grids.withColumn("cells", null_token_cells("cells", tokens))


def load_grids(grids: DataFrame, tokens=config.MISSING_TOKENS) -> DataFrame:
    """Stored grids (page_id, det_idx, row_idx, cells) read back like a spreadsheet.

    Works on any grid table: the last non-empty row of each table comes from
    an aggregation, and rows after it are dropped by a join on the table key.
    """
    non_empty = F.exists("cells", lambda x: x.isNull() | (x != F.lit("")))
    last = grids.groupBy(*TK).agg(F.max(F.when(non_empty, F.col("row_idx"))).alias("_last"))
    kept = grids.join(last, TK, "inner").where(F.col("row_idx") <= F.col("_last")).drop("_last")
    return kept.withColumn("cells", null_token_cells("cells", tokens))
