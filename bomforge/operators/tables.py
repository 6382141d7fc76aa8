"""Per-table facts from cells, and the tables a bill of materials uses.

Everything a table's acceptance needs beyond its rows is a property of
single cells: its size, whether a current read failed, where a Type 2 list
starts (the first numeric item number), and whether a narrow Type 1 list
touches a column it does not have. These facts are one partial aggregation
over the cells, so a table's outcome is known before any of its rows are
assembled, and the row skeleton can carry it to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions.text import coerce_number, description_segment, description_word
from bomforge.functions.text import null_tokens

TK = ["page_id", "det_idx"]


def loaded_text(cells: DataFrame, tokens=config.MISSING_TOKENS) -> DataFrame:
    """Cells with ``value``: the text as a spreadsheet reader gives it back."""
    return cells.withColumn("value", null_tokens("text", tokens))


def table_facts(cells: DataFrame, tokens=config.MISSING_TOKENS) -> DataFrame:
    """One row per table with cells.

    n_rows, n_cols: grid size; n_cells: cells read; n_loaded_rows: rows left
    once trailing all-empty rows are dropped; any_failed: a current read
    failed; type2_start: first row whose item number (c0) is numeric;
    type1_risk: a cell that makes a six-column Type 1 list touch column 6
    (numeric c0, a part-name word in c2, or numeric c5).
    """
    c = loaded_text(cells, tokens)
    filled = F.col("failed") | (F.col("text") != F.lit(""))
    col, value = F.col("col_idx"), F.col("value")
    numeric = coerce_number(value).isNotNull()
    word = F.coalesce(description_word(description_segment(value)), F.lit(""))
    risk = ((col == 0) & numeric) | ((col == 2) & (word != F.lit(""))) | ((col == 5) & numeric)
    return c.groupBy(*TK, "batch", "table_name").agg(
        (F.max("row_idx") + 1).alias("n_rows"),
        (F.max("col_idx") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("n_cells"),
        F.coalesce(F.max(F.when(filled, F.col("row_idx"))) + 1, F.lit(0)).alias("n_loaded_rows"),
        F.bool_or("failed").alias("any_failed"),
        F.min(F.when((col == 0) & numeric, F.col("row_idx"))).alias("type2_start"),
        F.bool_or(risk).alias("type1_risk"),
    )


def detected_tables(detections: DataFrame, facts: DataFrame) -> DataFrame:
    """Required detections with their table facts; a table without reads has none.

    Both sides have one row per table, so the join is one-to-one. A table
    without cells is a zero-row grid.
    """
    f = facts.drop("batch", "table_name")
    joined = detections.select("batch", "page_id", "det_idx", "label_id", "label_name",
                               "table_name").join(f, TK, "left")
    return joined.select(
        "batch", "page_id", "det_idx", "label_id", "label_name", "table_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_cols", F.lit(0)).alias("n_cols"),
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        F.coalesce("n_loaded_rows", F.lit(0)).alias("n_loaded_rows"),
        F.coalesce("any_failed", F.lit(False)).alias("any_failed"),
        "type2_start",
        F.coalesce("type1_risk", F.lit(False)).alias("type1_risk"))


def type1_status(tables: DataFrame) -> F.Column:
    """Outcome of a Type 1 list from its facts.

    A non-empty grid narrower than seven columns fails, except a six-column
    grid none of whose cells make a row touch column 6.
    """
    rows, cols = F.col("n_loaded_rows"), F.col("n_cols")
    narrow = (rows > 0) & ((cols < 6) | ((cols == 6) & F.col("type1_risk")))
    return (F.when(F.col("any_failed"), F.lit(config.UNREADABLE))
            .when(narrow, F.lit(config.TOO_FEW_COLUMNS))
            .otherwise(F.lit(config.OK)))


def type2_precheck(tables: DataFrame) -> F.Column:
    """Outcome of a Type 2 list as far as its facts decide it; NULL needs its rows."""
    return (F.when(F.col("any_failed"), F.lit(config.UNREADABLE))
            .when(F.col("type2_start").isNull(), F.lit(config.NO_NUMERIC_START))
            .when(F.col("n_cols") < 7, F.lit(config.TOO_FEW_COLUMNS)))


def title_status(tables: DataFrame) -> F.Column:
    small = (F.col("n_loaded_rows") < 3) | (F.col("n_cols") < 3)
    return (F.when(F.col("any_failed"), F.lit(config.UNREADABLE))
            .when(small, F.lit(config.TOO_SMALL))
            .otherwise(F.lit(config.OK)))


def first_table_per_class(detections: DataFrame) -> DataFrame:
    """Per page and class: the detection with the lowest det_idx and how many were ignored."""
    return detections.groupBy("page_id", "label_name").agg(
        F.min("det_idx").alias("det_idx"),
        (F.count(F.lit(1)) - 1).alias("n_ignored"))
