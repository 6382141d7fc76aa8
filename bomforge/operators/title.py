"""Title blocks: the support code and title reference stamped on every line.

The support code is cut from grid cell (0,0) and the title reference is cell
(2,2). Both are single cells, so they are picked straight from the cells of
the title tables; a grid smaller than 3 by 3 cannot be stamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions.text import extract_support_code, null_tokens

TK = ["page_id", "det_idx"]


def title_cells(cells: DataFrame, tokens=config.MISSING_TOKENS) -> DataFrame:
    """Per table: loaded values of cells (0,0) and (2,2); a hole or token is NULL."""
    def at(r: int, c: int) -> F.Column:
        return (F.col("row_idx") == r) & (F.col("col_idx") == c)

    picked = cells.where(at(0, 0) | at(2, 2)).select(*TK, "row_idx", "col_idx",
                                                     null_tokens("text", tokens).alias("v"))
    return picked.groupBy(*TK).agg(
        F.max(F.when(at(0, 0), F.col("v"))).alias("code_cell"),
        F.max(F.when(at(2, 2), F.col("v"))).alias("ref_cell"))


def title_fields(title_tables: DataFrame, cells: DataFrame) -> DataFrame:
    """support_code, title_ref and too_small of each title table.

    ``title_tables`` has page_id, det_idx, n_loaded_rows and n_cols, one row
    per table.
    """
    small = (F.col("n_loaded_rows") < 3) | (F.col("n_cols") < 3)
    joined = title_tables.join(title_cells(cells), TK, "left")
    return joined.select(
        "*",
        F.when(~small, extract_support_code(F.col("code_cell"))).alias("support_code"),
        F.when(~small, F.col("ref_cell")).alias("title_ref"),
        small.alias("too_small")).drop("code_cell", "ref_cell")
