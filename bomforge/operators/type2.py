"""Type 2 parts lists: numbered items with repaired, strictly increasing numbers.

The body starts at the first numeric item number (c0) and ends before the
first later row whose c0 and name (c1) are both missing. With body rows
numbered i = 1, 2, ... and v(i) the item number, the repaired number is
``n(i) = max(n(i-1) + 1, ceil(v(i)))`` with ``n(0) = 0`` and a missing v
ignored. Subtracting i from both sides removes the recursion:

    n(i) = i + max(0, max over j <= i of (ceil(v(j)) - j))

so numbering is a running maximum. Every number strictly between n(i-1)
and n(i) becomes a filler line copied from the grid row before row i.

The running maximum is a two-level scan keyed by (table, chunk): each chunk
of ``ROWS_PER_CHUNK`` rows is summarised, a table's chunk summaries give each
chunk its carried-in maximum, and a window inside the chunk finishes the
scan. The last row of each chunk is copied into the next chunk so that
every row sees the row before it. No task ever holds a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions.text import classify_material, coerce_number
from bomforge.operators.chunks import chunk_of
from bomforge.operators.glossary import translate

TK = ["page_id", "det_idx"]
# Doubles at or above 2**52 in magnitude are whole numbers already.
WHOLE_DOUBLE = float(2 ** 52)


def _ceil_double(v: F.Column) -> F.Column:
    """ceil in doubles; Spark's ceil returns a long and saturates large values."""
    return F.when(F.abs(v) < F.lit(WHOLE_DOUBLE), F.ceil(v).cast("double")).otherwise(v)


def cell(n: int, col: str = "cells") -> F.Column:
    return F.get(F.col(col), n)


def skip_header(rows: DataFrame) -> DataFrame:
    """Per table: first row whose c0 is numeric (NULL if none) and rows before it."""
    numeric = coerce_number(cell(0)).isNotNull()
    agg = rows.groupBy(*TK).agg(F.min(F.when(numeric, F.col("row_idx"))).alias("start_row"),
                                F.count(F.lit(1)).alias("_n"))
    return agg.select(*TK, "start_row",
                      F.coalesce(F.col("start_row").cast("long"), F.col("_n")).alias("n_header"))


def scan_body(rows: DataFrame, max_gap: int = config.MAX_GAP,
              size: int = config.ROWS_PER_CHUNK) -> DataFrame:
    """Number the body rows of every Type 2 grid.

    ``rows`` are loaded grid rows with ``type2_start`` (first numeric row of
    the table) carried on each row. Returns one row per body row with
    body_pos, item_no, prev_item, gap, end_row, cells, donor (the previous
    grid row's cells) and ``_chunk``, partitioned by (table, chunk).
    """
    start = F.col("type2_start")
    v = coerce_number(cell(0))
    pos = F.col("row_idx") - start + 1
    footer = (F.col("row_idx") > start) & cell(0).isNull() & cell(1).isNull()
    staged = rows.where(start.isNotNull()).select(
        "*", chunk_of("row_idx", size).alias("_chunk"),
        F.when(F.col("row_idx") >= start, _ceil_double(v) - pos).alias("_a"),
        F.when(footer, F.col("row_idx")).alias("_footer"))
    # Chunk summaries and, per table, what each chunk carries in.
    chunks = staged.groupBy(*TK, "_chunk").agg(F.max("_a").alias("_max_a"),
                                               F.min("_footer").alias("_first_footer"))
    table = Window.partitionBy(*TK)
    before = Window.partitionBy(*TK).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*TK, "_chunk", F.max("_max_a").over(before).alias("_carry"),
                            F.min("_first_footer").over(table).alias("end_row"))
    # The last row of each chunk is also the first row of the next chunk's window.
    last_in_chunk = (F.col("row_idx") + 1) % F.lit(size) == 0
    dup = F.when(last_in_chunk, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    doubled = staged.select("*", F.explode(dup).alias("_donor")).withColumn(
        "_chunk", F.when(F.col("_donor"), F.col("_chunk") + 1).otherwise(F.col("_chunk")))
    joined = doubled.join(carried, [*TK, "_chunk"], "inner")
    in_body = (F.col("row_idx") >= start) & (
        F.col("end_row").isNull() | (F.col("row_idx") < F.col("end_row")))
    w = Window.partitionBy(*TK, "_chunk").orderBy("row_idx")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    run_a = F.max(F.when(~F.col("_donor") & in_body, F.col("_a"))).over(running)
    numbered = joined.select(
        "*", in_body.alias("_in_body"),
        (pos + F.greatest(F.lit(0.0), F.col("_carry"), run_a)).alias("item_no"))
    scanned = numbered.select(
        "*",
        F.when(pos == 1, F.lit(0.0)).otherwise(F.lag("item_no").over(w)).alias("prev_item"),
        F.lag("cells").over(w).alias("donor"))
    body = scanned.where(F.col("_in_body") & ~F.col("_donor"))
    return body.select(
        *[c for c in rows.columns], "_chunk", "end_row",
        pos.cast("int").alias("body_pos"), "item_no", "prev_item",
        (F.col("item_no") - F.col("prev_item") - 1).alias("gap"), "donor")


def body_flags(body: DataFrame, max_gap: int = config.MAX_GAP) -> DataFrame:
    """Per table: the row-level failure flags and the item count."""
    gap = F.col("gap")
    return body.groupBy(*TK).agg(
        F.bool_or((F.col("row_idx") == 0) & (gap > 0)).alias("gap_first"),
        F.bool_or(cell(1).isNull() | ((gap > 0) & cell(1, "donor").isNull())).alias("no_name"),
        F.bool_or(gap > F.lit(float(max_gap))).alias("too_large"),
        F.max("item_no").alias("n_items"))


def status_from_flags(precheck: F.Column) -> F.Column:
    """First failure that applies, after what the table's facts decide."""
    return F.coalesce(
        precheck,
        F.when(F.col("gap_first"), F.lit(config.GAP_AT_FIRST_ROW))
        .when(F.col("no_name"), F.lit(config.MISSING_NAME))
        .when(F.col("too_large"), F.lit(config.GAP_TOO_LARGE))
        .otherwise(F.lit(config.OK)))


def numbered_items(body: DataFrame) -> DataFrame:
    """One row per item number: each body row and a filler for every skipped number.

    Only tables whose gaps are all within bounds may be passed in.
    """
    first = F.col("prev_item").try_cast("long") + 1
    last = F.col("item_no").try_cast("long")
    items = body.select("*", F.explode(F.sequence(first, last)).alias("_n"))
    filled = F.col("_n") < last
    return items.select(
        *[c for c in body.columns if c not in ("item_no",)],
        F.col("_n").cast("double").alias("item_no"),
        F.when(filled, F.col("row_idx") - 1).otherwise(F.col("row_idx")).alias("src_row"),
        filled.alias("is_filled"),
        F.when(filled, F.col("donor")).otherwise(F.col("cells")).alias("line_cells"))


def lines_from_items(items: DataFrame, glossary: DataFrame) -> DataFrame:
    """Bill-of-materials lines of numbered items (the filler's donor row's cells for fillers)."""
    def c(n: int) -> F.Column:
        return cell(n, "line_cells")

    base = items.select(
        *[x for x in items.columns if x not in ("cells", "donor", "line_cells")],
        c(1).alias("name"), c(2).alias("spec"), F.lit(None).cast("string").alias("dim3"),
        c(4).alias("quantity"), c(6).alias("material"), classify_material(c(6)).alias("material_class"),
        F.lit(None).cast("string").alias("unit_weight"), c(5).alias("total_weight"))
    return translate(base, "name", glossary, "name_zh")
