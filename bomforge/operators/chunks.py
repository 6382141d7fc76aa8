"""Helpers that split per-table and per-page work over many tasks.

One table (a plant-wide sheet's parts list) can hold a large share of all
rows. Anything ordered or generated per table is therefore done per chunk of
``ROWS_PER_CHUNK`` consecutive rows: chunk-level summaries are small, and the
row-level work is keyed by (table, chunk), so no task ever holds a whole
large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomforge import config


def chunk_of(position: Column | str, size: int = config.ROWS_PER_CHUNK) -> Column:
    position = F.col(position) if isinstance(position, str) else position
    return F.floor(position / F.lit(size)).cast("int")


def explode_positions(df: DataFrame, count_col: str, keys: list[str], out_col: str = "row_idx",
                      size: int = config.ROWS_PER_CHUNK) -> DataFrame:
    """One row per position 0 .. count - 1 of every input row.

    Positions are generated in two steps, chunks first and then the rows of
    each chunk after a shuffle on (keys, chunk), so that a very large count
    is expanded by many tasks rather than one.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), chunk_of(n - 1, size))))
    spread = chunks.repartition(*[F.col(k) for k in keys], F.col("_chunk"))
    first = F.col("_chunk") * F.lit(size)
    last = F.least(n, first + F.lit(size)) - 1
    return spread.withColumn(out_col, F.explode(F.sequence(first, last))).drop("_chunk")


def ranked_within(df: DataFrame, group: list[str], order_col: str, out_col: str,
                  size: int = config.ROWS_PER_CHUNK) -> DataFrame:
    """Dense 0-based rank of ``order_col`` within each group, ties by row order undefined.

    ``order_col`` must be a non-negative integer that is unique within its
    group. Each row's rank is the number of rows of its group before its
    chunk (a running sum over small chunk counts) plus its rank inside the
    chunk, so ranking never needs a whole group in one task.
    """
    with_chunk = df.withColumn("_chunk", chunk_of(order_col, size))
    counts = with_chunk.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*group, "_chunk").orderBy(order_col)
    return (with_chunk.join(offsets, [*group, "_chunk"], "inner")
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("int"))
            .drop("_chunk", "_offset"))
