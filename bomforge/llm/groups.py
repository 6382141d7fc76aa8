"""Totals of groups, brought back to their rows, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rows of one group are shared out between this many tasks at most.
PARTS = 256


def with_sums(rows: DataFrame, keys: list[str], spread: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add to each row the sums over all rows that have the same keys.

    A group may hold any share of the rows: they are dealt by the ``spread``
    columns into parts, each part is added up first, and the totals are brought
    to each part. Rows with a null key get nulls.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(PARTS)).cast("int"))
    parts = dealt.groupBy(*keys, "_part").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    totals = parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums], F.collect_list("_part").alias("_parts"))
    found = totals.select(*keys, *sums, F.explode("_parts").alias("_part"))
    return dealt.join(found, [*keys, "_part"], "left").select(*rows.columns, *sums)
