"""Part-name translation through an English-to-Chinese glossary.

The lookup key is the whole name lower-cased, not trimmed, compared exactly
with the stored term; a miss keeps the original spelling. A term stored
with several translations uses the smallest in code-point order, so repeated
names always translate alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A glossary is a hand-kept dictionary; above this many terms it is joined
# by a shuffle instead of being broadcast.
BROADCAST_LIMIT = 200_000


def glossary_table(term_map: DataFrame) -> DataFrame:
    """One translation per stored term: the smallest in code-point order."""
    return (term_map.where(F.col("term").isNotNull() & F.col("translation").isNotNull())
            .groupBy("term").agg(F.min("translation").alias("translation")))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def translate(df: DataFrame, name_col: str, glossary: DataFrame, out_col: str,
              matched_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the translation of ``name_col``, or the name itself on a miss."""
    g = glossary.select(F.col("term").alias("_term"), F.col("translation").alias("_tr"))
    joined = df.join(g, F.lower(F.col(name_col)) == F.col("_term"), "left")
    cols = [F.coalesce(F.col("_tr"), F.col(name_col)).alias(out_col)]
    if matched_col:
        cols.append(F.col("_tr").isNotNull().alias(matched_col))
    return joined.select(*df.columns, *cols)
