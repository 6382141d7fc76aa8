"""Deal rows into ranges of a key that hold about as many rows each."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bounds come from this many keys at most, chosen by a hash; they decide how
# even the ranges are and nothing else.
SAMPLED_KEYS = 4096


def range_number(df: DataFrame, key: str, ranges: int) -> Callable[[Column], Column]:
    """A function that tells in which of about ``ranges`` ranges of ``df``'s ``key`` a value lies.

    Ranges are numbered from 0 in the order of the keys; null is in the first.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(SAMPLED_KEYS)
    keys = sorted(r[0] for r in sample.collect())
    bounds = sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []

    @F.pandas_udf("int")
    def number(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in values:
            yield pd.Series([0 if v is None or v != v else bisect_right(bounds, v) for v in part], dtype="int32")

    return number
