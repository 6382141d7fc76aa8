"""Read a sorted partition as tables of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def starts_of_groups(table: pa.Table, keys: list[str]) -> np.ndarray:
    """For each row, whether its keys differ from those of the row before; keys hold no nulls."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``keys``, in tables that cut no group in two.

    A table has about ``rows`` rows, or more where a single group does.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = int(np.flatnonzero(starts_of_groups(table, keys))[-1])
        if last:
            yield table.slice(0, last)
        held, count = table.slice(last).to_batches(), table.num_rows - last
        rows = max(rows, 2 * count)  # a large group is looked through again only when it has doubled
    if count:
        yield pa.Table.from_batches(held).combine_chunks()
