"""Connected components of a graph that is too large for one machine.

Alternating large-star and small-star steps (Kiveris et al., 2014): each step
links the neighbours of a node to the smallest of them, until every component
is a star around its smallest node.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.llm.storage import checkpointed

# The rows of one group are shared out between this many tasks at most.
PARTS = 256


class Forest:
    """Union-find over the links seen by one task; the smallest node is a tree's root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while node != top:
            parent[node], node = top, parent.get(node, top)
        return top

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def spanning_links(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that connect the same nodes, found within each partition."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                forest.link(a, b)
        nodes = list(forest.parent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([forest.root(n) for n in nodes], pa.int64())], names=["a", "b"])

    return links.select("a", "b").mapInArrow(reduce, "a long, b long")


def with_least(rows: DataFrame, key: str, value: str, out_col: str) -> DataFrame:
    """Add the smallest ``value`` of the rows that have the same ``key``.

    A key may hold any share of the rows: they are dealt by their values into
    parts, and the result is brought to each part. Rows without a key go.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int"))
    least = dealt.groupBy(key, "_part").agg(F.min(value).alias("_least")).groupBy(key).agg(
        F.min("_least").alias(out_col), F.collect_list("_part").alias("_parts"))
    return dealt.join(least.select(key, out_col, F.explode("_parts").alias("_part")), [key, "_part"]).drop("_part")


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes and the smallest node of their component, from links (a, b) between long ids.

    Links may repeat, run either way, or join a node to itself. Only nodes with
    a link to another are returned, and of those only the ones that aren't the
    smallest themselves. No links give no rows.
    """
    down = spanning_links(links).where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before, down = None, checkpointed(down)
    while True:
        state = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return down
        before = state
        both = down.union(down.select("root", "node"))
        large = with_least(both, "node", "root", "least").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root"))
        small = with_least(large, "node", "root", "least").select(F.inline(F.array(*[
            F.struct(F.col(c).alias("node"), F.col("least").alias("root")) for c in ("node", "root")])))
        down = checkpointed(small.where("node != root").distinct())
