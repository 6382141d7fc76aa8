"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree in at
least two of ``distance + 2`` blocks (the pigeonhole principle). So equal pairs
of blocks bring all close fingerprints together, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.llm.components import connected_components, with_least
from bomforge.llm.storage import checkpointed, small_batches, stored
from bomforge.llm.streams import starts_of_groups, whole_groups

SEED = 42
# Groups up to this size are compared pair by pair, all groups at once.
SMALL_GROUP = 32
# Larger groups of fingerprints are shared out between tasks in parts of this size.
PART_ROWS = 200_000


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text that is null or has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[words_per_shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)), "<u8", len(ends))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id and the fingerprint, as a signed long, of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[id_col, "bits"])

    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(each, f"`{id_col}` {kind}, bits long")


def block_masks(distance: int) -> list[int]:
    """Bit masks, as signed longs, for each pair of ``distance + 2`` blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def links_in_group(bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever close fingerprints connect, fewer than the group has members.

    Each fingerprint reached is compared with those not reached yet, so a dense
    group costs little more than one pass.
    """
    left = bits
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= distance
            if close.any():
                found, left = left[close], left[~close]
                yield np.full(len(found), one), found
                reached.extend(found)


def close_links(blocks: DataFrame, keys: list[str], distance: int) -> DataFrame:
    """Links (a, b) between fingerprints ``bits`` with equal keys, enough to connect all close ones."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            bits = table.column("bits").to_numpy().view(np.uint64)
            group = np.cumsum(starts_of_groups(table, keys)) - 1
            size = np.bincount(group)[group]
            found = []
            small, its_group = bits[size <= SMALL_GROUP], group[size <= SMALL_GROUP]
            for step in range(1, min(SMALL_GROUP, len(small))):
                a, b = small[:-step], small[step:]
                close = (its_group[:-step] == its_group[step:]) & (np.bitwise_count(a ^ b) <= distance)
                found.append((a[close], b[close]))
            first = np.flatnonzero(np.diff(group, prepend=-1))
            for at in first[size[first] > SMALL_GROUP]:
                found.extend(links_in_group(bits[at:at + size[at]], distance))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def share_out(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``part``, so that no group of equal keys and part has much more than two parts' rows.

    A large group is dealt into parts, and each pair of parts meets in a group
    of its own: no pair of rows is lost.
    """
    large = checkpointed(blocks.groupBy(*keys).count().where(F.col("count") > PART_ROWS))
    if large.isEmpty():
        return blocks.withColumn("part", F.lit(0))
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("bits", F.lit(SEED)), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (blocks.join(large, keys, "left").select(*blocks.columns, parts.alias("parts"), own.alias("own"), other.alias("other"))
            .withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other"))
            .select(*blocks.columns, "part"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, distance: int = 3, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document's fingerprint and the smallest id among the documents linked to it.

    Fingerprints link when they differ in at most ``distance`` bits, and links
    chain. Returns one row for each row of ``docs``: id, fingerprint (16 hex
    digits) and component_id. Documents without words have fingerprint 0 and
    link like any other. A null id is never a component's id unless it has no
    other.
    """
    marked = checkpointed(fingerprints(docs, words_per_shingle, id_col=id_col, text_col=text_col))
    texts = checkpointed(marked.groupBy("bits").agg(F.min(id_col).alias("first")))
    masks = F.array(*[F.struct(F.lit(k).cast("short").alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("block"))
                      for k, m in enumerate(block_masks(distance))])
    blocks = texts.select("bits", F.inline(masks))
    keys = ["pair", "block"]
    roots = connected_components(close_links(share_out(blocks, keys), [*keys, "part"], distance))
    rooted = texts.join(roots, texts["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    named = with_least(rooted, "root", "first", "component_id")
    return marked.join(named.select("bits", "component_id"), "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words_per_shingle: int = 5, distance: int = 3, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id, null ids last.

    Of rows that share that id a single one stays. ``docs`` is stored with a
    number for each row, so that rows alike in all columns can be told apart.
    """
    small_batches(docs.sparkSession)
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = stored(docs.select(document.alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    id_, text = F.col("document").getField(id_col), F.col("document").getField(text_col)
    place = F.struct(id_.isNull().alias("no_id"), id_.alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("place"), text.alias("text")), words_per_shingle, distance,
                            id_col="place", text_col="text")
    first = found.where(F.col("place.row") == F.col("component_id.row")).select("place.row")
    return rows.join(first, "row", "left_semi").select("document.*")
