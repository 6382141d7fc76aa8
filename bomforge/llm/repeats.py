"""Remove passages that occur more than once in a corpus, byte by byte.

A passage is any string of ``length`` bytes. Of the ``KEY_BYTES`` long strings
in a passage, the one with the smallest hash is its anchor; equal passages have
equal anchors in the same place, and neighbouring passages mostly share theirs.
So instead of every suffix of the corpus only the stretches around anchors that
recur are sorted, once onwards from the anchor and once backwards. Two passages
are equal if they share their part from the anchor on and their part before it,
which the common prefixes in both orders tell. Stretches that recur as a whole
needn't be sorted: a digest keyed with a secret of the run finds them.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomforge.llm.storage import checkpointed, small_batches, stored
from bomforge.llm.streams import starts_of_groups, whole_groups
from bomforge.llm.suffixes import deep_shallow_order, prefix_lengths

KEY_BYTES = 64
# Texts are hashed together up to this many bytes; longer ones in several parts.
PART_BYTES = 1 << 18
# Anchors that a task gathers before it adds up equal ones.
HELD_ANCHORS = 1_000_000
# Stretches that a task sorts together; more with one anchor are told apart by further bytes first.
RESOLVED_ROWS = 50_000
BASE = 0x5851F42D4C957F2D
# UTF-8 never uses byte 255, so that every byte can move up and zero stays free.
RAISED = bytes((b + 1) % 256 for b in range(256))
ANCHOR = {"key": "long", "stretch": "long", "first": "long", "before": "int", "more": "int"}


@cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(count, BASE, dtype=np.uint64)
    down = np.full(count, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def digests(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, secret: bytes) -> np.ndarray:
    """A 64-bit digest of each stretch of bytes; without the secret nobody can make two that are alike."""
    view, keyed = memoryview(data), hashlib.blake2b(key=secret, digest_size=8)

    def digest(start: int, stop: int) -> bytes:
        one = keyed.copy()
        one.update(view[start:stop])
        return one.digest()

    return np.frombuffer(b"".join(map(digest, starts.tolist(), stops.tolist())), np.uint64)


def anchors(data: np.ndarray, ends: np.ndarray, length: int, secret: bytes) -> tuple[np.ndarray, ...]:
    """Anchors of all passages in some texts that lie one after the other in ``data``.

    Returns the text's number and the columns of ANCHOR: the anchor's hash, the
    digest of the stretch that its passages cover, the first passage's start, how
    far that lies before the anchor, and how many further passages follow.
    """
    starts = np.concatenate(([0], ends[:-1]))
    some = ends - starts >= length
    if not some.any():
        return (np.zeros(0, np.int64),) * 6
    up, down = powers(PART_BYTES * 2)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * down[:len(data)], out=sums[1:])
    hashes = mixed((sums[KEY_BYTES:] - sums[:-KEY_BYTES]) * up[:len(sums) - KEY_BYTES])
    # The smallest hash of each run of keys; the lower bits tell where it is, and
    # let the first of equal ones win.
    width = length - KEY_BYTES + 1
    place = np.uint64((1 << 22) - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.concatenate([ranked, np.full(-len(ranked) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    passages = len(data) - length + 1
    anchor = (np.minimum(backward[:passages], onward[width - 1:width - 1 + passages]) & place).astype(np.int64)
    inside = np.zeros(passages + 1, dtype=np.int64)
    inside[starts[some]] += 1
    np.subtract.at(inside, ends[some] - length + 1, 1)
    inside = np.cumsum(inside)[:-1] > 0
    turn = np.concatenate(([True], (anchor[1:] != anchor[:-1])))
    begins = np.zeros(passages, dtype=bool)
    begins[starts[some]] = True
    first = np.flatnonzero(inside & (turn | begins))
    closes = np.concatenate(((turn | begins)[1:] | ~inside[1:], [True]))
    last = np.flatnonzero(inside & closes)
    at = anchor[first]
    text = np.searchsorted(ends, first, side="right")
    # The place of the anchor belongs to it.
    stretch = digests(data, first, last + length, secret) + ((at - first) * 1009 + last - first).astype(np.uint64)
    return (text, hashes[at].view(np.int64), stretch.view(np.int64), first - starts[text], at - first, last - first)


def anchors_of(texts: pa.Array, length: int, secret: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of a column of texts, with the row in place of the text's number."""
    rows, parts, offsets, size = [], [], [], 0

    def flush() -> tuple[np.ndarray, ...]:
        found = anchors(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), length, secret)
        text = found[0]
        return np.array(rows)[text], found[1], found[2], found[3] + np.array(offsets)[text], *found[4:]

    for row, text in enumerate(texts):
        data = text.as_py() or b""
        for at in range(0, max(1, len(data) - length + 1), PART_BYTES):
            rows.append(row)
            offsets.append(at)
            # Parts overlap, so that each passage is in one part.
            parts.append(data[at:at + PART_BYTES + length - 1])
            size += len(parts[-1])
            if size >= PART_BYTES // 2:
                yield flush()
                rows, parts, offsets, size = [], [], [], 0
    if rows:
        yield flush()


def anchor_rows(texts: DataFrame, length: int, secret: bytes, counted: bool) -> DataFrame:
    """Anchors with their text's id and text_hash; if ``counted``, one row and a count for equal ones of a task."""
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema if f.name != "text"} | ANCHOR

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def add_up() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            both = np.stack([table["key"].to_numpy(), table["stretch"].to_numpy()], axis=1)
            order = np.lexsort((both[:, 1], both[:, 0]))
            new = np.concatenate(([True], (both[order][1:] != both[order][:-1]).any(axis=1)))[:len(order)]
            first = np.flatnonzero(new)
            count = np.diff(first, append=len(order))
            return table.take(pa.array(order[first])).append_column("count", pa.array(count)).combine_chunks()

        for batch in batches:
            for row, *columns in anchors_of(batch.column("text"), length, secret):
                ids = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("id", "text_hash")]
                values = [pa.array(v, pa.int64() if kind == "long" else pa.int32())
                          for v, kind in zip(columns, ANCHOR.values(), strict=True)]
                found = pa.RecordBatch.from_arrays(ids + values, names=list(kinds))
                if not counted:
                    yield found
                    continue
                held.append(found)
                if sum(b.num_rows for b in held) >= HELD_ANCHORS:
                    yield from add_up().to_batches()
                    held = []
        if held:
            yield from add_up().to_batches()

    schema = ", ".join(f"{n} {k}" for n, k in kinds.items()) + (", count long" if counted else "")
    return texts.mapInArrow(scan, schema)


def recurring(found: DataFrame) -> DataFrame:
    """Of counted anchors with a key that recurs, one for each different stretch, with ``count`` and ``others``.

    ``others`` tells whether there may be different stretches with the same key.
    A key may hold any share of the anchors, so ranges and tables may end within one.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "stretch"]):
            start = starts_of_groups(table, ["key", "stretch"])
            first = np.flatnonzero(start)
            count = np.add.reduceat(table["count"].to_numpy(), first)
            key = np.cumsum(starts_of_groups(table, ["key"])[first]) - 1
            # The first and the last key may have more stretches elsewhere.
            others = (np.bincount(key)[key] > 1) | (key == 0) | (key == key[-1])
            kept = others | (count > 1)
            yield from (table.drop_columns("count").take(pa.array(first[kept]))
                        .append_column("count", pa.array(count[kept]))
                        .append_column("others", pa.array(others[kept])).combine_chunks().to_batches())

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) + ", others boolean"
    return found.repartitionByRange("key", "stretch").sortWithinPartitions("key", "stretch").mapInArrow(pick, schema)


def repeated_passages(key: np.ndarray, stretches: list[bytes], before: np.ndarray, more: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, place): the row's passage that starts ``place`` bytes before its anchor is in another row too.

    Rows come in order of ``key``. Rows with equal keys have the same anchor, unless
    the hashes of different ones collide; those are told apart by their bytes.
    """
    texts = [s.translate(RAISED) for s in stretches]
    anchor = np.array([s[b:b + KEY_BYTES] for s, b in zip(texts, before.tolist(), strict=True)], dtype=f"S{KEY_BYTES}")
    if ((key[1:] == key[:-1]) & (anchor[1:] != anchor[:-1])).any():
        order = np.lexsort((anchor, key))
        new = (key[order][1:] != key[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
        row, place = repeated_passages(np.cumsum(np.insert(new, 0, True)), [stretches[i] for i in order.tolist()],
                                       before[order], more[order], length)
        return order[row], place
    sides = ([s[b + KEY_BYTES:] for s, b in zip(texts, before.tolist(), strict=True)],
             [s[:b][::-1] for s, b in zip(texts, before.tolist(), strict=True)])
    orders = [deep_shallow_order(side, key) for side in sides]
    shared = [prefix_lengths(side, order, key) for side, order in zip(sides, orders, strict=True)]
    rows, places = [], []
    for place in range(length - KEY_BYTES + 1):
        # Rows with equal numbers agree on this side as far as the passage goes.
        alike = []
        for order, common, depth in zip(orders, shared, (length - place - KEY_BYTES, place), strict=True):
            number = np.empty(len(key), dtype=np.int64)
            number[order] = np.cumsum(common < depth)
            alike.append(number)
        has = np.flatnonzero((before >= place) & (before - more <= place))
        both = alike[0][has] * (len(key) + 1) + alike[1][has]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        twice = np.zeros(len(has), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        rows.append(has[twice])
        places.append(np.full(len(rows[-1]), place))
    return np.concatenate(rows), np.concatenate(places)


def spans_within_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """Spans (start, stop) of passages that stretches with one anchor share in part."""
    kinds = {f.name: f.dataType.simpleString() for f in stretches.schema if f.name in ("id", "text_hash")}

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], RESOLVED_ROWS):
            key = np.cumsum(starts_of_groups(table, ["key"]))
            before, more, first = (table[c].to_numpy() for c in ("before", "more", "first"))
            row, place = repeated_passages(key, table["bytes"].to_pylist(), before, more, length)
            order = np.lexsort((-place, row))
            row, start = row[order], first[row[order]] + before[row[order]] - place[order]
            # Passages that start one after the other make one span.
            begins = np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))[:len(row)]
            at = np.flatnonzero(begins)
            last = np.concatenate((at[1:] - 1, [len(row) - 1]))[:len(at)]
            ids = [table[c].combine_chunks().take(pa.array(row[at])) for c in kinds]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(start[at]), pa.array(start[last] + length)],
                                             names=[*kinds, "start", "stop"])

    schema = ", ".join(f"{n} {k}" for n, k in kinds.items()) + ", start long, stop long"
    return stretches.repartition("key").sortWithinPartitions("key").mapInArrow(resolve, schema)


def cut_stretches(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add to each row of ``wanted`` the bytes that its passages cover."""
    columns = ["key", "first", "before", "more"]
    lists = wanted.groupBy("id", "text_hash").agg(F.collect_list(F.struct(*columns)).alias("anchors"))
    kinds = {f.name: f.dataType.simpleString() for f in wanted.schema if f.name in ("id", "text_hash", *columns)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                found = batch.column("anchors")[row].values
                first, more = found.field("first").to_numpy(), found.field("more").to_numpy()
                pieces = [text[a:b] for a, b in zip(first.tolist(), (first + more + length).tolist(), strict=True)]
                same = pa.array(np.full(len(pieces), row))
                values = {c: found.field(c) for c in columns} | {
                    c: batch.column(c).take(same) for c in ("id", "text_hash")}
                yield pa.RecordBatch.from_arrays([*(values[n] for n in kinds), pa.array(pieces, pa.binary())],
                                                 names=[*kinds, "bytes"])

    schema = ", ".join(f"{n} {k}" for n, k in kinds.items()) + ", bytes binary"
    return with_lists(texts, lists, "inner").mapInArrow(cut, schema)


def told_apart(stretches: DataFrame, width: int, seed: int, length: int) -> DataFrame:
    """Divide stretches by the places of their passages, ``width`` to a part, and give each part a key of more bytes.

    All passages of a part have the anchor and some bytes around it in common,
    the more the fewer places there are. Those bytes and the old key make the new
    one, so that equal passages stay together.
    """
    names = stretches.columns

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, firsts, befores, mores, pieces = [], [], [], [], [], []
            columns = [batch.column(c).to_pylist() for c in ("key", "first", "before", "more", "bytes")]
            for row, (key, first, before, more, data) in enumerate(zip(*columns, strict=True)):
                for low in range((before - more) // width * width, before + 1, width):
                    high = min(low + width - 1, length - KEY_BYTES)
                    common = data[before - low:before - high + length]
                    far, near = min(high, before), max(low, before - more)
                    rows.append(row)
                    keys.append(xxhash.xxh64_intdigest(b"%d %d " % (key, low) + common, seed))
                    firsts.append(first + before - far)
                    befores.append(far)
                    mores.append(far - near)
                    pieces.append(data[before - far:before - near + length])
            values = {"key": pa.array(np.array(keys, np.uint64).view(np.int64)), "first": pa.array(firsts, pa.int64()),
                      "before": pa.array(befores, pa.int32()), "more": pa.array(mores, pa.int32()),
                      "bytes": pa.array(pieces, pa.binary())}
            same = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [values[n] if n in values else batch.column(n).take(same) for n in names], names=names)

    return stretches.mapInArrow(divide, stretches.schema)


def partly_repeated_spans(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Spans of passages that different stretches around one anchor share, however many there are.

    Stretches of an anchor with more than RESOLVED_ROWS are told apart by ever
    more bytes, until few enough are left together or all that are left are equal.
    """
    # One key for RESOLVED_ROWS rows at most, so these tables are small.
    large = F.broadcast(checkpointed(wanted.groupBy("key").count().where(F.col("count") > RESOLVED_ROWS)))
    if large.isEmpty():
        return spans_within_stretches(cut_stretches(texts, wanted, length), length)
    spans = spans_within_stretches(cut_stretches(texts, wanted.join(large, "key", "left_anti"), length), length)
    left = cut_stretches(texts, wanted.join(large, "key", "left_semi"), length)
    width, seed = length - KEY_BYTES + 1, 0
    while not large.isEmpty():
        width, seed = -(-width // 2), seed + 1
        parts = stored(told_apart(left, width, seed, length), "stretches")
        groups = checkpointed(parts.groupBy("key").agg(
            F.count("*").alias("count"), (F.min("bytes") == F.max("bytes")).alias("equal")).where(F.col("count") > RESOLVED_ROWS))
        equal, large = F.broadcast(groups.where("equal")), F.broadcast(groups.where("not equal"))
        spans = spans.union(spans_within_stretches(parts.join(F.broadcast(groups), "key", "left_anti"), length)).union(
            parts.join(equal, "key", "left_semi").select(
                "id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("stop")))
        left = parts.join(large, "key", "left_semi")
    return spans


def with_lists(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts with what was gathered for them; null ids match each other."""
    named = lists.withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    return texts.join(named, texts["id"].eqNullSafe(named["_id"]) & (texts["text_hash"] == named["_hash"]), how).drop(
        "_id", "_hash")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of bytes covered by repeated passages, as (id, text_hash, start, stop); they may overlap."""
    secret = secrets.token_bytes(16)
    counted = stored(recurring(anchor_rows(texts, length, secret, counted=True)), "repeats")
    # Stretches that recur as a whole are repeated wherever they are.
    whole = counted.where("count > 1").select("key", "stretch")
    everywhere = anchor_rows(texts, length, secret, counted=False).join(whole, ["key", "stretch"]).select(
        "id", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("stop"))
    return everywhere.union(partly_repeated_spans(texts, counted.where("others"), length))


def merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))[:len(starts)]
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:] - 1, [len(starts) - 1]))[:len(first)]
    return list(zip(starts[first].tolist(), reach[last].tolist(), strict=True))


def without_repeats(docs: DataFrame, length: int = 200, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of passages that also start elsewhere in the corpus.

    Returns one row for each row of ``docs``: id, n_bytes, n_removed, spans (the
    removed ones, maximal, as structs of start and stop), kept_sha256 (of the
    remaining bytes), text (what remains, without characters that a span cuts
    through) and rest (the other columns of ``docs``, as a struct). All copies of
    a repeated passage go, those within one document included. A null text is
    empty. Rows with equal ids may have different texts.
    """
    small_batches(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("text_hash"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                        F.struct(*others or [F.lit(None).cast("string").alias("none")]).alias("rest"))
    lists = repeated_spans(texts.drop("rest"), length).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, spans, digests, texts = [], [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                text, gone = text.as_py(), []
                if found.is_valid:
                    gone = merged(found.values.field("start").to_numpy(), found.values.field("stop").to_numpy())
                edges = [0, *(edge for span in gone for edge in span), len(text)]
                left = [text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                size.append(len(text))
                removed.append(sum(b - a for a, b in gone))
                spans.append([{"start": a, "stop": b} for a, b in gone])
                digests.append(hashlib.sha256(b"".join(left)).hexdigest())
                texts.append("".join([part.decode("utf-8", "ignore") for part in left]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string()), batch.column("rest")],
                names=[id_col, "n_bytes", "n_removed", "spans", "kept_sha256", "text", "rest"])

    span = T.StructType().add("start", "long").add("stop", "long")
    kinds = (T.StructType().add(id_col, texts.schema["id"].dataType).add("n_bytes", "long").add("n_removed", "long")
             .add("spans", T.ArrayType(span)).add("kept_sha256", "string").add("text", "string")
             .add("rest", texts.schema["rest"].dataType))
    return with_lists(texts, lists, "left").select("id", "text", "spans", "rest").mapInArrow(remove, kinds)
