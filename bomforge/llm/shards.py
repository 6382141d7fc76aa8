"""Write token ids in training order, in shards that can be read on from any sequence.

Documents' ids, each text's end marked, are cut into sequences of equal length. A
keyed Feistel network permutes the sequences' numbers: a bijection that needs no
table, no sort of random numbers and no memory. Results beyond the last number
are permuted again until they fall inside (cycle walking). Every shard holds a
range of places, and every sequence the same number of bytes, so the place alone
tells where a sequence is.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomforge.llm.storage import checkpointed, small_batches, stored
from bomforge.llm.tokens import ID_BYTES, chunk_ids

FEISTEL_ROUNDS = 6
SHARD_SEQUENCES = 4096


def permuted(number: np.ndarray, count: int, key: int) -> np.ndarray:
    """The place of each number below ``count`` in an order that depends on ``key``."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, FEISTEL_ROUNDS, dtype=np.uint64)
    place, outside = number.astype(np.uint64), np.arange(len(number))
    while len(outside):
        left, right = place[outside] >> half, place[outside] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        place[outside] = (left << half) | right
        outside = outside[place[outside] >= count]
    return place.astype(np.int64)


def place_of(number: Column, count: int, key: int) -> Column:
    @F.pandas_udf("long")
    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in numbers:
            yield pd.Series(permuted(part.to_numpy(), count, key))

    return place(number)


def id_kind(tokenizer_file: str) -> str:
    """Two bytes for an id where the vocabulary allows it, else four."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def sequences(docs: DataFrame, tokenizer_file: str, length: int, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Token ids in sequences of ``length``, numbered within each task; the last one of a task is filled up."""
    small_batches(docs.sparkSession)
    id_type, stored_as = docs.schema[id_col].dataType.simpleString(), id_kind(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, number = chunk_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        size, held, documents, kind = length * ID_BYTES, b"", [], None

        def rows(data: bytes, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            whole = len(data) if last else len(data) // size * size
            parts = [data[at:at + size] for at in range(0, whole, size)]
            if not parts:
                return
            # A document is listed with every sequence it has ids in.
            inside = [[] for _ in parts]
            for start, stop, id_ in documents:
                for k in range(start // size, min(-(-stop // size), len(parts))):
                    inside[k].append(id_)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(parts), pa.int32()), pa.array(range(number, number + len(parts)), pa.int64()),
                 pa.array([len(p) // ID_BYTES for p in parts], pa.int32()), pa.array(inside, pa.list_(kind)),
                 pa.array([np.frombuffer(p.ljust(size, b"\0"), "<u4").astype(stored_as).tobytes() for p in parts], pa.binary())],
                names=["task", "number", "n_tokens", "documents", "ids"])
            number += len(parts)

        for batch in batches:
            kind = batch.column(0).type
            pieces, at = [held], len(held)
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                pieces.append(ids_of.document(text.as_py(), end_id))
                documents.append((at, at + len(pieces[-1]), id_))
                at += len(pieces[-1])
            data = b"".join(pieces)
            yield from rows(data, last=False)
            done = len(data) // size * size
            held = data[done:]
            documents = [(max(0, a - done), b - done, i) for a, b, i in documents if b > done]
        yield from rows(held, last=True)

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        cut, f"task int, number long, n_tokens int, documents array<{id_type}>, ids binary")


def shard_file(folder: str, shard: int) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a shard; ``folder`` is a path or URI that all executors share."""
    uri = re.sub("^file:/(?!/)", "file:///", f"{folder}/shard-{shard:08d}.bin")
    return pa.fs.FileSystem.from_uri(uri)


def write_in_training_order(docs: DataFrame, tokenizer_file: str, folder: str, length: int = 2048, key: int = 0, *,
                            id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Write all documents' ids to shards in ``folder`` and return where each sequence is.

    Returns one row for each sequence: place (its number in training order, from
    0), shard, offset (bytes in the shard), n_tokens (without filling), ids_crc32,
    documents (the ids of the rows it has tokens of) and file (that of its shard). Token ids are
    little-endian unsigned numbers of ``id_kind``, filled up with 0; a null text is empty, and its end is still marked. The
    order depends on ``key`` and on how the rows are partitioned. An empty table
    writes nothing.
    """
    cut = stored(sequences(docs, tokenizer_file, length, id_col, text_col, end_id), "sequences")
    # One row for each task that read documents.
    tasks = checkpointed(cut.groupBy("task").agg(F.count("*").alias("rows")))
    count = tasks.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    placed = cut.join(F.broadcast(offsets), "task").withColumn(
        "place", place_of(F.col("before") + F.col("number"), count, key)).withColumn(
        "shard", F.floor(F.col("place") / SHARD_SEQUENCES).cast("int"))
    size = length * np.dtype(id_kind(tokenizer_file)).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, target = None, None, None

        def close() -> None:
            if out:
                out.close()
                # A task that runs again replaces its shard by an equal one.
                target[0].move(f"{target[1]}.{mark}", target[1])

        for batch in batches:
            sums = []
            for its, ids in zip(batch.column("shard").to_pylist(), batch.column("ids"), strict=True):
                if its != shard:
                    close()
                    shard, mark, target = its, uuid.uuid4().hex, shard_file(folder, its)
                    target[0].create_dir(target[1].rpartition("/")[0])
                    out = target[0].open_output_stream(f"{target[1]}.{mark}")
                data = ids.as_py()
                out.write(data)
                sums.append(zlib.crc32(data))
            place = batch.column("place").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("shard"), pa.array(place % SHARD_SEQUENCES * size),
                 batch.column("n_tokens"), pa.array(sums, pa.int64()), batch.column("documents")],
                names=["place", "shard", "offset", "n_tokens", "ids_crc32", "documents"])
        close()

    shards = max(1, -(-count // SHARD_SEQUENCES))
    kind = cut.schema["documents"].dataType.simpleString()
    return checkpointed(placed.select("place", "shard", "n_tokens", "documents", "ids").repartitionById(shards, "shard")
                        .sortWithinPartitions("place").mapInArrow(
        write, f"place long, shard int, offset long, n_tokens int, ids_crc32 long, documents {kind}")
        .withColumn("file", F.format_string("%s/shard-%08d.bin", F.lit(folder), "shard")))


def read_from(folder: str, place: int, count: int, length: int = 2048, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences in training order, starting at ``place``; ``kind`` as from ``id_kind``."""
    stream, size = None, length * np.dtype(kind).itemsize
    for at in range(place, place + count):
        if stream is None or at % SHARD_SEQUENCES == 0:
            files, path = shard_file(folder, at // SHARD_SEQUENCES)
            stream = files.open_input_file(path)
            stream.seek(at % SHARD_SEQUENCES * size)
        yield np.frombuffer(stream.read(size), dtype=kind)
