"""Token ids of whole texts with a public tokenizer file.

Served are lower-casing tokenizers that drop white space and never form a token
across it, nor across a change between letters, digits and punctuation. So the
ids of a text are those of its space-separated chunks, one after the other.
Most chunks are words that recur, and are looked up instead of encoded.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.llm.storage import small_batches

# A worker keeps twice this many chunks at most, none longer than this many bytes.
REMEMBERED_CHUNKS = 150_000
REMEMBERED_BYTES = 64
ID_BYTES = 4
# Runs of letters (or of any non-ASCII characters), single digits, other runs.
STOPPED = re.compile(rb"([a-z])([.,])(?=\s)")
PARTS = re.compile(rb"[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")


class ChunkIds(dict):
    """Little-endian unsigned 32-bit ids by UTF-8 chunk; unknown chunks are encoded on the way."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.older.get(chunk) or self.encode(chunk)
        if len(chunk) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_CHUNKS:
                # Chunks that aren't looked up again before the next time go.
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, chunk: bytes) -> bytes:
        """The ids of one chunk, put together from those of its letter and punctuation runs.

        The tokenizer never forms a token across these runs, except for
        contractions and its own special tokens; such chunks, and those with
        non-ASCII characters that aren't letters, are encoded as a whole.
        """
        if b"'" not in chunk and b"<|" not in chunk:
            lower = chunk.lower()
            if chunk.isascii() and lower.isalpha():
                found = self.tokenizer.model.tokenize(lower.decode())
                return struct.pack(f"<{len(found)}I", *[token.id for token in found])
            parts = PARTS.findall(lower)
            if len(parts) > 1 and all(p.isascii() or p.decode("utf-8", "replace").isalpha() for p in parts):
                return b"".join([self[p] for p in parts])
        ids = self.tokenizer.encode(chunk.decode("utf-8", "replace"), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def document(self, text: bytes | None, end_id: int) -> bytes:
        """The ids of a text followed by ``end_id``; a null text counts as empty."""
        text = text or b""
        if b"<|" not in text:
            # Fewer different chunks: without capitals, and without the stop or comma after a word.
            text = STOPPED.sub(rb"\1 \2", text.lower())
        return b"".join(map(self.__getitem__, text.split())) + end_id.to_bytes(ID_BYTES, "little")


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """One for each Python worker, which runs many tasks."""
    return ChunkIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, *, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Every document's ids, cut into pieces of ``capacity`` ids; only the last may be shorter.

    Returns id, piece (from 0), start, length and ids_crc32, the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers. A document without
    text is one piece that holds ``end_id`` alone.
    """
    small_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = chunk_ids(tokenizer_file)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(ids_of.document(text.as_py(), end_id))
                for at in range(0, len(ids), capacity * ID_BYTES):
                    part = ids[at:at + capacity * ID_BYTES]
                    rows.append(row)
                    piece.append(at // (capacity * ID_BYTES))
                    start.append(at // ID_BYTES)
                    length.append(len(part) // ID_BYTES)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    schema = f"`{id_col}` {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(cut, schema)
