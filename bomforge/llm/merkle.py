"""Fingerprint documents by Merkle trees over their paragraphs and sections.

A leaf is a clause, eight words where there is no punctuation, or a short run of
bytes where there are no blanks either. Leaves make
paragraphs (lines), paragraphs make sections, and sections the document; each
node's digest is that of its children's. Equal roots mean equal texts, and where
roots differ, only the differing branches need to be looked at.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bomforge.llm.ranges import range_number
from bomforge.llm.storage import small_batches

CLAUSE = re.compile(rb"[^.,;:!?|]+[.,;:!?|\s]*|[.,;:!?|]+\s*")
EIGHT_WORDS = re.compile(rb"\s*(?:\S+\s*){1,8}|\s+")
LONG_CLAUSE = 80
# Where blanks are rare, as in Chinese or encoded data, a leaf ends after one byte
# value in sixteen; so the same text is cut alike wherever it starts.
ENDING = bytes(b for b in range(256) if b * 37 % 256 < 16)
LONG_RUN = re.compile(b"(?s).{12,96}?[" + re.escape(ENDING) + b"]|.{1,96}")
LONG_PIECE = 160
WORD = re.compile(rb"\S+\s*")
# Up to this many bytes, differing clauses are compared word by word.
SHORT_TEXT = 400
# A section ends after a blank line, or after one paragraph in this many, chosen by its digest.
SECTION_PARAGRAPHS = 8


@dataclass(slots=True)
class Node:
    """Digest and size in bytes of a stretch of text, and its parts; leaves have their text instead."""

    digest: bytes
    size: int
    parts: list[Node] = field(default_factory=list)
    text: bytes = b""


def joined(parts: list[Node]) -> Node:
    return Node(xxh3_128_digest(b"".join([p.digest for p in parts])), sum([p.size for p in parts]), parts)


def paragraph(line: bytes) -> Node:
    leaves = []
    for clause in CLAUSE.findall(line):
        for words in EIGHT_WORDS.findall(clause) if len(clause) > LONG_CLAUSE else (clause,):
            for piece in LONG_RUN.findall(words) if len(words) > LONG_PIECE else (words,):
                leaves.append(Node(xxh3_128_digest(piece), len(piece), [], piece))
    return joined(leaves)


def tree(text: bytes) -> Node:
    """The tree of a whole text; an empty text is one empty paragraph."""
    sections, open_ = [], []
    for line in text.split(b"\n"):
        open_.append(paragraph(line + b"\n"))
        if not line or open_[-1].digest[0] % SECTION_PARAGRAPHS == 0:
            sections.append(joined(open_))
            open_ = []
    if open_:
        sections.append(joined(open_))
    return joined(sections)


def unmatched(a: list[Node], b: list[Node]) -> tuple[list[Node], list[Node], int]:
    """The nodes of each side without an equal on the other, and the bytes of those with one."""
    left = Counter([n.digest for n in a])
    other, shared = [], 0
    for node in b:
        if left.get(node.digest, 0):
            left[node.digest] -= 1
            shared += node.size
        else:
            other.append(node)
    own = []
    for node in a:
        if left[node.digest]:
            left[node.digest] -= 1
            own.append(node)
    return own, other, shared


def likeness(a: Node, b: Node) -> float:
    """The share of both texts, by bytes, that lies in equal branches: 1 for equal texts, 0 for nothing in common."""
    if a.digest == b.digest:
        return 1.0
    same, left, right = 0, [a], [b]
    while left and right:
        left, right, shared = unmatched(left, right)
        same += shared
        if min(a.size, b.size) <= SHORT_TEXT and not any(node.parts for node in left + right):
            # Digests aren't needed for single words.
            left, right = ([Node(w, len(w)) for node in side for w in WORD.findall(node.text)] for side in (left, right))
        else:
            left, right = ([part for node in side for part in node.parts] for side in (left, right))
    return 2 * same / (a.size + b.size)


def edited_spans(a: Node, b: Node) -> list[tuple[int, int]]:
    """Where ``b`` differs from ``a``: spans of bytes of ``b`` in leaves that ``a`` doesn't have."""
    known, waiting = set(), [a]
    while waiting:
        node = waiting.pop()
        known.add(node.digest)
        waiting.extend(node.parts)
    spans: list[tuple[int, int]] = []
    branches = [(b, 0)]
    while branches:
        node, at = branches.pop()
        if node.digest in known:
            continue
        if not node.parts:
            start = spans.pop()[0] if spans and spans[-1][1] == at else at
            spans.append((start, at + node.size))
            continue
        places = []
        for part in node.parts:
            places.append((part, at))
            at += part.size
        branches.extend(reversed(places))
    return spans


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts dealt into ranges of ids, in order; after a range's last document comes a ``guest``: the next one.

    The first document follows the last. Texts are shuffled once.
    """
    small_batches(docs.sparkSession)
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = range_number(docs, id_col, ranges)
    numbered = docs.select(F.col(id_col).alias("id"), number(F.col(id_col)).alias("range"))
    # One row for each range.
    firsts = sorted((r["range"], r["first"]) for r in numbered.groupBy("range").agg(
        F.min("id").alias("first")).collect())
    before = [(r, firsts[k - 1][0]) for k, (r, _) in enumerate(firsts)]
    kind = docs.schema[id_col].dataType
    previous = F.lit(None).cast("int")
    if firsts:
        found = F.create_map(*[F.lit(x) for r in before for x in r])[F.col("range")]
        first = F.create_map(*[y for r, f in firsts for y in (F.lit(r), F.lit(f).cast(kind))])[F.col("range")]
        previous = F.when(F.col("id").eqNullSafe(first), found)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       number(F.col(id_col)).alias("range"))
    places = F.array_compact(F.array(F.struct("range", F.lit(False).alias("guest")),
                                     F.when(previous.isNotNull(), F.struct(previous.alias("range"), F.lit(True).alias("guest")))))
    return rows.select("id", "text", F.inline(places)).repartition("range").sortWithinPartitions(
        "range", "guest", "id", "text")


def compare_edited(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, and the same with its second half replaced by the next document's start.

    The last floor(n / 2) characters give way to as many from the start of the
    next document by id. Returns one row for each row of ``docs``: id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness to the edited text and to the next document), and edits (the spans
    of bytes in which the edited text differs). A null text is empty; a single
    document is its own next one; rows with equal ids follow each other by text.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            ids, out = [], []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                guest = batch.column("guest")[row].as_py()
                own = tree(text.encode())
                if held:
                    id_, before, its_tree = held
                    half = len(before) // 2
                    edited = (before[:len(before) - half] + text[:half]).encode()
                    new = tree(edited)
                    ids.append(id_)
                    out.append((len(before), hashlib.sha256(edited).hexdigest(), its_tree.digest.hex(), new.digest.hex(),
                                likeness(its_tree, new), likeness(its_tree, own),
                                [{"start": a, "stop": b} for a, b in edited_spans(its_tree, new)]))
                held = None if guest else (batch.column("id")[row], text, own)
            columns = zip(*out, strict=True) if out else [[]] * 7
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), span)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in ids], batch.column("id").type),
                 *(pa.array(list(c), t) for c, t in zip(columns, types, strict=True))],
                names=[id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
                       "near_next", "edits"])

    return with_next(docs, id_col, text_col).mapInArrow(
        compare, f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double, edits array<struct<start:long,stop:long>>")
