"""Quality rules for documents, some of which depend on the host a document is from.

Every document is held against simple rules. Two of them decide on their own;
the others are right about most documents only, so they count where many
documents of a host fail. A host with few documents says little about itself:
its failure rate is drawn towards that of all hosts by a beta prior, which is
fitted to how much hosts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomforge.llm.groups import with_sums
from bomforge.llm.storage import checkpointed, small_batches

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# Symbols for each hundred words, repeated lines for each hundred words, and
# characters for each ten words, beyond which a text is suspicious.
MOST_SYMBOLS_PERCENT = 10
MOST_DUP_LINES_PERCENT = 5
TENTH_OF_WORD_CHARS = (25, 150)
# Texts are measured together up to this many bytes.
PART_BYTES = 1 << 20
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# UTF-8 marks all bytes of a character but the first.
FIRST_BYTE = np.arange(256) & 0xC0 != 0x80


def numbered(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each stretch of ``data``, the same for equal ones; stretches are in order and don't overlap."""
    offsets = np.stack([starts, ends], axis=1).ravel()
    if not len(offsets):
        return offsets
    # Every other value is what lies between two stretches.
    both = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return both.dictionary_encode().indices.to_numpy()[::2].astype(np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of some sorted keys, one a column, occur more than once."""
    edges = np.ones(keys.shape[1] + 1, dtype=bool)
    edges[1:-1] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return ~(edges[1:] & edges[:-1])


def words_in_repeats(word: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """For each word, whether it is in a window of ``width`` words that its text holds more than once."""
    inside = np.zeros(len(word) + 1, dtype=np.int64)
    count = len(word) - width + 1
    if count > 0:
        hashes = text[:count].astype(np.uint64)
        for k in range(width):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[k:k + count].astype(np.uint64)
        at = np.flatnonzero(text[:count] == text[width - 1:])
        order = at[np.argsort(hashes[at], kind="stable")]
        # Equal hashes only propose windows; their words decide.
        at = order[repeated(hashes[None, order])]
        windows = np.stack([text[at], *(word[at + k] for k in range(width))])
        order = np.lexsort(windows)
        at = at[order[repeated(windows[:, order])]]
        np.add.at(inside, at, 1)
        np.subtract.at(inside, at + width, 1)
    return np.cumsum(inside)[:-1] > 0


def measures(texts: list[bytes]) -> np.ndarray:
    """The MEASURES of some texts, one row for each."""
    # A line break after each text keeps words and lines of different texts apart.
    data = b"\n".join([*texts, b""])
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.frombuffer(data, np.uint8)

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, ends), prepend=0)

    space = SPACE[codes]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, stops = edges[::2], edges[1::2]
    text = np.searchsorted(ends, starts, side="right")
    twice = words_in_repeats(numbered(data, starts, stops), text, WINDOW_WORDS)
    breaks = np.flatnonzero(codes == 10)
    begins = np.concatenate(([0], breaks[:-1] + 1))
    lines = np.flatnonzero(np.searchsorted(starts, breaks) > np.searchsorted(starts, begins))
    its_text = np.searchsorted(ends, begins[lines], side="right")
    line = numbered(data, begins, breaks)[lines]
    different = np.unique(its_text * (len(breaks) * 2 + 1) + line) // (len(breaks) * 2 + 1)
    count = len(texts)
    return np.stack([
        per_text(starts), per_text(np.flatnonzero(~space & FIRST_BYTE[codes])), per_text(np.flatnonzero(SYMBOL[codes])),
        np.bincount(its_text, minlength=count) - np.bincount(different, minlength=count),
        per_text(starts[twice])], axis=1)


def measured(docs: DataFrame, text_col: str, others: list[str]) -> DataFrame:
    """The columns ``others`` of each document and its MEASURES."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, part, size = [np.zeros((0, len(MEASURES)), np.int64)], [], 0
            for text in batch.column(0):
                part.append(text.as_py() or b"")
                size += len(part[-1])
                if size >= PART_BYTES:
                    found.append(measures(part))
                    part, size = [], 0
            if part:
                found.append(measures(part))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(c) for c in np.concatenate(found).T.astype(np.int64))],
                names=[*others, *MEASURES])

    small_batches(docs.sparkSession)
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(F.col(text_col).cast("binary"), *[F.col(f"`{c}`") for c in others]).mapInArrow(
        measure, kinds + "".join(f", {m} long" for m in MEASURES))


def base_failed() -> Column:
    """Whether a document has too few words or repeats too many of them."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def suspicious() -> Column:
    """Whether a document fails the other rules: symbols, repeated lines, or words of unusual length."""
    low, high = TENTH_OF_WORD_CHARS
    return ((100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MOST_DUP_LINES_PERCENT * F.col("n_words"))
            | ~(10 * F.col("word_chars")).between(low * F.col("n_words"), high * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of the hosts' failure rates, by moments, from (docs, failed), one row a host.

    Hosts that differ no more than chance has it give a prior as strong as all
    documents together; no hosts give the flat one.
    """
    docs, failed = (F.col(c).cast("double") for c in ("docs", "failed"))
    found = hosts.agg(F.count("*").alias("hosts"), F.sum(docs).alias("docs"), F.sum(failed).alias("failed"),
                      F.sum(failed * failed / docs).alias("squares"), F.sum(docs * docs).alias("docs_squared")).first()
    if not found.hosts:
        return 1.0, 1.0
    mean = (found.failed + 1) / (found.docs + 2)
    rate = found.failed / found.docs
    spread = (found.squares - found.docs * rate * rate) / (mean * (1 - mean)) - (found.hosts - 1)
    alike = spread / max(found.docs - found.docs_squared / found.docs - (found.hosts - 1), 1e-9)
    alike = min(max(alike, 1 / (found.docs + 1)), 0.99)
    strength = 1 / alike - 1
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, most_failures: float = 0.3, *, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """Hold every document against the rules, and more strictly if its host is bad.

    A host is bad if, as far as its documents and the prior tell, more than
    ``most_failures`` of its documents fail any rule. There all rules decide,
    elsewhere only the base ones, so a clean document stays wherever it is from.

    Returns one row for each row of ``docs``: id, host, the MEASURES, base_failed,
    host_failures (the host's rate) and kept. A null text has no words and fails.
    A document without a host is judged by the base rules alone, and its
    host_failures is null.
    """
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.col(f"`{host_col}`").cast("string").alias("host"))
    rows = checkpointed(measured(named, "text", ["id", "host"]).withColumns(
        {"base_failed": base_failed(), "failed": base_failed() | suspicious()}))
    count = {"docs": F.lit(1), "failed_docs": F.col("failed").cast("long")}
    hosts = rows.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(count["failed_docs"]).alias("failed"))
    failures, passes = beta_prior(hosts)
    rate = (F.col("failed_docs") + failures) / (F.col("docs") + failures + passes)
    spread = ["id", *MEASURES]
    return with_sums(rows, ["host"], spread, count).select(
        F.col("id").alias(id_col), "host", *MEASURES, "base_failed", rate.alias("host_failures"),
        (~F.col("base_failed") & ~(F.col("failed") & F.coalesce(rate > most_failures, F.lit(False)))).alias("kept"))
