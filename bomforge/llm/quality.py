"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are surface features of the
line and its two neighbours, and the label of the line before. The forward and
backward passes give each line's probability of being good; their mean,
weighted by line length, is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomforge.llm.storage import small_batches

# Texts are worked on together up to this many bytes; a longer one goes alone.
CHUNK_BYTES = 500_000
# Chains are trained in pieces of this many lines at most; all lines count.
TRAINED_CHAIN = 64
STEPS = 250
RATE = 0.05
PENALTY = 1e-4

# Character classes: other, lower-case, upper-case, digit, stop or comma, symbol, non-ASCII.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[33:127] = 5
CLASSES[97:123] = 1
CLASSES[65:91] = 2
CLASSES[48:58] = 3
CLASSES[[44, 46]] = 4
CLASSES[128:] = 6
# Counts of two classes are added up in one number each, 32 bits apart.
COUNTED = [(CLASSES == k) + ((CLASSES == k + 1).astype(np.uint64) << np.uint64(32)) for k in (1, 3, 5)]
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_HASHES = np.where(BLANK, 0, np.random.default_rng(7).integers(1, 1 << 62, 256)).astype(np.uint64)


@dataclass
class Lines:
    """Lines of some texts, in order: features, lengths in bytes, and the number of each text's lines."""

    features: np.ndarray
    length: np.ndarray
    per_text: np.ndarray


def line_features(texts: list[bytes]) -> Lines:
    """Surface features of every line; an empty text has one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    per_text = np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), per_text)
    length = ends - starts
    size = np.maximum(length, 1)
    counts = [np.add.reduceat(two[data], starts) for two in COUNTED]
    share = [n / size for two in counts for n in (two & np.uint64(0xFFFFFFFF), two >> np.uint64(32))]
    hashes = BYTE_HASHES[data]
    blank = BLANK[data]
    first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    line = np.searchsorted(ends, first)
    words = np.bincount(line, minlength=len(ends))
    # Words are told apart by the sum of their bytes' random numbers; blanks add nothing.
    word = np.add.reduceat(hashes, first) if len(first) else np.zeros(0, np.uint64)
    # The upper bits of a key are the line's number, so that its words sort together.
    keys = np.sort((line.astype(np.uint64) << np.uint64(40)) | (word * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)))
    distinct = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]] >> np.uint64(40)
    distinct = np.bincount(distinct.astype(np.int64), minlength=len(ends))
    again = np.bincount(line[1:][(word[1:] == word[:-1]) & (line[1:] == line[:-1])], minlength=len(ends))
    many = np.maximum(words, 1)
    # Lines that occur more than once in their text.
    whole = np.add.reduceat(hashes, starts) * np.uint64(1_000_003) + text.astype(np.uint64)
    _, which, count = np.unique(whole, return_inverse=True, return_counts=True)
    own = np.stack([np.log1p(length) / 8, *share, distinct / many, again / many, np.minimum((length - words) / many / 10, 3),
                    (count[which] > 1) & (length > 0), length == 0], axis=1).astype(np.float32)
    same = text[1:] == text[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    edge = np.concatenate(([True], ~same)), np.concatenate((~same, [True]))
    return Lines(np.concatenate([own, before, after, np.stack([*edge, np.ones(len(own), bool)], axis=1)], axis=1,
                                dtype=np.float32), length, per_text)


def marginals(evidence: np.ndarray, per_chain: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected label pairs of all chains.

    ``evidence`` is a line's score for good over bad; ``switch[a, b]`` scores
    label b after label a. All chains advance together, longest first.
    """
    order = np.argsort(-per_chain, kind="stable")
    start = (np.cumsum(per_chain) - per_chain)[order]
    count = per_chain[order]
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), side="left")
    ahead, back = np.zeros((len(evidence), 2)), np.zeros((len(evidence), 2))
    score = np.stack([np.zeros_like(evidence), evidence], axis=1).astype(np.float64)
    if steps:
        ahead[start] = score[start]
    for t in range(1, steps):
        at = start[:active[t]] + t
        ahead[at] = score[at] + np.logaddexp(ahead[at - 1, :1] + switch[0], ahead[at - 1, 1:] + switch[1])
    for t in range(steps - 1, 0, -1):
        at = start[:active[t]] + t
        onward = score[at] + back[at]
        back[at - 1] = np.logaddexp(onward[:, :1] + switch[:, 0], onward[:, 1:] + switch[:, 1])
    both = ahead + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50)))
    later = np.ones(len(evidence), dtype=bool)
    later[start] = False
    later = np.flatnonzero(later)
    pairs = (ahead[later - 1][:, :, None] + switch + (score + back)[later][:, None, :]
             - np.logaddexp(both[later, 0], both[later, 1])[:, None, None])
    return good, np.exp(np.minimum(pairs, 0)).sum(axis=0)


@dataclass
class QualityModel:
    """Weights of a fitted field, and the line that turns a mean into a probability."""

    weights: np.ndarray
    switch: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def means(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of good lines for each text, as log odds."""
        good, _ = marginals(lines.features @ self.weights, lines.per_text, self.switch)
        starts = np.cumsum(lines.per_text) - lines.per_text
        weight = lines.length + 1.0
        mean = np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.means(line_features(texts)) + self.shift)))


def adam(gradient, x: np.ndarray, steps: int = STEPS, rate: float = RATE) -> np.ndarray:
    """Minimise a function by its gradient."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the field to texts whose lines all carry their text's label (1 good, 0 bad).

    Both labels weigh the same in the field; the last step restores their shares.
    Without any text every document counts as good.
    """
    parts = [line_features(chunk) for chunk in texts_in_chunks(texts)]
    if not parts:
        parts = [line_features([b""])]
        labels = np.ones(1, dtype=np.int64)
    lines = Lines(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("features", "length", "per_text")))
    width = lines.features.shape[1]
    if len(np.unique(labels)) < 2:
        # One label only: that is the answer for every text.
        return QualityModel(np.zeros(width), np.zeros((2, 2)), 0.0, 4.0 if len(labels) and labels[0] else -4.0)
    pieces = -(-lines.per_text // TRAINED_CHAIN)
    chains = np.concatenate([np.full(n, TRAINED_CHAIN) for n in pieces])
    chains[np.cumsum(pieces) - 1] = lines.per_text - (pieces - 1) * TRAINED_CHAIN
    truth = np.repeat(labels, lines.per_text).astype(np.float64)
    # A text counts as much as any other, however many lines it has.
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / lines.per_text
    weight = np.repeat(share, lines.per_text)
    # Features weigh alike at first, whatever their spread.
    spread = lines.features.std(axis=0, dtype=np.float64)
    spread[spread < 1e-4] = 1
    x = lines.features / spread
    chain_label = np.repeat(labels, pieces)

    def gradient(v: np.ndarray) -> np.ndarray:
        good, pairs = marginals(x @ v[:width], chains, v[width:].reshape(2, 2))
        kept = np.array([[((chains - 1) * (chain_label == 0)).sum(), 0], [0, ((chains - 1) * (chain_label == 1)).sum()]])
        g = np.concatenate([x.T @ (weight * (good - truth)) / len(labels), ((pairs - kept) / len(truth)).ravel()])
        return g + PENALTY * v

    v = adam(gradient, np.zeros(width + 4))
    model = QualityModel(v[:width] / spread, v[width:].reshape(2, 2))
    odds = model.means(lines)
    slope, shift = adam(lambda p: np.array([np.mean((e := 1 / (1 + np.exp(-(p[0] * odds + p[1]))) - labels) * odds),
                                            np.mean(e)]) + 1e-3 * p, np.array([0.5, 0.0]))
    return QualityModel(model.weights, model.switch, float(slope), float(shift))


def texts_in_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """The texts of a binary column, null as empty, in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for text in column:
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 6000, *, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model to at most ``most_documents`` labelled documents, chosen by a hash of their ids.

    Rows with a null id or label are left out. Only the chosen texts reach the
    driver of the job.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64(id_col)).limit(most_documents))
    rows = docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).join(
        F.broadcast(chosen), id_col).select("_text", "_label").toArrow()
    return fit(rows["_text"], np.array(rows["_label"].to_pylist(), dtype=np.int64))


def score(docs: DataFrame, model: QualityModel, *, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability of good quality, from the whole text alone.

    A null text scores like an empty one.
    """

    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            found = [model.scores(chunk) for chunk in texts_in_chunks(pa.array(part, pa.binary()))]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(out_col, of(F.col(text_col).cast("binary")))


def fold(key: Column, folds: int = 5) -> Column:
    """A document's fold by the CRC-32 of its id as text; null ids are in none."""
    return F.crc32(key.cast("string").cast("binary")) % folds
