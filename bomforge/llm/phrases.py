"""Find phrases whose words keep together more than chance would have it.

Polynomial prefix sums over the bytes of the texts give the Rabin-Karp
fingerprint of any phrase by one subtraction. Fingerprints are counted first:
single words, then pairs of frequent words, then longer phrases all of whose
pairs are frequent. Only phrases whose fingerprints are frequent are read out of
the text, each at its first occurrence in a part; every further occurrence is
compared with it word by word. Their counts are then added up by the text itself,
so fingerprints that collide cost time but never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomforge.llm.storage import checkpointed, small_batches

MOST_WORDS = 5
# Texts are hashed together up to about this many bytes. Longer ones are cut
# where a piece ends, as no phrase goes on there.
PART_BYTES = 1 << 19
# Fingerprints that a task gathers before it adds up equal ones.
HELD_PRINTS = 4_000_000
# More bits would only make the shuffle larger: collisions are told apart later.
PRINT_BITS = 40
# Frequent fingerprints are marked in a table of so many bits (8 MB), whatever
# their number. One that is marked by chance is counted in vain and drops out.
TABLE_BITS = 26
BASE = 0x2545F4914F6CDD1D
# Capitals become small; tabs and blanks part words, and what ends a piece a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse modulo 2**64."""
    up, down = (np.full(1 << bits, b, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Part:
    """The words of some texts of one language, with a single blank after each; ``data`` ends with a line break."""

    def __init__(self, data: bytes, language: str):
        codes = np.frombuffer(data, np.uint8)
        space = (codes == 32) | (codes == 10)
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        pieces = np.cumsum(codes == 10, dtype=np.int32)
        self.piece = pieces[starts]
        # Of the blanks between two words only the first stays.
        kept = codes[~space | ~np.concatenate(([True], space[:-1]))]
        self.codes = np.where(kept == 10, np.uint8(32), kept)
        self.at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
        up, down = powers(max(1, len(self.codes)).bit_length())
        sums = np.zeros(len(self.codes) + 1, dtype=np.uint64)
        np.cumsum((self.codes + np.uint64(1)) * down[:len(self.codes)], out=sums[1:])
        self.before, self.after = sums[self.at[:-1]], sums[self.at[1:] - 1]
        self.up = up[self.at[:-1]]
        self.seed = np.uint64(xxhash.xxh64_intdigest(language.encode()))

    def __len__(self) -> int:
        return len(self.piece)

    def phrases(self, words: int) -> np.ndarray:
        """Whether a phrase of so many words starts at each word but the last ones."""
        return self.piece[words - 1:] == self.piece[:max(0, len(self) - words + 1)]

    def prints(self, at: np.ndarray, words: int) -> np.ndarray:
        """The fingerprints of the phrases of so many words that start at these."""
        x = (self.after[at + words - 1] - self.before[at]) * self.up[at] ^ self.seed
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x >> np.uint64(64 - PRINT_BITS)

    def numbered(self) -> np.ndarray:
        """A number for each word, the same for equal ones."""
        words = pa.Array.from_buffers(pa.large_binary(), len(self), [
            None, pa.py_buffer(self.at.astype(np.int64)), pa.py_buffer(self.codes)])
        return words.dictionary_encode().indices.to_numpy()


def parts(batch: pa.RecordBatch) -> Iterator[tuple[str, Part]]:
    """The texts of a batch (language, text) by language, in parts."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        data, at = (text.as_py() or b"").translate(PLAIN), 0
        while at < len(data):
            end = len(data)
            if end - at > PART_BYTES:
                end = data.rfind(b"\n", at, at + PART_BYTES) + 1 or data.find(b"\n", at + PART_BYTES) + 1 or len(data)
            held.setdefault(language, []).append(data[at:end])
            sizes[language] = sizes.get(language, 0) + end - at
            at = end
            if sizes[language] >= PART_BYTES:
                yield language, Part(b"\n".join([*held.pop(language), b""]), language)
                del sizes[language]
    for language, texts in held.items():
        yield language, Part(b"\n".join([*texts, b""]), language)


class Marked:
    """A table of bits that tells which fingerprints may be frequent."""

    def __init__(self, prints: DataFrame):
        word = F.shiftright(F.col("print").bitwiseAND((1 << TABLE_BITS) - 1), 6)
        bit = F.expr("shiftleft(1L, CAST(print & 63 AS INT))")
        # No more rows than the table has words.
        found = prints.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)
        table[found["word"].to_numpy()] = found["bits"].to_numpy()
        self.shared = prints.sparkSession.sparkContext.broadcast(table)

    def has(self, prints: np.ndarray) -> np.ndarray:
        table = self.shared.value.view(np.uint64)
        words = table[(prints & np.uint64((1 << TABLE_BITS) - 1)) >> np.uint64(6)]
        return (words >> (prints & np.uint64(63)) & np.uint64(1)).astype(bool)


def possible(part: Part, words: int, marked: list[Marked]) -> np.ndarray:
    """Where phrases of so many words start that are frequent as far as the shorter ones in them tell."""
    fits = part.phrases(words)
    if marked and words > 1:
        # ``marked`` is for phrases of 1, 2, ... words; the longest known ones tell most.
        known = min(words - 1, len(marked))
        frequent = marked[known - 1].has(part.prints(np.arange(len(part) - known + 1), known)) if len(part) >= known else fits
        for k in range(words - known + 1):
            fits = fits & frequent[k:k + len(fits)]
    return np.flatnonzero(fits)


def frequent_prints(texts: DataFrame, lengths: range, marked: list[Marked], least: int) -> DataFrame:
    """Fingerprints (print, count) of phrases that occur at least ``least`` times.

    For single words also the number of all words by language, as (language, count).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, totals = [], 0, {}

        def rows(prints: np.ndarray, counts: np.ndarray, languages: list[str] | None = None) -> pa.RecordBatch:
            missing = pa.nulls(len(counts), pa.int64() if languages else pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()) if languages else missing,
                 missing if languages else pa.array(prints.view(np.int64)), pa.array(counts, pa.int64())],
                names=["language", "print", "count"])

        for batch in batches:
            for language, part in parts(batch):
                totals[language] = totals.get(language, 0) + len(part)
                for words in lengths:
                    held.append(part.prints(possible(part, words, marked), words))
                    size += len(held[-1])
                if size >= HELD_PRINTS:
                    yield rows(*np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if held:
            yield rows(*np.unique(np.concatenate(held), return_counts=True))
        if totals and lengths[0] == 1:
            yield rows(None, np.array(list(totals.values())), list(totals))

    found = texts.mapInArrow(count, "language string, print long, count long")
    return checkpointed(found.groupBy("language", "print").agg(F.sum("count").alias("count")).where(
        (F.col("count") >= least) | F.col("print").isNull()))


def phrases_of(batch: pa.RecordBatch, marked: list[Marked]) -> pa.Table:
    """Phrases (language, phrase, words, count) of a batch of texts whose fingerprints are marked; they may repeat."""
    found = []
    for language, part in parts(batch):
        number, data = part.numbered(), part.codes.tobytes()
        for words in range(1, MOST_WORDS + 1):
            at = possible(part, words, marked[:words - 1])
            prints = part.prints(at, words)
            there = marked[words - 1].has(prints)
            at, prints = at[there], prints[there]
            _, first, group, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            first = at[first]
            # Occurrences that differ from the first one with their fingerprint are read out one by one.
            other = np.zeros(len(at), dtype=bool)
            for k in range(words):
                other |= number[at + k] != number[first[group] + k]
            count = count - np.bincount(group[other], minlength=len(first))
            start = np.concatenate([first, at[other]])
            phrases = [data[a:b] for a, b in zip(part.at[start].tolist(), (part.at[start + words] - 1).tolist(), strict=True)]
            found.append(pa.RecordBatch.from_arrays(
                [pa.array([language] * len(start), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(np.full(len(start), words, np.int32)),
                 pa.array(np.concatenate([count, np.ones(int(other.sum()), np.int64)]))],
                names=["language", "phrase", "words", "count"]))
    kinds = {"language": pa.string(), "phrase": pa.string(), "words": pa.int32(), "count": pa.int64()}
    return pa.Table.from_batches(found, pa.schema(kinds))


def frequent_phrases(texts: DataFrame, marked: list[Marked], least: int) -> DataFrame:
    """Phrases (language, phrase, words, count) that occur at least ``least`` times, counted by their text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from phrases_of(batch, marked).to_batches()

    found = texts.mapInArrow(read, "language string, phrase string, words int, count long")
    return checkpointed(found.groupBy("language", "phrase", "words").agg(F.sum("count").alias("count")).where(
        F.col("count") >= least))


def score_of(a: str, l: str, r: str, n: str) -> Column:
    """The thousandfold of a * n / (l * r), rounded down, from long columns."""
    # Seventeen digits for each factor and 38 for their products, so nothing is rounded before.
    a, l, r, n = (f"CAST({c} AS DECIMAL(17,0))" for c in (a, l, r, n))
    return F.expr(f"(1000 * ({a} * {n})) div ({l} * {r})")


def joined_words(low: Column, count: Column) -> Column:
    return F.array_join(F.slice("split", low, count), " ")


def collocations(docs: DataFrame, least_count: int = 100, most: int = 2000, absorbed_percent: int = 100, *,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to five words in each language.

    A phrase is as good as its weakest cut into two: how much more often both
    parts occur together than if they were strewn over all words (``score``, in
    thousandths). Phrases with fewer than ``least_count`` occurrences don't count,
    nor do those of which a longer one has ``absorbed_percent`` of the occurrences.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of
    the parts), n (all words of the language) and score. A null text is empty, a
    null language ``und``. No texts give no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("language"),
                        F.col(f"`{text_col}`").cast("binary").alias("text"))
    words = frequent_prints(texts, range(1, 2), [], least_count)
    totals = words.where("print IS NULL").select("language", F.col("count").alias("n"))
    marked = [Marked(words.where("print IS NOT NULL"))]
    marked.append(Marked(frequent_prints(texts, range(2, 3), marked, least_count)))
    marked += [Marked(frequent_prints(texts, range(3, MOST_WORDS + 1), marked, least_count))] * (MOST_WORDS - 2)
    known = frequent_phrases(texts, marked, least_count)

    long = known.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = long.select("language", "phrase", "words", F.col("count").alias("a"), "split", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "language", "phrase", "a", "k", joined_words(F.lit(1), F.col("k")).alias("first"),
        joined_words(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("language", F.col("phrase").alias(part), F.col("count").alias(name)), ["language", part])
    scored = cuts.join(totals, "language").withColumn("score", score_of("a", "l", "r", "n"))
    weakest = scored.groupBy("language", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))

    inner = long.where("words > 2").select("language", "count", "words", "split", F.explode(
        F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select("language", "count", "split", "size", F.explode(
            F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("low"))
    longer = inner.groupBy("language", joined_words(F.col("low"), F.col("size")).alias("phrase")).agg(
        F.max("count").alias("longer"))
    own = weakest.join(longer, ["language", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("cut.a")))
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n",
        "cut.score")
