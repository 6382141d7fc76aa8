"""Group the words of a corpus that are one edit apart.

Of two such words the longer one is cut into two disjoint chunks. An edit damages
one of them; the other is found among the positional grams of the second word, at
the same place or one place earlier. So equal chunks bring together all pairs
that are one edit apart, and only those are verified.

Where many words share a chunk, the damaged part is cut into two again and the
sound half joins the chunk, until few enough words agree. Cut down to a single
character, all words that still agree are one edit apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomforge.llm.groups import with_sums
from bomforge.llm.storage import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words that share a chunk are compared if there are no more pairs than this.
MOST_PAIRS = 1024


def word_counts(docs: DataFrame, *, text_col: str = "text", pattern: str = LETTERS, least_chars: int = 5,
                least_count: int = 3) -> DataFrame:
    """The words (runs of ``pattern``, A-Z lower-cased) of all texts and how often each occurs, as (word, n).

    Words with fewer characters or occurrences are left out. A null text has none.
    """
    lower = F.translate(F.col(f"`{text_col}`"), CAPITALS, CAPITALS.lower())
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(pattern), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def sound_part(low: Column, high: Column, shift: Column) -> Column:
    """What is left of a word without its damaged part, which ends ``shift`` places earlier than in the longer word."""
    return F.concat(F.expr("substring(word, 1, low)"), F.lit("\0"), F.substr("word", high - shift + 1))


def keyed(words: DataFrame, damaged: Column) -> DataFrame:
    """One row for each word and damaged part (low, high), with the chunk that is sound as its key.

    ``shift`` is 0 for a word that may be the longer one or of equal length, and 1
    for one that may be a character shorter than the word the parts refer to.
    """
    parts = words.select("word", "n", "chars", "shift", F.inline(damaged))
    return parts.withColumn("key", sound_part(F.col("low"), F.col("high"), F.col("shift")))


def halves(low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(F.struct(low.alias("low"), middle.alias("high")), F.struct(middle.alias("low"), high.alias("high")))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of different words that differ by one inserted, deleted or replaced character, each once.

    ``words`` has unique words and their counts, as (word, n). Returns (a, a_n,
    b, b_n); ``a`` is not shorter than ``b``.
    """
    # ``chars`` is the length of the word that is cut.
    both = words.where("word != ''").select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")).withColumn(
        "chars", F.length("word") + F.col("shift"))
    group = ["chars", "low", "high", "key"]
    left, pairs = checkpointed(keyed(both, halves(F.lit(0), F.col("chars")))), None
    while not left.isEmpty():
        whole = F.col("shift") == 0
        counted = checkpointed(with_sums(left.where("low < high"), group, ["word", "shift"], {
            "whole": whole.cast("long"), "shorter": (~whole).cast("long")}).where(F.col("whole") + F.col("shorter") > 1))
        small = (F.col("whole") * (F.col("whole") + F.col("shorter")) <= MOST_PAIRS) | (F.col("high") - F.col("low") == 1)
        one = F.struct("word", "n")
        groups = counted.where(small & (F.col("whole") > 0)).groupBy(*group).agg(
            F.collect_list(F.when(whole, one)).alias("a"), F.collect_list(one).alias("b"))
        found = groups.select("high", F.explode("a").alias("a"), "b").select("high", "a", F.explode("b").alias("b")).select(
            "high", F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))
        # Pairs of equal length are met both ways round. A pair may agree in both
        # chunks; the part in which it first differs is the one that counts.
        once = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
        differs = F.expr("substring(a, 1, high) != substring(b, 1, high)")
        found = checkpointed(found.where(once & differs & (F.levenshtein("a", "b", 1) == 1)).drop("high"))
        pairs = pairs.union(found) if pairs else found
        crowded = counted.where(~small & (F.col("whole") > 0))
        left = checkpointed(keyed(crowded.select(
            "word", "n", "chars", "shift", halves(F.col("low"), F.col("high")).alias("parts")), F.col("parts")))
    return pairs if pairs else words.select(
        F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("word").alias("b"), F.col("n").alias("b_n")).limit(0)


def with_roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to, as (word, root), from words and their forms.

    Every round doubles the steps followed. Forms must not lead in a circle.
    """
    found = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = checkpointed(found.join(onward, "root", "left"))
        if stepped.where("_next IS NOT NULL").isEmpty():
            return found
        found = stepped.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """Each word's usual form: the most frequent word one edit away, if it is ``least_ratio`` times as frequent.

    ``words`` has unique words and their counts, as (word, n). Returns word, form
    (null if none), root (the word that forms lead to in the end, or the word
    itself), n, n_near (words one edit away) and form_n. Of equally frequent words
    the first in code-point order is the form. ``least_ratio`` must be above 1.
    """
    words = checkpointed(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")))
    ways = F.array(*[F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.struct(
        (-F.col(f"{y}_n")).alias("less"), F.col(y).alias("near")).alias("near")) for x, y in ("ab", "ba")])
    best = near_pairs(words).select(F.inline(ways)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.less") >= least_ratio * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = with_roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
