"""Mix sources to target weights, with DataFrame operations only.

A source's documents are taken in the order of a hash of their id, up to a
threshold at which the words taken reach its target. The threshold comes from
histograms of words by source and hash bucket: the first finds the bucket in
which the target is reached, the next ones divide only that bucket. Nothing is
sorted, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomforge.llm.storage import checkpointed
from bomforge.operators.glossary import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
# The hash has LEVELS times this many bits; each histogram divides by as many.
BUCKET_BITS = 14
LEVELS = 2
# The words still missing at the threshold are made up from documents at most
# this fraction of them in size, by the same search, and so on.
SMALLER = 4
GAP_ROUNDS = 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Target words for each source, from (key, source, source_size), one row a source.

    Sources in code-point order, null last, get the weights in turn. They share
    the words of all sources by weight, but none gets more than ``most_copies``
    times its own; what is cut goes to the others by weight.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int")))
    # Sources reach their limit in this order as the words for each unit of
    # weight rise; what the sources before it leave is shared by the others.
    full = F.col("source_size") * F.lit(float(most_copies))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total, weight = (F.sum(c).over(Window.partitionBy(F.lit(0))) for c in ("source_size", "weight"))
    unit = (total - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / (
        weight - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = weighed.select("key", "source", "source_size", "weight", full.alias("full"), unit.alias("unit"))
    # The first source that stays below its limit sets the unit for all after it.
    level = F.max(F.when(F.col("unit") * F.col("weight") < F.col("full"), F.col("unit"))).over(
        Window.partitionBy(F.lit(0)))
    return shared.select("key", "source_size", F.least(
        "full", F.coalesce(level * F.col("weight"), F.col("full"))).alias("target"))


def thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its documents' words stay within its budget.

    ``docs`` has key (the source), size and hash; ``budgets`` has key and budget.
    Returns key, below (the threshold) and used (the words under it).
    """
    zero = F.lit(0).cast("long")
    found = budgets.select("key", "budget", zero.alias("below"), zero.alias("used"))
    for shift in range(BUCKET_BITS * (LEVELS - 1), -1, -BUCKET_BITS):
        inside = docs.join(bounded_broadcast(found.select("key", "below")), "key")
        if shift < BUCKET_BITS * (LEVELS - 1):
            upper = shift + BUCKET_BITS
            inside = inside.where(F.shiftright("hash", upper) == F.shiftright("below", upper))
        sums = inside.groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        # At most 2 ** BUCKET_BITS rows a source.
        upto = F.col("used") + F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        fits = F.col("upto") <= F.col("budget")
        cut = sums.join(bounded_broadcast(found), "key").withColumn("upto", upto).groupBy("key").agg(
            # The first bucket that goes over the budget is divided further; if
            # none does, the threshold lies behind the last.
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("boundary"),
            F.max(F.when(fits, F.col("upto"))).alias("reached"))
        found = checkpointed(found.join(cut, "key", "left").select(
            "key", "budget", F.coalesce(F.shiftleft("boundary", shift), "below").alias("below"),
            F.coalesce("reached", "used").alias("used")))
    return found.select("key", "below", "used")


def measured(id_: Column, text: Column, source: Column) -> list[Column]:
    """A document's size in words, its source, the source's key and the hash that orders the document."""
    source = source.cast("string")
    return [word_count(text).alias("size"), source.alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
            F.shiftrightunsigned(F.xxhash64(id_, F.lit("mix")), 64 - BUCKET_BITS * LEVELS).alias("hash")]


def plan(sized: DataFrame, weights: tuple[float, ...], most_copies: int) -> tuple[DataFrame, Column]:
    """The mix of documents given as key, source, size and hash.

    Returns one row for each source, with its source_size, target and thresholds,
    and how many copies of a document joined with its source's row are taken.
    The sources are ranked in one task.
    """
    sizes = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    cuts = checkpointed(source_targets(sizes, weights, most_copies).withColumn("whole", whole)
                        .withColumn("gap0", F.col("target") - F.col("whole") * F.col("source_size")))
    extra = F.lit(False)
    for k in range(1 + GAP_ROUNDS):
        fits = F.col("size") * (SMALLER if k else 1) <= F.col(f"gap{k}")
        left = sized.join(bounded_broadcast(cuts), "key").where(~extra & fits).select("key", "size", "hash")
        cut = thresholds(left, cuts.select("key", F.col(f"gap{k}").alias("budget")))
        cuts = checkpointed(cuts.join(cut.withColumnRenamed("below", f"below{k}"), "key").withColumn(
            f"gap{k + 1}", F.col(f"gap{k}") - F.col("used")).drop("used"))
        extra = extra | (fits & (F.col("hash") < F.col(f"below{k}")))
    return cuts, F.least(F.col("whole") + extra.cast("long"), F.lit(most_copies))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0,), most_copies: int = 3, *, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, so that the sources meet their target words.

    Returns one row for each row of ``docs``: id, size (words), source_size and
    target (of its source), and copies. A source's documents are all taken as
    often as its target holds the source whole; what then remains is made up by
    one more copy of some. Documents without words have size 0. Rows with equal
    ids are taken alike.
    """
    id_, text, source = (F.col(f"`{c}`") for c in (id_col, text_col, source_col))
    sized = checkpointed(docs.select(id_.alias("id"), *measured(id_, text, source)))
    cuts, copies = plan(sized, weights, most_copies)
    return sized.drop("source").join(bounded_broadcast(cuts), "key").select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0,), most_copies: int = 3, *,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it.

    Texts are read twice, to plan the mix and to pick from it, but never shuffled.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *measured(*[F.col(f"`{c}`") for c in (id_col, text_col, source_col)]))
    sized = checkpointed(rows.drop("row"))
    cuts, copies = plan(sized, weights, most_copies)
    return rows.drop("source").join(bounded_broadcast(cuts), "key").select(
        "row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*")
