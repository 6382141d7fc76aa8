"""From raw documents to packed training sequences.

Documents of poor quality go first, then all but one of each group of near
copies, then passages that recur across the rest. What remains is mixed to the
sources' weights and packed. Each stage's result is stored before the next one
starts. A run that is given a folder of its own keeps the results there, and when
started again goes on after the last finished stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.llm import mixing, packing, quality, queries, repeats, simhash
from bomforge.session import work_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones doesn't reject."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "score"
    while score in docs.columns:
        score += "_"
    return quality.score(docs, model, out_col=score).where(F.col(f"`{score}`") >= queries.GOOD_QUALITY).drop(score)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.one_of_each(docs, words_per_shingle=4, distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less the passages of 200 bytes that recur; one that has no other text stays, empty."""
    found = repeats.without_repeats(docs, length=200).select("doc_id", "text", "rest.*")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most_copies=3)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("good quality", good_quality),
    ("without near copies", without_near_copies),
    ("without repeated passages", without_repeated_passages),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def finished(spark: SparkSession, folder: str) -> DataFrame | None:
    """A stored result, or None if it wasn't written to its end; the note beside it is written last."""
    try:
        spark.read.parquet(f"{folder}-finished").count()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.parquet(folder)


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Stage ``n`` is kept in ``<out>/<n>-<name>``, with ``out`` a folder that all
    executors share: ``<out>/4-mixed-sources`` has the texts that the returned
    places refer to. Use a new folder for other documents. Without ``out`` the
    results go to a new folder under the checkpoint folder.
    """
    out = out or work_folder(spark, "corpus")
    docs = queries.documents(spark, folder)
    for number, (name, stage) in enumerate(STAGES, 1):
        target = f"{out}/{number}-{name.replace(' ', '-')}"
        done = finished(spark, target)
        if done is None:
            result = stage(spark, docs, folder)
            result.write.mode("overwrite").option("compression", "zstd").parquet(target)
            spark.range(1).write.mode("overwrite").parquet(f"{target}-finished")
            done = spark.read.schema(result.schema).parquet(target)
        docs = done
    return docs
