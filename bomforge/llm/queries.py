"""The corpus jobs, each over the tables of one folder.

Every function takes a session and a folder with ``documents.parquet`` and its
sibling tables, reads the columns it needs of all rows, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.llm import chat, hosts, merkle, mixing, packing, phrases, quality, repeats, shards, simhash, urls, vectors
from bomforge.session import work_folder

SEQUENCE_TOKENS = 2048
# Hosts, paths and verdicts that pages are judged by.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Documents scored below this are rejected.
GOOD_QUALITY = 0.3


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as possible."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(documents(spark, folder), words_per_shingle=4, distance=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix(documents(spark, folder), weights=(5, 2, 1), most_copies=3)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of 200 bytes that recur anywhere are gone."""
    return repeats.without_repeats(documents(spark, folder), length=200).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learnt from the labelled ones outside one of five folds."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(quality.fold(F.col("doc_id")) != 0)
    scored = quality.score(docs.select("doc_id", "text"), quality.train(docs, labels))
    return scored.select("doc_id", F.coalesce(quality.fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, and how alike they are."""
    return merkle.compare_edited(documents(spark, folder)).drop("edits")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.98)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where each sequence of token ids lies in shards written in training order."""
    return shards.write_in_training_order(
        documents(spark, folder), tokenizer_file(), work_folder(spark, "shards"), SEQUENCE_TOKENS, key=1)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their roles repaired at the least cost, ready to be put together as text."""
    return chat.format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))


def documents_by_host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, judged more strictly where most of their source fails."""
    return hosts.judge_documents(documents(spark, folder)).drop("host")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.collocations(documents(spark, folder), least_count=100, most=2000)
