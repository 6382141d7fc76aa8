"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomforge.session import checkpoint_root, work_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once into the checkpoint folder, its lineage cut.

    For narrow rows such as ids, counts and links. A lost executor rereads them
    and recomputes nothing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as compressed Parquet to a new folder under the checkpoint folder.

    For wide tables that later steps read a few columns of.
    """
    folder = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Texts differ in length by orders of magnitude, so rows alone don't bound a batch.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """From now on, hand this session's Python workers at most ``BATCH_ROWS`` rows at a time.

    A smaller setting stays. Whole texts would otherwise be held by the thousand,
    in the worker and again beside the executor's heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
