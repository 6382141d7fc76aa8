"""Training data: pair annotated images with labels, number, shuffle and split.

Global ranks (sample ids, seeded shuffle order) are computed without a
single-partition window: rows are bucketed by the leading hex digits of a
hash, each bucket is ranked on its own, and bucket offsets come from a
running sum over the bucket counts, a table with a fixed number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.session import checkpoint_root

IMAGE_EXTENSIONS = ("png", "jpg")
SPLITS = ("train", "valid", "test")
# Leading hex digits of the hash that pick a rank bucket: 16**4 buckets.
BUCKET_DIGITS = 4


def label_path_of(path: F.Column) -> F.Column:
    """The image path with only its final extension replaced by '.txt'."""
    return F.regexp_replace(path, r"\.[^./]*$", ".txt")


def pair_images_labels(train_files: DataFrame) -> DataFrame:
    """Images (names ending '.png' or '.jpg', case-sensitive) whose label file is listed."""
    ext = paths.final_extension(F.col("path"))
    images = train_files.where(ext.isin(*IMAGE_EXTENSIONS)).select(
        F.col("path").alias("image_path"), label_path_of(F.col("path")).alias("label_path"),
        ext.alias("ext"))
    labels = train_files.select(F.col("path").alias("label_path")).distinct()
    return images.join(labels, "label_path", "left_semi").select("image_path", "label_path", "ext")


def global_rank(df: DataFrame, hash_col: F.Column, tie_col: str, out_col: str) -> DataFrame:
    """0-based rank of every row by (hash_col, tie_col), computed bucket by bucket.

    ``hash_col`` must be a hex string (such as an md5); ranks are dense and
    do not depend on partitioning or input order.
    """
    staged = df.withColumn("_h", hash_col).withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 16**BUCKET_DIGITS rows: a proven bound, safe to broadcast.
    everything = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(everything), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_h", tie_col)
    return (staged.join(F.broadcast(offsets), "_b", "inner")
            .withColumn(out_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
            .drop("_h", "_b", "_off"))


def ordered_rank(df: DataFrame, order_cols: list[str], out_col: str) -> DataFrame:
    """0-based rank of every row in the order of ``order_cols`` (unique per row).

    Rows are range-partitioned and sorted on the ordering columns, so a row's
    rank is the row count of all earlier partitions (a table with one row
    per partition) plus its position in its own partition.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Stored once: counts and ranks must see the same partitions.
    checkpoint_root(df.sparkSession)
    staged = ordered.withColumn("_p", F.spark_partition_id()).withColumn(
        "_i", F.monotonically_increasing_id()).checkpoint()
    counts = staged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_i0"))
    # One row per partition: a proven bound, safe to broadcast.
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", "_i0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (staged.join(F.broadcast(offsets), "_p", "inner")
            .withColumn(out_col, (F.col("_off") + F.col("_i") - F.col("_i0")).cast("long"))
            .drop("_p", "_i", "_i0", "_off"))


def group_rank(df: DataFrame, order_cols: list[str], is_first: F.Column, out_col: str) -> DataFrame:
    """0-based rank of every row's group in the order of ``order_cols`` (unique per row).

    ``is_first`` holds for the first row of each group. A group may span any
    number of range partitions: a row's rank is the number of groups begun in
    earlier partitions plus those begun in its own up to the row.
    """
    checkpoint_root(df.sparkSession)
    staged = df.repartitionByRange(*order_cols).withColumn("_p", F.spark_partition_id()).withColumn(
        "_first", is_first.cast("long")).checkpoint()
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven bound, safe to broadcast.
    begun = staged.groupBy("_p").agg(F.sum("_first").alias("_n")).select(
        "_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    here = Window.partitionBy("_p").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (staged.withColumn("_begun", F.sum("_first").over(here)).join(F.broadcast(begun), "_p", "inner")
            .withColumn(out_col, F.col("_off") + F.col("_begun") - 1).drop("_p", "_first", "_begun", "_off"))


def assign_sample_ids(pairs: DataFrame) -> DataFrame:
    """Dense sample ids from 0, ordered by a hash of the image path, then the path."""
    ranked = global_rank(pairs, F.md5(F.col("image_path")), "image_path", "sample_id")
    return ranked.select("sample_id", *[c for c in pairs.columns])


def shuffle_samples(samples: DataFrame, seed: int) -> DataFrame:
    """shuffle_rank from 0 by a seeded hash of the image path; ties by path."""
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("image_path")))
    return global_rank(samples, key, "image_path", "shuffle_rank")


def check_ratios(train_ratio: float, valid_ratio: float) -> None:
    for name, r in (("train_ratio", train_ratio), ("valid_ratio", valid_ratio)):
        if not (isinstance(r, (int, float)) and 0.0 <= float(r) <= 1.0) or math.isnan(float(r)):
            raise ValueError(f"{name} must be between 0 and 1, got {r!r}")


def split_sizes(n: int, train_ratio: float, valid_ratio: float) -> tuple[int, int, int]:
    """Exact split sizes: floor of n times each ratio in doubles, cut short at n."""
    check_ratios(train_ratio, valid_ratio)
    train_n = min(n, math.floor(float(n) * float(train_ratio)))
    valid_n = min(n - train_n, math.floor(float(n) * float(valid_ratio)))
    return train_n, valid_n, n - train_n - valid_n


def split_dataset(ranked: DataFrame, train_ratio: float, valid_ratio: float) -> DataFrame:
    """train, valid and test sets of exact size by shuffle rank, each numbered from 0.

    The sample count is one number brought to the driver; the split itself is
    a column expression over the ranks.
    """
    check_ratios(train_ratio, valid_ratio)
    n = ranked.count()
    train_n, valid_n, _ = split_sizes(n, train_ratio, valid_ratio)
    r = F.col("shuffle_rank")
    split = (F.when(r < train_n, F.lit("train"))
             .when(r < train_n + valid_n, F.lit("valid")).otherwise(F.lit("test")))
    first = (F.when(r < train_n, F.lit(0))
             .when(r < train_n + valid_n, F.lit(train_n)).otherwise(F.lit(train_n + valid_n)))
    return ranked.select("*", split.alias("split"), (r - first).cast("long").alias("split_idx"))


def prepare_training_data(train_files: DataFrame, train_ratio: float, valid_ratio: float,
                          seed: int) -> DataFrame:
    """Pair, number, shuffle and split the annotated images."""
    check_ratios(train_ratio, valid_ratio)
    samples = assign_sample_ids(pair_images_labels(train_files))
    split = split_dataset(shuffle_samples(samples, seed), train_ratio, valid_ratio)
    return split.select("sample_id", "image_path", "label_path", "ext", "split", "split_idx")


def split_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLITS], "split string")


def dataset_counts(samples: DataFrame) -> DataFrame:
    """Samples per split and in total; an empty split counts 0."""
    spark = samples.sparkSession
    per = samples.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    full = split_names(spark).join(per, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    total = full.agg(F.sum("n").cast("long").alias("n")).select(F.lit("total").alias("split"), "n")
    return full.unionByName(total)
