"""The archive's stored tables, read with declared schemas.

An archive root holds one Parquet dataset per listing: the scan inbox
(``page_files``), detector label files (``detect_files``), structure model
files (``structure_files``), OCR reads (``ocr_reads``), the page result
folders (``page_dirs``), the scans kept in them (``origin_files``), an annotated training tree (``train_files``) and
the part-name glossary (``term_map``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    "page_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "detect_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "structure_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "ocr_reads": T.StructType([
        T.StructField("cell_path", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("texts", T.ArrayType(T.StringType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
        T.StructField("read_at", T.TimestampType()),
    ]),
    "page_dirs": T.StructType([
        T.StructField("dir_path", T.StringType()),
        T.StructField("page_id", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("ocr_done", T.BooleanType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "train_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "origin_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "term_map": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("translation", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored listing of the archive at ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Archive:
    """Lazy access to the stored tables of one archive root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def page_files(self) -> DataFrame:
        return self.table("page_files")

    @property
    def detect_files(self) -> DataFrame:
        return self.table("detect_files")

    @property
    def structure_files(self) -> DataFrame:
        return self.table("structure_files")

    @property
    def ocr_reads(self) -> DataFrame:
        return self.table("ocr_reads")

    @property
    def page_dirs(self) -> DataFrame:
        return self.table("page_dirs")

    @property
    def train_files(self) -> DataFrame:
        return self.table("train_files")

    @property
    def origin_files(self) -> DataFrame:
        return self.table("origin_files")

    @property
    def term_map(self) -> DataFrame:
        return self.table("term_map")
