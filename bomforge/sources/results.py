"""Results folders as the recognition stages leave them: one folder per page.

``results/<batch>/<page_id>/`` holds ``detect/labels.txt``, the scan beside it as
``detect/origin.png`` or ``.jpg``, and ``recognize/<table name>/recognized.csv`` for
each table. The functions here list such a tree in the same form as an archive's
stored listings, so every other job takes either.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELS = r"^results/[^/]+/[^/]+/detect/labels\.txt$"
STRUCTURES = r"^results/[^/]+/[^/]+/recognize/[^/]+/recognized\.csv$"
ORIGINS = r"^results/[^/]+/[^/]+/detect/origin\.(png|jpg)$"
# Files that a task returns at once.
BATCH_ROWS = 256
BATCH_BYTES = 4 << 20


def files_below(spark: SparkSession, root: str, below: str, names: str) -> DataFrame:
    """path (relative to ``root``), content, modified_at and size_bytes of the files in a folder tree.

    ``names`` is a glob for file names; files with other names aren't opened. Hidden
    files and those in hidden folders are left out unless they are empty. Only the
    folders right below ``below`` are listed here; tasks list the rest and open the
    files, so the driver never holds a list of files.
    """
    root = root.rstrip("/")
    local = re.sub("^file:(//)?(?=/)", "", root)
    glob = re.sub(r"\{(.*?)\}", lambda m: f"({m[1].replace(',', '|')})", names.replace(".", r"\.").replace("*", ".*"))

    def listed(path: str, recursive: bool) -> tuple[pa.fs.FileSystem, list[tuple[str, pa.fs.FileInfo]]]:
        """What is in a folder, with paths relative to ``root``."""
        system, top = (pa.fs.LocalFileSystem(), local) if local.startswith("/") else pa.fs.FileSystem.from_uri(root)
        found = system.get_file_info(pa.fs.FileSelector(f"{top}/{path}", recursive=recursive))
        return system, [(f.path[len(top) + 1:], f) for f in found]

    def folders_in(path: str) -> list[str]:
        return [inside for inside, f in listed(path, False)[1] if f.type == pa.fs.FileType.Directory]

    def subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                inner = folders_in(folder)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([folder, *inner]), pa.array([False] + [True] * len(inner))], names=["folder", "whole"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = pa.string(), pa.binary(), pa.timestamp("us", "UTC"), pa.int64()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              names=["path", "content", "modified_at", "size_bytes"])

        rows, size = [], 0
        for batch in batches:
            for folder, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, found = listed(folder, whole)
                for path, f in found:
                    hidden = re.search(r"/(\.|_[^/=]*(/|$))", path[len(below):])
                    if f.type != pa.fs.FileType.File or not re.fullmatch(glob, f.base_name) or (f.size and hidden):
                        continue
                    content = b""
                    if f.size:
                        with system.open_input_stream(f.path) as data:
                            content = data.read()
                    rows.append((path, content, f.mtime, f.size))
                    size += len(content)
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    tops = spark.createDataFrame([(f,) for f in folders_in(below)], "folder string").mapInArrow(
        subfolders, "folder string, whole boolean")
    # A folder's name says nothing of its files' size, so folders are dealt out evenly rather than by bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tops.union(spark.createDataFrame([(below, False)], tops.schema)).repartition(tasks).mapInArrow(
        read, "path string, content binary, modified_at timestamp, size_bytes long")


def text_files(spark: SparkSession, root: str, names: str, pattern: str) -> DataFrame:
    return files_below(spark, root, "results", names).where(F.col("path").rlike(pattern)).select(
        "path", F.col("content").cast("string").alias("body"), F.col("modified_at").alias("written_at"))


def label_files(spark: SparkSession, root: str) -> DataFrame:
    """The detector's label files, like an archive's ``detect_files``."""
    return text_files(spark, root, "labels.txt", LABELS)


def structure_files(spark: SparkSession, root: str) -> DataFrame:
    """The structure model's box files, like an archive's ``structure_files``."""
    return text_files(spark, root, "recognized.csv", STRUCTURES)


def origin_files(spark: SparkSession, root: str) -> DataFrame:
    """The scans kept beside the detections, like an archive's ``origin_files``."""
    return files_below(spark, root, "results", "origin.{png,jpg}").where(F.col("path").rlike(ORIGINS)).select(
        "path", "content", F.col("modified_at").alias("written_at"))
