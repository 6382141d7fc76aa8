"""Grids and page outcomes kept current while OCR reads arrive as a stream.

Reads may arrive in any order and any batch sizes; a rerun may supersede a
cell's read weeks later, and exact repeats occur. No read may be dropped for
lateness, so there is no watermark: the current read of each cell is kept in
Spark's state store by a streaming aggregation (the maximum of
``(read_at, run_id, ...)`` per cell, which is order-free and idempotent), and
each micro-batch emits the cells whose current read changed.

Each micro-batch then updates a merge-on-read store under one folder:

- ``cells/epoch=<e>``: cells whose current read changed in micro-batch e;
- ``snapshot/epoch=<e>``: every cell's latest version as of epoch e, written
  every so many epochs so that reads take the snapshot and later epochs only;
- ``grids/epoch=<e>``: the full grids of the tables those cells belong to,
  rebuilt from the latest version of every cell of those tables;
- ``tables/epoch=<e>``: the tables rebuilt in micro-batch e;
- ``status/epoch=<e>``: (page outcomes only) outcomes of the pages touched.

A table's or page's current value is the one of its latest epoch. Every
epoch folder is written with overwrite, so a micro-batch replayed after a
failure replaces its own output and never repeats it; the query's checkpoint
records which reads were taken, so a restart neither loses nor repeats reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.operators import grid
from bomforge.sources.archive import SCHEMAS

CELL_KEY = ["page_id", "det_idx", "row_idx", "col_idx"]
TK = ["page_id", "det_idx"]
# Stored cells are partitioned by a hash bucket of their page, so a
# micro-batch reads back only the buckets of the pages it touched.
BUCKETS = 64


def page_bucket(page_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(page_id), F.lit(BUCKETS)).cast("int")
READ_COLUMNS = ("cell_path", "run_id", "texts", "scores", "error", "read_at")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_reads_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None
                      ) -> DataFrame:
    """OCR reads at ``path`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["ocr_reads"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def current_cell_updates(reads: DataFrame) -> DataFrame:
    """Streaming aggregation: the current read of every cell, keyed like ``grid.current_reads``.

    The struct order (read_at, run_id, texts, error, ...) makes the maximum the
    latest read, then the highest run, exactly as in the batch rule.
    """
    parts = paths.cell_path_parts(F.col("cell_path"))
    parsed = reads.select("*", *[parts[c].alias(c) for c in ("batch", "table_name", *CELL_KEY)])
    parsed = parsed.where(F.col("page_id").isNotNull() & F.col("det_idx").isNotNull()
                          & F.col("row_idx").isNotNull() & F.col("col_idx").isNotNull())
    latest = F.max(F.struct("read_at", "run_id", "texts", "error", "batch", "table_name",
                            "cell_path", "scores")).alias("cur")
    return parsed.groupBy(*CELL_KEY).agg(latest)


def cells_as_reads(cells: DataFrame) -> DataFrame:
    """Stored current cells in the shape of ``ocr_reads`` (one read per cell)."""
    return cells.select(*[F.col(f"cur.{c}").alias(c) for c in READ_COLUMNS])


def cell_texts(cells: DataFrame) -> DataFrame:
    """Stored current cells with their texts, as ``grid.assemble_cell_text`` gives them for reads."""
    current = cells.select(*CELL_KEY, *[f"cur.{c}" for c in ("batch", "table_name", "run_id", "texts", "error")])
    return grid.cells_from_current(current.withColumn("failed", F.col("texts").isNull()))


class CellStore:
    """The merge-on-read store of one streaming maintenance job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, kind: str) -> DataFrame | None:
        path = f"{self.root}/{kind}"
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        return self.spark.read.option("basePath", path).parquet(path)

    def _snapshot_epoch(self) -> int | None:
        """Epoch of the newest complete snapshot of the cells, if any."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshot")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        done = [st.getPath().getName() for st in fs.listStatus(p)]
        epochs = [int(n.split("=", 1)[1]) for n in done if n.startswith("epoch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/snapshot/{n}/_SUCCESS"))]
        return max(epochs) if epochs else None

    def compact(self, epoch: int) -> None:
        """Write the latest version of every cell as the snapshot of ``epoch``.

        Later reads take the newest snapshot plus only the epochs after it;
        nothing is deleted, so older folders can be removed by the operator.
        """
        latest = self.latest_cells().withColumn("bucket", page_bucket(F.col("page_id")))
        (latest.write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/snapshot/epoch={epoch}"))

    def latest_cells(self, keys: DataFrame | None = None) -> DataFrame:
        """The latest version of every stored cell, optionally only those matching ``keys``
        (a DataFrame of page_id, or of page_id and det_idx).

        Only the buckets of those pages are read: the bucket numbers (at most
        ``BUCKETS`` values) are fetched first and prune the store's partitions.
        """
        cells = self._read("cells").select(*CELL_KEY, "cur", "bucket", "epoch")
        snap = self._snapshot_epoch()
        if snap is not None:
            base = self.spark.read.parquet(f"{self.root}/snapshot/epoch={snap}")
            cells = cells.where(F.col("epoch") > F.lit(snap)).unionByName(
                base.select(*CELL_KEY, "cur", "bucket", F.lit(snap).alias("epoch")))
        if keys is not None:
            keyed = keys.withColumn("bucket", page_bucket(F.col("page_id")))
            buckets = [r.bucket for r in keyed.select("bucket").distinct().collect()]
            cells = cells.where(F.col("bucket").isin(buckets)).join(
                keyed, ["bucket", *keys.columns], "left_semi")
        return cells.groupBy(*CELL_KEY).agg(F.max("cur").alias("cur"))

    def with_earlier(self, changed: DataFrame, epoch: int, keys: DataFrame) -> DataFrame:
        """The latest version of every cell of the pages or tables in ``keys``, which hold all cells ``changed`` in ``epoch``.

        In the store's first micro-batch, often a whole archive, those are the changed cells.
        """
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/cells")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if [st.getPath().getName() for st in fs.listStatus(p)] == [f"epoch={epoch}"]:
            return changed
        return self.latest_cells(keys)

    def write_epoch(self, kind: str, df: DataFrame, epoch: int) -> DataFrame:
        """Write ``df`` as the ``kind`` output of one epoch and read it back."""
        path = f"{self.root}/{kind}/epoch={epoch}"
        writer = df.write.mode("overwrite")
        if kind == "cells":
            df = df.withColumn("bucket", page_bucket(F.col("page_id")))
            writer = df.write.mode("overwrite").partitionBy("bucket")
        writer.parquet(path)
        return self.spark.read.parquet(path).drop("bucket")

    def latest_by_epoch(self, kind: str, keys: list[str], index: str) -> DataFrame | None:
        """Rows of ``kind`` whose key's latest epoch is theirs, per the ``index`` record."""
        record, rows = self._read(index), self._read(kind)
        if record is None or rows is None:
            return None
        last = record.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
        return rows.join(last, [*keys, "epoch"], "inner").drop("epoch")


def update_grids(store: CellStore, changed: DataFrame, epoch: int) -> None:
    """Rebuild and store the grids of the tables whose cells changed in this epoch."""
    touched = changed.select(*TK).distinct()
    cells = cell_texts(store.with_earlier(changed, epoch, touched))
    grids = grid.grids_from_cells(cells).select(*TK, "table_name", "row_idx", "cells")
    store.write_epoch("grids", grids, epoch)
    # Last, so that a reader finds the old grids until the new ones are there.
    store.write_epoch("tables", touched, epoch)


def run_stream(reads: DataFrame, store: CellStore, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None], available_now: bool = True,
               compact_every: int = 50):
    """Start the maintenance stream.

    Each micro-batch's changed cells are computed once, stored as that epoch's
    cells, and read back for ``on_batch(changed_cells, epoch)``. Every
    ``compact_every`` epochs the cells are compacted into a snapshot.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        changed = store.write_epoch("cells", batch, epoch)
        if changed.isEmpty():
            return
        on_batch(changed, epoch)
        if compact_every and epoch % compact_every == compact_every - 1:
            store.compact(epoch)

    writer = (current_cell_updates(reads).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def maintain_grids(reads: DataFrame, root: str, available_now: bool = True,
                   compact_every: int = 50):
    """Start a stream that keeps every table's grid current under ``root``."""
    store = CellStore(reads.sparkSession, root)
    return run_stream(reads, store, f"{store.root}/_checkpoint",
                      lambda batch, epoch: update_grids(store, batch, epoch), available_now,
                      compact_every)


def current_grids(spark: SparkSession, root: str) -> DataFrame:
    """Every table's grid as maintained so far."""
    store = CellStore(spark, root)
    grids = store.latest_by_epoch("grids", TK, "tables")
    if grids is None:
        return spark.createDataFrame(
            [], "page_id string, det_idx int, table_name string, row_idx int, cells array<string>")
    return grids.select(*TK, "table_name", "row_idx", "cells")
