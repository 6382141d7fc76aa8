"""Page outcomes kept current while OCR reads arrive as a stream.

The stream maintains each cell's current read (see ``current_cells``). Every
micro-batch recomputes the outcome of each page with a changed cell from the
latest version of all of that page's cells, and stores it under its epoch;
a page's outcome is the one of its latest epoch. Before the first read, every
listed page has the outcome it has with no reads at all (epoch -1), so pages
that never receive a read are reported too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.operators.grid import assemble_cell_text
from bomforge.plans.bom import BomBuild
from bomforge.sources.archive import SCHEMAS
from bomforge.streaming.current_cells import CellStore, cell_texts, run_stream

BASELINE_EPOCH = -1
STATUS_COLUMNS = ("page_id", "status", "type2_status", "n_lines")


def _statuses(page_dirs: DataFrame, detect_files: DataFrame, cells: DataFrame,
              term_map: DataFrame, pages: DataFrame | None) -> DataFrame:
    if pages is not None:
        page_dirs = page_dirs.join(pages, "page_id", "left_semi")
        detect_files = (detect_files.withColumn("page_id", paths.result_page(F.col("path")))
                        .join(pages, "page_id", "left_semi").drop("page_id"))
    return BomBuild(page_dirs, detect_files, None, term_map, cells=cells).page_status.select(*STATUS_COLUMNS)


def maintain_page_status(reads: DataFrame, root: str, page_dirs: DataFrame,
                         detect_files: DataFrame, term_map: DataFrame,
                         available_now: bool = True, compact_every: int = 50):
    """Start a stream that keeps every listed page's outcome current under ``root``."""
    spark = reads.sparkSession
    store = CellStore(spark, root)
    if store.latest_by_epoch("status", ["page_id"], "pages") is None:
        no_cells = assemble_cell_text(spark.createDataFrame([], SCHEMAS["ocr_reads"]))
        base = store.write_epoch("status", _statuses(page_dirs, detect_files, no_cells, term_map,
                                                     None), BASELINE_EPOCH)
        store.write_epoch("pages", base.select("page_id"), BASELINE_EPOCH)

    def update(changed: DataFrame, epoch: int) -> None:
        pages = changed.select("page_id").distinct()
        current = cell_texts(store.with_earlier(changed, epoch, pages))
        store.write_epoch("status", _statuses(page_dirs, detect_files, current, term_map, pages),
                          epoch)
        # Last, so that a reader finds the old outcomes until the new ones are there.
        store.write_epoch("pages", pages, epoch)

    return run_stream(reads, store, f"{store.root}/_checkpoint", update, available_now,
                      compact_every)


def current_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Every listed page's outcome as maintained so far."""
    status = CellStore(spark, root).latest_by_epoch("status", ["page_id"], "pages")
    return status.select(*STATUS_COLUMNS)
