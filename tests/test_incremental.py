"""Incremental and streaming maintenance equals the batch build; pending work per page.

The archive rows built here are made up for the tests; the equality tests
run over the sf0.001 tables under TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import random
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from bomforge import jobs
from bomforge.plans import resume, upsert
from bomforge.plans.bom import BomBuild
from bomforge.sources.archive import SCHEMAS, Archive
from bomforge.streaming import current_cells
from bomforge.streaming import page_status as stream_status
from tests.conftest import T0, detect_files_df, ocr_reads_df, page_dirs_df, reads_of_grid


def rows_of(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


def same(a, b, cols):
    assert rows_of(a, cols) == rows_of(b, cols)


@pytest.fixture(scope="module")
def archive(data_dir):
    return os.path.join(data_dir, "sf0.001")


def split_reads(spark, root, n_files, folder):
    """Write the archive's reads as ``n_files`` Parquet files in a shuffled row order.

    Returns the file paths; the files lie under ``folder``/staging and are
    moved into ``folder`` by the caller when they should arrive.
    """
    reads = Archive(spark, root).ocr_reads.collect()
    random.Random(7).shuffle(reads)
    size = len(reads) // n_files + 1
    files = []
    for i in range(n_files):
        part = reads[i * size:(i + 1) * size]
        out = f"{folder}/staging/part-{i:03d}"
        spark.createDataFrame(part, SCHEMAS["ocr_reads"]).coalesce(1).write.parquet(out)
        [name] = [n for n in os.listdir(out) if n.endswith(".parquet")]
        files.append(f"{out}/{name}")
    return files


def arrive(files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        os.rename(f, f"{folder}/{os.path.basename(os.path.dirname(f))}.parquet")


def test_upsert_equals_batch_build(spark, archive):
    a = Archive(spark, archive)
    store = tempfile.mkdtemp(prefix="upsert-")
    got = upsert.upsert_by_month(store, a.page_dirs, a.detect_files, a.ocr_reads, a.term_map)
    want = BomBuild(a.page_dirs, a.detect_files, a.ocr_reads, a.term_map).bom_lines
    same(got, want, list(upsert.UPSERT_COLUMNS))
    # Every increment left a page record; pages point at one increment each.
    pages = spark.read.parquet(f"{store}/pages/version=0")
    assert pages.groupBy("page_id").count().where("count > 1").count() == 0


def test_stream_grids_survive_restart(spark, archive):
    folder = tempfile.mkdtemp(prefix="reads-")
    inbox = f"{folder}/inbox"
    parts = split_reads(spark, archive, 4, folder)
    store = tempfile.mkdtemp(prefix="grid-stream-")
    # The first two files arrive, the stream stops, then the rest arrive.
    taken = []
    for step, files in enumerate((parts[:2], parts[2:])):
        arrive(files, inbox)
        reads = current_cells.read_reads_stream(spark, inbox, files_per_trigger=1)
        # Compacting every second epoch makes later reads start from a snapshot.
        query = current_cells.maintain_grids(reads, store, compact_every=2)
        query.awaitTermination()
        taken += [p["numInputRows"] for p in query.recentProgress]
        if step == 0:
            assert current_cells.current_grids(spark, store).count() > 0
    # Every read was taken exactly once over both runs.
    assert sum(taken) == Archive(spark, archive).ocr_reads.count()
    assert any(n.startswith("epoch=") for n in os.listdir(f"{store}/snapshot"))
    got = current_cells.current_grids(spark, store)
    want = jobs.grids_from_ocr_reads(spark, archive)
    same(got, want, ["page_id", "det_idx", "table_name", "row_idx", "cells"])


def test_the_first_batch_is_not_read_back(spark):
    """Its cells are all there are; later batches get the latest version of every cell of their pages."""
    store = current_cells.CellStore(spark, tempfile.mkdtemp(prefix="cells-"))

    def texts(epoch, grid, start):
        reads = ocr_reads_df(spark, reads_of_grid("P1", "Bracket_Need_Type1-0", grid, start=start))
        changed = store.write_epoch("cells", current_cells.current_cell_updates(reads), epoch)
        cells = store.with_earlier(changed, epoch, changed.select("page_id").distinct())
        assert (cells is changed) == (epoch == 0)
        return rows_of(current_cells.cell_texts(cells), ["row_idx", "col_idx", "text", "failed"])

    assert texts(0, [["a", None]], T0) == [(0, 0, "a", False), (0, 1, None, True)]
    assert texts(1, [["b"]], T0 + timedelta(days=1)) == [(0, 0, "b", False), (0, 1, None, True)]


def test_stream_page_status_equals_batch(spark, archive):
    folder = tempfile.mkdtemp(prefix="reads-")
    arrive(split_reads(spark, archive, 3, folder), f"{folder}/inbox")
    a = Archive(spark, archive)
    store = tempfile.mkdtemp(prefix="status-stream-")
    reads = current_cells.read_reads_stream(spark, f"{folder}/inbox", files_per_trigger=1)
    stream_status.maintain_page_status(reads, store, a.page_dirs, a.detect_files,
                                       a.term_map).awaitTermination()
    got = stream_status.current_page_status(spark, store)
    want = jobs.page_status(spark, archive)
    same(got, want, ["page_id", "status", "type2_status", "n_lines"])


def test_pending_pages_first_missing_stage(spark):
    png = b"\x89PNG\r\n\x1a\n"  # made-up bytes; only the name matters here
    files = spark.createDataFrame([
        ("inbox/B01-01/10AAA-0000001-01.png", 8, T0, png),   # complete
        ("inbox/B01-01/10AAA-0000002-01.png", 8, T0, png),   # no label file
        ("inbox/B01-01/10AAA-0000003-01.jpg", 8, T0, png),   # no structure file
        ("inbox/B01-01/10AAA-0000004-01.png", 8, T0, png),   # a cell never read
        ("inbox/B01-01/10AAA-0000005-01.png", 8, T0, png),   # OCR folder missing
        ("inbox/B01-01/rescan/10AAA-0000006-01.png", 8, T0, png),  # not a page scan
        ("inbox/B01-01/10AAA-0000007-01.PNG", 8, T0, png),   # not a page scan
    ], SCHEMAS["page_files"])
    body = "0 0.5 0.5 0.2 0.2 0.9\n4 0.5 0.5 0.2 0.2 0.9\n"
    dets = detect_files_df(spark, {("B01-01", f"10AAA-000000{i}-01"): body for i in (1, 3, 4, 5)})
    csv = "scores,labels,box0,box1,box2,box3\n0.9,1,0,0,10,10\n0.9,1,10,0,20,10\n0.9,2,0,0,20,10\n"
    structure = spark.createDataFrame([
        (f"results/B01-01/10AAA-000000{i}-01/recognize/Bracket_Need_Type1-0/recognized.csv",
         csv, T0) for i in (1, 4, 5)], SCHEMAS["structure_files"])
    reads = []
    for i, grid in ((1, [["a", "b"]]), (4, [["a", None]]), (5, [["a", "b"]])):
        reads += reads_of_grid(f"10AAA-000000{i}-01", "Bracket_Need_Type1-0", grid)
    # Page 4's second cell is never read at all.
    reads = [r for r in reads if not (r[0].endswith("cell_0_1.jpg") and "0000004" in r[0])]
    dirs = page_dirs_df(spark, {("B01-01", f"10AAA-000000{i}-01"): i != 5 for i in range(1, 6)})
    got = resume.pending_pages(files, dets, structure, ocr_reads_df(spark, reads), dirs)
    assert rows_of(got, ["page_id", "batch", "stage", "n_tables"]) == [
        ("10AAA-0000002-01", "B01-01", "detect", 0),
        ("10AAA-0000003-01", "B01-01", "recognize", 1),
        ("10AAA-0000004-01", "B01-01", "ocr", 1),
        ("10AAA-0000005-01", "B01-01", "ocr", 0),
    ]


def test_upsert_replaces_a_page_that_stops_being_ok(spark):
    """A later month's failed reread removes all of a page's lines."""
    page = "10AAA-0000001-01"
    body = "0 0.5 0.5 0.2 0.2 0.9\n2 0.5 0.9 0.2 0.1 0.9\n"
    dets = detect_files_df(spark, {("B01-01", page): body})
    dirs = page_dirs_df(spark, {("B01-01", page): True})
    type1 = [["1", "A", "x/Plate 10x20x30", "2", "S235", "1", "2"] for _ in range(3)]
    title = [["10ABC", "-", "-"], ["-", "-", "-"], ["-", "-", "R"]]
    march = reads_of_grid(page, "Bracket_Need_Type1-0", type1) + reads_of_grid(
        page, "Bracket_Need_Type3-1", title)
    later = T0 + timedelta(days=40)
    april = reads_of_grid(page, "Bracket_Need_Type1-0", [[None]], run_id=2, start=later)
    terms = spark.createDataFrame([("plate", "钢板")], SCHEMAS["term_map"])
    store = tempfile.mkdtemp(prefix="upsert-")
    reads = ocr_reads_df(spark, march)
    got = upsert.upsert_by_month(store, dirs, dets, reads, terms)
    assert got.count() == 3
    store = tempfile.mkdtemp(prefix="upsert-")
    got = upsert.upsert_by_month(store, dirs, dets, ocr_reads_df(spark, march + april), terms)
    assert got.count() == 0
    versions = spark.read.parquet(f"{store}/pages/version=1").where(F.col("page_id") == page)
    assert [r.increment for r in versions.collect()] == [1]


def test_stream_page_status_survives_restart(spark, archive):
    folder = tempfile.mkdtemp(prefix="reads-")
    inbox = f"{folder}/inbox"
    parts = split_reads(spark, archive, 3, folder)
    a = Archive(spark, archive)
    store = tempfile.mkdtemp(prefix="status-stream-")
    taken = []
    for files in (parts[:1], parts[1:]):
        arrive(files, inbox)
        reads = current_cells.read_reads_stream(spark, inbox, files_per_trigger=1)
        query = stream_status.maintain_page_status(reads, store, a.page_dirs, a.detect_files,
                                                   a.term_map, compact_every=1)
        query.awaitTermination()
        taken += [p["numInputRows"] for p in query.recentProgress]
    assert sum(taken) == a.ocr_reads.count()
    got = stream_status.current_page_status(spark, store)
    want = jobs.page_status(spark, archive)
    same(got, want, ["page_id", "status", "type2_status", "n_lines"])
