"""Stores: headerless CSV export, batch-replacing stage writes and split storage.

All rows here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from bomforge import config, jobs
from tests.conftest import T0, ocr_reads_df, reads_of_grid

LINE_SCHEMA = ", ".join(f"{c} string" for c in config.EXPORT_COLUMNS if c != "page_id")


def test_stored_grids_are_counted_without_reading_the_reads_again(spark):
    root, later = tempfile.mkdtemp(prefix="archive-"), datetime(2026, 7, 1, tzinfo=timezone.utc)
    reads = [read for batch, page, start in (("B-1", "p1", T0), ("B-2", "p2", T0), ("B-4", "p4", later), ("B-3", "p3", later))
             for read in reads_of_grid(page, "Bracket_Need_Type1-0", [["a"], ["b"]], batch, start=start)]
    # A later run read a third row; exact repeats and unnamed cells change nothing.
    reads += reads_of_grid("p2", "Bracket_Need_Type1-0", [["a"], ["b"], ["c"]], "B-2", 2, later) + reads[:2]
    reads += [(None, 1, ["x"], [0.9], None, T0)]
    ocr_reads_df(spark, reads).write.parquet(f"{root}/ocr_reads.parquet")
    counts = jobs.write_stage(spark, root)
    assert "ocr_reads" not in counts._jdf.queryExecution().toString()
    assert {tuple(r) for r in counts.collect()} == {("B-1", 2), ("B-2", 2), ("B-3", 2), ("B-4", 0)}
