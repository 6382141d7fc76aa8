"""Shared fixtures: one local Spark session and builders of small archive tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from bomforge.session import build_session
from bomforge.sources.archive import SCHEMAS

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "bomforge-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bomforge-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def reads_of_grid(page_id, table_name, grid, batch="B01-01", run_id=1, start=T0):
    """OCR read rows for a grid: a string cell is read as one fragment,
    '' as an empty fragment list, None as a failed read; cells given as a
    list are read as those fragments."""
    rows = []
    for r, row in enumerate(grid):
        for c, value in enumerate(row):
            path = f"results/{batch}/{page_id}/ocr/{table_name}/cell_{r}_{c}.jpg"
            at = start + timedelta(seconds=r * 100 + c)
            if value is None:
                rows.append((path, run_id, None, None, "read failed", at))
            elif isinstance(value, list):
                rows.append((path, run_id, value, [0.9] * len(value), None, at))
            elif value == "":
                rows.append((path, run_id, [], [], None, at))
            else:
                rows.append((path, run_id, [value], [0.9], None, at))
    return rows


def ocr_reads_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ocr_reads"])


def detect_files_df(spark, pages):
    """pages: {(batch, page_id): body}."""
    rows = [(f"results/{b}/{p}/detect/labels.txt", body, T0) for (b, p), body in pages.items()]
    return spark.createDataFrame(rows, SCHEMAS["detect_files"])


def page_dirs_df(spark, pages):
    """pages: {(batch, page_id): ocr_done}."""
    rows = [(f"results/{b}/{p}", p, b, done, T0) for (b, p), done in pages.items()]
    return spark.createDataFrame(rows, SCHEMAS["page_dirs"])


def term_map_df(spark, pairs):
    return spark.createDataFrame(list(pairs), SCHEMAS["term_map"])


def raw_image(pixels):
    """Bytes of an image in a format made up for the tests: height, width, then RGB pixels."""
    pixels = np.asarray(pixels, np.uint8)
    return b"RAW" + np.array(pixels.shape[:2], "<u4").tobytes() + pixels.tobytes()


def decode_raw(data):
    if not data.startswith(b"RAW"):
        raise ValueError("not a raw image")
    return np.frombuffer(data, np.uint8, offset=11).reshape(*np.frombuffer(data, "<u4", 2, 3), 3)
