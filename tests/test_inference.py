"""Batch inference jobs with toy models on made-up pixels.

The models here are stand-ins written for the tests: their output is a fixed
function of the image, so keys, batching and error rows can be checked.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from bomforge.operators import inference as inf
from tests import conftest
from tests.conftest import decode_raw, raw_image

# The toy models below are shipped with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(conftest)


class SizeDetector:
    """One region per image, none for narrow ones; an image 13 pixels wide makes the model fail."""

    def predict(self, images):
        if any(im.shape[1] == 13 for im in images):
            raise RuntimeError("cannot read this page")
        return [[(0, 0.5, 0.5, 0.5, 0.5, float(im.shape[1]))] if im.shape[1] > 5 else [] for im in images]


class MeanReader:
    """Mean intensity and size as two lines, nothing for a white cell."""

    def predict(self, images):
        return [[] if im.mean() >= 255 else [[(str(int(im.mean())), 1.0), ("x".join(map(str, im.shape[:2])), 0.5)]] for im in images]


def test_detection_errors_do_not_stop_other_pages(spark):
    def image(width):
        return raw_image(np.full((10, width, 3), 9))

    scans = spark.createDataFrame([
        ("p1", "B1", image(20)), ("p2", "B1", image(13)), ("p3", "B1", b"broken"), ("p4", "B1", image(30)), ("p5", "B1", image(3))],
        "page_id string, batch string, content binary")
    found = inf.detect_regions(scans, SizeDetector, decode_raw)
    got = {r.page_id: r for r in found.collect()}
    assert got["p1"].conf == 20.0 and got["p1"].det_idx == 0 and got["p1"].error is None
    assert got["p4"].conf == 30.0
    assert got["p2"].error == "model_failed: RuntimeError: cannot read this page" and got["p2"].label_id is None
    assert got["p3"].error == "undecodable: ValueError: not a raw image"
    assert got["p5"].det_idx is None and got["p5"].error is None
    assert {r.path.split("/")[2]: r.body for r in inf.detections_as_label_files(found).collect()} == {
        "p1": "0 0.5 0.5 0.5 0.5 20.0", "p4": "0 0.5 0.5 0.5 0.5 30.0", "p5": ""}


@pytest.mark.parametrize("most", [1, 1000, 1 << 30])
def test_groups_are_bounded_by_decoded_bytes(monkeypatch, most):
    monkeypatch.setattr(inf, "GROUP_BYTES", most)
    sizes = []

    class Model:
        def predict(self, images):
            sizes.append(sum(i.nbytes for i in images))
            return [i.shape[1] for i in images]

    images = [((k,), np.zeros((4, k, 3), np.uint8) if k % 5 else None, None if k % 5 else "broken") for k in range(1, 60)]
    found = list(inf.predictions(Model(), iter(images)))
    assert sorted(found) == sorted(((k,), k, None) if k % 5 else ((k,), None, "broken") for k in range(1, 60))
    assert max(sizes) <= max(most, 4 * 59 * 3) and (most > 1000 or len(sizes) > 9)


def test_a_model_holds_few_large_pages_at_once():
    held = []

    class Model:
        def predict(self, images):
            held.append(sum(i.nbytes for i in images))
            return [[] for _ in images]

    page = np.zeros((1000, 1000, 3), np.uint8)
    assert len(list(inf.predictions(Model(), (((k,), page, None) for k in range(60))))) == 60
    assert sum(held) == 60 * page.nbytes and max(held) <= 64 << 20


def test_images_are_returned_in_small_batches():
    pixels = bytes(1 << 20)
    batches = list(inf.batches_of((("p", k, pixels) for k in range(30)), "page_id string, det_idx int, pixels binary"))
    assert [k for b in batches for k in b.column(1).to_pylist()] == list(range(30))
    assert max(b.nbytes for b in batches) < 5 << 20


def test_scans_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "64m")
    try:
        scans = spark.range(40, numPartitions=1).select(
            F.col("id").cast("string").alias("page_id"), F.lit("B1").alias("batch"), F.expr("cast(repeat('x', 1000000) as binary)").alias("content"))
        held = inf.in_small_batches(scans).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows], "size": [b.nbytes]}) for b in batches), "n long, size long").collect()
        assert sum(r.n for r in held) == 40 and max(r.size for r in held) < 8 << 20
    finally:
        spark.conf.set(name, before)


def test_regions_and_cells_are_cut_from_one_page(spark):
    rng = np.random.default_rng(3)
    page = rng.integers(0, 256, (20, 30, 3), dtype=np.uint8)
    scans = spark.createDataFrame([("p1", raw_image(page)), ("p3", b"broken")], "page_id string, content binary")
    regions = spark.createDataFrame([("p1", 0, 0, 0.5, 0.5, 0.5, 0.5), ("p1", 1, 2, 0.0, 0.1, 0.2, 0.2), ("p2", 0, 0, 0.5, 0.5, 0.5, 0.5),
                                     ("p3", 0, 0, 0.5, 0.5, 0.5, 0.5), ("p1", 2, 5, 0.5, 0.5, 0.0, 0.5)],
                                    "page_id string, det_idx int, label_id int, cx double, cy double, w double, h double")
    boxes = [("p1", 0, r, c, 7 * c, 2 * r, 7 * c + 7, 2 * r + 3) for r in range(5) for c in range(2)]
    cells = spark.createDataFrame([*boxes, ("p2", 0, 0, 0, 0, 0, 1, 1), ("p1", 9, 0, 0, 0, 0, 1, 1)],
                                  "page_id string, det_idx int, row_idx int, col_idx int, x0 int, y0 int, x1 int, y1 int")
    found = {tuple(r[c] for c in inf.CELL): r for r in inf.crop_images(scans, regions, cells, decode_raw, size=2).collect()}
    assert len(found) == 5 + 12
    # 7.5 and 22.5 are rounded half to even.
    region = page[5:15, 8:22]
    assert found["p1", 0, None, None].pixels == region.tobytes()
    for _, _, r, c, x0, y0, x1, y1 in boxes:
        padded = np.pad(region, ((0, 9), (0, 9), (0, 0)))
        assert found["p1", 0, r, c].pixels == padded[y0:y1, x0:x1].tobytes()
    outside = found["p1", 1, None, None]
    assert (outside.width, outside.height) == (6, 4) and outside.pixels[:9] == bytes(9)
    errors = {k: r.error for k, r in found.items() if r.error}
    assert errors == {("p2", 0, None, None): "no_scan", ("p2", 0, 0, 0): "no_scan", ("p1", 9, 0, 0): "no_region",
                      ("p1", 2, None, None): "empty_box", ("p3", 0, None, None): "undecodable: ValueError: not a raw image"}


class SizeStructure:
    """One box whose label is the region's class and whose score is its mean intensity."""

    def predict(self, images, classes):
        return [{"scores": [im.mean()], "labels": [c], "boxes": [[0.5, 0.5, 1.0, 1.0]]} for im, c in zip(images, classes, strict=True)]


def test_models_cut_their_own_images(spark):
    """The same results as from stored images, but no pixels pass through Spark."""
    page = np.random.default_rng(5).integers(0, 256, (20, 30, 3), dtype=np.uint8)
    scans = spark.createDataFrame([("p1", raw_image(page)), ("p3", b"broken")], "page_id string, content binary")
    regions = spark.createDataFrame([("p1", 0, 1, 0.5, 0.5, 0.5, 0.5), ("p1", 1, 2, 0.0, 0.1, 0.2, 0.2), ("p1", 2, 5, 0.5, 0.5, 0.0, 0.5),
                                     ("p2", 0, 0, 0.5, 0.5, 0.5, 0.5), ("p3", 0, 0, 0.5, 0.5, 0.5, 0.5)],
                                    "page_id string, det_idx int, label_id int, cx double, cy double, w double, h double")
    cells = spark.createDataFrame([("p1", 0, r, c, 7 * c, 2 * r, 7 * c + 7, 2 * r + 3) for r in range(5) for c in range(2)] + [("p3", 0, 0, 0, 0, 0, 1, 1)],
                                  "page_id string, det_idx int, row_idx int, col_idx int, x0 int, y0 int, x1 int, y1 int")

    def found(uncut):
        tables = inf.recognize_structure(inf.crop_images(scans, regions, None, decode_raw, uncut=uncut), SizeStructure)
        images = inf.crop_images(scans, regions, cells, decode_raw, size=2, uncut=uncut)
        lines = inf.recognize_text(images if uncut else images.where("row_idx IS NOT NULL OR error IS NOT NULL"), MeanReader)
        if uncut:
            assert "pixels" not in tables._jdf.queryExecution().toString() + lines._jdf.queryExecution().toString()
        return sorted(map(str, tables.collect())), sorted(map(str, lines.collect()))

    assert found(uncut=True) == found(uncut=False)


def test_cells_are_read_and_stored(spark):
    page = np.zeros((6, 4, 3), np.uint8)
    page[:, 2:] = 255
    scans = spark.createDataFrame([("p1", raw_image(page))], "page_id string, content binary")
    regions = spark.createDataFrame([("p1", 0, 0, 0.5, 0.5, 1.0, 1.0)],
                                    "page_id string, det_idx int, label_id int, cx double, cy double, w double, h double")
    cells = spark.createDataFrame([("p1", 0, r, c, 2 * c, r, 2 * c + 2, r + 1) for r in range(6) for c in range(2)] + [("p1", 0, 9, 9, 1, 1, 1, 1)],
                                  "page_id string, det_idx int, row_idx int, col_idx int, x0 int, y0 int, x1 int, y1 int")
    images = inf.crop_images(scans, regions, cells, decode_raw).where("row_idx IS NOT NULL")
    lines = inf.recognize_text(images, MeanReader)
    assert sorted((r.row_idx, r.col_idx, r.block_idx, r.line_idx, r.text) for r in lines.where("error IS NULL").collect()) == [
        (r, 0, 0, k, text) for r in range(6) for k, text in enumerate(("0", "1x2"))]
    tables = spark.createDataFrame([("p1", 0, "B1", "Bracket_Need_Type1-0")],
                                   "page_id string, det_idx int, batch string, table_name string")
    by_cell = {r.cell_path.rpartition("_cell")[0] or r.cell_path.rpartition("/")[2]: (r.texts, r.error)
               for r in inf.lines_as_reads(lines, cells, tables, 5).collect()}
    assert len(by_cell) == 13
    assert by_cell["cell_3_0.jpg"] == (["0", "1x2"], None) and by_cell["cell_3_1.jpg"] == ([], None)
    assert by_cell["cell_9_9.jpg"] == (None, "empty_box")
