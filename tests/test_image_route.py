"""The route from scans to bills of materials, with models made up for the tests."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from bomforge import config, jobs
from bomforge.operators import inference as inf
from bomforge.plans import pipeline, recognition
from bomforge.sources.archive import SCHEMAS, Archive
from tests import conftest
from tests.conftest import (
    T0, decode_raw, detect_files_df, ocr_reads_df, page_dirs_df, raw_image, reads_of_grid, term_map_df)

# Workers can't import the tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(conftest)
LONG = "no rows found " * 60


class Model:
    def __init__(self, answer):
        self.answer = answer

    def predict(self, images, classes=None):
        return [self.answer(i) for i in images]


def scans(spark, pages):
    png = raw_image(np.full((60, 80, 3), 200))
    return spark.createDataFrame([(f"inbox/B01-01/{p}.png", len(png), T0, png) for p in pages], SCHEMAS["page_files"])


def detector(classes):
    return lambda: Model(lambda image: [(c, 0.5, 0.5, 0.5, 0.5, 0.9) for c in classes])


def test_models_with_one_name_stay_apart(spark):
    page = scans(spark, ["P1"]).select(F.lit("P1").alias("page_id"), F.lit("B01-01").alias("batch"), "content")
    for class_id in (0, 2, 5):
        assert [r.label_id for r in inf.detect_regions(page, detector([class_id]), decode_raw).collect()] == [class_id]


def outcomes(spark, structure):
    models = pipeline.Models(decode_raw, detector([config.TYPE1_CLASS, config.TITLE_CLASS]), lambda: Model(structure),
                             lambda: Model(lambda image: [[("x", 0.9)]]))
    build, found = pipeline.bom_from_images(scans(spark, ["P1"]), term_map_df(spark, []), models)
    return build, found


def test_a_failed_region_is_unreadable(spark):
    def fail(image):
        raise ValueError(LONG)

    build, found = outcomes(spark, fail)
    assert {r.status for r in build.table_status.collect()} == {config.UNREADABLE}
    assert build.page_status.first().status == config.TYPE1_FAILED
    assert all(LONG in r.error for r in found.ocr_reads.collect())


def test_a_table_without_cells_has_one_empty_cell(spark):
    _, found = outcomes(spark, lambda image: {"scores": [], "labels": [], "boxes": []})
    assert [(r.row_idx, list(r.cells)) for r in found.grids.collect()] == [(0, [""])] * 2


def test_a_page_that_cannot_be_decoded_is_listed(spark):
    files = scans(spark, ["P1"]).union(spark.createDataFrame([("inbox/B01-01/P2.jpg", 3, T0, b"bad")], SCHEMAS["page_files"]))
    models = pipeline.Models(decode_raw, detector([0, 2]), lambda: Model(ONE_CELL), lambda: Model(lambda image: [[("x", 0.9)]]))
    build, found = pipeline.bom_from_images(files, term_map_df(spark, []), models)
    assert [r.page_id for r in build.page_status.collect()] == ["P1"]
    assert [(r.page_id, r.error) for r in found.page_errors.collect()] == [("P2", "undecodable: ValueError: not a raw image")]


def test_no_images_are_stored_between_steps(spark, monkeypatch):
    made, crop = [], inf.crop_images

    def spy(*args, **kwargs):
        made.append(crop(*args, **kwargs))
        return made[-1]

    monkeypatch.setattr(inf, "crop_images", spy)
    models = pipeline.Models(decode_raw, detector([0]), lambda: Model(ONE_CELL), lambda: Model(lambda image: [[("x", 0.9)]]))
    assert [list(r.cells) for r in pipeline.recognize_pages(scans(spark, ["P1"]), models).grids.collect()] == [["x"]]
    assert [type(images) for images in made] == [inf.UncutImages] * 2


def ONE_CELL(image):
    return {"scores": [1.0, 1.0], "labels": [1, 2], "boxes": [[0.5, 0.5, 1.0, 1.0]] * 2}


def never(image):
    raise AssertionError("finished work was done again")


def test_a_stopped_run_goes_on_where_it_stopped(spark, tmp_path, monkeypatch):
    """Made-up pages: A is finished, B has no label file, C no structure file, D an unread cell, E no scan."""
    labels, box = "0 0.5 0.5 0.5 0.5 0.9", "scores,labels,box0,box1,box2,box3\n1,1,0,0,9,9\n1,2,0,0,9,5\n1,2,0,5,9,9"
    table = "Bracket_Need_Type1-0"
    def structure(page):
        return (f"results/B1/{page}/recognize/{table}/recognized.csv", box, T0)
    image = raw_image(np.full((60, 80, 3), 200))
    root = archive(spark, tmp_path / "archive", {
        "page_files": spark.createDataFrame([(f"inbox/B1/{p}.png", 9, T0, image) for p in "AB"], SCHEMAS["page_files"]),
        "origin_files": spark.createDataFrame(
            [(f"results/B1/{p}/detect/origin.png", b"unused" if p == "A" else image, T0) for p in "ACD"], SCHEMAS["origin_files"]),
        "detect_files": detect_files_df(spark, {("B1", p): labels for p in "ACDE"}),
        "structure_files": spark.createDataFrame([structure(p) for p in "ABD"], SCHEMAS["structure_files"]),
        "ocr_reads": ocr_reads_df(spark, reads_of_grid("A", table, [["a"], ["b"]], "B1") + reads_of_grid("B", table, [["old"]], "B1")
                                  + reads_of_grid("C", table, [["old"]], "B1") + reads_of_grid("D", table, [["old"]], "B1"))})
    def resume(detect, find, read):
        models = pipeline.Models(decode_raw, lambda: Model(detect), lambda: Model(find), lambda: Model(read))
        return recognition.resume_recognition(Archive(spark, root), models, f"{tmp_path}/run")
    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(inf, "recognize_text", stop)
        try:
            resume(lambda image: [(0, 0.5, 0.5, 1.0, 1.0, 0.9)], ONE_CELL, never)
        except RuntimeError:
            pass
    expected = {("A", 0): (["a"], False, None), ("A", 1): (["b"], False, None), ("B", 0): (["new"], True, None),
                ("C", 0): (["new"], True, None), ("D", 0): (["new"], True, None), ("D", 1): (["new"], True, None),
                ("E", 0): (None, True, "no_scan")}
    for read in (lambda image: [[("n", 0.9), ("ew", 0.9)]], never):
        found = resume(never, never, read).collect()
        assert {(r.page_id, r.row_idx): (r.cells, r.is_new, r.error) for r in found} == expected and len(found) == 7


def archive(spark, folder, tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_jobs_without_results_return_no_rows(spark, tmp_path):
    root = archive(spark, tmp_path, {
        "ocr_reads": ocr_reads_df(spark, []), "detect_files": detect_files_df(spark, {("B01-01", "P1"): "3 0.5 0.5 0.1 0.1 0.9\n"}),
        "page_dirs": page_dirs_df(spark, {("B01-01", "P1"): True}), "term_map": term_map_df(spark, []),
        "page_files": scans(spark, ["P1"]), "train_files": spark.createDataFrame([], SCHEMAS["train_files"])})
    for job in (jobs.bom_from_cells, jobs.regions_from_detections, jobs.grids_from_ocr_reads):
        assert job(spark, root).count() == 0
    assert [(r.n_images, r.n_labels) for r in jobs.write_dataset_splits(spark, root).collect()] == [(0, 0)] * 3


def test_lists_without_a_detection_give_lines(spark, tmp_path):
    row = ["1", "x", "Plate/10x20x30", "2", "S235", "1.0", "2.0"]
    root = archive(spark, tmp_path, {
        "ocr_reads": ocr_reads_df(spark, reads_of_grid("P1", "Bracket_Need_Type1-4", [row, [*row[:6], None]])
                                  + reads_of_grid("P1", "Bracket_Need_Type2-5", [["1", "Lug", "s", "", "1", "2", "S235"]])),
        "detect_files": detect_files_df(spark, {}), "page_dirs": page_dirs_df(spark, {}), "term_map": term_map_df(spark, [])})
    assert sorted(r.src_row for r in jobs.type1_lines(spark, root).collect()) == [0, 1]
    assert [r.name for r in jobs.type2_lines(spark, root).collect()] == ["Lug"]


def test_numbers_end_with_their_text(spark):
    from bomforge.functions.text import coerce_number

    texts = spark.createDataFrame([(t,) for t in ("1", "1\n", "1\x85", "1\u2028", "1\u2029")], "t string")
    assert [r[0] for r in texts.select(coerce_number(F.col("t"))).collect()] == [1.0, 1.0, None, None, None]
