"""Sources: folders of scans and results, and label-file parsing.

The files and label lines here are made up for the tests.
"""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

from bomforge import jobs
from bomforge.sources import detections as det
from bomforge.sources import results, scans
from bomforge.sources.structure import read_structure_boxes
from tests.conftest import detect_files_df


def gray_png(height, width):
    """A plain gray PNG file."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    pixels = zlib.compress((b"\0" + b"\xc8" * width) * height)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
            + chunk(b"IDAT", pixels) + chunk(b"IEND", b""))


def test_results_folder_is_taken_over(spark, tmp_path):
    label, box = "0 0.5 0.5 0.2 0.2 0.9\r\n9 0.5 0.5 0.2 0.2 0.9\n", "scores,labels,box0,box1,box2,box3\n1,1,0,0,9,9\n0.2,2,0,0,9,5"
    root = tmp_path / "a results" / "results"   # a root that looks like what lies below it
    def write(files):
        for path, body in files.items():
            (root / "results" / path).parent.mkdir(parents=True, exist_ok=True)
            (root / "results" / path).write_bytes(body.encode())
    table = "recognize/Bracket_Need_Type1-0/recognized.csv"
    write({"B1/P1/detect/labels.txt": label, f"B1/P1/{table}": box, "B1/P1/detect/origin.png": "", "B1/P1/detect/marked.png": "x",
           "B1/P2/detect/labels.txt": "", f"B2/P3/{table}": box, "B2/P4/detect/origin.jpg": "é", "B2/P5/detect/labels.txt.old": "x"})
    listing = detect_files_df(spark, {("B1", "P1"): label, ("B1", "P2"): ""})
    def rows(df):
        return sorted(map(tuple, df.collect()))
    assert rows(results.label_files(spark, str(root)).select("path", "body")) == rows(listing.select("path", "body"))
    assert rows(det.read_detections(results.label_files(spark, f"file://{root}"))) == rows(det.read_detections(listing))
    assert read_structure_boxes(results.structure_files(spark, str(root))).count() == 4
    # Tasks list the files; a list that the driver held would show here.
    assert not results.label_files(spark, str(root)).inputFiles()
    expected = [("P1", "B1", 1, 1, 1, 2, True), ("P2", "B1", 0, 0, 0, 0, False), ("P3", "B2", None, None, 1, 2, False),
                ("P4", "B2", None, None, 0, 0, True)]
    store = f"{tmp_path}/store"
    assert rows(jobs.import_results_folder(spark, str(root), store)) == expected
    assert {(r.path, r.det_idx, r.reason) for r in spark.read.parquet(f"{store}/quarantine").where("path IS NOT NULL").collect()} == {
        ("results/B1/P1/detect/labels.txt", 1, "bad_class")}
    write({"B1/P1/detect/labels.txt": label * 2})
    expected[0] = ("P1", "B1", 2, 2, 1, 2, True)
    assert rows(jobs.import_results_folder(spark, str(root), store)) == expected


def test_inbox_folder_to_page_scans(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    os.makedirs(f"{root}/inbox/B01-01/rescan")
    png = gray_png(4, 6)
    files = {
        "inbox/B01-01/10AAA-0000001-01.png": png,
        "inbox/B01-01/10AAA-0000002-01.jpg": png,      # PNG bytes under a .jpg name
        "inbox/B01-01/10AAA-0000003-01.png": png[:20],  # truncated
        "inbox/B01-01/10AAA-0000004-01.pdf": b"%PDF-1.4",
        "inbox/B01-01/rescan/10AAA-0000001-01.png": png,
    }
    for path, data in files.items():
        with open(f"{root}/{path}", "wb") as f:
            f.write(data)
    listed = scans.read_inbox(spark, root)
    assert sorted(r.path for r in listed.collect()) == sorted(files)
    got = {r.path: (r.page_id, r.ext, r.width, r.height, r.decoded)
           for r in scans.scan_page_images(listed).collect()}
    assert got == {
        "inbox/B01-01/10AAA-0000001-01.png": ("10AAA-0000001-01", "png", 6, 4, True),
        "inbox/B01-01/10AAA-0000002-01.jpg": ("10AAA-0000002-01", "jpg", 6, 4, True),
        "inbox/B01-01/10AAA-0000003-01.png": ("10AAA-0000003-01", "png", None, None, False),
    }
    nested = scans.scan_page_images(listed, recursive=True)
    assert nested.count() == 4
    reasons = {r.path: r.reason for r in scans.scan_quarantine(listed).collect()}
    assert reasons == {"inbox/B01-01/10AAA-0000003-01.png": "undecodable",
                       "inbox/B01-01/10AAA-0000004-01.pdf": "wrong_extension",
                       "inbox/B01-01/rescan/10AAA-0000001-01.png": "in_subfolder"}


def test_label_lines_keep_positions_and_quarantine_bad_lines(spark):
    body = ("0 0.5 0.5 0.2 0.2 0.9\r\n"
            "   \r\n"
            "9 0.5 0.5 0.2 0.2 0.9\n"
            "1 0.5 0.5 0.2 0.2\n"
            "2 nan 0.5 0.2 0.2 0.9\n"
            "5.0 0.1 0.1 0.1 0.1 0.3\n"
            "\n")
    files = detect_files_df(spark, {("B01-01", "10AAA-0000001-01"): body,
                                    ("B01-01", "10AAA-0000002-01"): ""})
    valid = sorted((r.det_idx, r.label_id) for r in det.read_detections(files).collect())
    assert valid == [(0, 0), (4, 5)]
    bad = sorted((r.det_idx, r.reason) for r in det.detection_quarantine(files).collect())
    assert bad == [(1, "bad_class"), (2, "wrong_field_count"), (3, "non_finite")]
    named = sorted((r.det_idx, r.table_name, r.required)
                   for r in det.label_detections(files).collect())
    assert named == [(0, "Bracket_Need_Type1-0", True), (1, None, False), (2, None, False),
                     (3, None, False), (4, "Pipe_Need_Type1-4", True)]
