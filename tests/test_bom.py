"""Parts lists, title blocks and page outcomes, against worked examples.

All grids, pages and glossary rows here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators import type2
from bomforge.operators.grid import assemble_cell_text, grid_rows
from bomforge.operators.tables import table_facts
from bomforge.functions.text import null_token_cells
from bomforge.plans.bom import BomBuild
from tests.conftest import detect_files_df, ocr_reads_df, page_dirs_df, reads_of_grid, term_map_df

E = ""  # an empty cell, missing once loaded

TYPE1 = [
    ["Pos", "Code", "Benennung/Description", "Qty", "Material", "Unit", "Total"],
    ["1", "K1", "Blech/Plate 100x50x8", "2", "S235JR", "0.31", "0.62"],
    [E, "K2", "Winkel/AngleL50*50*5", "1", "tp321", E, E],
    ["3", "K3", "Schelle/Pipe clamp DN50", "4", "1.4571", "0.5", "2.0"],
    [E, E, "weld", E, E, "0.1", "0.1"],
    [E, E, "Sum", E, E, E, "2.72"],
    ["2f", E, "x/10x20x30", E, E, E, E],
]
TYPE1_LINES = [
    (0, None, "Description", "Description", None, None, "Qty", "Material", "碳钢", "Unit", "Total"),
    (1, 1.0, "Plate", "钢板", " 100x50x8", "8", "2", "S235JR", "碳钢", "0.31", "0.62"),
    (2, None, "Angle", "角钢", "L50*50*5", "5", "1", "tp321", "不锈钢", None, None),
    (3, 3.0, "Pipe", "Pipe", " clamp DN50", None, "4", "1.4571", "不锈钢", "0.5", "2.0"),
    (4, None, None, None, None, None, None, None, None, "0.1", "0.1"),
]

TYPE2 = [
    ["No", "Name", "Spec", "Ref", "Qty", "Weight", "Material"],
    ["1", "Pipe Clamp", "DN50", E, "2", "1.2", "Stainless steel"],
    [E, "Eye nut", "M12", E, "1", "0.2", "S235"],
    ["5", "Widget", "Z1", E, "3", "0.9", E],
    ["2", "STRAP", "40x4", E, "1", "0.4", "08X18H10T"],
    [E, E, "total", E, E, "2.7", E],
    ["9", "Lug", "Z2", E, "1", "0.1", "S235"],
]
TYPE2_LINES = [
    (1.0, 1, False, "Pipe Clamp", "管夹", "DN50", "2", "Stainless steel", "不锈钢", "1.2"),
    (2.0, 2, False, "Eye nut", "环形螺母", "M12", "1", "S235", "碳钢", "0.2"),
    (3.0, 2, True, "Eye nut", "环形螺母", "M12", "1", "S235", "碳钢", "0.2"),
    (4.0, 2, True, "Eye nut", "环形螺母", "M12", "1", "S235", "碳钢", "0.2"),
    (5.0, 3, False, "Widget", "Widget", "Z1", "3", None, None, "0.9"),
    (6.0, 4, False, "STRAP", "绑带", "40x4", "1", "08X18H10T", "碳钢", "0.4"),
]

# The part names that the tests' lists use.
TERMS = [("angle", "角钢"), ("eye nut", "环形螺母"), ("pipe clamp", "管夹"), ("plate", "钢板"), ("strap", "绑带")]
TITLE = [["No.10ABC20BQ0001-R2", "-", "-"], ["-", "-", "-"], ["-", "-", "B"]]


def build(spark, pages):
    """pages: list of (page_id, ocr_done, [(class_id, grid or None), ...])."""
    bodies, dirs, reads = {}, {}, []
    for page_id, done, tables in pages:
        lines = []
        for det_idx, (cls, grid) in enumerate(tables):
            lines.append(f"{cls} 0.5 0.5 0.25 0.25 0.9")
            if grid is not None:
                name = f"{config.TABLE_CLASSES[cls]}-{det_idx}"
                reads += reads_of_grid(page_id, name, grid)
        bodies[("B01-01", page_id)] = "\n".join(lines) + "\n"
        dirs[("B01-01", page_id)] = done
    return BomBuild(page_dirs_df(spark, dirs), detect_files_df(spark, bodies),
                    ocr_reads_df(spark, reads), term_map_df(spark, TERMS))


LINE_COLS = ["name", "name_zh", "spec", "dim3", "quantity", "material", "material_class",
             "unit_weight", "total_weight"]


def test_type1_lines_match_worked_example(spark):
    b = build(spark, [("P1", True, [(0, TYPE1), (2, TITLE)])])
    got = [tuple(r) for r in b.bom_lines.orderBy("line_no").select(
        "src_row", "item_no", *LINE_COLS).collect()]
    assert got == TYPE1_LINES
    st = b.page_status.collect()[0]
    assert (st.status, st.type2_status, st.n_lines) == ("ok", "absent", 5)


def test_type2_lines_match_worked_example(spark):
    b = build(spark, [("P2", True, [(0, [["h"] * 7]), (1, TYPE2), (2, TITLE)])])
    got = [tuple(r) for r in b.bom_lines.where("layout = 2").orderBy("item_no").select(
        "item_no", "src_row", "is_filled", "name", "name_zh", "spec", "quantity", "material",
        "material_class", "total_weight").collect()]
    assert got == TYPE2_LINES
    nulls = b.bom_lines.where("layout = 2").where("dim3 is not null or unit_weight is not null")
    assert nulls.count() == 0


def type2_table(c0s, ncols=7):
    return [[c0, f"n{i}"] + ["v"] * (ncols - 2) for i, c0 in enumerate(c0s)]


NUMBERING = [
    (["1", "2", "3"], "ok", [0, 1, 2]),
    (["No", "3"], "ok", [0, 0, 1]),
    (["No", "1", "1", "1"], "ok", [1, 2, 3]),
    (["No", "1", "2.5"], "ok", [1, 1, 2]),
    (["0", "x", "4"], "ok", [0, 1, 1, 2]),
    (["2", "3"], "gap_at_first_row", None),
    (["No", "x"], "no_numeric_start", None),
    (["No", "1", "1e30"], "gap_too_large", None),
]


def test_type2_numbering_cases(spark):
    pages = [(f"N{i}", True, [(1, type2_table(c0s))]) for i, (c0s, _, _) in enumerate(NUMBERING)]
    b = build(spark, pages)
    status = {r.page_id: r.status for r in b.all_type2_status.collect()}
    lines = {}
    for r in b.all_type2_lines.orderBy("item_no").collect():
        lines.setdefault(r.page_id, []).append(r.src_row)
    for i, (_, want_status, want_src) in enumerate(NUMBERING):
        assert status[f"N{i}"] == want_status, i
        assert lines.get(f"N{i}") == want_src, i


def test_type2_failures_lose_the_whole_table(spark):
    no_name = [row[:] for row in TYPE2]
    no_name[3][1] = E
    narrow = [row[:6] for row in TYPE2]
    b = build(spark, [("M1", True, [(1, no_name)]), ("M2", True, [(1, narrow)])])
    status = {r.page_id: (r.status, r.n_lines) for r in b.table_status.collect()}
    assert status == {"M1": ("missing_name", 0), "M2": ("too_few_columns", 0)}


def good_pages():
    five = [row[:5] for row in TYPE1]
    small_title = [row[:] for row in TITLE]
    small_title[2] = [E, E, E]
    bad_title = [row[:] for row in TITLE]
    bad_title[1][1] = None
    return [
        ("A", True, [(0, TYPE1), (1, TYPE2), (2, TITLE)]),
        ("B", True, [(0, TYPE1), (2, TITLE)]),
        ("C", True, [(0, None), (1, TYPE2), (2, TITLE)]),
        ("D", True, [(0, five), (1, TYPE2), (2, TITLE)]),
        ("E", True, [(1, TYPE2), (2, TITLE)]),
        ("F", True, [(0, TYPE1), (1, TYPE2)]),
        ("G", True, [(0, TYPE1), (1, TYPE2), (2, small_title)]),
        ("H", True, [(0, TYPE1), (1, TYPE2), (2, bad_title)]),
        ("I", False, [(0, TYPE1), (1, TYPE2), (2, TITLE)]),
        ("J", True, [(0, TYPE1), (1, type2_table(["2", "3"])), (2, TITLE)]),
    ]


OUTCOMES = {
    "A": ("ok", "ok", 11, 11),
    "B": ("ok", "absent", 5, 5),
    "C": ("ok", "ok", 6, 6),
    "D": ("type1_failed", "ok", 0, 0),
    "E": ("missing_table", "ok", 0, 0),
    "F": ("missing_table", "ok", 0, 0),
    "G": ("stamp_failed", "ok", 11, 0),
    "H": ("title_unreadable", "ok", 11, 0),
    "I": ("ocr_missing", "ok", 0, 0),
    "J": ("ok", "gap_at_first_row", 5, 5),
}


def test_page_outcomes(spark):
    b = build(spark, good_pages())
    status = {r.page_id: (r.status, r.type2_status, r.n_lines) for r in b.page_status.collect()}
    merged = {r.page_id: r.n for r in b.merged.groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    stamped = {r.page_id: r.n for r in b.bom_lines.groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    for page, (st, t2, n_merged, n_stamped) in OUTCOMES.items():
        assert status[page] == (st, t2, n_stamped), page
        assert merged.get(page, 0) == n_merged, page
        assert stamped.get(page, 0) == n_stamped, page


def test_stamped_lines_are_numbered_type1_then_type2(spark):
    b = build(spark, good_pages())
    rows = b.bom_lines.where("page_id = 'A'").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(11))
    assert [r.layout for r in rows] == [1] * 5 + [2] * 6
    assert [r.src_row for r in rows[:5]] == [0, 1, 2, 3, 4]
    assert {(r.support_code, r.title_ref) for r in rows} == {("10ABC20BQ0001", "B")}
    assert all(r.reserved is None for r in rows)


def reference_numbering(c0s):
    """The plain recurrence over a list of item-number texts: (status, items)."""
    def num(s):
        try:
            v = float(s)
        except ValueError:
            return None
        return None if math.isinf(v) or math.isnan(v) else v

    start = next((i for i, s in enumerate(c0s) if num(s) is not None), None)
    if start is None:
        return None
    items, prev = [], 0
    for row in range(start, len(c0s)):
        v = num(c0s[row])
        n = prev + 1 if v is None else max(prev + 1, math.ceil(v))
        for k in range(prev + 1, n):
            items.append((k, row - 1, True))
        items.append((n, row, False))
        prev = n
    return items


def test_chunked_renumbering_matches_the_recurrence(spark):
    rng = random.Random(7)
    tables = {}
    for t in range(60):
        n = rng.randint(1, 14)
        c0s = [rng.choice(["x", "1", "2", "3", "5", "8", "12", "2.5", "-1", "0"]) for _ in range(n)]
        tables[f"T{t}"] = c0s
    reads = []
    for page, c0s in tables.items():
        reads += reads_of_grid(page, "Bracket_Need_Type2-0", type2_table(c0s))
    cells = assemble_cell_text(ocr_reads_df(spark, reads))
    facts = table_facts(cells)
    rows = grid_rows(cells, facts, "n_loaded_rows", ("type2_start", "n_loaded_rows"))
    rows = rows.withColumn("cells", null_token_cells("cells"))
    # A chunk of three rows puts many tables across chunk boundaries.
    body = type2.scan_body(rows, size=3)
    items = type2.numbered_items(body)
    got = {}
    for r in items.orderBy("item_no").collect():
        got.setdefault(r.page_id, []).append((int(r.item_no), r.src_row, r.is_filled))
    for page, c0s in tables.items():
        assert got.get(page) == reference_numbering(c0s), (page, c0s)


@pytest.mark.parametrize("width,kept_risk,status", [
    (6, False, "ok"), (6, True, "too_few_columns"), (5, False, "too_few_columns"),
    (7, True, "ok")])
def test_type1_width_rule(spark, width, kept_risk, status):
    head = ["h"] * width
    row = (["1"] if kept_risk else ["x"]) + ["y"] * (width - 1)
    b = build(spark, [("W", True, [(0, [head, row])])])
    got = b.table_status.collect()[0]
    assert got.status == status
