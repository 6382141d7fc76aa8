"""Column functions over cell text, against worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bomforge.functions import text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [tuple(r)[1:] for r in df.select("i", *expr(F.col("x"))).orderBy("i").collect()]


NUMERIC = ["1", " 2 ", "3.", ".5", "+4", "-1", "1e2", "007", "7.", " -3 ", "1e30", "\t5\n"]
NOT_NUMERIC = ["1,5", "1d", "2f", "NaN", "0x10", "１２", "1 2", "1_0", "True", "", "inf", "l3",
               "2O", "-", "1e", "+", "."]


def test_coerce_number_accepts_plain_decimals(spark):
    got = one_col(spark, NUMERIC, lambda x: [text.coerce_number(x)])
    assert [g[0] for g in got] == [float(v) for v in NUMERIC]


def test_coerce_number_rejects_everything_else(spark):
    got = one_col(spark, NOT_NUMERIC + [None], lambda x: [text.coerce_number(x)])
    assert all(g[0] is None for g in got)


DESCRIPTIONS = [
    ("Blech/Plate 100x50x8", "Plate", " 100x50x8", "8"),
    ("W/AngleL50*50*5", "Angle", "L50*50*5", "5"),
    ("a/PLATE 1x2x3", "P", "LATE 1x2x3", "3"),
    ("a/Pipe clamp DN50", "Pipe", " clamp DN50", None),
    ("a/I-beam 100", "I", "-beam 100", None),
    ("a/plateX10", "plateX", "10", None),
    ("a/Plate 1/2x3x4", "Plate", " 1", None),
    ("a/10x20x30x40", "", "10x20x30x40", "30"),
    ("a/Lug 10x20x3.5", "Lug", " 10x20x3.5", "3"),
    ("a/Lug 10X20X30", "Lug", " 10X20X30", None),
    ("a/ 钢板１x２x３", "钢板", "１x２x３", "３"),
    ("a/", "", "", None),
    ("Plate 1x2x3", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("value,name,spec,dim3", DESCRIPTIONS)
def test_split_description_and_dimension(spark, value, name, spec, dim3):
    def expr(x):
        n, s = text.split_description(x)
        return [n, s, text.extract_dimension(s)]

    assert one_col(spark, [value], expr) == [(name, spec, dim3)]


def test_description_strips_unicode_space_but_not_the_rest(spark):
    # U+3000 ideographic space and a no-break space around the segment.
    got = one_col(spark, ["x/　 Strap 40x4x2  /tail"],
                  lambda x: list(text.split_description(x)))
    assert got == [("Strap", " 40x4x2")]


MATERIALS = [
    (None, None), ("S235JR", "碳钢"), ("tp321", "不锈钢"), ("1.4571", "不锈钢"),
    ("Stainless steel", "不锈钢"), ("08x18h101", "不锈钢"), ("08X18H10T", "碳钢"),
    ("tp 321", "碳钢"), ("1.4541", "碳钢"), ("1x4571", "碳钢"), (" ", "碳钢"), ("", "碳钢"),
]


def test_classify_material(spark):
    got = one_col(spark, [m for m, _ in MATERIALS], lambda x: [text.classify_material(x)])
    assert [g[0] for g in got] == [c for _, c in MATERIALS]


SUPPORT_CODES = [
    ("No.10ABC20BQ0001-R2", "10ABC20BQ0001"),
    ("A1B23-x y", "23-x y"),
    ("A1B2", ""),
    (None, ""),
    ("Support No. 00GAA10BQ0001", "00GAA10BQ0001"),
    ("ab12\ncd", "12\ncd"),
    ("x１２abc", "１２abc"),
]


def test_extract_support_code(spark):
    got = one_col(spark, [v for v, _ in SUPPORT_CODES], lambda x: [text.extract_support_code(x)])
    assert [g[0] for g in got] == [c for _, c in SUPPORT_CODES]


def test_null_tokens_exact_and_case_sensitive(spark):
    values = ["", "N/A", "nan", "NULL", "None", "#N/A", " ", "-", "N/A ", "na", "Na", "x"]
    got = [g[0] for g in one_col(spark, values, lambda x: [text.null_tokens(x)])]
    assert got == [None, None, None, None, None, None, " ", "-", "N/A ", "na", "Na", "x"]
