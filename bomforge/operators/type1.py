"""Type 1 parts lists: the part name and size share the description cell.

A grid row is a part line if its item number (c0) is numeric, or its
description yields a part-name word, or both weights (c5 and c6) are
numeric. Header rows can pass when their description holds a slash and a
word. Every step is row-local; the table's outcome travels with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions.text import classify_material, coerce_number, extract_dimension
from bomforge.functions.text import null_tokens, split_description
from bomforge.operators.glossary import translate


def cell(n: int) -> F.Column:
    return F.get(F.col("cells"), n)


def with_row_rules(rows: DataFrame) -> DataFrame:
    """Type 1 grid rows with item number, name, spec and the part-line test."""
    name, spec = split_description(cell(2))
    item = coerce_number(cell(0))
    kept = (item.isNotNull() | (F.coalesce(name, F.lit("")) != F.lit(""))
            | (coerce_number(cell(5)).isNotNull() & coerce_number(cell(6)).isNotNull()))
    return rows.select("*", item.alias("item_no"), name.alias("name"), spec.alias("spec"),
                       kept.alias("kept"))


def filter_rows(rows: DataFrame) -> DataFrame:
    """Grid rows that look like part lines, whatever the table's width."""
    return with_row_rules(rows).where("kept")


def lines_from_rows(kept_rows: DataFrame, glossary: DataFrame,
                    tokens=config.MISSING_TOKENS) -> DataFrame:
    """Bill-of-materials lines of kept rows of accepted tables.

    Missing-value tokens in name, name_zh and spec become NULL at the end,
    as when the lines are read back from storage.
    """
    base = kept_rows.select(
        *[c for c in kept_rows.columns if c not in ("cells", "kept", "name", "spec", "item_no")],
        F.col("row_idx").alias("src_row"), "item_no", "name", "spec",
        extract_dimension(F.col("spec")).alias("dim3"),
        cell(3).alias("quantity"), cell(4).alias("material"),
        classify_material(cell(4)).alias("material_class"),
        cell(5).alias("unit_weight"), cell(6).alias("total_weight"))
    named = translate(base, "name", glossary, "name_zh")
    return named.select(
        *[c for c in named.columns if c not in ("name", "name_zh", "spec")],
        null_tokens("name", tokens).alias("name"), null_tokens("name_zh", tokens).alias("name_zh"),
        null_tokens("spec", tokens).alias("spec"))
