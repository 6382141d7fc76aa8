"""Column functions that read OCR'd cell text.

All are built-in Spark expressions, so they run inside whole-stage code
generation; patterns are passed as literals through the Column API so that
SQL string escaping never alters them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomforge import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens=config.MISSING_TOKENS) -> Column:
    """NULL when the whole value is a missing-value token, else the value."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def null_token_cells(cells: Column | str, tokens=config.MISSING_TOKENS) -> Column:
    """Apply ``null_tokens`` to every element of an array of cell texts."""
    return F.transform(_col(cells), lambda x: F.when(~x.isin(*tokens), x))


def coerce_number(c: Column | str) -> Column:
    """The text as a double when the whole text is a plain decimal number.

    Accepts outer ASCII blanks, a sign, digits with an optional point, a
    point and digits, and an exponent. Rejects '1,5', '2f', '1d', 'NaN',
    'inf', '1_0', non-ASCII digits, inner blanks, empty text, and digits
    too large for a double.
    """
    c = _col(c)
    value = F.regexp_extract(c, config.NUMBER_PATTERN, 1).try_cast("double")
    # Digits beyond the double range ('1e999') give an infinity: not a number.
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(c.rlike(config.NUMBER_PATTERN) & finite, value)


def description_segment(c: Column | str) -> Column:
    """Text between the first and second '/', stripped of Unicode blanks.

    NULL when the value is NULL or holds no '/'.
    """
    c = _col(c)
    second = F.get(F.split(c, "/", -1), 1)
    stripped = F.regexp_replace(second, config.STRIP_PATTERN, "")
    return F.when(c.contains("/"), stripped)


def description_word(segment: Column | str) -> Column:
    """Leading part-name word of a segment: letters with at most one capital."""
    return F.regexp_extract(_col(segment), config.WORD_PATTERN, 1)


def description_rest(segment: Column | str, word: Column | str) -> Column:
    """The segment after its word, not stripped again."""
    segment, word = _col(segment), _col(word)
    return F.substring(segment, F.length(word) + 1, F.greatest(F.length(segment), F.lit(1)))


def split_description(c: Column | str) -> tuple[Column, Column]:
    """(name, spec) of a Type 1 description cell."""
    segment = description_segment(c)
    word = description_word(segment)
    return word, description_rest(segment, word)


def extract_dimension(spec: Column | str) -> Column:
    """Third number of the first 'AxBxC' or 'A*B*C' size, else NULL."""
    return F.nullif(F.regexp_extract(_col(spec), config.DIM_PATTERN, 1), F.lit(""))


def classify_material(c: Column | str, keywords=config.STAINLESS_KEYWORDS) -> Column:
    """Stainless steel when the text holds a stainless keyword, else carbon steel."""
    c = _col(c)
    lowered = F.lower(c)
    hit = None
    for keyword in keywords:
        test = lowered.contains(keyword.lower())
        hit = test if hit is None else (hit | test)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(hit, config.STAINLESS).otherwise(
        config.CARBON)


def extract_support_code(c: Column | str) -> Column:
    """Up to 13 characters from the first two adjacent digits; '' when none."""
    return F.coalesce(F.regexp_extract(_col(c), config.CODE_PATTERN, 1), F.lit(""))
