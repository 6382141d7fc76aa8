"""Fixed vocabulary of the drawing archive and the rules that read it.

Every value here must stay exactly as written: the class names, tokens,
keywords and patterns decide which tables are read and how cell text is
interpreted, and a change would change every bill of materials built.
"""

from __future__ import annotations

# Detector class names, by class id 0 to 6.
TABLE_CLASSES = (
    "Bracket_Need_Type1",
    "Bracket_Need_Type2",
    "Bracket_Need_Type3",
    "Bracket_Abort_Type1",
    "Bracket_Abort_Type2",
    "Pipe_Need_Type1",
    "Pipe_Abort_Type1",
)

# Class ids that are cut out of the page and read; the others are dropped.
REQUIRED_CLASS_IDS = (0, 1, 2, 5)

# Class ids with a role in the bill of materials.
TYPE1_CLASS = 0  # parts list whose description cell holds name and size
TYPE2_CLASS = 1  # numbered parts list
TITLE_CLASS = 2  # title block with the support code and title reference

# Cell values that a spreadsheet reader turns into missing values
# (exact, case-sensitive; a lone space is not among them).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Material keywords that mark stainless steel, matched case-insensitively
# as substrings; the dot is literal.
STAINLESS_KEYWORDS = ("stainless", "08X18H101", "TP321", "1.4571")
STAINLESS = "不锈钢"  # stainless steel
CARBON = "碳钢"  # carbon steel

# Regular expressions for Java (Spark) and DuckDB alike.
# A whole cell that reads as a number: outer ASCII blanks, sign, digits with
# an optional point, or a point and digits, an optional exponent.
NUMBER_PATTERN = r"^[ \t-\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t-\r]*\z"
# Unicode white space at either end of a description segment.
STRIP_PATTERN = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"
# Leading part-name word: letters, at most one of them upper-case.
WORD_PATTERN = r"^([\p{Ll}\p{Lt}\p{Lm}\p{Lo}]*(?:\p{Lu}[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]*)?)"
# First A x B x C size; the third number is kept.
DIM_PATTERN = r"\p{Nd}+[x*]\p{Nd}+[x*](\p{Nd}+)"
# Support code: from the first two adjacent digits, up to 13 characters.
CODE_PATTERN = r"(?s)(\p{Nd}{2}.{0,11})"

# Structure model boxes must score strictly above this to count.
STRUCTURE_THRESHOLD = 0.5
# Structure box labels used as bands.
COLUMN_LABEL = 1
ROW_LABEL = 2

# A Type 2 list whose item numbers jump by more than this fails.
MAX_GAP = 1000

# Rows per chunk when a per-table or per-page scan is split across tasks,
# so that one very large table never lands in a single task.
ROWS_PER_CHUNK = 2048

# Table outcome and page outcome names.
OK = "ok"
UNREADABLE = "unreadable"
TOO_FEW_COLUMNS = "too_few_columns"
NO_NUMERIC_START = "no_numeric_start"
GAP_AT_FIRST_ROW = "gap_at_first_row"
MISSING_NAME = "missing_name"
GAP_TOO_LARGE = "gap_too_large"
TOO_SMALL = "too_small"
ABSENT = "absent"

OCR_MISSING = "ocr_missing"
MISSING_TABLE = "missing_table"
TYPE1_FAILED = "type1_failed"
TITLE_UNREADABLE = "title_unreadable"
STAMP_FAILED = "stamp_failed"

# Bill-of-materials columns A to M in export order, led by the page id.
EXPORT_COLUMNS = (
    "page_id",
    "support_code",
    "title_ref",
    "reserved",
    "item_no",
    "name",
    "name_zh",
    "spec",
    "dim3",
    "quantity",
    "material",
    "material_class",
    "unit_weight",
    "total_weight",
)
