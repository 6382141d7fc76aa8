"""Key columns recovered from archive paths.

Archive layout, relative to its root:

- ``inbox/<batch>/<page_id>.<ext>``: page scans.
- ``results/<batch>/<page_id>/detect/labels.txt``: detector output.
- ``results/<batch>/<page_id>/recognize/<table name>/recognized.csv``: structure output.
- ``results/<batch>/<page_id>/ocr/<table name>/cell_<row>_<col>.jpg``: cell images.

A table name is ``<class name>-<det_idx>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_PAGE = r"^results/([^/]+)/([^/]+)/"
CELL_PATH = r"^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$"
STRUCTURE_PATH = r"^results/([^/]+)/([^/]+)/recognize/([^/]+)/[^/]+$"
TABLE_NAME = r"^(.*)-([0-9]+)$"


def _int(c: Column) -> Column:
    return F.nullif(c, F.lit("")).try_cast("int")


def result_batch(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, RESULT_PAGE, 1), F.lit(""))


def result_page(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, RESULT_PAGE, 2), F.lit(""))


def cell_path_parts(path: Column) -> dict[str, Column]:
    """batch, page_id, table_name, label_name, det_idx, row_idx, col_idx of a cell path."""
    table = F.nullif(F.regexp_extract(path, CELL_PATH, 3), F.lit(""))
    return {
        "batch": F.nullif(F.regexp_extract(path, CELL_PATH, 1), F.lit("")),
        "page_id": F.nullif(F.regexp_extract(path, CELL_PATH, 2), F.lit("")),
        "table_name": table,
        "label_name": F.nullif(F.regexp_extract(table, TABLE_NAME, 1), F.lit("")),
        "det_idx": _int(F.regexp_extract(table, TABLE_NAME, 2)),
        "row_idx": _int(F.regexp_extract(path, CELL_PATH, 4)),
        "col_idx": _int(F.regexp_extract(path, CELL_PATH, 5)),
    }


def structure_path_parts(path: Column) -> dict[str, Column]:
    """batch, page_id, table_name, det_idx of a structure file path."""
    table = F.nullif(F.regexp_extract(path, STRUCTURE_PATH, 3), F.lit(""))
    return {
        "batch": F.nullif(F.regexp_extract(path, STRUCTURE_PATH, 1), F.lit("")),
        "page_id": F.nullif(F.regexp_extract(path, STRUCTURE_PATH, 2), F.lit("")),
        "table_name": table,
        "det_idx": _int(F.regexp_extract(table, TABLE_NAME, 2)),
    }


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def final_extension(path: Column) -> Column:
    """Extension after the last dot of the file name, '' when there is none."""
    return F.regexp_extract(file_name(path), r"\.([^.]*)$", 1)


def stem(path: Column) -> Column:
    """File name without its final extension."""
    name = file_name(path)
    return F.when(name.rlike(r"\.[^.]*$"), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
