"""Reference SQL for the jobs, written for DuckDB over the archive's tables.

Each constant states in plain SQL what one job returns, over views named
after the archive's tables (``ocr_reads``, ``detect_files`` ...). They are an
independent statement of the rules, used to test the Spark jobs on real
archives; the Type 2 numbering, for one, is a recursive query over the
recurrence itself, not the running maximum the Spark job uses.

Patterns are the ones in ``bomforge.config``; RE2 (DuckDB) reads them as
Java does. Casts differ between the engines: Spark truncates a double cast
to int and DuckDB rounds, so ``trunc`` is written out; ratios are cast to
DOUBLE because a decimal literal would round differently.
"""

from __future__ import annotations

from bomforge import config

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in config.MISSING_TOKENS)
_NUMBER = config.NUMBER_PATTERN

# -- shared fragments -------------------------------------------------------------
# Cell keys parsed from the cell path.
_PARSED = r"""
parsed0 AS (
  SELECT r.*,
    nullif(regexp_extract(cell_path, '^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$', 1), '') AS batch,
    nullif(regexp_extract(cell_path, '^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$', 2), '') AS page_id,
    nullif(regexp_extract(cell_path, '^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$', 3), '') AS table_name,
    TRY_CAST(nullif(regexp_extract(cell_path, '^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$', 4), '') AS INTEGER) AS row_idx,
    TRY_CAST(nullif(regexp_extract(cell_path, '^results/([^/]+)/([^/]+)/ocr/([^/]+)/cell_([0-9]+)_([0-9]+)\.[^/.]+$', 5), '') AS INTEGER) AS col_idx
  FROM ocr_reads r),
parsed AS (
  SELECT *,
    nullif(regexp_extract(table_name, '^(.*)-([0-9]+)$', 1), '') AS label_name,
    TRY_CAST(nullif(regexp_extract(table_name, '^(.*)-([0-9]+)$', 2), '') AS INTEGER) AS det_idx
  FROM parsed0)"""

# The current read of each cell and its text.
_CELLS = _PARSED + r""",
ranked_reads AS (
  SELECT *, row_number() OVER (
      PARTITION BY page_id, det_idx, row_idx, col_idx
      ORDER BY read_at DESC, run_id DESC, texts DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM parsed
  WHERE page_id IS NOT NULL AND det_idx IS NOT NULL AND row_idx IS NOT NULL AND col_idx IS NOT NULL),
cells AS (
  SELECT batch, page_id, det_idx, table_name, row_idx, col_idx, run_id, error,
    CASE WHEN texts IS NULL THEN NULL ELSE coalesce(array_to_string(texts, ''), '') END AS text,
    texts IS NULL AS failed
  FROM ranked_reads WHERE rn = 1)"""

# Dense grids (holes '') and grids as re-read from storage (trailing empty
# rows dropped, missing-value tokens NULL).
_GRIDS = _CELLS + f""",
extents AS (
  SELECT page_id, det_idx, any_value(table_name) AS table_name,
    max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols,
    coalesce(max(CASE WHEN failed OR text <> '' THEN row_idx END) + 1, 0) AS n_loaded_rows,
    bool_or(failed) AS any_failed
  FROM cells GROUP BY page_id, det_idx),
slots AS (
  SELECT e.page_id, e.det_idx, e.table_name, e.n_loaded_rows, r.row_idx, c.col_idx
  FROM extents e, range(e.n_rows) r(row_idx), range(e.n_cols) c(col_idx)),
grids AS (
  SELECT s.page_id, s.det_idx, s.table_name, CAST(s.row_idx AS INTEGER) AS row_idx,
    list(CASE WHEN c.page_id IS NULL THEN '' ELSE c.text END ORDER BY s.col_idx) AS cells,
    any_value(s.n_loaded_rows) AS n_loaded_rows
  FROM slots s LEFT JOIN cells c
    ON c.page_id = s.page_id AND c.det_idx = s.det_idx AND c.row_idx = s.row_idx
   AND c.col_idx = s.col_idx
  GROUP BY s.page_id, s.det_idx, s.table_name, s.row_idx),
loaded AS (
  SELECT page_id, det_idx, table_name, row_idx,
    list_transform(cells, lambda x: CASE WHEN x IN ({_TOKENS}) THEN NULL ELSE x END) AS cells
  FROM grids WHERE row_idx < n_loaded_rows)"""

# Detection lines: non-blank lines with their position, parsed and checked.
_DETECTIONS = r"""
label_lines AS (
  SELECT path,
    list_filter(
      list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
      lambda x: NOT regexp_matches(x, '^[\t-\r \x1c-\x1f\x{85}\p{Z}]*$')) AS ls
  FROM detect_files),
det_lines AS (
  SELECT nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 1), '') AS batch,
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 2), '') AS page_id,
    unnest(ls) AS line, CAST(unnest(range(len(ls))) AS INTEGER) AS det_idx
  FROM label_lines),
det_fields AS (
  SELECT *, string_split(line, ' ') AS f FROM det_lines),
det_checked AS (
  SELECT *,
    list_transform(f, lambda x: CASE WHEN regexp_matches(x, '^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$')
                               THEN TRY_CAST(x AS DOUBLE) END) AS v
  FROM det_fields),
det_reason AS (
  SELECT *,
    CASE
      WHEN len(f) <> 6 THEN 'wrong_field_count'
      WHEN list_bool_or(list_transform(f, lambda x: regexp_matches(x, '^[+-]?(?i:nan|inf|infinity)$'))) THEN 'non_finite'
      WHEN NOT list_bool_and(list_transform(v, lambda x: x IS NOT NULL)) THEN 'not_a_number'
      WHEN NOT list_bool_and(list_transform(v, lambda x: isfinite(x))) THEN 'non_finite'
      WHEN NOT (v[1] = floor(v[1]) AND v[1] >= 0 AND v[1] < 7) THEN 'bad_class'
    END AS reason
  FROM det_checked),
detections AS (
  SELECT batch, page_id, det_idx, line, reason, reason IS NULL AS valid,
    CASE WHEN reason IS NULL THEN CAST(v[1] AS INTEGER) END AS label_id,
    CASE WHEN reason IS NULL THEN v[2] END AS cx, CASE WHEN reason IS NULL THEN v[3] END AS cy,
    CASE WHEN reason IS NULL THEN v[4] END AS w, CASE WHEN reason IS NULL THEN v[5] END AS h,
    CASE WHEN reason IS NULL THEN v[6] END AS conf
  FROM det_reason),
named AS (
  SELECT *,
    ['Bracket_Need_Type1', 'Bracket_Need_Type2', 'Bracket_Need_Type3', 'Bracket_Abort_Type1',
     'Bracket_Abort_Type2', 'Pipe_Need_Type1', 'Pipe_Abort_Type1'][label_id + 1] AS label_name,
    valid AND label_id IN (0, 1, 2, 5) AS required
  FROM detections),
regions AS (
  SELECT *, label_name || '-' || CAST(det_idx AS VARCHAR) AS table_name FROM named WHERE required)"""

# Structure boxes in file order.
_BOXES = r"""
structure_lines AS (
  SELECT
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/recognize/([^/]+)/[^/]+$', 1), '') AS batch,
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/recognize/([^/]+)/[^/]+$', 2), '') AS page_id,
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/recognize/([^/]+)/[^/]+$', 3), '') AS table_name,
    list_filter(
      list_transform(string_split(body, chr(10)), lambda x: regexp_replace(x, '\r$', ''))[2:],
      lambda x: trim(x) <> '') AS ls
  FROM structure_files),
box_lines AS (
  SELECT batch, page_id, table_name,
    TRY_CAST(nullif(regexp_extract(table_name, '^(.*)-([0-9]+)$', 2), '') AS INTEGER) AS det_idx,
    unnest(ls) AS line, CAST(unnest(range(len(ls))) AS INTEGER) AS box_idx
  FROM structure_lines),
boxes AS (
  SELECT batch, page_id, det_idx, table_name, box_idx,
    TRY_CAST(trim(string_split(line, ',')[1]) AS DOUBLE) AS score,
    TRY_CAST(trunc(TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE)) AS INTEGER) AS label,
    TRY_CAST(trim(string_split(line, ',')[3]) AS DOUBLE) AS x0,
    TRY_CAST(trim(string_split(line, ',')[4]) AS DOUBLE) AS y0,
    TRY_CAST(trim(string_split(line, ',')[5]) AS DOUBLE) AS x1,
    TRY_CAST(trim(string_split(line, ',')[6]) AS DOUBLE) AS y1
  FROM box_lines),
bands AS (
  SELECT batch, page_id, det_idx, table_name, box_idx,
    CASE WHEN label = 1 THEN 'col' ELSE 'row' END AS axis,
    CASE WHEN label = 1 THEN x0 ELSE y0 END AS lo,
    CASE WHEN label = 1 THEN x1 ELSE y1 END AS hi
  FROM boxes WHERE score > 0.5 AND label IN (1, 2)),
ranked_bands AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY page_id, det_idx, axis ORDER BY lo, box_idx) - 1
                 AS INTEGER) AS band_idx
  FROM bands)"""

# Training pairs, ids, shuffle ranks and splits (seed 42, ratios 0.7 and 0.2).
_SAMPLES = r"""
images AS (
  SELECT path AS image_path, regexp_replace(path, '\.[^./]*$', '.txt') AS label_path,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1) AS ext
  FROM train_files
  WHERE regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1) IN ('png', 'jpg')),
pairs AS (
  SELECT * FROM images WHERE label_path IN (SELECT path FROM train_files)),
samples AS (
  SELECT *,
    row_number() OVER (ORDER BY md5(image_path), image_path) - 1 AS sample_id,
    row_number() OVER (ORDER BY md5('42:' || image_path), image_path) - 1 AS shuffle_rank
  FROM pairs),
sizes AS (
  SELECT n, t AS train_n, least(n - t, CAST(floor(CAST(n AS DOUBLE) * CAST(0.2 AS DOUBLE)) AS BIGINT)) AS valid_n
  FROM (SELECT count(*) AS n, least(count(*), CAST(floor(CAST(count(*) AS DOUBLE) * CAST(0.7 AS DOUBLE)) AS BIGINT)) AS t
        FROM pairs)),
split AS (
  SELECT s.*,
    CASE WHEN shuffle_rank < train_n THEN 'train'
         WHEN shuffle_rank < train_n + valid_n THEN 'valid' ELSE 'test' END AS split,
    shuffle_rank - CASE WHEN shuffle_rank < train_n THEN 0
                        WHEN shuffle_rank < train_n + valid_n THEN train_n
                        ELSE train_n + valid_n END AS split_idx
  FROM samples s, sizes)"""

# Type 2 bodies numbered by the recurrence n(i) = max(n(i-1) + 1, ceil(v(i))).
_TYPE2_PART = f""",
t2 AS (
  SELECT *, CASE WHEN regexp_matches(cells[1], '{_NUMBER}')
                  AND isfinite(TRY_CAST(regexp_extract(cells[1], '{_NUMBER}', 1) AS DOUBLE))
                 THEN TRY_CAST(regexp_extract(cells[1], '{_NUMBER}', 1) AS DOUBLE) END AS v
  FROM loaded WHERE table_name LIKE 'Bracket_Need_Type2-%'),
t2_tables AS (
  SELECT page_id, det_idx, table_name, n_loaded_rows FROM extents
  WHERE table_name LIKE 'Bracket_Need_Type2-%'),
t2_start AS (
  SELECT t.page_id, t.det_idx, t.n_loaded_rows,
    (SELECT min(row_idx) FROM t2 WHERE t2.page_id = t.page_id AND t2.det_idx = t.det_idx
       AND t2.v IS NOT NULL) AS start_row
  FROM t2_tables t),
t2_end AS (
  SELECT s.*,
    (SELECT min(row_idx) FROM t2 WHERE t2.page_id = s.page_id AND t2.det_idx = s.det_idx
       AND t2.row_idx > s.start_row AND t2.cells[1] IS NULL AND t2.cells[2] IS NULL) AS end_row
  FROM t2_start s WHERE s.start_row IS NOT NULL),
body AS (
  SELECT t2.*, CAST(t2.row_idx - e.start_row + 1 AS INTEGER) AS body_pos
  FROM t2 JOIN t2_end e ON t2.page_id = e.page_id AND t2.det_idx = e.det_idx
  WHERE t2.row_idx >= e.start_row AND (e.end_row IS NULL OR t2.row_idx < e.end_row)),
numbered(page_id, det_idx, row_idx, body_pos, item_no, prev_item) AS (
  SELECT page_id, det_idx, row_idx, body_pos,
    greatest(CAST(1 AS DOUBLE), coalesce(ceil(v), CAST(1 AS DOUBLE))), CAST(0 AS DOUBLE)
  FROM body WHERE body_pos = 1
  UNION ALL
  SELECT b.page_id, b.det_idx, b.row_idx, b.body_pos,
    greatest(n.item_no + 1, coalesce(ceil(b.v), n.item_no + 1)), n.item_no
  FROM numbered n JOIN body b
    ON b.page_id = n.page_id AND b.det_idx = n.det_idx AND b.body_pos = n.body_pos + 1)"""
_TYPE2 = _GRIDS + _TYPE2_PART

# -- one statement per job ----------------------------------------------------------
CURRENT_CELL_TEXT = "WITH " + _CELLS + """
SELECT page_id, det_idx, row_idx, col_idx, text, run_id, error FROM cells"""

CELL_IMAGE_KEYS = "WITH " + _PARSED + """
SELECT cell_path, any_value(batch) AS batch, any_value(page_id) AS page_id,
  any_value(table_name) AS table_name, any_value(label_name) AS label_name,
  any_value(det_idx) AS det_idx, any_value(row_idx) AS row_idx, any_value(col_idx) AS col_idx,
  count(*) AS n_reads
FROM parsed GROUP BY cell_path"""

CELL_NUMBERS = "WITH " + _CELLS + f"""
SELECT page_id, det_idx, row_idx, col_idx, text,
  CASE WHEN regexp_matches(text, '{_NUMBER}')
        AND isfinite(TRY_CAST(regexp_extract(text, '{_NUMBER}', 1) AS DOUBLE))
       THEN TRY_CAST(regexp_extract(text, '{_NUMBER}', 1) AS DOUBLE) END AS value
FROM cells"""

GRID_SIZES = "WITH " + _CELLS + "," + _DETECTIONS + """,
ext AS (
  SELECT page_id, det_idx, max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols,
    count(*) AS n_cells
  FROM cells GROUP BY page_id, det_idx),
keys AS (SELECT page_id, det_idx FROM regions UNION SELECT page_id, det_idx FROM ext)
SELECT k.page_id, k.det_idx, CAST(coalesce(n_rows, 1) AS INTEGER) AS n_rows,
  CAST(coalesce(n_cols, 1) AS INTEGER) AS n_cols, coalesce(n_cells, 0) AS n_cells
FROM keys k LEFT JOIN ext USING (page_id, det_idx)"""

TEXT_GRIDS = "WITH " + _GRIDS + """
SELECT page_id, det_idx, table_name, row_idx, cells FROM grids"""

LOADED_GRIDS = "WITH " + _GRIDS + """
SELECT page_id, det_idx, row_idx, cells FROM loaded"""

VALID_DETECTIONS = "WITH " + _DETECTIONS + """
SELECT page_id, det_idx, label_id, cx, cy, w, h, conf FROM detections WHERE valid"""

NAMED_DETECTIONS = "WITH " + _DETECTIONS + """
SELECT page_id, det_idx, label_id, label_name,
  CASE WHEN valid THEN label_name || '-' || CAST(det_idx AS VARCHAR) END AS table_name,
  required, reason AS error
FROM named"""

REQUIRED_REGIONS = "WITH " + _DETECTIONS + """
SELECT page_id, det_idx, label_id, label_name, table_name, conf FROM regions"""

FIRST_TABLES = "WITH " + _DETECTIONS + """
SELECT page_id, label_name, min(det_idx) AS det_idx, count(*) - 1 AS n_ignored
FROM regions GROUP BY page_id, label_name"""

ELIGIBLE_PAGES = "WITH " + _DETECTIONS + """
SELECT p.page_id,
  coalesce((SELECT bool_or(label_id = 0) AND bool_or(label_id = 2) FROM detections d
            WHERE d.valid AND d.page_id = p.page_id), false) AS eligible
FROM page_dirs p WHERE p.ocr_done"""

STRUCTURE_BOXES = "WITH " + _BOXES + """
SELECT page_id, det_idx, table_name, box_idx, score, label, x0, y0, x1, y1 FROM boxes"""

KEPT_BOXES = "WITH " + _BOXES + """
SELECT page_id, det_idx, box_idx, score, label, x0, y0, x1, y1 FROM boxes WHERE score > 0.5"""

BANDS = "WITH " + _BOXES + """
SELECT page_id, det_idx, box_idx, axis, lo, hi FROM bands"""

RANKED_BANDS = "WITH " + _BOXES + """
SELECT page_id, det_idx, axis, band_idx, box_idx, lo, hi FROM ranked_bands"""

CELL_BOXES = "WITH " + _BOXES + """
SELECT r.page_id, r.det_idx, r.table_name, r.band_idx AS row_idx, c.band_idx AS col_idx,
  CAST(trunc(c.lo) AS INTEGER) AS x0, CAST(trunc(r.lo) AS INTEGER) AS y0,
  CAST(trunc(c.hi) AS INTEGER) AS x1, CAST(trunc(r.hi) AS INTEGER) AS y1
FROM ranked_bands r JOIN ranked_bands c
  ON r.page_id = c.page_id AND r.det_idx = c.det_idx AND r.axis = 'row' AND c.axis = 'col'"""

OCR_RUNS = "WITH " + _CELLS + """,
cur AS (SELECT run_id, count(*) AS n_current FROM cells GROUP BY run_id)
SELECT r.run_id, count(*) AS n_rows, count(DISTINCT cell_path) AS n_cells,
  count(DISTINCT CASE WHEN texts IS NULL THEN cell_path END) AS n_failed,
  coalesce(any_value(cur.n_current), 0) AS n_current,
  min(read_at) AS first_read, max(read_at) AS last_read
FROM ocr_reads r LEFT JOIN cur USING (run_id) GROUP BY r.run_id"""

IMAGE_LABEL_PAIRS = "WITH " + _SAMPLES + """
SELECT image_path, label_path, ext FROM pairs"""

SAMPLE_IDS = "WITH " + _SAMPLES + """
SELECT sample_id, image_path, label_path FROM samples"""

SHUFFLE_RANKS = "WITH " + _SAMPLES + """
SELECT sample_id, image_path, shuffle_rank FROM samples"""

DATASET_SPLITS = "WITH " + _SAMPLES + """
SELECT sample_id, image_path, split, split_idx FROM split"""

TRAINING_SAMPLES = "WITH " + _SAMPLES + """
SELECT sample_id, image_path, label_path, ext, split, split_idx FROM split"""

SPLIT_COUNTS = "WITH " + _SAMPLES + """,
names(split) AS (VALUES ('train'), ('valid'), ('test')),
per AS (SELECT n.split, count(s.image_path) AS n FROM names n LEFT JOIN split s USING (split)
        GROUP BY n.split)
SELECT split, n FROM per UNION ALL SELECT 'total', sum(n) FROM per"""

TYPE2_STARTS = "WITH " + _TYPE2 + """
SELECT page_id, det_idx, CAST(start_row AS INTEGER) AS start_row,
  CAST(coalesce(start_row, n_loaded_rows) AS BIGINT) AS n_header
FROM t2_start"""

TYPE2_ENDS = "WITH " + _TYPE2 + """
SELECT e.page_id, e.det_idx, CAST(e.start_row AS INTEGER) AS start_row,
  CAST(e.end_row AS INTEGER) AS end_row,
  (SELECT count(*) FROM body b WHERE b.page_id = e.page_id AND b.det_idx = e.det_idx) AS n_body
FROM t2_end e"""

TYPE2_NUMBERS = "WITH RECURSIVE " + _TYPE2 + """
SELECT page_id, det_idx, row_idx, body_pos, item_no, item_no - prev_item - 1 AS gap
FROM numbered"""

TYPE2_ITEMS = "WITH RECURSIVE " + _TYPE2 + f""",
fine AS (
  SELECT page_id, det_idx FROM numbered GROUP BY page_id, det_idx
  HAVING max(item_no - prev_item - 1) <= {config.MAX_GAP})
SELECT n.page_id, n.det_idx, CAST(k AS DOUBLE) AS item_no,
  CAST(CASE WHEN k < n.item_no THEN n.row_idx - 1 ELSE n.row_idx END AS INTEGER) AS src_row,
  k < n.item_no AS is_filled
FROM numbered n JOIN fine USING (page_id, det_idx),
  range(CAST(n.prev_item AS BIGINT) + 1, CAST(n.item_no AS BIGINT) + 1) r(k)"""

# -- cell text rules over loaded grids ---------------------------------------------
_STRIP = config.STRIP_PATTERN
_WORD = config.WORD_PATTERN
_DIM = config.DIM_PATTERN
_CODE = config.CODE_PATTERN
_STAINLESS = " OR ".join(f"contains(lower(m), '{k.lower()}')" for k in config.STAINLESS_KEYWORDS)


def _is_number(x: str) -> str:
    return (f"(regexp_matches({x}, '{_NUMBER}') AND "
            f"isfinite(TRY_CAST(regexp_extract({x}, '{_NUMBER}', 1) AS DOUBLE)))")


_WORDS_PART = f""",
t1 AS (
  SELECT *, CASE WHEN cells[3] LIKE '%/%'
                 THEN regexp_replace(string_split(cells[3], '/')[2], '{_STRIP}', '', 'g') END AS segment
  FROM loaded WHERE table_name LIKE 'Bracket_Need_Type1-%'),
t1_words AS (
  SELECT *, regexp_extract(segment, '{_WORD}', 1) AS name FROM t1),
t1_split AS (
  SELECT *, substring(segment, length(name) + 1) AS spec FROM t1_words),
glossary AS (
  SELECT term, min(translation) AS translation FROM term_map GROUP BY term),
names AS (
  SELECT page_id, det_idx, row_idx, name FROM t1_words WHERE name IS NOT NULL
  UNION ALL
  SELECT page_id, det_idx, row_idx, cells[2] FROM loaded
  WHERE table_name LIKE 'Bracket_Need_Type2-%' AND cells[2] IS NOT NULL),
translated AS (
  SELECT n.*, coalesce(g.translation, n.name) AS name_zh, g.translation IS NOT NULL AS matched
  FROM names n LEFT JOIN glossary g ON lower(n.name) = g.term)"""
_WORDS = _GRIDS + _WORDS_PART

DESCRIPTION_PARTS = "WITH " + _WORDS + """
SELECT page_id, det_idx, row_idx, name, spec FROM t1_split"""

SPEC_DIMENSIONS = "WITH " + _WORDS + f"""
SELECT page_id, det_idx, row_idx, spec, nullif(regexp_extract(spec, '{_DIM}', 1), '') AS dim3
FROM t1_split WHERE spec IS NOT NULL"""

MATERIAL_CLASSES = "WITH " + _GRIDS + f""",
materials AS (
  SELECT page_id, det_idx, row_idx, cells[5] AS m FROM loaded
  WHERE table_name LIKE 'Bracket_Need_Type1-%'
  UNION ALL
  SELECT page_id, det_idx, row_idx, cells[7] FROM loaded
  WHERE table_name LIKE 'Bracket_Need_Type2-%')
SELECT page_id, det_idx, row_idx, m AS material,
  CASE WHEN m IS NULL THEN NULL WHEN {_STAINLESS} THEN '不锈钢' ELSE '碳钢' END AS material_class
FROM materials"""

SUPPORT_CODES = "WITH " + _GRIDS + f"""
SELECT page_id, det_idx, cells[1] AS cell,
  coalesce(regexp_extract(cells[1], '{_CODE}', 1), '') AS support_code
FROM loaded WHERE table_name LIKE 'Bracket_Need_Type3-%' AND row_idx = 0"""

TYPE1_KEPT_ROWS = "WITH " + _WORDS + f"""
SELECT page_id, det_idx, row_idx FROM t1_words
WHERE {_is_number('cells[1]')} OR coalesce(name, '') <> ''
   OR ({_is_number('cells[6]')} AND {_is_number('cells[7]')})"""

NAME_TRANSLATIONS = "WITH " + _WORDS + """
SELECT page_id, det_idx, row_idx, name, name_zh, matched FROM translated"""

GLOSSARY_MISSES = "WITH " + _WORDS + """
SELECT name, count(*) AS n_occurrences, count(DISTINCT page_id) AS n_pages
FROM translated WHERE NOT matched GROUP BY name"""

TITLE_FIELDS = "WITH " + _GRIDS + "," + _DETECTIONS + f""",
firsts AS (SELECT page_id, min(det_idx) AS det_idx FROM regions WHERE label_id = 2
           GROUP BY page_id),
sized AS (
  SELECT f.page_id, f.det_idx,
    coalesce(e.n_loaded_rows, 0) < 3 OR coalesce(e.n_cols, 0) < 3 AS too_small,
    (SELECT cells[1] FROM loaded l WHERE l.page_id = f.page_id AND l.det_idx = f.det_idx
       AND l.row_idx = 0) AS code_cell,
    (SELECT cells[3] FROM loaded l WHERE l.page_id = f.page_id AND l.det_idx = f.det_idx
       AND l.row_idx = 2) AS ref_cell
  FROM firsts f LEFT JOIN extents e USING (page_id, det_idx))
SELECT page_id, det_idx,
  CASE WHEN NOT too_small THEN coalesce(regexp_extract(code_cell, '{_CODE}', 1), '') END
    AS support_code,
  CASE WHEN NOT too_small THEN ref_cell END AS title_ref, too_small
FROM sized"""

# -- the bill-of-materials build ----------------------------------------------------


def _no_token(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def _material_class(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN "
            + " OR ".join(f"contains(lower({x}), '{k.lower()}')" for k in config.STAINLESS_KEYWORDS)
            + " THEN '不锈钢' ELSE '碳钢' END")


_BOM = _GRIDS + _WORDS_PART + _TYPE2_PART + "," + _DETECTIONS + f""",
tabs AS (
  SELECT r.page_id, r.det_idx, r.label_id, r.label_name,
    coalesce(e.n_cols, 0) AS n_cols, coalesce(e.n_loaded_rows, 0) AS n_loaded_rows,
    coalesce(e.any_failed, false) AS any_failed,
    r.det_idx = min(r.det_idx) OVER (PARTITION BY r.page_id, r.label_id) AS is_first
  FROM regions r LEFT JOIN extents e USING (page_id, det_idx)
  WHERE r.label_id IN (0, 1, 2)),
t1_kept AS (
  SELECT *,
    ({_is_number('cells[1]')} OR coalesce(name, '') <> ''
     OR ({_is_number('cells[6]')} AND {_is_number('cells[7]')})) AS kept,
    {_is_number('cells[6]')} AS c5_number
  FROM t1_split),
t1_risk AS (
  SELECT page_id, det_idx, bool_or(kept OR c5_number) AS risk FROM t1_kept
  GROUP BY page_id, det_idx),
t2_flags AS (
  SELECT n.page_id, n.det_idx,
    bool_or(n.row_idx = 0 AND n.item_no - n.prev_item - 1 > 0) AS gap_first,
    bool_or(b.cells[2] IS NULL OR (n.item_no - n.prev_item - 1 > 0 AND d.cells[2] IS NULL))
      AS no_name,
    bool_or(n.item_no - n.prev_item - 1 > {config.MAX_GAP}) AS too_large,
    max(n.item_no) AS n_items
  FROM numbered n JOIN loaded b USING (page_id, det_idx, row_idx)
  LEFT JOIN loaded d ON d.page_id = n.page_id AND d.det_idx = n.det_idx
    AND d.row_idx = n.row_idx - 1
  GROUP BY n.page_id, n.det_idx),
status AS (
  SELECT t.*, f.n_items, CASE
    WHEN t.label_id = 0 THEN CASE
      WHEN t.any_failed THEN 'unreadable'
      WHEN t.n_loaded_rows > 0 AND (t.n_cols < 6 OR (t.n_cols = 6 AND coalesce(k.risk, false)))
        THEN 'too_few_columns'
      ELSE 'ok' END
    WHEN t.label_id = 1 THEN CASE
      WHEN t.any_failed THEN 'unreadable'
      WHEN s.start_row IS NULL THEN 'no_numeric_start'
      WHEN t.n_cols < 7 THEN 'too_few_columns'
      WHEN f.gap_first THEN 'gap_at_first_row'
      WHEN f.no_name THEN 'missing_name'
      WHEN f.too_large THEN 'gap_too_large'
      ELSE 'ok' END
    ELSE CASE
      WHEN t.any_failed THEN 'unreadable'
      WHEN t.n_loaded_rows < 3 OR t.n_cols < 3 THEN 'too_small'
      ELSE 'ok' END
  END AS status
  FROM tabs t LEFT JOIN t1_risk k USING (page_id, det_idx)
  LEFT JOIN t2_start s USING (page_id, det_idx)
  LEFT JOIN t2_flags f USING (page_id, det_idx)),
t1_lines AS (
  SELECT k.page_id, k.det_idx, CAST(k.row_idx AS INTEGER) AS src_row,
    CASE WHEN {_is_number('k.cells[1]')}
         THEN TRY_CAST(regexp_extract(k.cells[1], '{_NUMBER}', 1) AS DOUBLE) END AS item_no,
    {_no_token('k.name')} AS name,
    {_no_token('coalesce(g.translation, k.name)')} AS name_zh,
    {_no_token('k.spec')} AS spec,
    nullif(regexp_extract(k.spec, '{_DIM}', 1), '') AS dim3,
    k.cells[4] AS quantity, k.cells[5] AS material,
    {_material_class('k.cells[5]')} AS material_class,
    k.cells[6] AS unit_weight, k.cells[7] AS total_weight
  FROM t1_kept k
  JOIN status s ON s.page_id = k.page_id AND s.det_idx = k.det_idx AND s.status = 'ok'
  LEFT JOIN glossary g ON lower(k.name) = g.term
  WHERE k.kept),
t2_items AS (
  SELECT n.page_id, n.det_idx, CAST(r.k AS DOUBLE) AS item_no,
    CAST(CASE WHEN r.k < n.item_no THEN n.row_idx - 1 ELSE n.row_idx END AS INTEGER) AS src_row,
    r.k < n.item_no AS is_filled,
    CASE WHEN r.k < n.item_no THEN d.cells ELSE b.cells END AS lc
  FROM numbered n
  JOIN status s ON s.page_id = n.page_id AND s.det_idx = n.det_idx AND s.status = 'ok'
  JOIN loaded b ON b.page_id = n.page_id AND b.det_idx = n.det_idx AND b.row_idx = n.row_idx
  LEFT JOIN loaded d ON d.page_id = n.page_id AND d.det_idx = n.det_idx
    AND d.row_idx = n.row_idx - 1,
  range(CAST(n.prev_item AS BIGINT) + 1, CAST(n.item_no AS BIGINT) + 1) r(k)),
t2_lines AS (
  SELECT i.page_id, i.det_idx, i.item_no, i.src_row, i.is_filled, i.lc[2] AS name,
    coalesce(g.translation, i.lc[2]) AS name_zh, i.lc[3] AS spec, CAST(NULL AS VARCHAR) AS dim3,
    i.lc[5] AS quantity, i.lc[7] AS material, {_material_class('i.lc[7]')} AS material_class,
    CAST(NULL AS VARCHAR) AS unit_weight, i.lc[6] AS total_weight
  FROM t2_items i LEFT JOIN glossary g ON lower(i.lc[2]) = g.term),
titles AS (
  SELECT s.page_id,
    CASE WHEN s.status <> 'too_small' THEN coalesce(regexp_extract(
      (SELECT cells[1] FROM loaded l WHERE l.page_id = s.page_id AND l.det_idx = s.det_idx
         AND l.row_idx = 0), '{_CODE}', 1), '') END AS support_code,
    CASE WHEN s.status <> 'too_small' THEN
      (SELECT cells[3] FROM loaded l WHERE l.page_id = s.page_id AND l.det_idx = s.det_idx
         AND l.row_idx = 2) END AS title_ref
  FROM status s WHERE s.label_id = 2 AND s.is_first),
page_tabs AS (
  SELECT page_id, bool_or(label_id = 0) AS has_type1, bool_or(label_id = 2) AS has_title,
    max(CASE WHEN label_id = 0 AND is_first THEN det_idx END) AS type1_det,
    max(CASE WHEN label_id = 1 AND is_first THEN det_idx END) AS type2_det,
    max(CASE WHEN label_id = 0 AND is_first THEN status END) AS type1_status,
    max(CASE WHEN label_id = 2 AND is_first THEN status END) AS title_status,
    max(CASE WHEN label_id = 1 AND is_first THEN status END) AS type2_status,
    max(CASE WHEN label_id = 1 AND is_first THEN n_items END) AS type2_items
  FROM status GROUP BY page_id),
first_t1_counts AS (
  SELECT l.page_id, count(*) AS n_type1 FROM t1_lines l
  JOIN page_tabs p ON p.page_id = l.page_id AND p.type1_det = l.det_idx GROUP BY l.page_id),
outcomes AS (
  SELECT d.page_id, CASE
      WHEN NOT d.ocr_done THEN 'ocr_missing'
      WHEN NOT (coalesce(p.has_type1, false) AND coalesce(p.has_title, false)) THEN 'missing_table'
      WHEN p.type1_status <> 'ok' THEN 'type1_failed'
      WHEN p.title_status = 'unreadable' THEN 'title_unreadable'
      WHEN p.title_status = 'too_small' THEN 'stamp_failed'
      ELSE 'ok' END AS status,
    coalesce(p.type2_status, 'absent') AS type2_status,
    coalesce(c.n_type1, 0) AS n_type1, p.type1_det, p.type2_det,
    CASE WHEN p.type2_status = 'ok' THEN p.type2_items ELSE 0 END AS n_type2
  FROM page_dirs d LEFT JOIN page_tabs p USING (page_id) LEFT JOIN first_t1_counts c USING (page_id)),
merged AS (
  SELECT o.page_id, o.status, 1 AS layout, l.det_idx, l.src_row, l.item_no, false AS is_filled,
    CAST(row_number() OVER (PARTITION BY l.page_id ORDER BY l.src_row) - 1 AS INTEGER) AS line_no,
    l.name, l.name_zh, l.spec, l.dim3, l.quantity, l.material, l.material_class,
    l.unit_weight, l.total_weight
  FROM outcomes o JOIN t1_lines l ON l.page_id = o.page_id AND l.det_idx = o.type1_det
  WHERE o.status IN ('ok', 'title_unreadable', 'stamp_failed')
  UNION ALL
  SELECT o.page_id, o.status, 2, l.det_idx, l.src_row, l.item_no, l.is_filled,
    CAST(o.n_type1 + l.item_no - 1 AS INTEGER), l.name, l.name_zh, l.spec, l.dim3, l.quantity,
    l.material, l.material_class, l.unit_weight, l.total_weight
  FROM outcomes o JOIN t2_lines l ON l.page_id = o.page_id AND l.det_idx = o.type2_det
  WHERE o.status IN ('ok', 'title_unreadable', 'stamp_failed')),
stamped AS (
  SELECT m.*, t.support_code, t.title_ref FROM merged m JOIN titles t USING (page_id)
  WHERE m.status = 'ok')"""

TABLE_STATUS = "WITH RECURSIVE " + _BOM + """,
t1_counts AS (SELECT page_id, det_idx, count(*) AS n FROM t1_lines GROUP BY page_id, det_idx)
SELECT s.page_id, s.det_idx, s.label_name, s.status,
  CASE WHEN s.status <> 'ok' THEN 0
       WHEN s.label_id = 0 THEN coalesce(c.n, 0)
       WHEN s.label_id = 1 THEN CAST(coalesce(s.n_items, 0) AS BIGINT)
       ELSE 0 END AS n_lines
FROM status s LEFT JOIN t1_counts c USING (page_id, det_idx)"""

# The same over all stored parts lists, detected or not; a failed read rules out
# Type 2 lists only.
_ALL_LISTS = _BOM.replace("FROM regions r LEFT JOIN extents e", """FROM (
    SELECT DISTINCT page_id, det_idx, table_name,
      CASE WHEN table_name LIKE 'Bracket\\_Need\\_Type1-%' ESCAPE '\\' THEN 0
           WHEN table_name LIKE 'Bracket\\_Need\\_Type2-%' ESCAPE '\\' THEN 1 END AS label_id,
      regexp_extract(table_name, '^(.*)-[0-9]+$', 1) AS label_name
    FROM cells) r LEFT JOIN extents e""").replace(
    "coalesce(e.any_failed, false) AS any_failed",
    "coalesce(e.any_failed, false) AND r.label_id <> 0 AS any_failed")

TYPE1_LINES = "WITH RECURSIVE " + _ALL_LISTS + """
SELECT page_id, det_idx, src_row, item_no, name, name_zh, spec, dim3, quantity, material,
  material_class, unit_weight, total_weight
FROM t1_lines"""

TYPE2_LINES = "WITH RECURSIVE " + _ALL_LISTS + """
SELECT page_id, det_idx, item_no, src_row, is_filled, name, name_zh, spec, dim3, quantity,
  material, material_class, unit_weight, total_weight
FROM t2_lines"""

PAGE_OUTCOMES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, status, type2_status,
  CAST(CASE WHEN status = 'ok' THEN n_type1 + n_type2 ELSE 0 END AS BIGINT) AS n_lines
FROM outcomes"""

MERGED_LINES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, layout, det_idx, src_row, item_no, is_filled, name, quantity FROM merged"""

STAMPED_LINES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, layout, det_idx, src_row, item_no, is_filled, support_code, title_ref
FROM stamped"""

BOM_LINES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, line_no, layout, src_row, is_filled, support_code, title_ref,
  CAST(NULL AS VARCHAR) AS reserved, item_no, name, name_zh, spec, dim3, quantity, material,
  material_class, unit_weight, total_weight
FROM stamped"""

ORDERED_LINES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, line_no, dense_rank() OVER (ORDER BY page_id) - 1 AS page_rank, layout, src_row,
  item_no
FROM stamped"""

UPSERTED_LINES = "WITH RECURSIVE " + _BOM + """
SELECT page_id, line_no, layout, src_row, is_filled, support_code, title_ref, CAST(NULL AS VARCHAR) AS reserved,
  item_no, name, name_zh, spec, dim3, quantity, material, material_class, unit_weight, total_weight
FROM stamped"""

# Pages are those with detections; whether OCR finished is not consulted.
_BOM_BY_DRAWING = _BOM.replace(
    "FROM page_dirs d LEFT JOIN page_tabs",
    "FROM (SELECT DISTINCT page_id, true AS ocr_done FROM regions) d LEFT JOIN page_tabs")

TYPE1_PARTS_BY_DRAWING = "WITH RECURSIVE " + _BOM_BY_DRAWING + """
SELECT page_id, src_row, support_code, name, name_zh, spec, quantity, material_class
FROM stamped WHERE layout = 1"""

PIVOTED_GRIDS = "WITH " + _GRIDS + """
SELECT page_id, det_idx, row_idx, cells FROM grids"""

CELL_GRID = "WITH " + _BOXES + """
SELECT r.page_id, r.det_idx, r.band_idx AS row_idx, c.band_idx AS col_idx,
  CAST(trunc(c.lo) AS INTEGER) AS x0, CAST(trunc(r.lo) AS INTEGER) AS y0,
  CAST(trunc(c.hi) AS INTEGER) AS x1, CAST(trunc(r.hi) AS INTEGER) AS y1
FROM ranked_bands r JOIN ranked_bands c
  ON r.page_id = c.page_id AND r.det_idx = c.det_idx AND r.axis = 'row' AND c.axis = 'col'"""

QUARANTINED_DETECTIONS = "WITH " + _DETECTIONS + """
SELECT batch, page_id, det_idx, line, reason FROM detections WHERE NOT valid"""

LABEL_FILES_WITHOUT_SCAN = r"""
WITH scanned AS (
  SELECT regexp_extract(path, '^inbox/([^/]+)/', 1) AS batch,
    regexp_extract(path, '([^/]*)\.[^./]*$', 1) AS page_id FROM page_files
  WHERE regexp_matches(path, '^inbox/([^/]+)/([^/]+)$')
    AND regexp_extract(path, '\.([^.]*)$', 1) IN ('png', 'jpg')),
labels AS (
  SELECT regexp_extract(path, '^results/([^/]+)/', 1) AS batch,
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 2), '') AS page_id, path
  FROM detect_files)
SELECT page_id, path FROM labels ANTI JOIN scanned USING (batch, page_id)"""

STORED_SPLITS = "WITH " + _SAMPLES + """,
names(split) AS (VALUES ('train'), ('valid'), ('test'))
SELECT n.split, count(s.image_path) AS n_images, count(s.label_path) AS n_labels
FROM names n LEFT JOIN split s USING (split) GROUP BY n.split"""

# Grid rows stored per batch after the second run: batches whose number is
# even hold the grids of the reads before 2026-06-01, the others all reads.
_EARLY_GRIDS = _GRIDS.replace(
    "FROM ocr_reads r)", "FROM ocr_reads r WHERE read_at < TIMESTAMPTZ '2026-06-01 00:00:00+00')")
STAGE_ROWS = "WITH all_rows AS (WITH " + _GRIDS + """
  SELECT c.batch, g.page_id, g.det_idx FROM grids g
  JOIN (SELECT DISTINCT page_id, det_idx, batch FROM cells) c USING (page_id, det_idx)),
early_rows AS (WITH """ + _EARLY_GRIDS + """
  SELECT c.batch, g.page_id, g.det_idx FROM grids g
  JOIN (SELECT DISTINCT page_id, det_idx, batch FROM cells) c USING (page_id, det_idx)),
batches AS (SELECT DISTINCT batch FROM all_rows),
even AS (SELECT batch FROM batches
         WHERE TRY_CAST(regexp_extract(batch, '-([0-9]+)$', 1) AS INTEGER) % 2 = 0)
SELECT b.batch,
  CASE WHEN b.batch IN (SELECT batch FROM even)
       THEN (SELECT count(*) FROM early_rows e WHERE e.batch = b.batch)
       ELSE (SELECT count(*) FROM all_rows a WHERE a.batch = b.batch) END AS n_rows
FROM batches b"""

PENDING_PAGES = "WITH " + _PARSED + "," + _DETECTIONS + "," + _BOXES + r""",
pages AS (
  SELECT DISTINCT regexp_extract(path, '^inbox/([^/]+)/([^/]+)$', 1) AS batch,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) AS page_id
  FROM page_files
  WHERE regexp_matches(path, '^inbox/([^/]+)/[^./][^/]*$')
    AND regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1) IN ('png', 'jpg')),
labelled AS (
  SELECT DISTINCT nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 1), '') AS batch,
    nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 2), '') AS page_id
  FROM detect_files),
structured AS (SELECT DISTINCT batch, page_id, table_name FROM structure_lines),
no_structure AS (
  SELECT batch, page_id, count(*) AS n FROM regions r
  WHERE NOT EXISTS (SELECT 1 FROM structured s WHERE s.batch = r.batch
                    AND s.page_id = r.page_id AND s.table_name = r.table_name)
  GROUP BY batch, page_id),
cell_slots AS (
  SELECT r.batch, r.page_id, r.table_name, r.band_idx AS row_idx, c.band_idx AS col_idx
  FROM ranked_bands r JOIN ranked_bands c
    ON r.page_id = c.page_id AND r.det_idx = c.det_idx AND r.axis = 'row' AND c.axis = 'col'
  WHERE EXISTS (SELECT 1 FROM regions g WHERE g.batch = r.batch AND g.page_id = r.page_id
                AND g.table_name = r.table_name)),
read_cells AS (SELECT DISTINCT page_id, table_name, row_idx, col_idx FROM parsed),
unread AS (
  SELECT batch, page_id, count(DISTINCT table_name) AS n FROM cell_slots b
  WHERE NOT EXISTS (SELECT 1 FROM read_cells x WHERE x.page_id = b.page_id
                    AND x.table_name = b.table_name AND x.row_idx = b.row_idx
                    AND x.col_idx = b.col_idx)
  GROUP BY batch, page_id),
staged AS (
  SELECT p.page_id, p.batch,
    CASE WHEN l.page_id IS NULL THEN 'detect'
         WHEN ns.n > 0 THEN 'recognize'
         WHEN EXISTS (SELECT 1 FROM page_dirs d WHERE d.batch = p.batch
                      AND d.page_id = p.page_id AND NOT d.ocr_done) OR u.n > 0 THEN 'ocr'
    END AS stage, ns.n AS n_recognize, u.n AS n_ocr
  FROM pages p
  LEFT JOIN labelled l ON l.batch = p.batch AND l.page_id = p.page_id
  LEFT JOIN no_structure ns ON ns.batch = p.batch AND ns.page_id = p.page_id
  LEFT JOIN unread u ON u.batch = p.batch AND u.page_id = p.page_id)
SELECT page_id, batch, stage,
  CAST(CASE WHEN stage = 'detect' THEN 0 WHEN stage = 'recognize' THEN n_recognize
            ELSE coalesce(n_ocr, 0) END AS BIGINT) AS n_tables
FROM staged WHERE stage IS NOT NULL"""

# -- page scans --------------------------------------------------------------------------
# A PNG decodes when it has the signature, an IHDR chunk with a non-zero size
# and its closing IEND chunk; width and height are read from IHDR. These
# statements cover PNG bytes only (JPEG bytes count as undecodable here).
_SCANS = r"""
files AS (
  SELECT path, size_bytes, content, hex(content) AS h, regexp_extract(path, '([^/]*)$', 1) AS name
  FROM page_files),
checked AS (
  SELECT *,
    regexp_extract(name, '\.([^.]*)$', 1) AS ext,
    regexp_matches(path, '^inbox/([^/]+)/([^/]+)$') AS flat,
    starts_with(h, '89504E470D0A1A0A') AND substr(h, 25, 8) = '49484452'
      AND right(h, 24) = '0000000049454E44AE426082'
      AND coalesce(TRY_CAST('0x' || substr(h, 33, 8) AS BIGINT), 0) > 0
      AND coalesce(TRY_CAST('0x' || substr(h, 41, 8) AS BIGINT), 0) > 0 AS decoded
  FROM files),
candidates AS (
  SELECT path, regexp_extract(path, '^inbox/([^/]+)/([^/]+)$', 1) AS batch,
    CASE WHEN regexp_matches(name, '\.[^.]*$') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1)
         ELSE name END AS page_id,
    ext,
    CASE WHEN decoded THEN CAST(TRY_CAST('0x' || substr(h, 33, 8) AS BIGINT) AS INTEGER) END AS width,
    CASE WHEN decoded THEN CAST(TRY_CAST('0x' || substr(h, 41, 8) AS BIGINT) AS INTEGER) END AS height,
    decoded
  FROM checked WHERE flat AND ext IN ('png', 'jpg')),
page_sizes AS (
  SELECT batch, page_id,
    CASE WHEN count(*) FILTER (WHERE decoded) = 1 THEN max(width) FILTER (WHERE decoded) END AS width,
    CASE WHEN count(*) FILTER (WHERE decoded) = 1 THEN max(height) FILTER (WHERE decoded) END AS height,
    CASE WHEN count(*) FILTER (WHERE decoded) = 0 THEN 'undecodable'
         WHEN count(*) FILTER (WHERE decoded) > 1 THEN 'ambiguous_scan' END AS scan_error
  FROM candidates GROUP BY batch, page_id),
page_sizes_by_id AS (
  SELECT page_id,
    CASE WHEN count(*) FILTER (WHERE decoded) = 1 THEN max(width) FILTER (WHERE decoded) END AS width,
    CASE WHEN count(*) FILTER (WHERE decoded) = 1 THEN max(height) FILTER (WHERE decoded) END AS height
  FROM candidates GROUP BY page_id)"""


def _corners(width: str, height: str) -> str:
    parts = (("x0", "cx - w / 2", width), ("y0", "cy - h / 2", height),
             ("x1", "cx + w / 2", width), ("y1", "cy + h / 2", height))
    return ", ".join(f"TRY_CAST(round_even(({e}) * {s}, 0) AS INTEGER) AS {n}" for n, e, s in parts)


PAGE_SCANS = "WITH " + _SCANS + """
SELECT path, page_id, batch, ext, width, height, decoded FROM candidates"""

QUARANTINED_SCANS = "WITH " + _SCANS + """
SELECT path, reason, size_bytes FROM (
  SELECT path, size_bytes, CASE
      WHEN starts_with(name, '.') THEN 'hidden'
      WHEN ext NOT IN ('png', 'jpg') THEN 'wrong_extension'
      WHEN NOT flat THEN 'in_subfolder'
      WHEN size_bytes = 0 OR octet_length(content) = 0 THEN 'empty'
      WHEN NOT decoded THEN 'undecodable' END AS reason
  FROM checked)
WHERE reason IS NOT NULL"""

DETECTION_PIXEL_BOXES = "WITH " + _SCANS + "," + _DETECTIONS + f"""
SELECT d.page_id, d.det_idx, d.label_id, {_corners('s.width', 's.height')}
FROM detections d LEFT JOIN page_sizes_by_id s USING (page_id) WHERE d.valid"""

REGION_PIXEL_BOXES = "WITH " + _SCANS + "," + _DETECTIONS + f"""
SELECT r.page_id, r.det_idx, r.label_id, r.label_name, {_corners('s.width', 's.height')},
  CASE WHEN s.width IS NULL THEN coalesce(s.scan_error, 'no_scan') END AS error
FROM regions r LEFT JOIN page_sizes s ON s.batch = r.batch AND s.page_id = r.page_id"""

SCANS_WITH_DETECTIONS = "WITH " + _SCANS + "," + _DETECTIONS + r""",
attach_candidates AS (
  SELECT path, regexp_extract(path, '([^/]*)\.[^./]*$', 1) AS page_id FROM checked
  WHERE flat AND regexp_extract(path, '\.([^.]*)$', 1) IN ('png', 'jpg')),
labelled AS (
  SELECT DISTINCT nullif(regexp_extract(path, '^results/([^/]+)/([^/]+)/', 2), '') AS page_id
  FROM detect_files),
per_page AS (
  SELECT l.page_id,
    (SELECT count(*) FROM detections d WHERE d.valid AND d.page_id = l.page_id) AS n_detections,
    (SELECT count(*) FROM detections d WHERE d.valid AND d.page_id = l.page_id
       AND d.label_id IN (0, 1, 2, 5)) AS n_required
  FROM labelled l)
SELECT c.path, c.page_id, p.page_id IS NOT NULL AS has_labels, p.n_detections, p.n_required
FROM attach_candidates c LEFT JOIN per_page p USING (page_id)"""


def _java_double_text(x: str) -> str:
    """A double as Java writes it: plain for 1e-3 <= |x| < 1e7, else d.dddE<n>."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    int_part, frac = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    digits = (f"CASE WHEN {int_part} <> '0' THEN rtrim({int_part} || {frac}, '0') "
              f"ELSE rtrim(ltrim({frac}, '0'), '0') END")
    exponent = (f"CASE WHEN {int_part} <> '0' THEN length({int_part}) - 1 "
                f"ELSE -(length({frac}) - length(ltrim({frac}, '0')) + 1) END")
    plain_sci = (f"left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0') "
                 f"|| 'E' || CAST({exponent} AS VARCHAR)")
    mantissa = f"split_part({s}, 'e', 1)"
    from_sci = (f"CASE WHEN contains({mantissa}, '.') THEN {mantissa} ELSE {mantissa} || '.0' END "
                f"|| 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = 0 THEN '0.0' "
            f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN {sign} || {s} "
            f"WHEN contains({s}, 'e') THEN {sign} || {from_sci} "
            f"ELSE {sign} || {plain_sci} END")


EXPORTED_RECORDS = "WITH RECURSIVE " + _BOM + f"""
SELECT page_id, line_no, support_code, title_ref, {_java_double_text('item_no')} AS item_no,
  name, name_zh, spec, dim3, quantity, material, material_class, unit_weight, total_weight
FROM stamped"""

# -- reports --------------------------------------------------------------------------
def _number(x: str) -> str:
    return (f"CASE WHEN {_is_number(x)} "
            f"THEN TRY_CAST(regexp_extract({x}, '{_NUMBER}', 1) AS DOUBLE) END")


def _bare(x: str) -> str:
    return f"nullif(regexp_replace({x}, '{_STRIP}', '', 'g'), '')"


PART_TOTALS = "WITH RECURSIVE " + _BOM + f"""
SELECT {_bare('name_zh')} AS name_zh, {_bare('spec')} AS spec, {_bare('material')} AS material,
  count(*) AS n_lines, count(DISTINCT page_id) AS n_pages,
  sum({_number('quantity')}) AS quantity, sum({_number('total_weight')}) AS weight,
  count(*) - count({_number('quantity')}) AS n_no_quantity,
  count(*) - count({_number('total_weight')}) AS n_no_weight
FROM stamped WHERE NOT is_filled GROUP BY 1, 2, 3"""

EXPORTED_MERGED_LINES = "WITH RECURSIVE " + _BOM + f"""
SELECT page_id, line_no, NULL AS support_code, NULL AS title_ref, NULL AS reserved,
  {_java_double_text('item_no')} AS item_no, name, name_zh, spec, dim3, quantity, material,
  material_class, unit_weight, total_weight
FROM merged"""

DOUBTFUL_LINES = "WITH RECURSIVE " + _BOM + """,
scored AS (
  SELECT page_id, det_idx, row_idx, col_idx, cell_path, array_to_string(texts, '') AS text,
    list_min(list_filter(scores, lambda s: s IS NOT NULL AND NOT isnan(s))) AS score
  FROM ranked_reads WHERE rn = 1),
worst AS (
  SELECT *, count(*) OVER (PARTITION BY page_id, det_idx, row_idx) AS n_doubtful,
    row_number() OVER (PARTITION BY page_id, det_idx, row_idx ORDER BY score, col_idx) AS place
  FROM scored WHERE score < 0.6)
SELECT s.page_id, s.line_no, w.n_doubtful, w.score AS min_score, w.cell_path, w.text
FROM stamped s JOIN worst w
  ON w.page_id = s.page_id AND w.det_idx = s.det_idx AND w.row_idx = s.src_row
WHERE w.place = 1 AND NOT s.is_filled"""

PIPE_LINES = "WITH fields AS (" + TITLE_FIELDS + "), " + _GRIDS + """
SELECT r.page_id, r.det_idx, r.row_idx, f.support_code, f.title_ref, h.cells AS headings, r.cells
FROM loaded r JOIN loaded h ON h.page_id = r.page_id AND h.det_idx = r.det_idx AND h.row_idx = 0
LEFT JOIN fields f ON f.page_id = r.page_id
WHERE r.row_idx > 0 AND starts_with(r.table_name, 'Pipe_Need_Type1-')"""

# The same build from the reads of each table's first run alone.
_FIRST_RUN_BOM = _BOM.replace("FROM ocr_reads r)", r"""FROM (
    SELECT * EXCLUDE (first_run) FROM (
      SELECT *, first_value(run_id) OVER (
        PARTITION BY regexp_extract(cell_path, '^(.*)/[^/]*$', 1) ORDER BY read_at, run_id) AS first_run
      FROM ocr_reads) WHERE run_id = first_run) r)""")
_VERSION = """
SELECT *, CAST(CASE WHEN layout = 1 THEN src_row ELSE item_no END AS DOUBLE) AS position FROM stamped"""
_COMPARED = ("support_code", "title_ref", "item_no", "name", "name_zh", "spec", "dim3", "quantity", "material",
             "material_class", "unit_weight", "total_weight")

CHANGED_LINES = "WITH old AS (WITH RECURSIVE " + _FIRST_RUN_BOM + _VERSION + """),
new AS (WITH RECURSIVE """ + _BOM + _VERSION + """),
compared AS (
  SELECT coalesce(n.page_id, o.page_id) AS page_id, coalesce(n.layout, o.layout) AS layout,
    coalesce(n.position, o.position) AS position,
    CASE WHEN o.page_id IS NULL THEN 'added' WHEN n.page_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([""" + ", ".join(
        f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED) + """],
      lambda c: c IS NOT NULL) AS columns
  FROM old o FULL JOIN new n
    ON n.page_id = o.page_id AND n.layout = o.layout AND n.position = o.position)
SELECT page_id, layout, position, change, CASE WHEN change = 'changed' THEN columns END AS changed_columns
FROM compared WHERE len(columns) > 0"""
