"""Detector label files: one detection per line, ``class_id cx cy w h conf``.

Centre and size are fractions of the page. A detection's ``det_idx`` is its
zero-based position among the body's non-blank lines, counted before any
validity check, so positions stay stable when a line is rejected. A bad line
is quarantined with a reason and never stops the rest of its page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.functions import paths

FIELD_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
NON_FINITE = r"^[+-]?(?i:nan|inf|infinity)$"
BLANK_LINE = r"^[\s\p{Z}\x1c-\x1f\x85]*$"
FIELDS = ("label_id", "cx", "cy", "w", "h", "conf")


def detection_lines(detect_files: DataFrame) -> DataFrame:
    """Every non-blank line of every label file, parsed and checked.

    Columns: batch, page_id, det_idx, line, label_id, cx, cy, w, h, conf,
    valid, reason (NULL for a valid line).
    """
    lines = F.transform(F.split(F.col("body"), "\n", -1), lambda x: F.regexp_replace(x, "\r$", ""))
    non_blank = F.filter(lines, lambda x: ~x.rlike(BLANK_LINE))
    exploded = detect_files.select(
        paths.result_batch(F.col("path")).alias("batch"),
        paths.result_page(F.col("path")).alias("page_id"),
        F.posexplode(non_blank).alias("det_idx", "line"))
    fields = F.split(F.col("line"), " ", -1)
    numbers = F.transform(fields, lambda f: F.when(f.rlike(FIELD_NUMBER), f.try_cast("double")))
    parsed = exploded.select(
        "batch", "page_id", F.col("det_idx").cast("int").alias("det_idx"), "line",
        F.size(fields).alias("_n"), numbers.alias("_v"), fields.alias("_f"))
    v = F.col("_v")
    all_numbers = F.forall(v, lambda x: x.isNotNull())
    all_finite = F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    any_non_finite = F.exists(F.col("_f"), lambda f: f.rlike(NON_FINITE))
    cls = F.get(v, 0)
    good_class = (cls == F.floor(cls)) & (cls >= 0) & (cls < len(config.TABLE_CLASSES))
    reason = (F.when(F.col("_n") != 6, F.lit("wrong_field_count"))
              .when(any_non_finite, F.lit("non_finite"))
              .when(~all_numbers, F.lit("not_a_number"))
              .when(~all_finite, F.lit("non_finite"))
              .when(~good_class, F.lit("bad_class")))
    checked = parsed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    out = [F.when(valid, F.get(v, 0).cast("int")).alias("label_id")]
    out += [F.when(valid, F.get(v, i)).alias(name) for i, name in enumerate(FIELDS) if i > 0]
    return checked.select("batch", "page_id", "det_idx", "line", *out, valid.alias("valid"),
                          "reason")


def read_detections(detect_files: DataFrame) -> DataFrame:
    """One row per valid detection line, all classes."""
    return detection_lines(detect_files).where("valid").select(
        "batch", "page_id", "det_idx", *FIELDS)


def detection_quarantine(detect_files: DataFrame) -> DataFrame:
    """Invalid detection lines with page, position, the raw line and a reason."""
    return detection_lines(detect_files).where(~F.col("valid")).select(
        "batch", "page_id", "det_idx", "line", "reason")


def class_name(label_id: F.Column) -> F.Column:
    names = F.array(*[F.lit(n) for n in config.TABLE_CLASSES])
    return F.when((label_id >= 0) & (label_id < len(config.TABLE_CLASSES)),
                  F.get(names, label_id))


def label_detections(detect_files: DataFrame) -> DataFrame:
    """Every non-blank line with its class name, table name and whether it is read.

    An invalid line keeps its position with NULL class, required false and its
    error reason.
    """
    lines = detection_lines(detect_files)
    name = class_name(F.col("label_id"))
    table = F.concat_ws("-", name, F.col("det_idx").cast("string"))
    required = F.col("valid") & F.col("label_id").isin(*config.REQUIRED_CLASS_IDS)
    return lines.select(
        "batch", "page_id", "det_idx", "label_id", name.alias("label_name"),
        F.when(F.col("valid"), table).alias("table_name"), required.alias("required"),
        F.col("reason").alias("error"), "cx", "cy", "w", "h", "conf")


def filter_required_regions(detect_files: DataFrame) -> DataFrame:
    """Valid detections of the classes that are cut out and read, with table names."""
    return label_detections(detect_files).where("required").select(
        "batch", "page_id", "det_idx", "label_id", "label_name", "table_name",
        "cx", "cy", "w", "h", "conf")
