"""Page scans of the inbox: listing, decoding check and quarantine.

The inbox is ``inbox/<batch>/<page_id>.<ext>``. Only names ending in
``.png`` or ``.jpg`` (case-sensitive) are page scans; the bytes decide
whether a scan decodes, not its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomforge.functions import paths
from bomforge.functions.images import image_info
from bomforge.sources.results import files_below

SCAN_EXTENSIONS = ("png", "jpg")
FLAT_SCAN = r"^inbox/([^/]+)/([^/]+)$"
NESTED_SCAN = r"^inbox/([^/]+)/(.+/)?([^/]+)$"


def read_inbox(spark: SparkSession, root: str) -> DataFrame:
    """List an inbox folder tree as (path, size_bytes, modified_at, content).

    Paths are made relative to ``root``. Names starting with '.' or '_' are
    skipped; such files cannot be scans of a page.
    """
    return files_below(spark, root, "inbox", "*").select("path", "size_bytes", "modified_at", "content")


def _is_candidate() -> F.Column:
    ext = paths.final_extension(F.col("path"))
    return ext.isin(*SCAN_EXTENSIONS) & F.col("path").startswith("inbox/")


def page_scans(page_files: DataFrame) -> DataFrame:
    """batch, page_id and content of the scans directly in their batch folder; hidden files aren't scans."""
    flat = _is_candidate() & F.col("path").rlike(FLAT_SCAN) & ~paths.file_name(F.col("path")).startswith(".")
    return page_files.where(flat).select(
        F.regexp_extract("path", FLAT_SCAN, 1).alias("batch"), paths.stem(F.col("path")).alias("page_id"), "content")


def origin_scans(origin_files: DataFrame) -> DataFrame:
    """batch, page_id and content of the scans kept beside the pages' detections."""
    return origin_files.select(paths.result_batch(F.col("path")).alias("batch"),
                               paths.result_page(F.col("path")).alias("page_id"), "content")


def scan_page_images(page_files: DataFrame, recursive: bool = False) -> DataFrame:
    """One row per candidate scan with page id, batch, extension and pixel size.

    Flat mode takes files directly in ``inbox/<batch>/``; recursive mode also
    takes files in its subfolders. Width and height come from the decoded
    bytes; both are NULL and ``decoded`` is false for empty, truncated or
    non-image bytes.
    """
    pattern = NESTED_SCAN if recursive else FLAT_SCAN
    candidates = page_files.where(_is_candidate() & F.col("path").rlike(pattern))
    info = image_info("content")
    return candidates.select(
        "path",
        paths.stem(F.col("path")).alias("page_id"),
        F.regexp_extract("path", pattern, 1).alias("batch"),
        paths.final_extension(F.col("path")).alias("ext"),
        info.alias("_info"),
    ).select("path", "page_id", "batch", "ext",
             F.col("_info.width").alias("width"), F.col("_info.height").alias("height"),
             F.col("_info.decoded").alias("decoded"), F.col("_info.reason").alias("reason"))


def scan_quarantine(page_files: DataFrame) -> DataFrame:
    """Inbox files that are not usable page scans, with the first reason that applies.

    Reasons in order: hidden, wrong_extension, in_subfolder, empty,
    undecodable. Usable files give no row.
    """
    name = paths.file_name(F.col("path"))
    ext = paths.final_extension(F.col("path"))
    flat = F.col("path").rlike(FLAT_SCAN)
    empty = F.col("size_bytes") == 0
    cheap = (F.when(name.startswith("."), "hidden")
             .when(~ext.isin(*SCAN_EXTENSIONS), "wrong_extension")
             .when(~flat, "in_subfolder")
             .when(empty | (F.length("content") == 0), "empty"))
    staged = page_files.select("path", "size_bytes", "content", cheap.alias("_cheap"))
    # Only files that pass the cheap checks are decoded: Python gets no bytes of the others.
    staged = staged.withColumn("content", F.when(F.col("_cheap").isNull(), F.col("content")))
    decoded = F.when(F.col("_cheap").isNull(), image_info("content").getField("decoded"))
    checked = staged.select("path", "size_bytes", "_cheap", decoded.alias("_decoded"))
    reason = F.coalesce(F.col("_cheap"), F.when(~F.col("_decoded"), F.lit("undecodable")))
    return checked.select("path", reason.alias("reason"), "size_bytes").where(
        F.col("reason").isNotNull())


def page_sizes(scans: DataFrame, keys: list[str]) -> DataFrame:
    """Per page key: the pixel size of its single decoded scan, and why not if none.

    error is NULL when exactly one candidate decodes; otherwise 'no_scan',
    'undecodable' or 'ambiguous_scan', and width and height are NULL.
    """
    agg = scans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count(F.when(F.col("decoded"), F.lit(1))).alias("n_decoded"),
        F.max(F.when(F.col("decoded"), F.col("width"))).alias("_w"),
        F.max(F.when(F.col("decoded"), F.col("height"))).alias("_h"))
    single = F.col("n_decoded") == 1
    return agg.select(
        *keys,
        F.when(single, F.col("_w")).alias("width"),
        F.when(single, F.col("_h")).alias("height"),
        F.when(F.col("n_decoded") == 0, F.lit("undecodable"))
        .when(F.col("n_decoded") > 1, F.lit("ambiguous_scan")).alias("scan_error"))
