"""Batch inference with caller-supplied decoders and models: detection, structure and OCR.

A decoder is a picklable function that turns a file's bytes into a (height, width,
3) uint8 RGB array, or raises. A model is supplied as a factory: a picklable
callable with no arguments that builds an object with a ``predict`` method, which
takes a list of such arrays and returns one result for each:

- detection: a list of ``(label_id, cx, cy, w, h, conf)``, centre and size as
  fractions of the page;
- structure, which also gets the list of the regions' class ids: a dict with
  ``scores``, ``labels`` and ``boxes`` (each box ``(cx, cy, w, h)`` as fractions of
  the region);
- OCR: a list of blocks, each a list of ``(text, score)`` lines in reading order.

Each Python worker builds a model once and keeps it for every later batch. A model
gets as many images at once as fit in ``GROUP_BYTES`` once decoded, and one at
least. Whatever fails gives a row with an ``error``; the other images go on.

Model steps take a Spark resource profile, so that they alone run on executors
with a GPU.
"""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge import config
from bomforge.operators.chunks import chunk_of

# Ship this module's code with the tasks, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
TK = ["page_id", "det_idx"]
CELL = [*TK, "row_idx", "col_idx"]
_CACHE_MODULE = "bomforge_model_cache"
Decoder = Callable[[bytes], np.ndarray]
Factory = Callable[[], object]

# Decoded images that a model gets at once; a page at 300 dpi has about 26 MB. An
# executor holds this much for every core.
GROUP_BYTES = 32 << 20
# Rows that a task returns at once. While one batch is sent the next is built, each both as rows and as Arrow.
OUTPUT_ROWS = 256
OUTPUT_BYTES = 4 << 20
# Bytes of scans or crops that a task is handed at once. A worker holds two such batches beside its decoded images.
INPUT_BYTES = 4 << 20
ARROW = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
         "array<double>": pa.list_(pa.float64()), "array<int>": pa.list_(pa.int32()),
         "array<array<double>>": pa.list_(pa.list_(pa.float64()))}

# A worker keeps the models of this many inference steps; earlier ones are dropped.
KEPT_MODELS = 3


def named_factory(factory: Callable[[], object]) -> tuple[str, Callable[[], object]]:
    """The factory with an id of its own: two factories may share a name, as lambdas do."""
    return uuid.uuid4().hex, factory


def cached_model(named: tuple[str, Callable[[], object]]):
    """The worker process's instance of the model that a named factory builds."""
    cache = sys.modules.get(_CACHE_MODULE)
    if cache is None:
        cache = sys.modules[_CACHE_MODULE] = types.ModuleType(_CACHE_MODULE)
        cache.models = {}
    key, factory = named
    if key not in cache.models:
        while len(cache.models) >= KEPT_MODELS:
            cache.models.pop(next(iter(cache.models)))
        cache.models[key] = factory()
    return cache.models[key]


def failure(kind: str, error: Exception) -> str:
    return f"{kind}: {type(error).__name__}: {error}"


def predictions(model, images: Iterator[tuple[tuple, np.ndarray | None, str | None]],
                hints: bool = False) -> Iterator[tuple[tuple, object, str | None]]:
    """(key, result, error) for each (key, image, error); an image that has an error already keeps it.

    With ``hints`` the last value of each key is passed to the model beside its
    image. If a group fails, its images are tried one by one.
    """
    keys, group, size = [], [], 0

    def ask(first: int, last: int) -> list:
        more = [[k[-1] for k in keys[first:last]]] if hints else []
        found = list(model.predict(group[first:last], *more))
        if len(found) != last - first:
            raise ValueError("the model returned a wrong number of results")
        return found

    def answers() -> Iterator[tuple[tuple, object, str | None]]:
        try:
            yield from [(key, result, None) for key, result in zip(keys, ask(0, len(keys)), strict=True)]
        except Exception:  # tried again image by image
            for at, key in enumerate(keys):
                try:
                    yield key, ask(at, at + 1)[0], None
                except Exception as e:
                    yield key, None, failure("model_failed", e)

    for key, image, error in images:
        if image is None:
            yield key, None, error
            continue
        if group and size + image.nbytes > GROUP_BYTES:
            yield from answers()
            keys, group, size = [], [], 0
        keys.append(key)
        group.append(image)
        size += image.nbytes
    if group:
        yield from answers()


def decoded(decode: Decoder, data: bytes | None) -> tuple[np.ndarray | None, str | None]:
    if data is None:
        return None, "no_scan"
    try:
        return decode(bytes(data)), None
    except Exception as e:
        return None, failure("undecodable", e)


def batches_of(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows in record batches that hold a bounded number of rows and bytes each."""
    fields = pa.schema([(name, ARROW[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), fields, strict=True)], schema=fields)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if len(held) >= OUTPUT_ROWS or size >= OUTPUT_BYTES:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def in_small_batches(images: DataFrame) -> DataFrame:
    """The same rows; from now on, this session hands Python workers at most ``INPUT_BYTES`` at a time.

    Only a larger row goes alone. Without this, batches grow with the table up to Spark's own, far higher limit.
    """
    images.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(INPUT_BYTES))
    return images


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = batch.columns
        for row in range(batch.num_rows):
            yield tuple(column[row].as_py() for column in columns)


# -- detection ------------------------------------------------------------------
DETECTIONS = ("page_id string, batch string, det_idx int, label_id int, cx double, cy double, w double, h double, "
              "conf double, error string")


def detect_regions(scans: DataFrame, factory: Factory, decode: Decoder,
                   profile: ResourceProfile | None = None) -> DataFrame:
    """One row per detection of every scan.

    ``scans`` has page_id, batch and content. det_idx is the detection's position
    in the model's output, as in a stored label file. A page without detections,
    and one whose scan failed (with its ``error``), gives one row without det_idx.
    """
    named = named_factory(factory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        images = (((page, batch), *decoded(decode, data)) for page, batch, data in rows_of(batches))

        def rows() -> Iterator[tuple]:
            for key, found, error in predictions(cached_model(named), images):
                if not found:
                    yield (*key, *[None] * 7, error)
                for at, (label, *numbers) in enumerate(found or ()):
                    yield (*key, at, int(label), *map(float, numbers), None)

        yield from batches_of(rows(), DETECTIONS)

    return in_small_batches(scans.select("page_id", "batch", "content")).mapInArrow(run, DETECTIONS, profile=profile)


def detections_as_label_files(detections: DataFrame) -> DataFrame:
    """Detections stored the way the detector writes them: one label file per page that didn't fail.

    A page's lines are few (bounded by the detector's output), so they are
    gathered per page; a page without any has an empty file.
    """
    line = F.concat_ws(" ", *[F.col(c).cast("string") for c in ("label_id", "cx", "cy", "w", "h", "conf")])
    per_page = detections.where(F.col("error").isNull()).groupBy("batch", "page_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("det_idx").isNotNull(), F.struct("det_idx", line.alias("line"))))).alias("_l"))
    return per_page.select(
        F.concat(F.lit("results/"), "batch", F.lit("/"), "page_id", F.lit("/detect/labels.txt")).alias("path"),
        F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("body"),
        F.current_timestamp().alias("written_at"))


# -- crops --------------------------------------------------------------------------
CROPS = ("page_id string, det_idx int, row_idx int, col_idx int, label_id int, width int, height int, pixels binary, "
         "error string")


def cut(image: np.ndarray, x0: int, y0: int, x1: int, y1: int) -> np.ndarray:
    """The box [x0, x1) x [y0, y1) of an image, zeros where it lies outside."""
    height, width = image.shape[:2]
    out = np.zeros((max(y1 - y0, 0), max(x1 - x0, 0), 3), np.uint8)
    left, top, right, bottom = max(x0, 0), max(y0, 0), min(x1, width), min(y1, height)
    if right > left and bottom > top:
        out[top - y0:bottom - y0, left - x0:right - x0] = image[top:bottom, left:right]
    return out


def region_of(page: np.ndarray, box: dict) -> np.ndarray:
    """A region given as fractions of the page, its corners rounded half to even."""
    height, width = page.shape[:2]
    x0, x1 = (round((box["cx"] + side * box["w"] / 2) * width) for side in (-1, 1))
    y0, y1 = (round((box["cy"] + side * box["h"] / 2) * height) for side in (-1, 1))
    return cut(page, x0, y0, x1, y1)


@dataclass(frozen=True)
class UncutImages:
    """Pages with the boxes to cut from them. A model's tasks cut them, so that only the scans pass through Spark."""

    pages: DataFrame
    decode: Decoder


def pieces(decode: Decoder, page_id: str, data: bytes | None, boxes: list[dict]) -> Iterator[tuple]:
    """(page_id, det_idx, row_idx, col_idx, label_id), width, height, image and error of every box of a page."""
    page, error = decoded(decode, data)
    here, region = None, None
    for box in boxes:
        key = page_id, box["det_idx"], box["row_idx"], box["col_idx"], box["label_id"]
        if page is None or box["region"] is None:
            yield key, None, None, None, error or "no_region"
            continue
        try:
            # Boxes come by region.
            if here != box["det_idx"]:
                here, region = box["det_idx"], region_of(page, box["region"])
            piece = region if box["row_idx"] is None else cut(region, *(box[c] for c in ("x0", "y0", "x1", "y1")))
        except Exception as e:
            yield key, None, None, None, failure("crop_failed", e)
            continue
        height, width = piece.shape[:2]
        yield (key, width, height, piece, None) if piece.size else (key, width, height, None, "empty_box")


def crop_images(scans: DataFrame, regions: DataFrame, cells: DataFrame | None, decode: Decoder,
                size: int = config.ROWS_PER_CHUNK, uncut: bool = False) -> DataFrame | UncutImages:
    """Cut regions from pages or, if ``cells`` are given, both regions and cells, as raw RGB pixels.

    ``scans`` has page_id and content, one row a page; ``regions`` has TK,
    label_id and centre and size as fractions of the page; ``cells`` has CELL and
    the corners x0, y0, x1 and y1 in the region's pixels.

    Returns one row for each region (row_idx and col_idx NULL) and cell. What
    can't be cut has no pixels but an error. A page is decoded once for all its
    boxes, or once for every ``size`` rows of a very long table.

    Pixels take far more room than scans. With ``uncut``, the model step that gets
    the result cuts the images where it runs, and none are stored or sent.
    """
    region = F.struct("cx", "cy", "w", "h").alias("region")
    none = F.lit(None).cast("int")
    boxes = regions.select("page_id", F.lit(0).alias("chunk"), "det_idx", none.alias("row_idx"), none.alias("col_idx"), "label_id",
                           region, *[none.alias(c) for c in ("x0", "y0", "x1", "y1")])
    if cells is not None:
        boxes = boxes.unionByName(cells.join(regions.select(*TK, "label_id", region), TK, "left").select(
            "page_id", chunk_of("row_idx", size).alias("chunk"), "det_idx", "row_idx", "col_idx", "label_id", "region",
            "x0", "y0", "x1", "y1"))
    jobs = boxes.groupBy("page_id", "chunk").agg(F.sort_array(F.collect_list(F.struct(
        "det_idx", "row_idx", "col_idx", "label_id", "region", "x0", "y0", "x1", "y1"))).alias("boxes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(
            ((*key, width, height, None if piece is None else piece.tobytes(), error)
             for row in rows_of(batches) for key, width, height, piece, error in pieces(decode, *row)), CROPS)

    pages = in_small_batches(jobs.join(scans.select("page_id", "content"), "page_id", "left").select("page_id", "content", "boxes"))
    return UncutImages(pages, decode) if uncut else pages.mapInArrow(run, CROPS)


def pictures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray | None, str | None]]:
    """Crops as images: rows of keys, then width, height, pixels and error."""
    for *key, width, height, pixels, error in rows_of(batches):
        image = None if pixels is None else np.frombuffer(pixels, np.uint8).reshape(height, width, 3)
        yield tuple(key), image, error


# -- structure and text ----------------------------------------------------------
STRUCTURES = ("page_id string, det_idx int, width int, height int, scores array<double>, labels array<int>, "
              "boxes array<array<double>>, error string")


def recognize_structure(region_images: DataFrame | UncutImages, factory: Factory, profile: ResourceProfile | None = None) -> DataFrame:
    """The structure model's prediction for every region image, or the region's error."""
    named = named_factory(factory)
    decode = region_images.decode if isinstance(region_images, UncutImages) else None

    def cut_here(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray | None, str | None]]:
        for row in rows_of(batches):
            for (page, det, _, _, label), width, height, piece, error in pieces(decode, *row):
                yield (page, det, width, height, label), piece, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        images = cut_here(batches) if decode else pictures(batches)

        def rows() -> Iterator[tuple]:
            for (*key, _), found, error in predictions(cached_model(named), images, hints=True):
                if error is None:
                    try:
                        arrays = ([float(s) for s in found["scores"]], [int(x) for x in found["labels"]],
                                  [[float(v) for v in box] for box in found["boxes"]])
                    except Exception as e:
                        error = failure("model_failed", e)
                yield (*key, *(arrays if error is None else [None] * 3), error)

        yield from batches_of(rows(), STRUCTURES)

    if decode:
        return region_images.pages.mapInArrow(run, STRUCTURES, profile=profile)
    images = region_images.select(*TK, F.col("width").alias("w"), F.col("height").alias("h"), "label_id", "width", "height",
                                  "pixels", "error")
    return in_small_batches(images).mapInArrow(run, STRUCTURES, profile=profile)


def flatten_predictions(predicted: DataFrame, threshold: float = config.STRUCTURE_THRESHOLD) -> DataFrame:
    """One row per predicted box scoring above the threshold, in crop pixels.

    Boxes are fractional centre and size; corners are scaled by the crop's
    width and height. box_idx is the box's position in the prediction.
    """
    z = predicted.select(*TK, "width", "height", F.posexplode(F.arrays_zip(
        F.col("scores").alias("score"), F.col("labels").alias("label"), F.col("boxes").alias("box"))).alias("box_idx", "p"))
    cx, cy, w, h = (F.get(F.col("p.box"), i) for i in range(4))
    return z.where(F.col("p.score") > F.lit(threshold)).select(
        *TK, F.col("box_idx").cast("int").alias("box_idx"), F.col("p.score").alias("score"),
        F.col("p.label").alias("label"),
        ((cx - w / 2) * F.col("width")).alias("x0"), ((cy - h / 2) * F.col("height")).alias("y0"),
        ((cx + w / 2) * F.col("width")).alias("x1"), ((cy + h / 2) * F.col("height")).alias("y1"))


def structures_as_files(predicted: DataFrame, tables: DataFrame) -> DataFrame:
    """Predictions stored the way the structure stage writes them: one box file per table that didn't fail.

    ``tables`` maps TK to batch and table_name.
    """
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in ("score", "label", "x0", "y0", "x1", "y1")])
    boxes = flatten_predictions(predicted).groupBy(*TK).agg(
        F.sort_array(F.collect_list(F.struct("box_idx", line.alias("line")))).alias("_l"))
    fine = predicted.where("error IS NULL").select(*TK).join(boxes, TK, "left").join(tables, TK)
    lines = F.coalesce(F.transform("_l", lambda x: x["line"]), F.array().cast("array<string>"))
    return fine.select(
        F.concat(F.lit("results/"), "batch", F.lit("/"), "page_id", F.lit("/recognize/"), "table_name",
                 F.lit("/recognized.csv")).alias("path"),
        F.array_join(F.concat(F.array(F.lit("scores,labels,box0,box1,box2,box3")), lines), "\n").alias("body"),
        F.current_timestamp().alias("written_at"))


LINES = ("page_id string, det_idx int, row_idx int, col_idx int, block_idx int, line_idx int, text string, score double, "
         "error string")


def recognize_text(cell_images: DataFrame | UncutImages, factory: Factory, profile: ResourceProfile | None = None) -> DataFrame:
    """One row per line of text in every cell image, by block and line.

    A cell without text gives no row; a cell that could not be cut or read gives
    one row with its error alone. Of uncut images only the cells are read; a region
    that can't be cut still gives its error, without row_idx.
    """
    named = named_factory(factory)
    decode = cell_images.decode if isinstance(cell_images, UncutImages) else None

    def cut_here(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray | None, str | None]]:
        for row in rows_of(batches):
            for (*key, _), _, _, piece, error in pieces(decode, *row):
                if key[2] is not None or error is not None:
                    yield tuple(key), piece, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        images = cut_here(batches) if decode else pictures(batches)

        def rows() -> Iterator[tuple]:
            for key, blocks, error in predictions(cached_model(named), images):
                lines = []
                if error is None:
                    try:
                        lines = [(*key, b, k, str(text), float(score), None)
                                 for b, block in enumerate(blocks) for k, (text, score) in enumerate(block)]
                    except Exception as e:
                        error = failure("model_failed", e)
                yield from lines if error is None else [(*key, *[None] * 4, error)]

        yield from batches_of(rows(), LINES)

    if decode:
        return cell_images.pages.mapInArrow(run, LINES, profile=profile)
    return in_small_batches(cell_images.select(*CELL, "width", "height", "pixels", "error")).mapInArrow(run, LINES, profile=profile)


def lines_as_reads(lines: DataFrame, cells: DataFrame, tables: DataFrame, run_id: int) -> DataFrame:
    """Recognized lines stored the way the OCR stage writes them: one read per cell.

    ``cells`` has all cells that were read; ``tables`` maps TK to batch and
    table_name. Lines of one cell are few, so they are gathered per cell; a cell
    without any reads as an empty list, a failed cell as NULL texts with its error.
    """
    per_cell = lines.groupBy(*CELL).agg(
        F.sort_array(F.collect_list(F.when(F.col("text").isNotNull(), F.struct(
            "block_idx", "line_idx", "text", "score")))).alias("_f"), F.max("error").alias("error"))
    read = cells.select(*CELL).join(per_cell, CELL, "left").join(tables, TK, "inner")
    return as_reads(read.withColumn("_f", F.coalesce("_f", F.array().cast(per_cell.schema["_f"].dataType))), run_id)


def as_reads(cells: DataFrame, run_id: int) -> DataFrame:
    fine = F.col("error").isNull()
    path = F.concat(F.lit("results/"), "batch", F.lit("/"), "page_id", F.lit("/ocr/"), "table_name", F.lit("/cell_"),
                    F.col("row_idx").cast("string"), F.lit("_"), F.col("col_idx").cast("string"), F.lit(".jpg"))
    return cells.select(
        path.alias("cell_path"), F.lit(run_id).cast("long").alias("run_id"),
        F.when(fine, F.transform("_f", lambda x: x["text"])).alias("texts"),
        F.when(fine, F.transform("_f", lambda x: x["score"])).alias("scores"),
        "error", F.current_timestamp().alias("read_at"))


def tables_without_cells_as_reads(tables: DataFrame, cells: DataFrame, errors: DataFrame, run_id: int) -> DataFrame:
    """One read of the first cell for every table that has no cells.

    ``tables`` has TK, batch and table_name; ``errors`` has TK and error, for
    tables whose image or structure failed. Such a table's read failed with that
    error, so the table counts as unreadable; any other has one empty cell.
    """
    why = errors.groupBy(*TK).agg(F.max("error").alias("error"))
    bare = tables.join(cells.select(*TK).distinct(), TK, "left_anti").join(why, TK, "left")
    nothing = F.array().cast("array<struct<text:string,score:double>>")
    return as_reads(bare.withColumns({"row_idx": F.lit(0), "col_idx": F.lit(0), "_f": nothing}), run_id)
