"""Near-duplicate vectors by product quantisation.

Unit vectors are kept in inverted lists by their nearest coarse centroid, along
with short codes for what remains: the nearest of a few centroids in each
subspace. A vector looks in its own list and in those whose border is near, adds
up table entries for the codes there, and compares itself exactly with those
whose estimate, less the error of their code, is close enough. By the triangle
inequality no close pair within the searched lists is missed. A close pair can
only be lost if it lies across a border that is too far to be searched, which
happens to fewer than one in 10,000 (see ``DEVIATIONS``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.llm.components import connected_components, with_least
from bomforge.llm.storage import checkpointed

# Centroids are fitted to this many vectors at most, chosen by a hash.
SAMPLED_VECTORS = 20_000
MOST_LISTS = 4096
SUBSPACES = 8
CODES = 64
ROUNDS = 8
# A list is searched in parts of about this many vectors, by this many at once.
PART_VECTORS = 8192
ASKED_AT_ONCE = 512
# Of a distance r in d dimensions, r / sqrt(d) lies across a given border (one
# standard deviation, as its direction is arbitrary). Lists are searched up to this many.
DEVIATIONS = 4
SLACK = 1e-6


def squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between rows of two matrices."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre for each row."""
    return np.concatenate([
        squares(x[at:at + ASKED_AT_ONCE], centres).argmin(1) for at in range(0, len(x), ASKED_AT_ONCE)])


def centroids(x: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` centroids of the rows of ``x`` by Lloyd's algorithm."""
    rng = np.random.default_rng(11)
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(ROUNDS):
        own = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        size = np.bincount(own, minlength=len(centres))
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Coarse centroids, for each subspace the centroids of the residuals, and in how many dimensions these spread."""

    coarse: np.ndarray
    books: list[np.ndarray]
    dimensions: float

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Quantiser:
        coarse = centroids(x, lists)
        rest = x - coarse[nearest(x, coarse)]
        books = [centroids(part, CODES) for part in np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)]
        # Equal variance in d directions gives d; directions that hardly vary count for little.
        products = rest.T @ rest
        return cls(coarse, books, np.trace(products) ** 2 / max((products * products).sum(), 1e-300))

    def tables(self, rest: np.ndarray) -> list[np.ndarray]:
        """For each subspace the squared distances of residuals to all its centroids."""
        return [squares(part, book) for part, book in zip(
            np.array_split(rest, len(self.books), axis=1), self.books, strict=True)]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its code stands for."""
        tables = self.tables(rest)
        codes = np.stack([t.argmin(1) for t in tables], axis=1).astype(np.uint8)
        return codes, np.sqrt(sum(t.min(1) for t in tables))

    def lists_within(self, x: np.ndarray, radius: float) -> np.ndarray:
        """Which lists to search for vectors within ``radius`` of each row: those whose border is near enough."""
        far = squares(x, self.coarse)
        own = far.argmin(1)
        between = np.sqrt(squares(self.coarse[own], self.coarse))
        # The distance to the plane halfway between the own centroid and the other.
        border = (far - far[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-12)
        reach = radius * min(1, DEVIATIONS / np.sqrt(max(self.dimensions, 1)))
        near = (border <= reach + SLACK) | (between < 1e-9)
        near[np.arange(len(x)), own] = True
        return near


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1))[:, None]


def list_entries(classes: DataFrame, quantiser: Quantiser, radius: float) -> DataFrame:
    """Each vector as a member of its list, with its code, and as a question to every list in reach."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ASKED_AT_ONCE) for b in batches for at in range(0, b.num_rows, ASKED_AT_ONCE)):
            x = unit(matrix(batch.column("embedding")))
            own = squares(x, quantiser.coarse).argmin(1)
            codes, error = quantiser.encode(x - quantiser.coarse[own])
            row, list_ = np.nonzero(quantiser.lists_within(x, radius))
            rows = np.concatenate([np.arange(len(x)), row])
            asks = np.arange(len(rows)) >= len(x)
            code = [c.tobytes() for c in codes] + [None] * len(row)
            taken = [batch.column(c).take(pa.array(rows)) for c in ("label", "class", "copies", "embedding")]
            yield pa.RecordBatch.from_arrays(
                [*taken, pa.array(np.concatenate([own, list_]), pa.int32()), pa.array(asks), pa.array(code, pa.binary()),
                 pa.array(np.concatenate([error, np.zeros(len(row))]))],
                names=["label", "class", "copies", "embedding", "list", "asks", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    return classes.select("label", "class", "copies", "embedding").mapInArrow(
        assign, f"label {kinds['label']}, class long, copies long, embedding {kinds['embedding']}, list int, asks boolean, "
                "code binary, error double")


def in_parts(entries: DataFrame) -> DataFrame:
    """Deal the members of large lists into parts; questions go to every part."""
    keys = ["label", "list"]
    sizes = checkpointed(entries.where("NOT asks").groupBy(*keys).count().where(F.col("count") > PART_VECTORS))
    if sizes.isEmpty():
        return entries.withColumn("part", F.lit(0))
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART_VECTORS).cast("int")
    own = F.array(F.pmod(F.xxhash64("class"), parts).cast("int"))
    return entries.join(sizes, keys, "left").select(
        *entries.columns, F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), parts - 1)).otherwise(own)).alias("part"))


class ListPart:
    """The members of one part of a list, and what is linked among them."""

    def __init__(self, quantiser: Quantiser, centre: np.ndarray, least_cosine: float):
        self.quantiser, self.centre, self.least = quantiser, centre, least_cosine
        self.radius = np.sqrt(2 - 2 * least_cosine)
        self.columns: list[tuple[np.ndarray, ...]] = []
        self.joined: np.ndarray | None = None

    def add(self, class_: np.ndarray, copies: np.ndarray, vectors: np.ndarray, codes: np.ndarray, error: np.ndarray) -> None:
        self.columns.append((class_, copies, vectors, codes, error))

    def ask(self, class_: np.ndarray, raw: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """For each class with links here: itself, one it is linked to, and how many vectors it is linked to."""
        if not self.columns:
            return
        if self.joined is None:
            self.members, self.copies, self.vectors, self.codes, self.error = (
                np.concatenate(c) for c in zip(*self.columns, strict=True))
            self.norms = np.sqrt((self.vectors * self.vectors).sum(1))
            self.joined = np.arange(len(self.members))
        x = unit(raw)
        estimate = sum(table[:, code] for table, code in zip(
            self.quantiser.tables(x - self.centre), self.codes.T, strict=True))
        row, found = np.nonzero(np.sqrt(estimate) <= self.radius + self.error + SLACK)
        cosine = np.einsum("ij,ij->i", raw[row], self.vectors[found]) / (
            np.sqrt((raw * raw).sum(1))[row] * self.norms[found])
        linked = (cosine >= self.least) & (class_[row] != self.members[found])
        row, found = row[linked], found[linked]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        for at, end in zip(first, [*first[1:], len(row)], strict=False):
            theirs = found[at:end]
            groups = np.unique(self.joined[theirs])
            if len(groups) > 1:
                self.joined[np.isin(self.joined, groups)] = groups[0]
            yield int(class_[row[at]]), int(self.members[theirs[0]]), int(self.copies[theirs].sum())

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Links among members that share a neighbour; they count no vectors."""
        if self.joined is not None:
            for at in np.flatnonzero(self.joined != np.arange(len(self.joined))):
                yield int(self.members[at]), int(self.members[self.joined[at]]), 0


def close_classes(entries: DataFrame, quantiser: Quantiser, least_cosine: float) -> DataFrame:
    """Links (a, b, n): ``a`` and ``b`` are connected; the ``n`` of all rows of ``a`` add up to its linked vectors."""
    keys = ["label", "list", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, here = None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            label = batch.column("label").to_pylist()
            list_, piece, asks, class_, copies, error = (
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("list", "part", "asks", "class", "copies", "error"))
            vectors = matrix(batch.column("embedding"))
            at = 0
            while at < len(label):
                key = label[at], list_[at], piece[at]
                if key != here:
                    found.extend(part.links() if part else ())
                    part, here = ListPart(quantiser, quantiser.coarse[list_[at]], least_cosine), key
                end = at + 1
                while end < len(label) and end - at < ASKED_AT_ONCE and asks[end] == asks[at] and (
                        label[end], list_[end], piece[end]) == key:
                    end += 1
                if asks[at]:
                    found.extend(part.ask(class_[at:end], vectors[at:end]))
                else:
                    codes = np.frombuffer(b"".join(batch.column("code").slice(at, end - at).to_pylist()), np.uint8)
                    part.add(class_[at:end], copies[at:end], vectors[at:end], codes.reshape(end - at, -1), error[at:end])
                at = end
            yield as_links(found)
        yield as_links(part.links() if part else ())

    def as_links(found) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if (found := list(found)) else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["a", "b", "n"])

    return entries.repartition(*keys).sortWithinPartitions(*keys, "asks").mapInArrow(search, "a long, b long, n long")


def same_kind(classes: DataFrame) -> list[tuple[int, int]]:
    """Ranges of vector lengths that are searched together, as (shortest, longest), one for each power of two at most."""
    found = classes.groupBy(F.floor(F.log2(F.size("embedding"))).alias("power")).agg(
        F.min(F.size("embedding")).alias("low"), F.max(F.size("embedding")).alias("high"))
    return sorted((r.low, r.high) for r in found.collect())


def links_between(classes: DataFrame, low: int, high: int, least_cosine: float) -> DataFrame:
    """Links as from ``close_classes`` between vectors with ``low`` to ``high`` numbers, only equally long ones with each other.

    Shorter vectors are filled up with zeros, which changes no cosine.
    """
    length = F.size("embedding")
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("float"), F.lit(high) - length)) if low < high else F.col("embedding")
    group = F.concat_ws(":", length.cast("string"), F.col("label").cast("string"))
    some = classes.where(length.between(low, high)).select(
        group.alias("label"), "class", "copies", filled.alias("embedding"))
    sample = some.orderBy(F.xxhash64("class"), "class").limit(SAMPLED_VECTORS).select("embedding").toArrow()
    lists = min(MOST_LISTS, max(1, int(np.sqrt(some.count()) / 2)))
    quantiser = Quantiser.fit(unit(matrix(sample["embedding"].combine_chunks())), lists)
    entries = in_parts(list_entries(some, quantiser, np.sqrt(2 - 2 * least_cosine)))
    return close_classes(entries, quantiser, least_cosine)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, *, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``; links chain.

    Returns one row for each row of ``vectors``: id, n_links (others linked
    directly), component_id (the smallest id reachable) and kept (whether that
    is its own). Vectors that are null or zero, hold a null, NaN or infinity, or have
    no label link with nothing, nor do vectors of different lengths with each other.
    Equal vectors are compared once, however many there are. In many dimensions
    a link may be missed, fewer than one in 10,000.
    """
    value = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    groups = rows.where(valid).groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("id").alias("first"))
    # Numbered as stored, so that a task run again gives the same numbers.
    classes = checkpointed(checkpointed(groups).withColumn("class", F.monotonically_increasing_id()))
    found = [links_between(classes, *kind, least_cosine) for kind in same_kind(classes)]
    if not found:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = checkpointed(reduce(DataFrame.union, found))
    roots = connected_components(links).withColumnRenamed("node", "class")
    linked = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    named = classes.join(roots, "class", "left").join(linked, "class", "left").withColumn("root", F.coalesce("root", "class"))
    found = with_least(named, "root", "first", "smallest").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "smallest",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    same = valid & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    component = F.when(F.col("_label").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return rows.join(found, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
