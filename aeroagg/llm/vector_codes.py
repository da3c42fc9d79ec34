"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

Nearest entries are found by slicing and intersecting bitmasks.  The entries of a codebook
are sorted along every dimension, and each sorted position carries a 64-bit mask of the
entries before it.  A first guess gives a radius that the nearest entry can't lie beyond.
Along each dimension the entries within the radius are one sorted range, which is the
difference of two masks.  The intersection over the dimensions holds every entry that can be
nearest, and only those are measured.  Vectors are in fixed point, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import stored
from aeroagg.session import read_table

# Entries of a codebook: one bit each in a mask.
ENTRIES = 64
# Largest size of a fixed-point component, so that squared distances fit 64 bits.
LARGEST = 1 << 24


def fixed_point(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null where a component is null or not finite, or the vector is null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Codebook:
    """Finds the nearest of at most 64 ``entries`` (integer rows) to many points at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        self.order = order
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distance(self, points: np.ndarray, entry) -> np.ndarray:
        return ((points - self.entries[entry]) ** 2).sum(axis=-1)

    def possible(self, points: np.ndarray) -> np.ndarray:
        """Mask of the entries that can be nearest to each point; the nearest is always among them."""
        near = np.full(len(points), np.iinfo(np.int64).max)
        for d in range(points.shape[1]):
            at = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
            near = np.minimum(near, self._distance(points, self.order[at, d]))
        radius = np.ceil(np.sqrt(near)).astype(np.int64) + 1
        masks = np.full(len(points), (1 << len(self.entries)) - 1, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius)
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, side="right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each point; the lower index among equally near ones."""
        masks = self.possible(points)
        best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            far = self._distance(points[rows], entry)
            closer = far < best[rows]
            best[rows[closer]], index[rows[closer]] = far[closer], entry
        return index, best


def _points(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one batch, cut into parts: vector, part, place."""
    values = vectors.flatten().to_numpy()
    if len(values) and max(values.max(), -values.min()) > LARGEST:
        raise ValueError(f"vector components must stay within {LARGEST} in fixed point")
    return values.reshape(len(vectors), parts, -1)


def _sums(books: np.ndarray):
    """Task function: for each place of each entry, the sum over the parts assigned to it, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        finders = [Codebook(b) for b in books]
        for batch in batches:
            points = _points(batch.column(0), len(books))
            for part, finder in enumerate(finders):
                index, _ = finder.nearest(points[:, part])
                np.add.at(total[part], index, points[:, part])
                count[part] += np.bincount(index, minlength=books.shape[1])[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(count.ravel())],
                                         ["place", "total", "count"])

    return run


def _encode(books: np.ndarray):
    """Task function: the code of each vector and its squared distance from what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(b) for b in books]
        for batch in batches:
            points = _points(batch.column(2), len(books))
            found = [finder.nearest(points[:, part]) for part, finder in enumerate(finders)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(far for _, far in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())],
                ["id", "label", "code", "error"])

    return run


def learn_codebooks(points: DataFrame, parts: int, rounds: int) -> np.ndarray | None:
    """Codebooks (part, entry, place) for the column ``vector`` of ``points``; None when there are no vectors.

    They start as the parts of the vectors of the smallest ids.  In every round each entry
    becomes the rounded-down mean of the parts nearest to it, over all vectors.
    """
    first = points.orderBy("id", "vector").limit(ENTRIES).collect()
    if not first:
        return None
    width = len(first[0]["vector"])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.array([r["vector"] for r in first if len(r["vector"]) == width], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    same = points.where(F.size("vector") == width).select("vector")
    for _ in range(rounds):
        sums = same.mapInArrow(_sums(books), "place long, total long, count long").groupBy("place").agg(F.sum("total"), F.sum("count"))
        for place, total, count in sums.collect():
            if count:
                books.reshape(-1)[place] = total // count
    return books


def vector_codes(vectors: DataFrame, parts: int = 16, rounds: int = 2, scale: int = 256, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray | None]:
    """One row ``id_col, label_col, code, error`` per usable vector, and the codebooks (part, entry, place).

    ``code`` has two hexadecimal digits for each part, the index of its entry.  ``error`` is
    the squared distance between the vector in fixed point and the entries its code names.
    Vectors that are null or hold a null or non-finite component are left out.  A vector of
    another length than that of the smallest id has a null code and error.  Repeated rows are
    coded as often as they occur.  An empty table gives no rows and no codebooks.
    """
    kind = vectors.schema[label_col].dataType.simpleString()
    points = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                            fixed_point(F.col(vector_col), scale).alias("vector")).where("vector is not null")
    points = stored(points, "fixed-point")
    books = learn_codebooks(points, parts, rounds)
    other = points
    coded = None
    if books is not None:
        same = F.size("vector") == parts * books.shape[2]
        coded = points.where(same).mapInArrow(_encode(books), f"id long, label {kind}, code string, error long")
        other = points.where(~same)
    rest = other.select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    every = rest if coded is None else coded.union(rest)
    return every.toDF(id_col, label_col, "code", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the error of each label, and a digest of the codebooks."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    entries = "" if books is None else ",".join(map(str, books.ravel().tolist()))
    labels = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))
