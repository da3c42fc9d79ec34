"""Vectors of one label that point nearly the same way, found by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each other.  The
vectors are projected on their leading principal dimensions, cut into grid cells of that
width, and sorted by label and cell.  Stretches of the sorted sequence form blocks.  Two
blocks are compared only when their bounding boxes come near enough; inside a pair of
blocks both stretches are halved again and again, and halves that are provably too far
apart are skipped.  The projection never increases a distance, so no pair is lost.

Neighbouring blocks form bands, and all near pairs between two bands are compared in one
task, so a block travels once for each band it comes near and not once for each block.

A pair of blocks reports how many links each vector has and one link per vector to the
group it belongs to, never all pairs, so a dense cluster costs time but no memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.llm.common import components, in_slices, stored
from aeroagg.session import read_table

# Leading principal dimensions used for the grid and the bounding boxes.
DIMENSIONS = 6
# Vectors of a block, and the stretch length below which all pairs are compared at once.
BLOCK_ROWS = 512
TILE_ROWS = 64
# Bytes of vectors in a band of blocks; a task holds two bands at once.
BAND_BYTES = 1 << 23
# Room for rounding when a distance is compared with the limit.
SLACK = 1e-9


def unit(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector scaled to length one in double precision; None when it has no direction."""
    if not vector or any(x is None for x in vector):
        return None
    values = np.asarray(vector, float)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: the direction of each vector as packed doubles; null where it can't have links."""
    for batch in in_slices(batches):
        key, id_, label, vector = batch.columns
        units = [None if i is None or x is None else unit(v) for i, x, v in zip(*(c.to_pylist() for c in (id_, label, vector)))]
        yield pa.RecordBatch.from_arrays(
            [key, id_, label, pa.array([None if u is None else len(u) for u in units], pa.int32()),
             pa.array([None if u is None else u.tobytes() for u in units], pa.binary())], ["key", "id", "label", "size", "unit"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: sums of products of the components, one row per vector length seen in the task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column(0).to_numpy()
        for size in np.unique(sizes):
            rows = np.frombuffer(b"".join(u for u, s in zip(batch.column(1).to_pylist(), sizes) if s == size)).reshape(-1, size)
            sums[size] = sums.get(size, 0) + rows.T @ rows
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(total.size, size, np.int32)), pa.array(np.arange(total.size)), pa.array(total.ravel())],
            ["size", "at", "total"])


def principal_axes(units: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes of the vectors of each length, from their second moments over all rows."""
    sums = units.select("size", "unit").mapInArrow(_moments, "size int, at long, total double")
    found: dict[int, np.ndarray] = {}
    for size, at, total in sums.groupBy("size", "at").agg(F.sum("total")).collect():
        found.setdefault(size, np.zeros(size * size))[at] = total
    return {size: np.linalg.eigh(m.reshape(size, size))[1][:, ::-1][:, :DIMENSIONS] for size, m in found.items()}


def _cells(axes: dict[int, np.ndarray], width: float):
    """Task function: the grid cell of each vector as text that sorts like the cell numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for size, data in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                cell = np.floor(np.frombuffer(data) @ axes[size] / width).astype(int) + 500
                cells.append("".join(f"{c:03d}" for c in cell))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.string())],
                                             ["key", "label", "size", "unit", "cell"])

    return run


def _blocks(axes: dict[int, np.ndarray], width: float):
    """Task function: pack the sorted vectors into blocks of one label, with their bounding boxes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        units: list[bytes] = []
        now = None

        def block():
            points = np.frombuffer(b"".join(units)).reshape(len(keys), -1) @ axes[now[1]]
            low, high = points.min(axis=0), points.max(axis=0)
            first, last = int(np.floor((low[0] - SLACK) / width)), int(np.floor((high[0] + SLACK) / width))
            return pa.RecordBatch.from_arrays(
                [pa.array([now[0]], pa.string()), pa.array([now[1]], pa.int32()),
                 pa.array([first], pa.int32()), pa.array([last], pa.int32()),
                 pa.array([low.tolist()], pa.list_(pa.float64())), pa.array([high.tolist()], pa.list_(pa.float64())),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([b"".join(units)], pa.binary())],
                ["label", "size", "first", "last", "low", "high", "keys", "units"])

        for batch in batches:
            for key, label, size, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if keys and ((label, size) != now or len(keys) == BLOCK_ROWS):
                    yield block()
                    keys, units = [], []
                now = (label, size)
                keys.append(key), units.append(data)
        if keys:
            yield block()

    return run


def near_tiles(a: np.ndarray, b: np.ndarray, limit: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of stretches of the sorted points ``a`` and ``b`` that may hold points within ``limit``."""
    open_ = [(0, len(a), 0, len(b))]
    while open_:
        i, j, k, m = open_.pop()
        gap = np.maximum(0, np.maximum(a[i:j].min(0) - b[k:m].max(0), b[k:m].min(0) - a[i:j].max(0)))
        if gap @ gap > limit * limit + SLACK:
            continue
        if max(j - i, m - k) <= TILE_ROWS:
            yield slice(i, j), slice(k, m)
            continue
        rows = [(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > TILE_ROWS else [(i, j)]
        columns = [(k, (k + m) // 2), ((k + m) // 2, m)] if m - k > TILE_ROWS else [(k, m)]
        open_ += [(*r, *c) for r in rows for c in columns]


def grouped(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest column each row and each column of a link matrix is connected with, directly or not."""
    far = linked.shape[1]
    column = np.arange(far)
    while True:
        row = np.where(linked, column, far).min(axis=1, initial=far)
        new = np.minimum(column, np.where(linked, row[:, None], far).min(axis=0, initial=far))
        if (new == column).all():
            return row, column
        column = new


def _compare(axes: dict[int, np.ndarray], cosine: float, limit: float):
    """Group function: link counts and groups of the vectors in each near pair of blocks between two bands."""

    def run(cell: pa.Table) -> pa.Table:
        axis = axes[cell["size"][0].as_py()]
        keys = {b: k.values.to_numpy() for b, k in zip(cell["block"].to_pylist(), cell["keys"])}
        units = {b: np.frombuffer(u.as_py()).reshape(len(keys[b]), -1) for b, u in zip(keys, cell["units"])}
        flat = {b: u @ axis for b, u in units.items()}
        found = [(np.zeros(0, np.int64),) * 3]
        for one, partners in zip(keys, cell["partners"].to_pylist()):
            for two in partners:
                linked = np.zeros((len(keys[one]), len(keys[two])), bool)
                for i, j in near_tiles(flat[one], flat[two], limit):
                    linked[i, j] = units[one][i] @ units[two][j].T >= cosine
                if one == two:
                    np.fill_diagonal(linked, False)
                row, column = grouped(linked)
                hit, met = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                found.append((keys[one][hit], keys[two][row[hit]], linked.sum(axis=1)[hit]))
                if one != two:
                    found.append((keys[two][met], keys[two][column[met]], linked.sum(axis=0)[met]))
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["key", "near", "links"])

    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``cosine`` (which must be above 0), in double precision.  Vectors that are null, empty, all
    zero, or hold a null or a non-finite component link with nothing, and so do rows without an
    id and vectors of different lengths.  ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the vector that has it.  Rows that share an id are vectors of their
    own: each is returned, and equal ones link with each other.
    """
    limit = math.sqrt(2 - 2 * cosine)
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector")).mapInArrow(
            _usable, "key long, id long, label string, size int, unit binary"), "units")
    units = rows.where("unit is not null").select("key", "label", "size", "unit")
    axes = principal_axes(units)
    parts = max(1, -(-units.count() // (16 * BLOCK_ROWS)))
    order = ["label", "size", "cell", "key"]
    cells = stored(units.mapInArrow(_cells(axes, limit), "key long, label string, size int, unit binary, cell string"), "cells")
    blocks = stored(cells.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        _blocks(axes, limit), "label string, size int, first int, last int, low array<double>, "
        "high array<double>, keys array<long>, units binary").withColumn("block", F.monotonically_increasing_id()), "blocks")

    boxes = blocks.select("label", "size", "block", "first", "last", "low", "high")
    left = boxes.withColumn("cell", F.explode(F.sequence("first", "last"))).alias("a")
    right = boxes.withColumn("cell", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1))).alias("b")
    gap = F.aggregate(F.arrays_zip("a.low", "a.high", F.col("b.low").alias("l"), F.col("b.high").alias("h")), F.lit(0.0),
                      lambda s, x: s + F.pow(F.greatest(F.lit(0.0), x["low"] - x["h"], x["l"] - x["high"]), 2))
    near = left.join(right, ["label", "size", "cell"]).where(F.col("a.block") <= F.col("b.block")).where(
        gap <= limit * limit + SLACK).select(F.col("a.block").alias("one"), F.col("b.block").alias("two")).distinct()

    # Blocks are numbered in sorted order within each partition, so neighbours mostly share a band.
    wide = max(1, BAND_BYTES // (8 * BLOCK_ROWS * max(axes, default=1)))
    band = lambda block: F.struct(F.shiftright(block, 33).alias("part"), F.floor(block.bitwiseAND((1 << 33) - 1) / wide).alias("no"))
    near = near.select(band(F.col("one")).alias("left"), band(F.col("two")).alias("right"), "one", "two")
    wanted = near.select("left", "right", F.col("one").alias("block"), F.col("two").alias("partner")).union(
        near.select("left", "right", "two", F.lit(None).cast("long")))
    wanted = wanted.groupBy("left", "right", "block").agg(F.collect_list("partner").alias("partners"))
    found = stored(wanted.join(blocks.select("block", "size", "keys", "units"), "block").groupBy("left", "right", "size").applyInArrow(
        _compare(axes, cosine, limit), "key long, near long, links long"), "vector-links")

    groups = components(found.where("key <> near").select(F.col("key").alias("a"), F.col("near").alias("b")))
    named = groups.join(rows.select("key", "id"), groups["node"] == rows["key"]).select("node", "root", "id")
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    placed = named.join(least, "root").select(F.col("node").alias("key"), "component_id")
    counts = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    known = counts.join(placed, "key", "left")
    component = F.coalesce("component_id", "id")
    return rows.select("key", "id").join(known, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the embeddings that are near copies within their label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
