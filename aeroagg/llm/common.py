"""Shared pieces of the training-data operators: stored intermediate tables, bounded prefilters, components."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroagg.session import run_dir

# Rows of a prefilter: its broadcast side never has more than this, whatever the input.  Each marks 64 hash buckets.
FILTER_ROWS = 1 << 20
# Rows that a Python task turns into objects at a time; record batches hold up to 10,000.
SLICE_ROWS = 256


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` a few at a time, so that a task's memory doesn't follow the size of a batch.

    A worker process serves one task after the other.  What earlier ones have freed is first given
    back to the system, where the C library offers that; the process would keep it otherwise.
    """
    give_back = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if give_back:
        give_back(0)
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_match(df: DataFrame, column: str, keys: DataFrame, key: str, other: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in ``keys.key``; no row that does occur is lost.

    With ``other``, all the other rows, whose ``column`` certainly does not occur.  The keys' hash
    buckets are broadcast as a bitmap of at most ``FILTER_ROWS`` words of 64 bits.  It drops most
    rows before a shuffle join that then compares the keys themselves.
    """
    def bit(column: Column) -> Column:
        # The hash picks the word by its low bits and the bit in it by its six highest ones.
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(F.xxhash64(column), 58).cast("int"))

    def word(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_ROWS))

    marked = keys.groupBy(word(F.col(key)).alias("_word")).agg(F.bit_or(bit(F.col(key))).alias("_bits"))
    hit = (word(df[column]) == F.col("_word")) & (F.col("_bits").bitwiseAND(bit(df[column])) != 0)
    return df.join(F.broadcast(marked), hit, "left_anti" if other else "left_semi")


def drop_rows(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``df`` without the rows whose ``column`` occurs in ``keys.key``; most other rows are not shuffled."""
    near = may_match(df, column, keys, key).join(keys.select(F.col(key).alias("_key")), F.col(column) == F.col("_key"), "left_anti")
    return may_match(df, column, keys, key, other=True).union(near)


def row_hash(*columns: str) -> Column:
    """One number that names a row by the given columns; equal rows have the same."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns])


def distinct_rows(df: DataFrame, column: str) -> DataFrame:
    """One row per value of ``column``; only rows of values that may repeat are shuffled."""
    again = stored(df.groupBy(column).count().where("count > 1").select(column), "repeated-rows")
    return may_match(df, column, again, column, other=True).union(may_match(df, column, again, column).dropDuplicates([column]))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b): one row ``node, root`` per linked node.

    Every node takes the smallest root among its neighbours, then the root of that
    root, which halves the distance still to go.  Each round is one aggregate with a
    map-side minimum, so a node with very many neighbours costs no long task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
    roots = stored(roots, "roots")
    while True:
        offers = both.join(roots, both["b"] == roots["node"]).select(F.col("a").alias("node"), "root")
        near = offers.union(roots).groupBy("node").agg(F.min("root").alias("near"), F.max("root").alias("far"))
        up = roots.select(F.col("node").alias("near"), F.col("root").alias("jump"))
        moved = stored(near.join(up, "near").select("node", F.col("jump").alias("root"), "near", "far"), "roots")
        if moved.where("near <> far or root <> near").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
