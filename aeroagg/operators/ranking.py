"""Exact rankings and top-k reports.

Rank order is the truncated average descending, then the key ascending by
UTF-8 bytes (Spark's binary string order).  A top-k report is cut hard at k
rows, ties broken by key, never extended.  Global top-k plans as
``TakeOrderedAndProject`` (a bounded heap per task, then a merge of at most
k rows per task); per-group top-k plans as a ``WindowGroupLimit`` before the
shuffle, so each task sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroagg.session import ensure_checkpoint_dir


def rank_order(value: str = "avg_delay", key: str | Sequence[str] = "route", descending: bool = True) -> list[Column]:
    """Sort keys: ``value`` descending (or ascending), then the key columns ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, *[F.col(k).asc() for k in keys]]


def route_rank() -> list[Column]:
    """The default rank order: ``avg_delay`` descending, then ``route`` ascending."""
    return rank_order()


def rank_routes(averages: DataFrame) -> DataFrame:
    """All averages in rank order (a total order: routes are unique), not cut at any k."""
    return averages.orderBy(*route_rank())


def top_k(df: DataFrame, order: Sequence[Column] | None = None, k: int = 100, name: str = "rnk") -> DataFrame:
    """The first ``min(k, n)`` rows in ``order`` with their 1-based position ``name``.

    The numbering window sees only the k rows that survive the bounded top-k.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    order = order or route_rank()
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_routes(averages: DataFrame, k: int = 100) -> DataFrame:
    """Exact global top k routes: ``route, avg_delay, rnk``."""
    return top_k(averages.select("route", "avg_delay"), route_rank(), k)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int = 100, order: Sequence[Column] | None = None, name: str = "rnk"
) -> DataFrame:
    """Top k rows within each group of ``by`` with their 1-based position, cut hard at k."""
    w = Window.partitionBy(*by).orderBy(*(order or route_rank()))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def merge_top_k(*rankings: DataFrame, k: int = 100, order: Sequence[Column] | None = None,
                columns: Sequence[str] = ("route", "avg_delay")) -> DataFrame:
    """Merge rankings into one top k; a key present twice stays twice and is not re-averaged."""
    if not rankings:
        raise ValueError("merge_top_k needs at least one ranking")
    union = rankings[0].select(*columns)
    for r in rankings[1:]:
        union = union.unionByName(r.select(*columns))
    return top_k(union, order, k)


def sequential_rank(df: DataFrame, order: Sequence[Column] | None = None, name: str = "rnk") -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted by Spark; each row gets its
    partition-local position from ``monotonically_increasing_id`` (partition id in
    the upper bits, position in the lower 33).  The sorted rows are checkpointed so
    positions are fixed once even if a task is retried, then a table with one row
    per partition (its size is bounded by the partition count, so it is safe to
    broadcast) supplies each partition's offset.
    """
    order = order or route_rank()
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_part", "_offset", "_row_id")
    )
