"""Running totals over a whole table without putting all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, part: str, order: Sequence[Column], totals: dict[str, Column],
                   within: Sequence[str] = ()) -> DataFrame:
    """Add, per name in ``totals``, the sum of its column over all earlier rows.

    Rows are ordered by ``part``, then ``order``, separately for each value of the
    columns ``within``.  Only one row per part is ordered across parts; rows are
    ordered inside their own part, so parts should hold a bounded number of rows.
    """
    keys = [*within, part]
    sums = df.groupBy(*keys).agg(*[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(k).alias(f"_{k}") for k in keys], *[
        F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in totals])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.join(starts, on=same)
    return placed.select(*df.columns, *[
        (F.col(f"_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n) for n, c in totals.items()])
