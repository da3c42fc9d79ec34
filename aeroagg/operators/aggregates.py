"""Mergeable delay totals and truncated integer averages.

Totals are (64-bit delay sum, flight count) pairs.  They merge exactly by
addition, so they can be computed per file, batch or year and combined later;
the average is taken once, after all merging, truncating toward zero.
Spark plans these as a partial aggregate before the shuffle and a final one
after it, so even a route holding a third of all rows leaves each map task as a
single partial row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTALS = ("delay_sum", "flight_count")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_delay_totals(observations: DataFrame, by: Sequence[str] = ("route",), delay: str = "delay") -> DataFrame:
    """Group by ``by``: 64-bit sum of delays and count of all rows."""
    return observations.groupBy(*by).agg(
        F.sum(F.col(delay).cast("bigint")).alias("delay_sum"),
        F.count(F.lit(1)).alias("flight_count"),
    )


def merge_route_totals(*totals: DataFrame, by: Sequence[str] = ("route",)) -> DataFrame:
    """Add partial totals per key; the result does not depend on how the input was split."""
    if not totals:
        raise ValueError("merge_route_totals needs at least one totals frame")
    union = totals[0].select(*by, *TOTALS)
    for t in totals[1:]:
        union = union.unionByName(t.select(*by, *TOTALS))
    return union.groupBy(*by).agg(
        F.sum("delay_sum").cast("bigint").alias("delay_sum"),
        F.sum("flight_count").cast("bigint").alias("flight_count"),
    )


def truncated_average(delay_sum: Column | str = "delay_sum", flight_count: Column | str = "flight_count") -> Column:
    """``delay_sum / flight_count`` as an INT, truncated toward zero (-7/2 is -3).

    Spark's integral division ``div`` truncates toward zero, like Java's long division.
    """
    return F.call_function("div", _c(delay_sum).cast("bigint"), _c(flight_count).cast("bigint")).cast("int")


def route_avg_delay(totals: DataFrame, by: Sequence[str] = ("route",)) -> DataFrame:
    """Averages from totals: one ``avg_delay`` INT per key."""
    return totals.select(*by, truncated_average().alias("avg_delay"))


def with_average(totals: DataFrame) -> DataFrame:
    """Totals plus their truncated ``avg_delay``."""
    return totals.withColumn("avg_delay", truncated_average())
