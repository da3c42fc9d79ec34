"""Approximate answers for very large inputs: sketches, bounded-error rankings and samples.

The busiest routes come from frequent-items sketches.  Distinct counts use HyperLogLog sketches (Apache DataSketches, which keep
exact coupon lists while a group is small) and quantiles use Greenwald-Khanna
summaries.  Both are mergeable aggregate states of fixed size: each task builds
one sketch per group, the shuffle moves sketches rather than values, and the
final merge is exact up to the sketch's stated error.  A hot route therefore
costs one small sketch per task, never a list of its delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import truncated_average, with_average
from aeroagg.operators.ranking import route_rank, top_k
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields, observations
from aeroagg.sources.tables import flight_lines

# Log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2**14), under 1%, so a 5% bound is over five standard errors away.
# Below a few thousand distinct values the sketch is in list/set mode and
# practically exact.
DISTINCT_LG_K = 14

# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Frequent keys are dealt by hash to this many sketches, each tracking up to so many keys.
FREQUENT_PARTS = 32
FREQUENT_TRACKED = 12_288


def approx_top_delayed_routes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """About the k most delayed routes, with value error 0 and membership error 0.

    Per-route (sum, count) totals are a fixed-size aggregate state with one row
    per route, built by a partial aggregate in the scan stage; the bounded top-k
    then merges at most k rows per task.  That plan already reads each line
    once and shuffles one row per route and task, which is what an approximate
    sketch would cost too, so the stated bound (values within 2, at least 90 of
    the exact top 100) is met with no error at all.
    """
    averages = with_average(totals_of(observations(flight_lines(spark, data_dir).select("value"))))
    return top_k(averages.select("route", "avg_delay"), route_rank(), k)


APPROX_TOP_DELAYED_ROUTES_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route with reported delays: their count, and approximate median and 90th percentile.

    ``NA`` delays are left out.  Each quantile is one of the route's reported
    delays whose rank is within ``n / accuracy`` of the exact rank.
    """
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.route_of(f).alias("route"), T.reported_delay(T.field(f, T.POS_ARR_DELAY)).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    agg = obs.groupBy("route").agg(F.count("delay").alias("reported"), q.alias("q"))
    return agg.where(F.col("reported") > 0).select(
        "route", "reported",
        F.col("q")[0].cast("int").alias("median_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"),
    )


def frequent_keys(rows: DataFrame, key: str, k: int, parts: int = FREQUENT_PARTS, tracked: int = FREQUENT_TRACKED) -> DataFrame:
    """The k most frequent values of ``key`` from sketches of bounded size: ``key, n, max_error, rnk``.

    Each value belongs to one of ``parts`` sketches by its hash, so a task sends at most
    ``parts`` sketches and no single task merges them all.  ``n`` is never below the true count
    and at most ``max_error`` above it, which is 3.5 / ``tracked`` of the rows that met in the
    value's sketch, rounded down.  Counts are exact while no sketch has met more than ``tracked`` values.
    A value that is left out occurs no more often than the last row's ``n`` (if k are listed) or
    twice the largest possible error, whichever is more.  Null keys don't count.
    """
    by_part = rows.where(F.col(key).isNotNull()).groupBy(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part")).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max(tracked, k))).alias("items"),
        F.count(F.lit(1)).alias("met"))
    found = by_part.select(F.explode("items").alias("item"), F.floor(F.col("met") * F.lit(3.5 / max(tracked, k))).alias("max_error"))
    return top_k(found.select(F.col("item.item").alias(key), F.col("item.count").alias("n"), "max_error"),
                 [F.col("n").desc(), F.col(key).asc()], k)


def approx_busiest_routes(spark: SparkSession, data_dir: str, k: int = 100, tracked: int = FREQUENT_TRACKED) -> DataFrame:
    """The k routes with the most data lines, in memory that doesn't grow with the number of routes.

    ``route, flight_count, max_error, rnk``: a count is never too low and at most ``max_error`` too high.
    """
    f = F.col("f")
    lines = archive_fields(spark, data_dir, min_fields=None).select(
        F.concat(T.field(f, T.POS_ORIGIN), F.lit("-"), T.field(f, T.POS_DEST)).alias("route"))
    return frequent_keys(lines, "route", k, tracked=tracked).withColumnRenamed("n", "flight_count")


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K):
    """Aggregate: estimated distinct non-null values of ``col`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_destinations(spark: SparkSession, data_dir: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per origin: exact data lines and a sketch estimate of distinct destinations (empty included)."""
    f = F.col("f")
    obs = archive_fields(spark, data_dir, min_fields=None).select(
        T.field(f, T.POS_ORIGIN).alias("origin"), T.field(f, T.POS_DEST).alias("dest"))
    return obs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        approx_distinct("dest", lg_k).alias("destinations"),
    )


def approx_distinct_tails_by_carrier(spark: SparkSession, data_dir: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per carrier: exact data lines and a sketch estimate of distinct tail numbers (placeholders included)."""
    f = F.col("f")
    obs = archive_fields(spark, data_dir, upto=T.POS_TAIL, min_fields=None).select(
        T.field(f, T.POS_CARRIER).alias("carrier"), T.field(f, T.POS_TAIL).alias("tail"))
    return obs.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        approx_distinct("tail", lg_k).alias("tails"),
    )


def sample_draw(seed: int) -> F.Column:
    """A uniform draw in [0, 1) per line, fixed by ``seed`` and the line's position."""
    buckets = 1 << 30
    h = F.xxhash64(F.lit(seed), "file_name", "landed_at", "line_no")
    return F.pmod(h, F.lit(buckets)).cast("double") / F.lit(float(buckets))


def sampled_route_averages(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Route averages estimated from a Bernoulli sample of the flight lines.

    Each line is kept with probability ``fraction``, decided by a seeded 64-bit
    hash of its position (file, landing time, line number) rather than by a
    random draw: the sample needs no shuffle, and the same seed gives the same
    sample however the input is partitioned and whichever tasks are retried.  Per sampled route: sampled flights,
    the estimated total flights (sampled / fraction), the sample's truncated
    average delay (``NA`` as 0) and its standard error.  With ``fraction`` 1 the
    averages equal the exact ones.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    lines = flight_lines(spark, data_dir)
    if fraction < 1.0:
        lines = lines.where(sample_draw(seed) < F.lit(fraction))
    obs = observations(lines.select("value"))
    agg = obs.groupBy("route").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.sum(F.col("delay").cast("bigint")).alias("delay_sum"),
        F.stddev_samp("delay").alias("sd"),
    )
    return agg.select(
        "route",
        F.col("flight_count").alias("sampled_flights"),
        F.round(F.col("flight_count") / F.lit(fraction)).cast("bigint").alias("estimated_flights"),
        truncated_average().alias("avg_delay"),
        (F.col("sd") / F.sqrt(F.col("flight_count"))).alias("std_error"),
    )
