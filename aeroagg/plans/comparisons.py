"""Comparisons over several dimensions at once: carriers against their routes, routes over months, and the delay cube.

The jobs aggregate the lines once, to the finest groups they need, and work on those
groups afterwards.  A hot route leaves each scan task as one partial row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import TOTALS, with_average
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields
from aeroagg.plans.groups import TOP_K_PER_MONTH_SQL, top_k_per_month

CUBE = ("year", "month", "carrier", "origin")


def carrier_delay_route_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's average arrival delay beside the average that its routes would lead one to expect.

    A carrier that flies mostly late routes looks bad by its plain average.  ``expected_avg``
    is the mean, over the carrier's flights, of the average of their route across all
    carriers, so the difference of the two is the carrier's own share.
    """
    obs = archive_fields(spark, data_dir).select(
        T.field(F.col("f"), T.POS_CARRIER).alias("carrier"), T.route_of(F.col("f")).alias("route"),
        T.delay_or_zero(T.field(F.col("f"), T.POS_ARR_DELAY)).alias("delay"))
    # One row per route and carrier, so a route's rows are as few as its carriers.
    shares = totals_of(obs, by=("route", "carrier"))
    route = Window.partitionBy("route")
    route_avg = F.sum("delay_sum").over(route) / F.sum("flight_count").over(route)
    return shares.withColumn("route_avg", route_avg).groupBy("carrier").agg(
        F.sum("flight_count").alias("flights"), (F.sum("delay_sum") / F.sum("flight_count")).alias("actual_avg"),
        (F.sum(F.col("flight_count") * F.col("route_avg")) / F.sum("flight_count")).alias("expected_avg"))


CARRIER_DELAY_ROUTE_ADJUSTED_SQL = DATA_LINES_SQL + """
SELECT f[9] AS carrier, count(*) AS flights, sum(delay) / count(*) AS actual_avg,
       avg(CAST(delay_sum AS DOUBLE) / flight_count) AS expected_avg
FROM obs JOIN totals USING (route) GROUP BY 1"""


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and average delay by year, month, carrier and origin, with subtotals over every subset of them.

    ``grouped_by`` names the dimensions of a row, so a subtotal over all origins (null) is
    told apart from flights whose origin is empty ('').  Only the finest groups are expanded
    into subtotals, never the lines.
    """
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.int_or_fail(T.field(f, T.POS_YEAR), "year").alias("year"), T.int_or_fail(T.field(f, T.POS_MONTH), "month").alias("month"),
        T.field(f, T.POS_CARRIER).alias("carrier"), T.field(f, T.POS_ORIGIN).alias("origin"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"))
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    sums = [F.sum(c).alias(c) for c in TOTALS]
    cube = totals_of(obs, by=CUBE).cube(*CUBE).agg(names.alias("grouped_by"), *sums)
    return with_average(cube).select("grouped_by", *CUBE, "flight_count", "delay_sum", "avg_delay").withColumnRenamed(
        "flight_count", "flights")


DELAY_CUBE_SQL = DATA_LINES_SQL + """,
dims AS (SELECT CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month, f[9] AS carrier, f[17] AS origin, delay FROM obs)
SELECT concat_ws('+', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(carrier) = 0 THEN 'carrier' END, CASE WHEN grouping(origin) = 0 THEN 'origin' END) AS grouped_by,
       year, month, carrier, origin, count(*) AS flights, CAST(sum(delay) AS BIGINT) AS delay_sum,
       CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
FROM dims GROUP BY CUBE (year, month, carrier, origin)"""


def chronic_delayed_routes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """How often, how long and how high each route stood among the k most delayed of a month.

    ``longest_run`` counts months in unbroken succession, December to January included.  Only
    the monthly rankings, at most k rows a month, are followed through time.
    """
    ranked = top_k_per_month(spark, data_dir, k).withColumn("at", F.col("year") * 12 + F.col("month"))
    # Within a run of months, the month's number and its place among the route's months differ by a constant.
    run = F.col("at") - F.row_number().over(Window.partitionBy("route").orderBy("at"))
    runs = ranked.withColumn("run", run).groupBy("route", "run").agg(
        F.count(F.lit(1)).alias("months"), F.min("rnk").alias("best"), F.max(F.struct("year", "month")).alias("last"))
    return runs.groupBy("route").agg(
        F.sum("months").alias("months_ranked"), F.max("months").alias("longest_run"), F.min("best").alias("best_rank"),
        F.max("last").alias("last")).select("route", "months_ranked", "longest_run", "best_rank",
                                            F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"))


CHRONIC_DELAYED_ROUTES_SQL = f"""
WITH ranked AS (SELECT *, year * 12 + month AS month_no FROM ({TOP_K_PER_MONTH_SQL})),
runs AS (SELECT *, month_no - row_number() OVER (PARTITION BY route ORDER BY month_no) AS run FROM ranked),
counted AS (SELECT *, count(*) OVER (PARTITION BY route, run) AS months FROM runs)
SELECT route, count(*) AS months_ranked, max(months) AS longest_run, min(rnk) AS best_rank,
       arg_max(year, month_no) AS last_year, arg_max(month, month_no) AS last_month
FROM counted GROUP BY route"""
