"""Delay over time: monthly route trends, running totals, route starts and rolling windows.

Every job first totals flights at the grain it reports (route and month,
origin and day), with a partial aggregate before the shuffle.  The time
windows then run over those totals, whose size is bounded by routes times
months or airports times days, not by flights: a hot route reaches its window
as one row per month, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import truncated_average
from aeroagg.operators.joins import join_lookup
from aeroagg.operators.records import split_data_lines
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields
from aeroagg.sources.tables import flight_lines


def _monthly_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``route, year, month, delay_sum, flight_count`` over the archive's data lines."""
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.route_of(f).alias("route"),
        T.int_or_fail(T.field(f, T.POS_YEAR), "year").alias("year"),
        T.int_or_fail(T.field(f, T.POS_MONTH), "month").alias("month"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"),
    )
    return totals_of(obs, by=("route", "year", "month"))


def route_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and month with flights: flights, average delay and change from the previous month flown.

    The previous month is the route's latest earlier month with flights; months
    without flights are skipped, and a route's first month has no previous value.
    """
    monthly = _monthly_route_totals(spark, data_dir).withColumn("avg_delay", truncated_average())
    w = Window.partitionBy("route").orderBy("year", "month")
    prev = F.lag("avg_delay").over(w)
    return monthly.select(
        "route", "year", "month", "flight_count", "avg_delay",
        prev.alias("prev_avg_delay"),
        (F.col("avg_delay") - prev).alias("change"),
    )


MONTHLY_SQL = DATA_LINES_SQL + """,
monthly AS (
  SELECT route, CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month,
         count(*) AS flight_count, CAST(sum(delay) AS BIGINT) AS delay_sum
  FROM obs GROUP BY 1, 2, 3)
"""

ROUTE_MONTHLY_TREND_SQL = MONTHLY_SQL + """
SELECT route, year, month, flight_count, avg_delay,
       lag(avg_delay) OVER w AS prev_avg_delay,
       avg_delay - lag(avg_delay) OVER w AS change
FROM (SELECT *, CAST(delay_sum // flight_count AS INTEGER) AS avg_delay FROM monthly)
WINDOW w AS (PARTITION BY route ORDER BY year, month)"""


def cumulative_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-route totals month by month: flights, delay sum and average up to each month.

    A route's last month carries the same values as its all-time totals.
    """
    monthly = _monthly_route_totals(spark, data_dir)
    upto = Window.partitionBy("route").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select(
        "route", "year", "month",
        F.sum("flight_count").over(upto).cast("bigint").alias("cum_flights"),
        F.sum("delay_sum").over(upto).cast("bigint").alias("cum_delay_sum"),
    )
    return running.withColumn("cum_avg_delay", truncated_average("cum_delay_sum", "cum_flights"))


CUMULATIVE_ROUTE_DELAY_SQL = MONTHLY_SQL + """
SELECT route, year, month, cum_flights, cum_delay_sum,
       CAST(cum_delay_sum // cum_flights AS INTEGER) AS cum_avg_delay
FROM (SELECT route, year, month,
             CAST(sum(flight_count) OVER w AS BIGINT) AS cum_flights,
             CAST(sum(delay_sum) OVER w AS BIGINT) AS cum_delay_sum
      FROM monthly
      WINDOW w AS (PARTITION BY route ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


def new_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first month each directed route appears, and how many routes start in that month.

    Only the route and the month fields are read, so the delay is not parsed here.
    """
    f = F.col("f")
    months = archive_fields(spark, data_dir).select(
        T.route_of(f).alias("route"),
        F.struct(
            T.int_or_fail(T.field(f, T.POS_YEAR), "year").alias("y"),
            T.int_or_fail(T.field(f, T.POS_MONTH), "month").alias("m"),
        ).alias("ym"),
    )
    first = months.groupBy("route").agg(F.min("ym").alias("ym")).select(
        "route", F.col("ym.y").alias("first_year"), F.col("ym.m").alias("first_month"))
    started = first.groupBy("first_year", "first_month").agg(F.count(F.lit(1)).alias("routes_started"))
    return join_lookup(first, started, ["first_year", "first_month"]).select(
        "route", "first_year", "first_month", "routes_started")


NEW_ROUTES_BY_MONTH_SQL = DATA_LINES_SQL + """,
firsts AS (
  SELECT route, arg_min(y, y * 100 + m) AS first_year, arg_min(m, y * 100 + m) AS first_month
  FROM (SELECT f[17] || '-' || f[18] AS route, CAST(f[1] AS INTEGER) AS y, CAST(f[2] AS INTEGER) AS m FROM dl)
  GROUP BY route)
SELECT route, first_year, first_month,
       count(*) OVER (PARTITION BY first_year, first_month) AS routes_started
FROM firsts"""


def rolling_origin_delay_28d(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Per origin and flight date it has data lines: totals over that date and the ``days - 1`` before.

    Days are totalled per origin first; the range window then spans calendar
    days (dates without flights count as empty days, not as skipped rows).
    """
    if days < 1:
        raise ValueError("days must be a positive integer")
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.field(f, T.POS_ORIGIN).alias("origin"),
        T.flight_date(f).alias("flight_date"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"),
    )
    daily = totals_of(obs, by=("origin", "flight_date"))
    w = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "origin", "flight_date",
        F.sum("flight_count").over(w).cast("bigint").alias("window_flights"),
        F.sum("delay_sum").over(w).cast("bigint").alias("window_delay_sum"),
    )
    return rolled.withColumn("window_avg_delay", truncated_average("window_delay_sum", "window_flights"))


ROLLING_ORIGIN_DELAY_28D_SQL = DATA_LINES_SQL + """,
daily AS (
  SELECT f[17] AS origin,
         make_date(CAST(f[1] AS INTEGER), CAST(f[2] AS INTEGER), CAST(f[3] AS INTEGER)) AS flight_date,
         count(*) AS n, CAST(sum(delay) AS BIGINT) AS s
  FROM obs GROUP BY 1, 2)
SELECT origin, flight_date, window_flights, window_delay_sum,
       CAST(window_delay_sum // window_flights AS INTEGER) AS window_avg_delay
FROM (SELECT origin, flight_date,
             CAST(sum(n) OVER w AS BIGINT) AS window_flights,
             CAST(sum(s) OVER w AS BIGINT) AS window_delay_sum
      FROM daily
      WINDOW w AS (PARTITION BY origin ORDER BY flight_date
                   RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW))"""


def late_file_reconciliation(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Corrections to published monthly route averages caused by files that landed late.

    A flight month is published ``grace_days`` after it ends (UTC): the
    published average of a route and month covers the lines whose file landed
    before then, the revised one covers every line.  Only each file's earliest
    delivery counts, so a re-delivered copy is not mistaken for new flights.
    One row per route and month that received late lines, with both averages,
    the change, and how many late lines and files caused it.  A route first
    flown in a late file has no published average.

    One aggregation pass computes all and late totals side by side; the
    published totals are their difference.
    """
    from aeroagg.plans.deliveries import first_deliveries

    if grace_days < 0:
        raise ValueError("grace_days must not be negative")
    lines = first_deliveries(flight_lines(spark, data_dir))
    f = F.col("f")
    parts = split_data_lines(lines, keep=("file_name", "landed_at"))
    year = T.int_or_fail(T.field(f, T.POS_YEAR), "year")
    month = T.int_or_fail(T.field(f, T.POS_MONTH), "month")
    obs = parts.select(
        "file_name", "landed_at",
        T.route_of(f).alias("route"), year.alias("year"), month.alias("month"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).cast("bigint").alias("delay"),
    )
    micros_per_day = 86_400_000_000
    next_month = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 1))
    cutoff = (next_month.cast("bigint") + F.lit(grace_days)) * F.lit(micros_per_day)
    late = F.unix_micros("landed_at") >= cutoff
    agg = obs.withColumn("late", late).groupBy("route", "year", "month").agg(
        F.count(F.lit(1)).alias("revised_flights"),
        F.sum("delay").alias("revised_sum"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("delay"))), F.lit(0)).alias("late_sum"),
        F.count_distinct(F.when(F.col("late"), F.col("file_name"))).alias("late_files"),
    ).where(F.col("late_lines") > 0)
    published_n = F.col("revised_flights") - F.col("late_lines")
    published_avg = F.when(published_n > 0, truncated_average(F.col("revised_sum") - F.col("late_sum"), published_n))
    revised_avg = truncated_average("revised_sum", "revised_flights")
    return agg.select(
        "route", "year", "month",
        published_n.alias("published_flights"), published_avg.alias("published_avg_delay"),
        "revised_flights", revised_avg.alias("revised_avg_delay"),
        (revised_avg - published_avg).alias("change"),
        "late_lines", "late_files",
    )


LATE_FILE_RECONCILIATION_SQL = DATA_LINES_SQL.replace(
    "FROM flight_lines\n",
    """FROM (SELECT * FROM flight_lines WHERE (file_name, landed_at) IN
        (SELECT (file_name, min(landed_at)) FROM flight_lines GROUP BY file_name)) AS first_delivery
""") + """,
marked AS (
  SELECT route, CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month, CAST(delay AS BIGINT) AS delay,
         file_name,
         epoch_us(landed_at) >= (date_diff('day', DATE '1970-01-01',
             CAST(make_date(CAST(f[1] AS INTEGER), CAST(f[2] AS INTEGER), 1) + INTERVAL 1 MONTH AS DATE)) + 7)
             * 86400000000 AS late
  FROM obs),
g AS (
  SELECT route, year, month, count(*) AS revised_flights, CAST(sum(delay) AS BIGINT) AS revised_sum,
         count(*) FILTER (WHERE late) AS late_lines,
         CAST(coalesce(sum(delay) FILTER (WHERE late), 0) AS BIGINT) AS late_sum,
         count(DISTINCT file_name) FILTER (WHERE late) AS late_files
  FROM marked GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE late) > 0)
SELECT route, year, month, revised_flights - late_lines AS published_flights,
       CASE WHEN revised_flights > late_lines
            THEN CAST((revised_sum - late_sum) // (revised_flights - late_lines) AS INTEGER) END AS published_avg_delay,
       revised_flights, CAST(revised_sum // revised_flights AS INTEGER) AS revised_avg_delay,
       CAST(revised_sum // revised_flights AS INTEGER)
         - CASE WHEN revised_flights > late_lines
                THEN CAST((revised_sum - late_sum) // (revised_flights - late_lines) AS INTEGER) END AS change,
       late_lines, late_files
FROM g"""
