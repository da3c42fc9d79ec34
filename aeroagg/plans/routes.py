"""Route delay jobs over the archived flight-record lines.

The flagship, :func:`top_delayed_routes`, answers "which directed routes have
the highest average arrival delay?" in one lazy plan: drop header lines, take
fields 14, 16 and 17, read ``NA`` as 0, total per route (partial aggregate,
one shuffle on route, final aggregate), divide once truncating toward zero,
then a bounded top-k.  The other jobs here are variations on that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import truncated_average, with_average
from aeroagg.operators.ranking import route_rank, rank_order, sequential_rank, top_k, top_k_routes
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields, archive_observations, observations, output_root
from aeroagg.sources.sinks import latest_run, write_route_averages, write_top_routes
from aeroagg.sources.tables import flight_lines
from aeroagg.sources.text import scan_flight_lines, scan_route_averages


# ---------------------------------------------------------------- DataFrame-level jobs

def route_averages_of(lines: DataFrame) -> DataFrame:
    """``route, avg_delay`` for every directed route of raw lines."""
    return with_average(totals_of(observations(lines.select("value")))).select("route", "avg_delay")


def top_delayed_routes_of(lines: DataFrame, k: int = 100) -> DataFrame:
    """The flagship plan over any frame of raw lines (``value``): ``route, avg_delay, rnk``."""
    return top_k_routes(route_averages_of(lines), k)


# ---------------------------------------------------------------- archive jobs

def flight_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data line: its delivery coordinates, route and delay (``NA`` as 0)."""
    obs = archive_observations(spark, data_dir, keep=("file_name", "line_no", "landed_at"))
    return obs.select("file_name", "line_no", "landed_at", "route", "delay")


FLIGHT_OBSERVATIONS_SQL = DATA_LINES_SQL + "SELECT file_name, line_no, landed_at, route, delay FROM obs"


def route_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable per-route totals: 64-bit delay sum and flight count."""
    return totals_of(archive_observations(spark, data_dir))


ROUTE_DELAY_TOTALS_SQL = DATA_LINES_SQL + "SELECT route, delay_sum, flight_count FROM totals"


def route_average_delays(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average delay of every route, stored as one ``route<TAB>avg_delay`` file ascending by route.

    Returns the stored averages read back from the written file.
    """
    averages = route_averages_of(flight_lines(spark, data_dir))
    root = output_root(spark, output_dir, "route_average_delays")
    write_route_averages(averages, root)
    return scan_route_averages(spark, latest_run(spark, root)).select("route", "avg_delay")


ROUTE_AVERAGE_DELAYS_SQL = DATA_LINES_SQL + "SELECT route, avg_delay FROM avgs"


def rank_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route with its 1-based position in rank order, not cut at any k."""
    return sequential_rank(route_averages_of(flight_lines(spark, data_dir)), route_rank())


RANK_ROUTES_SQL = DATA_LINES_SQL + """
SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
FROM avgs"""


def top_delayed_routes(spark: SparkSession, data_dir: str, k: int = 100, output_dir: str | None = None) -> DataFrame:
    """Flagship: the k most delayed directed routes, also written as a ranked TSV report."""
    ranking = top_delayed_routes_of(flight_lines(spark, data_dir), k).cache()
    write_top_routes(ranking, output_root(spark, output_dir, "top_delayed_routes"))
    return ranking


TOP_DELAYED_ROUTES_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""


def top_delayed_routes_staged(
    spark: SparkSession, data_dir: str, k: int = 100,
    averages_dir: str | None = None, output_dir: str | None = None,
) -> DataFrame:
    """Two stages: store every route's average as text, then rank the stored file.

    Stage two reads only the file stage one wrote; if stage one fails, the
    exception stops the job before stage two starts.
    """
    averages_root = output_root(spark, averages_dir, "route_averages")
    stored = write_route_averages(route_averages_of(flight_lines(spark, data_dir)), averages_root)
    ranking = top_k_routes(scan_route_averages(spark, stored), k).cache()
    write_top_routes(ranking, output_root(spark, output_dir, "top_delayed_routes_staged"))
    return ranking


def folder_to_route_report(spark: SparkSession, input_dir: str, output_dir: str, k: int = 100) -> str:
    """Rank the routes of all text files in ``input_dir`` and write the report; return the folder it is in.

    The report is one file of ``route<TAB>average`` lines in rank order.  It takes the place of
    earlier reports for readers of the newest run (``sinks.read_report_lines``); their files stay.
    """
    ranking = top_delayed_routes_of(scan_flight_lines(spark, input_dir).select("value"), k)
    return write_top_routes(ranking, output_dir)


TOP_DELAYED_ROUTES_STAGED_SQL = TOP_DELAYED_ROUTES_SQL


def least_delayed_routes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k routes with the lowest average delay (ascending, then route)."""
    averages = route_averages_of(flight_lines(spark, data_dir))
    return top_k(averages, rank_order(descending=False), k)


LEAST_DELAYED_ROUTES_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""


def top_routes_min_flights(spark: SparkSession, data_dir: str, min_flights: int = 100, k: int = 100) -> DataFrame:
    """Top k routes by average delay among routes with at least ``min_flights`` data lines."""
    if min_flights < 1:
        raise ValueError("min_flights must be a positive integer")
    totals = with_average(totals_of(archive_observations(spark, data_dir)))
    kept = totals.where(F.col("flight_count") >= min_flights).select("route", "flight_count", "avg_delay")
    return top_k(kept, route_rank(), k)


TOP_ROUTES_MIN_FLIGHTS_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, flight_count, avg_delay,
         CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs WHERE flight_count >= 100) WHERE rnk <= 100"""


def top_routes_by_departure_delay(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top k routes by average departure delay (field 15), with the flagship's rules."""
    obs = observations(flight_lines(spark, data_dir), delay_pos=T.POS_DEP_DELAY)
    return top_k(with_average(totals_of(obs)).select("route", "avg_delay"), route_rank(), k)


TOP_ROUTES_BY_DEPARTURE_DELAY_SQL = DATA_LINES_SQL.replace("f[15] = 'NA' THEN 0 ELSE CAST(f[15]", "f[16] = 'NA' THEN 0 ELSE CAST(f[16]") + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""


def _endpoint_ranking(spark: SparkSession, data_dir: str, pos: int, name: str, k: int) -> DataFrame:
    lines = archive_fields(spark, data_dir)
    guarded = F.col("f")
    obs = lines.select(
        T.field(guarded, pos).alias(name),
        T.delay_or_zero(T.field(guarded, T.POS_ARR_DELAY)).alias("delay"),
    )
    totals = totals_of(obs, by=(name,))
    ranked = totals.select(name, "flight_count", truncated_average().alias("avg_delay"))
    return top_k(ranked, rank_order(key=name), k)


def top_delayed_origins(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k origin airports whose departing flights have the highest average arrival delay."""
    return _endpoint_ranking(spark, data_dir, T.POS_ORIGIN, "origin", k)


TOP_DELAYED_ORIGINS_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT origin, flight_count, avg_delay,
         CAST(row_number() OVER (ORDER BY avg_delay DESC, origin) AS INTEGER) AS rnk
  FROM (SELECT f[17] AS origin, count(*) AS flight_count,
               CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
        FROM obs GROUP BY 1)) WHERE rnk <= 100"""


def top_delayed_destinations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k destination airports whose arriving flights have the highest average arrival delay."""
    return _endpoint_ranking(spark, data_dir, T.POS_DEST, "dest", k)


TOP_DELAYED_DESTINATIONS_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT dest, flight_count, avg_delay,
         CAST(row_number() OVER (ORDER BY avg_delay DESC, dest) AS INTEGER) AS rnk
  FROM (SELECT f[18] AS dest, count(*) AS flight_count,
               CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
        FROM obs GROUP BY 1)) WHERE rnk <= 100"""


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k routes with the most data lines and their share of all data lines.

    The total line count is summed from the same per-route counts (route-level
    rows, cached), and only that one number returns to the driver, so the raw
    lines are scanned once.
    """
    f = F.col("f")
    lines = archive_fields(spark, data_dir, min_fields=None)
    counts = lines.select(
        F.concat(T.field(f, T.POS_ORIGIN), F.lit("-"), T.field(f, T.POS_DEST)).alias("route")
    ).groupBy("route").agg(F.count(F.lit(1)).alias("flight_count")).cache()
    total = counts.agg(F.sum("flight_count")).first()[0] or 0
    top = top_k(counts, rank_order(value="flight_count"), k)
    share = F.col("flight_count") / F.lit(total) if total else F.lit(None).cast("double")
    return top.select("route", "flight_count", share.cast("double").alias("share"), "rnk")


BUSIEST_ROUTES_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, flight_count, flight_count / sum(flight_count) OVER () AS share,
         CAST(row_number() OVER (ORDER BY flight_count DESC, route) AS INTEGER) AS rnk
  FROM (SELECT f[17] || '-' || f[18] AS route, count(*) AS flight_count FROM dl GROUP BY 1))
WHERE rnk <= 100"""


def undirected_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delay per airport pair regardless of direction (smaller code first)."""
    lines = archive_fields(spark, data_dir)
    guarded = F.col("f")
    a, b = T.field(guarded, T.POS_ORIGIN), T.field(guarded, T.POS_DEST)
    obs = lines.select(
        F.concat(F.least(a, b), F.lit("-"), F.greatest(a, b)).alias("pair"),
        T.delay_or_zero(T.field(guarded, T.POS_ARR_DELAY)).alias("delay"),
    )
    return with_average(totals_of(obs, by=("pair",))).select("pair", "flight_count", "delay_sum", "avg_delay")


UNDIRECTED_ROUTE_DELAYS_SQL = DATA_LINES_SQL + """
SELECT pair, count(*) AS flight_count, CAST(sum(delay) AS BIGINT) AS delay_sum,
       CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
FROM (SELECT least(f[17], f[18]) || '-' || greatest(f[17], f[18]) AS pair, delay FROM obs)
GROUP BY pair"""


def route_direction_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pairs flown both ways: each direction's average and their difference.

    Flights are grouped once, by unordered pair, with a sum and a count per direction.
    """
    guarded = F.col("f")
    origin, dest = T.field(guarded, T.POS_ORIGIN), T.field(guarded, T.POS_DEST)
    obs = archive_fields(spark, data_dir).select(
        F.least(origin, dest).alias("a"), F.greatest(origin, dest).alias("b"), (origin < dest).alias("forward"),
        T.delay_or_zero(T.field(guarded, T.POS_ARR_DELAY)).cast("bigint").alias("delay"))

    def average(direction):
        return F.call_function("div", F.sum(F.when(direction, F.col("delay"))), F.count(F.when(direction, 1))).cast("int")

    both = obs.where("a <> b").groupBy("a", "b").agg(
        average(F.col("forward")).alias("forward_avg"), average(~F.col("forward")).alias("backward_avg"))
    return both.where("forward_avg IS NOT NULL AND backward_avg IS NOT NULL").select(
        F.concat("a", F.lit("-"), "b").alias("forward_route"), "forward_avg", "backward_avg",
        (F.col("forward_avg") - F.col("backward_avg")).alias("difference"))


ROUTE_DIRECTION_ASYMMETRY_SQL = DATA_LINES_SQL + """,
d AS (SELECT f[17] AS a, f[18] AS b,
             CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay
      FROM obs GROUP BY 1, 2)
SELECT x.a || '-' || x.b AS forward_route, x.avg_delay AS forward_avg, y.avg_delay AS backward_avg,
       x.avg_delay - y.avg_delay AS difference
FROM d x JOIN d y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, NA delays, delay sum, truncated average and reported extremes."""
    lines = archive_fields(spark, data_dir)
    guarded = F.col("f")
    tok = T.field(guarded, T.POS_ARR_DELAY)
    obs = lines.select(
        F.concat(T.field(guarded, T.POS_ORIGIN), F.lit("-"), T.field(guarded, T.POS_DEST)).alias("route"),
        T.delay_or_zero(tok).alias("delay"),
        (tok == F.lit(T.NA_TOKEN)).alias("is_na"),
    )
    reported = F.when(~F.col("is_na"), F.col("delay"))
    agg = obs.groupBy("route").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count(F.when(F.col("is_na"), 1)).alias("na_count"),
        F.sum(F.col("delay").cast("bigint")).alias("delay_sum"),
        F.min(reported).alias("min_delay"),
        F.max(reported).alias("max_delay"),
    )
    return agg.select("route", "flight_count", "na_count", "delay_sum",
                      truncated_average().alias("avg_delay"), "min_delay", "max_delay")


ROUTE_DELAY_PROFILE_SQL = DATA_LINES_SQL + """
SELECT route, count(*) AS flight_count, count(*) FILTER (WHERE f[15] = 'NA') AS na_count,
       CAST(sum(delay) AS BIGINT) AS delay_sum,
       CAST(CAST(sum(delay) AS BIGINT) // count(*) AS INTEGER) AS avg_delay,
       min(delay) FILTER (WHERE f[15] <> 'NA') AS min_delay,
       max(delay) FILTER (WHERE f[15] <> 'NA') AS max_delay
FROM obs GROUP BY route"""


def top_routes_by_total_delay(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k routes that lose the most arrival-delay minutes in total (64-bit sum, ``NA`` as 0).

    Where the flagship ranks routes by how late a typical flight is, this ranks
    them by the minutes lost overall, which weighs busy routes by their traffic.
    Each row also carries the flight count and the truncated average.
    """
    totals = with_average(totals_of(archive_observations(spark, data_dir)))
    ranked = totals.select("route", "delay_sum", "flight_count", "avg_delay")
    return top_k(ranked, rank_order(value="delay_sum"), k)


TOP_ROUTES_BY_TOTAL_DELAY_SQL = DATA_LINES_SQL + """
SELECT * FROM (
  SELECT route, delay_sum, flight_count, avg_delay,
         CAST(row_number() OVER (ORDER BY delay_sum DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""
