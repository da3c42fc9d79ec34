"""Jobs over stored results: route averages kept as text and per-batch route totals.

Stored averages are re-ranked without the raw flight lines, audited for lines the
two-field rule drops and for routes stored with conflicting values, and compared
with averages recomputed from the flight lines.  Stored batch totals merge by
addition (a batch stored twice counts once), and averages come from merged
totals only, never from averaging batch averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import merge_route_totals as merge_totals
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import with_average
from aeroagg.operators.joins import join_lookup
from aeroagg.operators.ranking import merge_top_k, top_k_per_group, top_k_routes
from aeroagg.operators.records import malformed_pairs, parse_route_averages
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields, archive_observations, output_root
from aeroagg.sources.sinks import read_latest_partitions, write_table, write_top_routes
from aeroagg.sources.tables import route_totals, stored_averages

# DuckDB SQL for the kept stored lines: trailing tabs removed, exactly two tab fields.
STORED_LINES_SQL = """
WITH sp AS (
  SELECT file_name, line_no, value, string_split(rtrim(value, chr(9)), chr(9)) AS p
  FROM stored_averages
), kept AS (
  SELECT file_name, line_no, p[1] AS route, CAST(p[2] AS INTEGER) AS avg_delay
  FROM sp WHERE len(p) = 2
)
"""

# DuckDB SQL for stored batch totals with repeated batch rows counted once.
MERGED_TOTALS_SQL = """
WITH once AS (
  SELECT DISTINCT batch_id, route, delay_sum, flight_count FROM route_totals
), merged AS (
  SELECT route, CAST(sum(delay_sum) AS BIGINT) AS delay_sum, CAST(sum(flight_count) AS BIGINT) AS flight_count
  FROM once GROUP BY route
)
"""


def stored_route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept stored lines as ``file_name, line_no, route, avg_delay``."""
    return parse_route_averages(stored_averages(spark, data_dir), keep=("file_name", "line_no"))


def scan_route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every stored line that has exactly two tab fields; a bad value fails the job."""
    return stored_route_averages(spark, data_dir).select("file_name", "line_no", "route", "avg_delay")


SCAN_ROUTE_AVERAGES_SQL = STORED_LINES_SQL + "SELECT file_name, line_no, route, avg_delay FROM kept"


def dropped_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines the two-field rule drops, unchanged: the exact complement of the scan."""
    return malformed_pairs(stored_averages(spark, data_dir)).select("file_name", "line_no", "value")


DROPPED_STORED_LINES_SQL = STORED_LINES_SQL + "SELECT file_name, line_no, value FROM sp WHERE len(p) <> 2"


def rerank_stored_averages(spark: SparkSession, data_dir: str, k: int = 100,
                           output_dir: str | None = None) -> DataFrame:
    """Top k of the stored averages (a route stored twice competes twice), written as a report."""
    ranking = top_k_routes(stored_route_averages(spark, data_dir), k).cache()
    write_top_routes(ranking, output_root(spark, output_dir, "rerank_stored_averages"))
    return ranking


RERANK_STORED_AVERAGES_SQL = STORED_LINES_SQL + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM kept) WHERE rnk <= 100"""


def merge_file_rankings(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Each stored file's own top k, merged into one top k.

    The per-file cut plans as a window group limit before the shuffle, so a task
    sends at most k rows per file onward.  Because every file keeps at least the
    k best of its own lines, the merge equals the top k over all lines.
    """
    per_file = top_k_per_group(stored_route_averages(spark, data_dir), ["file_name"], k, name="_file_rnk")
    return merge_top_k(per_file, k=k)


MERGE_FILE_RANKINGS_SQL = RERANK_STORED_AVERAGES_SQL


def stored_route_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes stored with two or more distinct values, across or within files.

    Lines are first counted per (route, value), a partial aggregate that shrinks
    a route stored in every file to one row per distinct value.
    """
    per_value = stored_route_averages(spark, data_dir).groupBy("route", "avg_delay").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("route").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("avg_delay").alias("min_avg"),
        F.max("avg_delay").alias("max_avg"),
    )
    return out.where(F.col("distinct_values") >= 2)


STORED_ROUTE_CONFLICTS_SQL = STORED_LINES_SQL + """
SELECT route, count(*) AS lines, count(DISTINCT avg_delay) AS distinct_values,
       min(avg_delay) AS min_avg, max(avg_delay) AS max_avg
FROM kept GROUP BY route HAVING count(DISTINCT avg_delay) >= 2"""


def stored_average_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose stored averages include a value other than the one recomputed from flight lines.

    Stored lines are reduced to (route, value, lines) before the join, and the
    recomputed side has one row per route, so the join moves route-level rows.
    """
    per_value = stored_route_averages(spark, data_dir).groupBy("route", "avg_delay").agg(
        F.count(F.lit(1)).alias("n"))
    recomputed = with_average(totals_of(archive_observations(spark, data_dir))).select(
        "route", F.col("avg_delay").alias("recomputed_avg"))
    joined = join_lookup(per_value, recomputed, "route")
    out = joined.groupBy("route", "recomputed_avg").agg(
        F.sum("n").cast("bigint").alias("stored_lines"),
        F.sum(F.when(F.col("avg_delay") != F.col("recomputed_avg"), F.col("n")).otherwise(0))
        .cast("bigint").alias("differing_lines"),
        F.min("avg_delay").alias("stored_min"),
        F.max("avg_delay").alias("stored_max"),
    )
    return out.where(F.col("differing_lines") > 0)


STORED_AVERAGE_DRIFT_SQL = DATA_LINES_SQL + """,
sp AS (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS p FROM stored_averages),
kept AS (SELECT p[1] AS route, CAST(p[2] AS INTEGER) AS v FROM sp WHERE len(p) = 2)
SELECT k.route, a.avg_delay AS recomputed_avg, count(*) AS stored_lines,
       count(*) FILTER (WHERE k.v <> a.avg_delay) AS differing_lines,
       min(k.v) AS stored_min, max(k.v) AS stored_max
FROM kept k JOIN avgs a ON k.route = a.route
GROUP BY k.route, a.avg_delay
HAVING count(*) FILTER (WHERE k.v <> a.avg_delay) > 0"""


def stored_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored batch totals with a batch stored repeatedly counted once."""
    return route_totals(spark, data_dir).dropDuplicates(["batch_id", "route"])


def merge_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 64-bit (delay_sum, flight_count) per route over all stored batches."""
    return merge_totals(stored_batch_totals(spark, data_dir))


MERGE_ROUTE_TOTALS_SQL = MERGED_TOTALS_SQL + "SELECT route, delay_sum, flight_count FROM merged"


def route_totals_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged stored totals with the average taken once, after merging."""
    return with_average(merge_route_totals(spark, data_dir)).select("route", "delay_sum", "flight_count", "avg_delay")


ROUTE_TOTALS_AVERAGES_SQL = MERGED_TOTALS_SQL + """
SELECT route, delay_sum, flight_count, CAST(delay_sum // flight_count AS INTEGER) AS avg_delay FROM merged"""


def top_routes_from_totals(spark: SparkSession, data_dir: str, k: int = 100,
                           output_dir: str | None = None) -> DataFrame:
    """Top k routes by the average of merged stored totals, written as a report."""
    averages = route_totals_averages(spark, data_dir).select("route", "avg_delay")
    ranking = top_k_routes(averages, k).cache()
    write_top_routes(ranking, output_root(spark, output_dir, "top_routes_from_totals"))
    return ranking


TOP_ROUTES_FROM_TOTALS_SQL = MERGED_TOTALS_SQL + """
SELECT * FROM (
  SELECT route, CAST(delay_sum // flight_count AS INTEGER) AS avg_delay,
         CAST(row_number() OVER (ORDER BY CAST(delay_sum // flight_count AS INTEGER) DESC, route) AS INTEGER) AS rnk
  FROM merged) WHERE rnk <= 100"""


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and flight year: 64-bit delay sum and flight count."""
    f = F.col("f")
    obs = archive_fields(spark, data_dir).select(
        T.route_of(f).alias("route"),
        T.int_or_fail(T.field(f, T.POS_YEAR), "year").alias("year"),
        T.delay_or_zero(T.field(f, T.POS_ARR_DELAY)).alias("delay"),
    )
    return totals_of(obs, by=("route", "year"))


def yearly_route_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Yearly route totals, stored as a table partitioned by year and read back.

    Each write is a new run; a year's partition is read from the newest run that
    holds it, so rewriting some years replaces only those.
    """
    root = output_root(spark, output_dir, "yearly_route_totals")
    write_table(yearly_totals(spark, data_dir), root, partition_by=("year",))
    return read_latest_partitions(spark, root, "year").select("route", "year", "delay_sum", "flight_count")


YEARLY_ROUTE_TOTALS_SQL = DATA_LINES_SQL + """
SELECT route, CAST(f[1] AS INTEGER) AS year, CAST(sum(delay) AS BIGINT) AS delay_sum, count(*) AS flight_count
FROM obs GROUP BY 1, 2"""

