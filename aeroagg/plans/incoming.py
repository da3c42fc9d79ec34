"""Loading a new, unvetted drop of flight-record lines without failing on its bad lines.

Every incoming line gets a validation status (header, blank, short, bad_delay,
ok) from built-in expressions, so validation is one narrow pass with no shuffle.
Bad lines go to a quarantine table with their reason; good lines feed the
archive, the route totals and the flagship ranking.  Loads are idempotent:
each load is written as its own run folder, committed by Spark's ``_SUCCESS``
marker, and a load whose deliveries (or whose drop) are already present adds
nothing on a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.aggregates import merge_route_totals as merge_totals
from aeroagg.operators.aggregates import route_delay_totals as totals_of
from aeroagg.operators.aggregates import with_average
from aeroagg.operators.joins import join_lookup, lookups_until_written
from aeroagg.plans.common import DATA_LINES_SQL, output_root, state_root
from aeroagg.plans.deliveries import DELIVERY, first_deliveries
from aeroagg.plans.routes import observations, top_delayed_routes_of
from aeroagg.plans.stored import MERGED_TOTALS_SQL, stored_batch_totals
from aeroagg.session import new_run_id
from aeroagg.sources.sinks import committed_runs, write_table, write_top_routes
from aeroagg.sources.tables import flight_lines, incoming_lines

# Statuses of lines that are set aside instead of loaded.
QUARANTINED = ("blank", "short", "bad_delay")

# Statuses of lines that are loaded into the archive as they are.
LOADABLE = ("ok", "header")

KEY = ("file_name", "line_no", "landed_at")


def with_status(lines: DataFrame) -> DataFrame:
    """The lines with their validation ``status`` (each line split once, in its own projection)."""
    split = lines.withColumn("_fields", T.fields_of("value", upto=T.POS_DEST))
    return split.withColumn("status", T.line_status("value", fields=F.col("_fields"))).drop("_fields")


def validate_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation status of every line of the incoming drop."""
    return with_status(incoming_lines(spark, data_dir)).select(*KEY, "status")


# DuckDB SQL: incoming lines with their status, checks in the documented order.
INCOMING_STATUS_SQL = r"""
WITH inc AS (
  SELECT *, string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
  FROM incoming_lines
), st AS (
  SELECT *,
    CASE WHEN contains(value, 'Year,Month') THEN 'header'
         WHEN regexp_full_match(value, '[ \t\r]*') THEN 'blank'
         WHEN len(f) < 18 THEN 'short'
         WHEN NOT coalesce(f[15] = 'NA' OR (regexp_full_match(f[15], '[+-]?[0-9]+')
                  AND TRY_CAST(f[15] AS HUGEINT) BETWEEN -2147483648 AND 2147483647), false) THEN 'bad_delay'
         ELSE 'ok' END AS status
  FROM inc
)
"""

VALIDATE_INCOMING_LINES_SQL = INCOMING_STATUS_SQL + "SELECT file_name, line_no, landed_at, status FROM st"


def incoming_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming delivery: line count and the count of each status (they sum to the lines)."""
    st = with_status(incoming_lines(spark, data_dir))
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(f"{s}_lines") for s in T.STATUSES]
    return st.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("lines"), *counts)


INCOMING_STATUS_SUMMARY_SQL = INCOMING_STATUS_SQL + """
SELECT file_name, landed_at, count(*) AS lines,
""" + ",\n".join(f"  count(*) FILTER (WHERE status = '{s}') AS {s}_lines" for s in T.STATUSES) + """
FROM st GROUP BY 1, 2"""


def split_by_status(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``reason``, loadable rows unchanged) of a drop."""
    st = with_status(lines)
    bad = st.where(F.col("status").isin(*QUARANTINED)).select(
        *KEY, "value", F.col("status").alias("reason"))
    good = st.where(F.col("status").isin(*LOADABLE)).select(*lines.columns)
    return bad, good


def quarantine_incoming_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the drop's malformed lines (with their reason) and its loadable lines as two tables.

    Returns the quarantine table as written.  No malformed line fails the job.
    """
    root = output_root(spark, output_dir, "quarantine_incoming_lines")
    bad, good = split_by_status(incoming_lines(spark, data_dir))
    quarantine = write_table(bad, f"{root}/quarantine")
    write_table(good, f"{root}/loadable")
    return spark.read.parquet(quarantine)


QUARANTINE_INCOMING_LINES_SQL = INCOMING_STATUS_SQL + """
SELECT file_name, line_no, landed_at, value, status AS reason FROM st
WHERE status IN ('blank', 'short', 'bad_delay')"""


def top_delayed_routes_with_incoming(spark: SparkSession, data_dir: str, k: int = 100,
                                     output_dir: str | None = None) -> DataFrame:
    """The flagship over the archive plus the drop's ok lines; the drop's bad lines are quarantined.

    Archive lines keep the strict rules (a malformed archive line fails the job);
    drop lines that are not ok never reach the parser.
    """
    root = output_root(spark, output_dir, "top_delayed_routes_with_incoming")
    bad, _ = split_by_status(incoming_lines(spark, data_dir))
    write_table(bad, f"{root}/quarantine")
    ok = with_status(incoming_lines(spark, data_dir)).where(F.col("status") == "ok").select("value")
    lines = flight_lines(spark, data_dir).select("value").unionByName(ok)
    ranking = top_delayed_routes_of(lines, k).cache()
    write_top_routes(ranking, f"{root}/report")
    return ranking


TOP_DELAYED_ROUTES_WITH_INCOMING_SQL = INCOMING_STATUS_SQL.replace("WITH inc AS", "WITH inc0 AS", 1).replace(
    "), st AS", "), st0 AS", 1).replace("  FROM inc\n)", "  FROM inc0\n)", 1) + """,
lines AS (SELECT file_name, line_no, landed_at, value FROM flight_lines
          UNION ALL SELECT file_name, line_no, landed_at, value FROM st0 WHERE status = 'ok')
""" + DATA_LINES_SQL.replace("WITH dl AS", ", dl AS", 1).replace("FROM flight_lines", "FROM lines", 1) + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""


def read_archive(spark: SparkSession, data_dir: str, archive_dir: str) -> DataFrame:
    """The archive: the base flight lines plus every committed appended load under ``archive_dir``."""
    base = flight_lines(spark, data_dir)
    loads = committed_runs(spark, f"{archive_dir}/appended")
    if not loads:
        return base
    return base.unionByName(spark.read.schema(base.schema).parquet(*loads).select(*base.columns))


def append_incoming_to_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Append the drop's ok and header lines to the archive once; quarantine the rest.

    A delivery (file name with landing time) already in the archive is not loaded
    again, so rerunning the same drop after a stop appends nothing.  The check is
    an anti-join with the archive's delivery list, a file-level table.
    """
    root = state_root(spark, data_dir, archive_dir, "flight_archive")
    bad, good = split_by_status(incoming_lines(spark, data_dir))
    write_table(bad, f"{root}/quarantine")
    present = read_archive(spark, data_dir, root).select(*DELIVERY).distinct()
    with lookups_until_written():
        write_table(join_lookup(good, present, list(DELIVERY), "left_anti"), f"{root}/appended")
    return read_archive(spark, data_dir, root).select("file_name", "line_no", "value", "landed_at")


APPEND_INCOMING_TO_ARCHIVE_SQL = INCOMING_STATUS_SQL + """
SELECT file_name, line_no, value, landed_at FROM flight_lines
UNION ALL
SELECT file_name, line_no, value, landed_at FROM st
WHERE status IN ('ok', 'header')
  AND (file_name, landed_at) NOT IN (SELECT DISTINCT (file_name, landed_at) FROM flight_lines)"""


def upsert_route_totals(spark: SparkSession, data_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Add the route totals of a drop's valid lines to the stored batch totals, each file once.

    Only the earliest delivery of each incoming file counts, and only files that no
    earlier run has applied.  One table, ``totals_dir/applied/run=<id>``, holds a run's
    totals and the names of its files, so both are committed together or not at all: a
    stop at any point leaves nothing half applied, and a rerun changes nothing.
    Malformed lines go to ``totals_dir/quarantine/run=<id>``; the quarantine of a stopped
    run has no applied run of the same id.
    """
    root = state_root(spark, data_dir, totals_dir, "route_totals")
    with lookups_until_written():
        _apply_drop(spark, first_deliveries(incoming_lines(spark, data_dir)), root)
    stored = stored_batch_totals(spark, data_dir).select("batch_id", "route", "delay_sum", "flight_count")
    batches = [stored, *([] if (new := _applied(spark, root)) is None else [new.where("route IS NOT NULL").select(*stored.columns)])]
    return with_average(merge_totals(*batches)).select("route", "delay_sum", "flight_count", "avg_delay")


def _apply_drop(spark: SparkSession, drop: DataFrame, root: str) -> None:
    """Write the totals of the files of ``drop`` that no earlier run has applied, and their bad lines."""
    applied = _applied(spark, root)
    if applied is not None:
        drop = join_lookup(drop, applied.where("file_name IS NOT NULL").select("file_name").distinct(), "file_name", "left_anti")
    if not drop.isEmpty():
        run = new_run_id()
        bad, _ = split_by_status(drop)
        ok = with_status(drop).where(F.col("status") == "ok").select("value")
        totals = totals_of(observations(ok)).select(
            F.lit(run).alias("batch_id"), "route", "delay_sum", "flight_count", F.lit(None).cast("string").alias("file_name"))
        files = drop.select("file_name").distinct().select(
            F.lit(run).alias("batch_id"), F.lit(None).cast("string").alias("route"), F.lit(0).cast("bigint").alias("delay_sum"),
            F.lit(0).cast("bigint").alias("flight_count"), "file_name")
        write_table(bad, f"{root}/quarantine/run={run}", run=False)
        write_table(totals.union(files), f"{root}/applied/run={run}", run=False)


def _applied(spark: SparkSession, root: str) -> DataFrame | None:
    """Totals and file names of all committed runs under ``root``; None before the first."""
    runs = committed_runs(spark, f"{root}/applied")
    return spark.read.parquet(*runs) if runs else None


UPSERT_ROUTE_TOTALS_SQL = MERGED_TOTALS_SQL.replace("), merged AS", "), stored_merged AS", 1) + ", " + \
    INCOMING_STATUS_SQL.replace("WITH inc AS", "inc AS", 1).replace(
        "  FROM incoming_lines\n", """  FROM incoming_lines
  WHERE (file_name, landed_at) IN (SELECT (file_name, min(landed_at)) FROM incoming_lines GROUP BY file_name)
""", 1) + """,
new AS (SELECT f[17] || '-' || f[18] AS route,
               CAST(sum(CASE WHEN f[15] = 'NA' THEN 0 ELSE CAST(f[15] AS INTEGER) END) AS BIGINT) AS delay_sum,
               count(*) AS flight_count
        FROM st WHERE status = 'ok' GROUP BY 1),
merged AS (SELECT route, CAST(sum(delay_sum) AS BIGINT) AS delay_sum, CAST(sum(flight_count) AS BIGINT) AS flight_count
           FROM (SELECT * FROM stored_merged UNION ALL SELECT * FROM new) GROUP BY route)
SELECT route, delay_sum, flight_count, CAST(delay_sum // flight_count AS INTEGER) AS avg_delay FROM merged"""

