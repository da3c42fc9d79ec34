"""Delivery-level jobs: what each delivered flight-record file holds, when it landed, and re-deliveries.

A delivery is the set of archive rows sharing ``file_name`` and ``landed_at``;
the same file may be delivered more than once.  These jobs aggregate per
delivery or per file, so their shuffles carry one partial row per delivery and
task.  Jobs that must compare line contents (repeats inside a delivery, equal
re-deliveries) group by the line value itself, which spreads evenly however
large one file or route is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.joins import join_lookup
from aeroagg.operators.records import drop_header_lines, split_data_lines
from aeroagg.plans.common import DATA_LINES_SQL, output_root
from aeroagg.plans.routes import top_delayed_routes_of
from aeroagg.sources.sinks import read_latest_table, write_table, write_top_routes
from aeroagg.sources.tables import flight_lines, incoming_lines

DELIVERY = ("file_name", "landed_at")

# A byte-order mark, which some files carry before their header line.
BOM = "﻿"


def flight_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: lines, header lines, data lines, repeated data lines and headers past line 1.

    Lines are first counted per delivery and distinct line, so a data line repeated n
    times contributes n - 1 repeats; a second aggregate rolls those groups up per
    delivery.  Two 64-bit hashes stand for a line, so no text is shuffled.
    """
    lines = flight_lines(spark, data_dir).select(
        *DELIVERY, "line_no", F.xxhash64("value").alias("h1"), F.xxhash64(F.lit(1), "value").alias("h2"),
        T.is_header("value").alias("is_header"))
    per_value = lines.groupBy(*DELIVERY, "h1", "h2", "is_header").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("past_first"),
    )
    hdr, data = F.col("is_header"), ~F.col("is_header")
    return per_value.groupBy(*DELIVERY).agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum(F.when(hdr, F.col("n")).otherwise(0)).cast("bigint").alias("header_lines"),
        F.sum(F.when(data, F.col("n")).otherwise(0)).cast("bigint").alias("data_lines"),
        F.sum(F.when(data, F.col("n") - 1).otherwise(0)).cast("bigint").alias("repeated_lines"),
        F.sum(F.when(hdr, F.col("past_first")).otherwise(0)).cast("bigint").alias("mid_headers"),
    )


FLIGHT_FILE_INVENTORY_SQL = """
WITH l AS (SELECT *, contains(value, 'Year,Month') AS h FROM flight_lines),
g AS (SELECT file_name, landed_at, value, h, count(*) AS n, count(*) FILTER (WHERE line_no > 1) AS p
      FROM l GROUP BY ALL)
SELECT file_name, landed_at, CAST(sum(n) AS BIGINT) AS lines,
       CAST(coalesce(sum(n) FILTER (WHERE h), 0) AS BIGINT) AS header_lines,
       CAST(coalesce(sum(n) FILTER (WHERE NOT h), 0) AS BIGINT) AS data_lines,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT h), 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(sum(p) FILTER (WHERE h), 0) AS BIGINT) AS mid_headers
FROM g GROUP BY 1, 2"""


def file_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery with data lines: first and last flight date, and whole days from the last to landing."""
    dates = split_data_lines(flight_lines(spark, data_dir), upto=T.POS_DAY, min_fields=None, keep=DELIVERY).select(
        *DELIVERY, T.flight_date("f").alias("d"))
    per = dates.groupBy(*DELIVERY).agg(F.min("d").alias("first_flight_date"), F.max("d").alias("last_flight_date"))
    return per.select(
        *DELIVERY, "first_flight_date", "last_flight_date",
        F.datediff(T.utc_date("landed_at"), F.col("last_flight_date")).cast("int").alias("lag_days"),
    )


FILE_DELIVERY_LAG_SQL = DATA_LINES_SQL + """,
d AS (SELECT file_name, landed_at,
             make_date(CAST(f[1] AS INTEGER), CAST(f[2] AS INTEGER), CAST(f[3] AS INTEGER)) AS d FROM dl)
SELECT file_name, landed_at, min(d) AS first_flight_date, max(d) AS last_flight_date,
       CAST(date_diff('day', max(d), CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM d GROUP BY 1, 2"""


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines occurring two or more times within one delivery, with their count and first line.

    Lines are counted by hash first; only the text of lines whose hash occurs again is compared.
    """
    data = drop_header_lines(flight_lines(spark, data_dir)).withColumn("hash", F.xxhash64("value"))
    again = data.groupBy(*DELIVERY, "hash").count().where("count >= 2").select(*DELIVERY, "hash")
    groups = join_lookup(data, again, [*DELIVERY, "hash"]).groupBy(*DELIVERY, "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
    return groups.where(F.col("copies") >= 2)


REPEATED_LINE_REPORT_SQL = """
SELECT file_name, landed_at, value, count(*) AS copies, min(line_no) AS first_line_no
FROM flight_lines WHERE NOT contains(value, 'Year,Month')
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header line of the archive and the incoming drop, and whether it is the expected layout.

    One leading byte-order mark and one trailing carriage return are ignored.
    """
    rows = flight_lines(spark, data_dir).unionByName(incoming_lines(spark, data_dir))
    headers = rows.where(T.is_header("value"))
    text = T.strip_trailing_cr(F.regexp_replace("value", "\\A" + BOM, ""))
    return headers.select("file_name", "line_no", "landed_at", (text == F.lit(T.LAYOUT_HEADER)).alias("matches"))


HEADER_LAYOUT_CHECK_SQL = f"""
WITH h AS (
  SELECT file_name, line_no, landed_at, value FROM flight_lines WHERE contains(value, 'Year,Month')
  UNION ALL
  SELECT file_name, line_no, landed_at, value FROM incoming_lines WHERE contains(value, 'Year,Month')
), s AS (
  SELECT *, CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v1 FROM h
)
SELECT file_name, line_no, landed_at,
       (CASE WHEN suffix(v1, chr(13)) THEN left(v1, length(v1) - 1) ELSE v1 END) = '{T.LAYOUT_HEADER}' AS matches
FROM s"""


def monthly_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month: data lines, files and deliveries holding them, and the latest landing time.

    Lines are counted per (month, delivery) first, so the distinct counts run
    over delivery-level rows.
    """
    lines = split_data_lines(flight_lines(spark, data_dir), upto=T.POS_MONTH, min_fields=None, keep=DELIVERY)
    months = lines.select(
        *DELIVERY,
        T.int_or_fail(T.field("f", T.POS_YEAR), "year").alias("year"),
        T.int_or_fail(T.field("f", T.POS_MONTH), "month").alias("month"),
    )
    per_delivery = months.groupBy("year", "month", *DELIVERY).agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("data_lines"),
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("landed_at").alias("last_landed_at"),
    )


MONTHLY_LINE_COUNTS_SQL = DATA_LINES_SQL + """
SELECT CAST(f[1] AS INTEGER) AS year, CAST(f[2] AS INTEGER) AS month, count(*) AS data_lines,
       count(DISTINCT file_name) AS files, count(DISTINCT (file_name, landed_at)) AS deliveries,
       max(landed_at) AS last_landed_at
FROM dl GROUP BY 1, 2"""


def _deliveries(lines: DataFrame) -> DataFrame:
    return lines.select(*DELIVERY).distinct()


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once: deliveries, first and last landing, and whether all agree.

    Deliveries agree when each (line_no, value) pair of the file occurs in every
    delivery.  That exact check runs only over the lines of re-delivered files
    (a semi-join on the file-level list), grouping by the pair.
    """
    lines = flight_lines(spark, data_dir)
    per_file = _deliveries(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("deliveries") >= 2)
    again = join_lookup(lines, per_file.select("file_name"), "file_name", "left_semi")
    pairs = again.groupBy("file_name", "line_no", "value").agg(F.count(F.lit(1)).alias("held_by"))
    spread = pairs.groupBy("file_name").agg(F.min("held_by").alias("min_held_by"))
    return per_file.join(spread, "file_name").select(
        "file_name", "deliveries", "first_landed_at", "last_landed_at",
        (F.col("min_held_by") == F.col("deliveries")).alias("same_content"),
    )


REDELIVERED_FILES_SQL = """
WITH d AS (SELECT DISTINCT file_name, landed_at FROM flight_lines),
pf AS (SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
       FROM d GROUP BY 1 HAVING count(*) >= 2),
p AS (SELECT file_name, line_no, value, count(*) AS held_by FROM flight_lines
      WHERE file_name IN (SELECT file_name FROM pf) GROUP BY ALL)
SELECT pf.file_name, pf.deliveries, pf.first_landed_at, pf.last_landed_at,
       min(p.held_by) = pf.deliveries AS same_content
FROM pf JOIN p USING (file_name)
GROUP BY pf.file_name, pf.deliveries, pf.first_landed_at, pf.last_landed_at"""


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The rows of each file's earliest delivery; later re-deliveries are dropped.

    The earliest landing per file is a file-level table joined back to the rows
    behind the lookup size check.
    """
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return join_lookup(lines, first, ["file_name", "landed_at"], "left_semi")


def dedupe_redelivered_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The archive with only the earliest delivery of each file, written as a table and read back."""
    kept = first_deliveries(flight_lines(spark, data_dir)).select("file_name", "line_no", "value", "landed_at")
    root = output_root(spark, output_dir, "dedupe_redelivered_files")
    write_table(kept, root)
    return read_latest_table(spark, root)


DEDUPE_REDELIVERED_FILES_SQL = """
SELECT file_name, line_no, value, landed_at FROM flight_lines
WHERE (file_name, landed_at) IN (SELECT (file_name, min(landed_at)) FROM flight_lines GROUP BY file_name)"""


def top_delayed_routes_first_delivery(spark: SparkSession, data_dir: str, k: int = 100,
                                      output_dir: str | None = None) -> DataFrame:
    """The flagship over the earliest delivery of each file, written as a ranked report."""
    ranking = top_delayed_routes_of(first_deliveries(flight_lines(spark, data_dir)), k).cache()
    write_top_routes(ranking, output_root(spark, output_dir, "top_delayed_routes_first_delivery"))
    return ranking


# The archive restricted to each file's earliest delivery, as a DuckDB relation.
FIRST_DELIVERY_SQL = """(SELECT * FROM flight_lines
  WHERE (file_name, landed_at) IN (SELECT (file_name, min(landed_at)) FROM flight_lines GROUP BY file_name))"""

TOP_DELAYED_ROUTES_FIRST_DELIVERY_SQL = DATA_LINES_SQL.replace(
    "FROM flight_lines\n", f"FROM {FIRST_DELIVERY_SQL} AS first_delivery\n") + """
SELECT * FROM (
  SELECT route, avg_delay, CAST(row_number() OVER (ORDER BY avg_delay DESC, route) AS INTEGER) AS rnk
  FROM avgs) WHERE rnk <= 100"""
