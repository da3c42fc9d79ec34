"""Shared pieces of the jobs over archived flight-record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroagg.functions import tokens as T
from aeroagg.operators.records import parse_route_delay, split_data_lines
from aeroagg.session import run_dir, state_dir
from aeroagg.sources.tables import flight_lines


def observations(lines: DataFrame, keep: tuple[str, ...] = (), delay_pos: int = T.POS_ARR_DELAY) -> DataFrame:
    """Route and delay of every data line of ``lines`` (headers dropped, strict parsing)."""
    return parse_route_delay(lines, delay_pos=delay_pos, keep=keep)


def archive_observations(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Route and delay of every data line of the archive."""
    return observations(flight_lines(spark, data_dir), keep=keep)


def archive_fields(
    spark: SparkSession, data_dir: str, upto: int = T.POS_DEST, min_fields: int | None = T.MIN_FIELDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Data lines of the archive split up to field ``upto`` (column ``f``)."""
    return split_data_lines(flight_lines(spark, data_dir), upto=upto, min_fields=min_fields, keep=keep)


def output_root(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """The caller's output folder, else a fresh run folder under the shared work folder."""
    return output_dir.rstrip("/") if output_dir else run_dir(spark, job)


def state_root(spark: SparkSession, data_dir: str, state: str | None, job: str) -> str:
    """The caller's folder for a job that builds on its earlier runs, else the one folder kept for ``data_dir``."""
    return state.rstrip("/") if state else state_dir(spark, job, data_dir)


# DuckDB SQL shared by the comparison queries of the jobs: the data lines of ``flight_lines``
# (one trailing CR removed, split on every comma; DuckDB lists are 1-based, so
# f[15] is field 14) and their strict route/delay observations, totals and averages.
DATA_LINES_SQL = """
WITH dl AS (
  SELECT file_name, line_no, landed_at, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
                           ELSE value END, ',') AS f
  FROM flight_lines
  WHERE NOT contains(value, 'Year,Month')
), obs AS (
  SELECT *, f[17] || '-' || f[18] AS route,
         CASE WHEN f[15] = 'NA' THEN 0 ELSE CAST(f[15] AS INTEGER) END AS delay
  FROM dl
), totals AS (
  SELECT route, CAST(sum(delay) AS BIGINT) AS delay_sum, count(*) AS flight_count
  FROM obs GROUP BY route
), avgs AS (
  SELECT route, delay_sum, flight_count, CAST(delay_sum // flight_count AS INTEGER) AS avg_delay
  FROM totals
)
"""
