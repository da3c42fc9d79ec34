"""The archive tables the jobs read: raw lines with their delivery, stored results, lookups.

Every table is read with its schema stated here, never inferred, so a file
with an unexpected layout fails at planning time instead of silently changing
column types.  Parquet still prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from aeroagg.session import read_table

# Raw flight-record lines with the delivery they came in.
LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("value", StringType(), False),
    StructField("landed_at", TimestampType(), False),
])

# Route averages stored as text lines by earlier runs.
STORED_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("value", StringType(), False),
])

# Partial per-route totals stored per batch.
TOTALS_SCHEMA = StructType([
    StructField("batch_id", StringType(), False),
    StructField("route", StringType(), False),
    StructField("delay_sum", LongType(), False),
    StructField("flight_count", LongType(), False),
    StructField("computed_at", TimestampType(), False),
])

# Airport lookup.
AIRPORTS_SCHEMA = StructType([
    StructField("code", StringType(), False),
    StructField("name", StringType(), False),
    StructField("city", StringType(), True),
    StructField("state", StringType(), True),
    StructField("country", StringType(), False),
    StructField("latitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
])


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived raw flight-record lines: ``file_name, line_no, value, landed_at``."""
    return read_table(spark, data_dir, "flight_lines", LINES_SCHEMA)


def incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new, unvetted drop of flight-record lines, same layout as the archive."""
    return read_table(spark, data_dir, "incoming_lines", LINES_SCHEMA)


def stored_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route averages stored as text by earlier runs: ``file_name, line_no, value``."""
    return read_table(spark, data_dir, "stored_averages", STORED_SCHEMA)


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial per-route totals stored per batch."""
    return read_table(spark, data_dir, "route_totals", TOTALS_SCHEMA)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport lookup: code, name, city, state, country, latitude, longitude."""
    return read_table(spark, data_dir, "airports", AIRPORTS_SCHEMA)
