"""Lines of a new drop that pass the status check but can't be true, such as lines with shifted fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.plans.common import output_root
from aeroagg.plans.current import date_or_null
from aeroagg.plans.incoming import INCOMING_STATUS_SQL
from aeroagg.sources.sinks import write_table
from aeroagg.sources.tables import incoming_lines

# Zero-based positions of the actual and the scheduled duration.
POS_ELAPSED, POS_CRS_ELAPSED = 11, 12


def contradiction(f: Column) -> Column:
    """The first contradiction among the fields ``f`` of a line, or null.

    ``date``: no date, or another weekday than stated.  ``airport``: a code that is not three
    capital letters.  ``cancelled``: a cancelled flight with an arrival delay.  ``delay``: the
    delay gained on the way is not the actual less the scheduled duration.  A missing field
    contradicts nothing.
    """
    tok = lambda pos: T.field(f, pos)
    date = date_or_null(f)
    weekday = F.weekday(date) + 1
    stated = F.when(T.is_int_token(tok(T.POS_WEEKDAY)), tok(T.POS_WEEKDAY).try_cast("int"))
    codes = [~tok(pos).rlike(r"\A[A-Z]{3}\z") for pos in (T.POS_ORIGIN, T.POS_DEST)]
    numbers = [F.when(T.is_int_token(tok(pos)), tok(pos).try_cast("bigint"))
               for pos in (T.POS_ARR_DELAY, T.POS_DEP_DELAY, POS_ELAPSED, POS_CRS_ELAPSED)]
    arrival, departure, actual, scheduled = numbers
    return (F.when(date.isNull() | ~stated.eqNullSafe(weekday), "date").when(codes[0] | codes[1], "airport")
            .when((tok(T.POS_CANCELLED) == "1") & (tok(T.POS_ARR_DELAY) != T.NA_TOKEN), "cancelled")
            .when(arrival - departure != actual - scheduled, "delay"))


def split_by_plausibility(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(contradictory lines with their ``problem``, the other lines) of those that loading accepts."""
    split = lines.withColumn("f", T.fields_of("value", upto=T.POS_CANCELLED))
    accepted = split.where(T.line_status("value", fields=F.col("f")) == "ok")
    judged = accepted.withColumn("problem", T.computed_once(contradiction(F.col("f")))).drop("f")
    return judged.where("problem is not null"), judged.where("problem is null").drop("problem")


def contradictory_incoming_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the drop's contradictory lines and its other accepted lines as two tables; return the first."""
    root = output_root(spark, output_dir, "contradictory_incoming_lines")
    bad, good = split_by_plausibility(incoming_lines(spark, data_dir))
    write_table(good, f"{root}/plausible")
    aside = write_table(bad.select("file_name", "line_no", "landed_at", "value", "problem"), f"{root}/contradictory")
    return spark.read.parquet(aside)


CONTRADICTORY_INCOMING_LINES_SQL = INCOMING_STATUS_SQL + r""",
dated AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
                 THEN TRY_CAST(f[1] || '-' || f[2] || '-' || f[3] AS DATE) END AS flight_date,
         list_transform([f[15], f[16], f[12], f[13]], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS n
  FROM st WHERE status = 'ok'
), judged AS (
  SELECT *, CASE WHEN flight_date IS NULL OR isodow(flight_date) IS DISTINCT FROM TRY_CAST(f[4] AS INTEGER) THEN 'date'
                 WHEN NOT regexp_full_match(f[17], '[A-Z]{3}') OR NOT regexp_full_match(f[18], '[A-Z]{3}') THEN 'airport'
                 WHEN len(f) > 21 AND f[22] = '1' AND f[15] <> 'NA' THEN 'cancelled'
                 WHEN n[1] - n[2] <> n[3] - n[4] THEN 'delay' END AS problem
  FROM dated
)
SELECT file_name, line_no, landed_at, value, problem FROM judged WHERE problem IS NOT NULL"""
