"""From raw lines to parsed flight observations, and from stored text to typed averages.

Every function takes and returns a DataFrame, so jobs compose them with
``DataFrame.transform``.  Errors are raised lazily by Spark when a malformed
value is actually evaluated, so a guard only fires for a column that is used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T


def drop_header_lines(lines: DataFrame, marker: str = T.HEADER_MARKER, value: str = "value") -> DataFrame:
    """Drop every line containing the case-sensitive header marker, wherever it occurs."""
    return lines.where(~F.col(value).contains(marker))


def split_data_lines(
    lines: DataFrame,
    upto: int = T.POS_DEST,
    min_fields: int | None = T.MIN_FIELDS,
    keep: tuple[str, ...] = (),
    value: str = "value",
) -> DataFrame:
    """Data lines (headers dropped) with their fields split up to field ``upto`` as ``f``.

    With ``min_fields`` a data line with fewer fields fails the job; with ``None``
    short lines are kept and read as NULL beyond their end.  Columns named in
    ``keep`` are carried through unchanged.
    """
    split = drop_header_lines(lines, value=value).select(
        *keep, F.col(value).alias("_line"), T.fields_of(F.col(value), upto=upto).alias("_raw"))
    f = T.guarded(F.col("_raw"), F.col("_line"), min_fields) if min_fields else F.col("_raw")
    return split.select(*keep, f.alias("f"))


def parse_route_delay(
    lines: DataFrame,
    delay_pos: int = T.POS_ARR_DELAY,
    value: str = "value",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One observation per data line: the directed route and the delay with ``NA`` as 0.

    Header lines are dropped.  Fails the job on a data line with under 18 fields or a
    delay token that is neither ``NA`` nor a signed 32-bit ASCII integer.  Origin and
    destination are kept exactly as written (no trimming or case folding).
    """
    parts = split_data_lines(lines, upto=max(delay_pos, T.POS_DEST), keep=keep, value=value)
    return parts.select(
        *keep,
        T.route_of(F.col("f")).alias("route"),
        T.delay_or_zero(T.field(F.col("f"), delay_pos)).alias("delay"),
    )


def project_flight_fields(
    lines: DataFrame, positions: tuple[int, int, int] = (T.POS_ARR_DELAY, T.POS_ORIGIN, T.POS_DEST),
    sep: str = ",", value: str = "value",
) -> DataFrame:
    """Select the delay, origin and destination fields of each line by position.

    The split stops after the last needed field, so long trailing fields are not
    tokenized.  A line with too few fields fails the job.  ``sep`` is literal text,
    not a pattern.
    """
    n = max(positions) + 1
    f = T.guarded(F.split(F.col(value), re.escape(sep), n + 1), F.col(value), n)
    d, o, t = positions
    return lines.select(
        T.field(f, d).alias("arr_delay_raw"),
        T.field(f, o).alias("origin"),
        T.field(f, t).alias("dest"),
    )


def fill_missing_delay(fields: DataFrame, na_token: str = T.NA_TOKEN, raw: str = "arr_delay_raw") -> DataFrame:
    """Add ``delay``: exactly ``NA`` becomes 0 (the row stays); other tokens must be integers."""
    return fields.withColumn("delay", T.delay_or_zero(F.col(raw), na_token))


def build_route_key(fields: DataFrame, origin: str = "origin", dest: str = "dest") -> DataFrame:
    """Add the directed route key ``ORIGIN-DEST`` exactly as written."""
    return fields.withColumn("route", F.concat(F.col(origin), F.lit("-"), F.col(dest)))


def _tab_fields(v):
    return F.split(F.regexp_replace(v, r"\t+\z", ""), "\t", -1)


def _two_tab_fields(v):
    return F.size(_tab_fields(v)) == 2


def drop_malformed_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep stored lines that split on tabs into exactly two fields once trailing tabs are removed."""
    return lines.where(_two_tab_fields(F.col(value)))


def malformed_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """The stored lines that :func:`drop_malformed_pairs` drops (its exact complement)."""
    return lines.where(~_two_tab_fields(F.col(value)))


def parse_route_averages(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ``(route, avg_delay)`` rows from the kept ``route<TAB>int`` lines.

    ``NA`` is not special here: a value that is not a signed 32-bit integer fails the job.
    The route may be empty; repeated routes stay as separate rows.
    """
    parts = _tab_fields(F.col(value))
    return drop_malformed_pairs(lines, value).select(
        *keep,
        parts[0].alias("route"),
        T.int_or_fail(parts[1], "stored average").alias("avg_delay"),
    )
