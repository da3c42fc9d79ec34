"""Tokenizing and strict parsing of flight-record lines as Spark Column expressions.

A flight-record line is comma-delimited text with no quoting, escaping or trimming:
a comma inside quotes is an ordinary separator.  One trailing carriage return
(Windows line endings) is not part of the last field.  Everything here is a
built-in Spark expression, so parsing stays inside whole-stage code generation and
never moves rows into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring that marks a header line, wherever in a file it appears.
HEADER_MARKER = "Year,Month"

# Token that stands for a missing number in flight records.
NA_TOKEN = "NA"

# The 29 columns of the on-time layout, in field order (zero-based position = index).
LAYOUT = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# The header line of that layout, as files deliver it.
LAYOUT_HEADER = ",".join(LAYOUT)

# Zero-based positions used by the jobs.
POS_YEAR, POS_MONTH, POS_DAY, POS_WEEKDAY = 0, 1, 2, 3
POS_CRS_DEP_TIME, POS_CRS_ARR_TIME = 5, 7
POS_CARRIER, POS_FLIGHT_NUM, POS_TAIL = 8, 9, 10
POS_ARR_DELAY, POS_DEP_DELAY, POS_ORIGIN, POS_DEST, POS_DISTANCE = 14, 15, 16, 17, 18
POS_CANCELLED, POS_CANCEL_CODE, POS_DIVERTED = 21, 22, 23
POS_CAUSES = (24, 25, 26, 27, 28)

# A data line needs fields 0..17 (up to origin and destination) to give a route.
MIN_FIELDS = POS_DEST + 1

# An integer token: optional sign, then ASCII digits only (no spaces, no other digits).
_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(value: Column | str = "value") -> Column:
    """The text without one trailing carriage return."""
    v = as_col(value)
    return F.when(v.endswith("\r"), F.regexp_replace(v, r"\r\z", "")).otherwise(v)


def is_header(value: Column | str = "value", marker: str = HEADER_MARKER) -> Column:
    """True for a header line: one that contains the case-sensitive marker anywhere."""
    return as_col(value).contains(marker)


def fields_of(value: Column | str = "value", upto: int | None = None, sep: str = ",") -> Column:
    """Split a raw line on every separator, keeping empty fields.

    With ``upto`` the split stops after field ``upto``: the array then has at most
    ``upto + 2`` elements and the last one holds the unsplit rest, so ``size >= n``
    still means "the line has at least n fields" for any ``n <= upto + 1`` while long
    free-text tails are never tokenized.  The trailing carriage return is removed by
    :func:`field`, from the last field only, so the whole line is not rescanned.
    """
    limit = -1 if upto is None else upto + 2
    return computed_once(F.split(as_col(value), re.escape(sep), limit))


def computed_once(col: Column) -> Column:
    """``col``, evaluated once per row where it is projected.

    The optimizer pushes filters below projections by substituting the
    projected expression into the filter, and filters get no common
    subexpression elimination: a filter on a field of a split line would then
    re-split the line once per reference.  Guarding the expression with
    ``spark_partition_id()`` (always true here, but not deterministic) keeps it
    in its projection, so each line is split exactly once and later filters
    read the projected column.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), col)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (zero-based) of a split line, or NULL when the line is shorter.

    When ``pos`` is the line's last field, one trailing carriage return is dropped
    (a field that is not last never holds the line's end).
    """
    tok = F.get(fields, pos)
    last = F.size(fields) == F.lit(pos + 1)
    return F.when(last & tok.endswith("\r"), F.regexp_replace(tok, r"\r\z", "")).otherwise(tok)


def is_int_token(tok: Column) -> Column:
    """True when the token is an optional sign and ASCII digits within signed 32 bits."""
    return tok.rlike(_INT_PATTERN) & tok.try_cast("int").isNotNull()


def _fail(message: str, tok: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(tok, F.lit("<missing>"))))


def delay_or_zero(tok: Column, na_token: str = NA_TOKEN, what: str = "delay") -> Column:
    """Strict delay: ``NA`` is 0; a signed 32-bit ASCII integer is itself; anything else fails."""
    return (
        F.when(tok == F.lit(na_token), F.lit(0))
        .when(is_int_token(tok), tok.try_cast("int"))
        .otherwise(_fail(f"malformed {what} token", tok))
    )


def reported_delay(tok: Column, na_token: str = NA_TOKEN) -> Column:
    """The delay actually reported: NULL for ``NA``, else as :func:`delay_or_zero`."""
    return F.when(tok == F.lit(na_token), F.lit(None).cast("int")).otherwise(delay_or_zero(tok, na_token))


def nullable_int(tok: Column, na_token: str = NA_TOKEN, what: str = "numeric field") -> Column:
    """Typed integer column: ``NA``, empty and a missing field are NULL; junk fails the job."""
    return (
        F.when(tok.isNull() | (tok == F.lit(na_token)) | (tok == F.lit("")), F.lit(None).cast("int"))
        .when(is_int_token(tok), tok.try_cast("int"))
        .otherwise(_fail(f"malformed {what}", tok))
    )


def numeric_or_fail(tok: Column, na_token: str = NA_TOKEN, what: str = "numeric field") -> Column:
    """``NA`` or a missing field is NULL; a signed 32-bit integer is itself; else the job fails."""
    return (
        F.when(tok.isNull() | (tok == F.lit(na_token)), F.lit(None).cast("int"))
        .when(is_int_token(tok), tok.try_cast("int"))
        .otherwise(_fail(f"malformed {what}", tok))
    )


def int_or_fail(tok: Column, what: str = "integer field") -> Column:
    """A required integer: a signed 32-bit ASCII integer, otherwise the job fails."""
    return F.when(is_int_token(tok), tok.try_cast("int")).otherwise(_fail(f"malformed {what}", tok))


def require_fields(fields: Column, value: Column, n: int = MIN_FIELDS) -> Column:
    """Guard: true when the line has at least ``n`` fields, else the job fails."""
    return F.when(F.size(fields) >= n, F.lit(True)).otherwise(
        _fail(f"data line with under {n} fields", value)
    )


def guarded(fields: Column, value: Column, n: int = MIN_FIELDS) -> Column:
    """The split fields, failing the job when the line has under ``n`` of them."""
    return F.when(require_fields(fields, value, n), fields)


def route_of(fields: Column) -> Column:
    """Directed route key ``ORIGIN-DEST`` from fields 16 and 17, exactly as written."""
    return F.concat(field(fields, POS_ORIGIN), F.lit("-"), field(fields, POS_DEST))


def flight_date(fields: Column) -> Column:
    """Flight date from fields 0, 1 and 2 (year, month, day) as integers."""
    return F.make_date(
        int_or_fail(field(fields, POS_YEAR), "year"),
        int_or_fail(field(fields, POS_MONTH), "month"),
        int_or_fail(field(fields, POS_DAY), "day of month"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(micros_per_day)).cast("int"))


def line_status(value: Column | str = "value", marker: str = HEADER_MARKER, na_token: str = NA_TOKEN,
                fields: Column | None = None) -> Column:
    """Validation status of a raw line, checks applied in this order.

    ``header`` contains the marker; ``blank`` is empty or only spaces, tabs and CRs;
    ``short`` has under 18 comma fields; ``bad_delay`` has an arrival-delay token that is
    neither ``NA`` nor a signed 32-bit ASCII integer; everything else is ``ok``.
    ``fields`` may pass the line already split by :func:`fields_of` with ``upto=17``
    (a projected column), so the line is split once.
    """
    v = as_col(value)
    f = fields_of(v, upto=POS_DEST) if fields is None else fields
    tok = field(f, POS_ARR_DELAY)
    return (
        F.when(v.contains(marker), F.lit("header"))
        .when(v.rlike(r"\A[ \t\r]*\z"), F.lit("blank"))
        .when(F.size(f) < MIN_FIELDS, F.lit("short"))
        .when(~((tok == F.lit(na_token)) | is_int_token(tok)), F.lit("bad_delay"))
        .otherwise(F.lit("ok"))
    )


# Every status :func:`line_status` gives, in check order.
STATUSES = ("header", "blank", "short", "bad_delay", "ok")
