"""Joins of large frames with small lookups, guarded by a size check.

A lookup is broadcast only after measuring it against two bounds: its row count
and its in-memory size (fixed-width columns at their width, strings and binaries
at their measured byte length).  Beyond either bound the join falls back to a
shuffle join, where adaptive execution can still split a skewed key.  The
measurement runs on the small side only (a lookup table or an aggregate at route
level), so the check never scans the large side, and it stops reading after
``limit + 1`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in rows, that is sent whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest lookup, in estimated in-memory bytes, that is sent whole to every task.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Bytes per value of fixed-width column types; anything not listed is measured.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
    T.TimestampNTZType: 8, T.DecimalType: 16,
}
# Lookups kept for joins whose results may not be written yet.
_kept: list[DataFrame] = []
# Per-row overhead of Spark's row format (null bits and offsets), per column.
_SLOT_BYTES = 8


def broadcast_size(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[int, int]:
    """Rows and estimated bytes of ``small``, reading at most ``limit + 1`` rows.

    Fixed-width columns count at their width; every other column counts at the
    byte length of its value as text (strings and binaries exactly), so a
    lookup with long strings is measured, not assumed.
    """
    fixed = 0
    measured: list[Column] = []
    for f in small.schema.fields:
        width = _FIXED_WIDTH.get(type(f.dataType))
        if width is not None:
            fixed += width + _SLOT_BYTES
            continue
        fixed += _SLOT_BYTES
        value = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, (T.StringType, T.BinaryType)):
            value = F.to_json(F.struct(value))
        measured.append(F.coalesce(F.octet_length(value), F.lit(0)).cast("long"))
    varying = sum(measured[1:], measured[0]) if measured else F.lit(0).cast("long")
    row = small.limit(limit + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(varying), F.lit(0)).alias("b")
    ).first()
    return int(row["n"]), int(row["n"]) * fixed + int(row["b"])


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                   byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``small`` has at most ``limit`` rows and at most ``byte_limit`` estimated bytes."""
    rows, size = broadcast_size(small, limit)
    return rows <= limit and size <= byte_limit


def join_lookup(
    large: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` when its size check passes.

    ``small`` is often an aggregate of the same input as ``large``; it is kept
    (memory, then disk) while it is counted, so the check and the broadcast
    compute it once, whichever join follows.  ``release_lookups`` frees what is kept.
    """
    kept = small.persist(StorageLevel.MEMORY_AND_DISK)
    _kept.append(kept)
    if fits_broadcast(kept, limit, byte_limit):
        return large.join(F.broadcast(kept), on, how)
    return large.join(kept, on, how)


@contextmanager
def lookups_until_written() -> Iterator[None]:
    """Free the lookups kept by joins made inside the block when it ends; write their results within it."""
    before = len(_kept)
    try:
        yield
    finally:
        while len(_kept) > before:
            _kept.pop().unpersist()


def release_lookups() -> None:
    """Free the lookups kept by earlier joins; call it once the results of those joins are written."""
    while _kept:
        _kept.pop().unpersist()
