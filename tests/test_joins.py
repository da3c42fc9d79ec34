"""The size-checked lookup join: measured rows and bytes decide broadcast or shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeroagg.operators.joins import broadcast_size, fits_broadcast, join_lookup, lookups_until_written


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_size_counts_fixed_width_and_measures_strings(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "ééé")], "k int, s string")
    rows, size = broadcast_size(df)
    # int: 4 + 8 slot; string: 8 slot + bytes (2 + 0 + 6).
    assert rows == 3
    assert size == 3 * (12 + 8) + 8


def test_size_stops_reading_past_the_row_bound(spark):
    rows, _ = broadcast_size(spark.range(1000), limit=10)
    assert rows == 11
    assert not fits_broadcast(spark.range(1000), limit=10)


def test_wide_lookup_over_the_byte_bound_is_shuffled_not_broadcast(spark):
    large = spark.range(200).withColumnRenamed("id", "k")
    small = spark.range(50).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("pad"))
    assert fits_broadcast(small)
    assert not fits_broadcast(small, byte_limit=10_000)

    # Spark's own automatic broadcast is turned off so only the check decides.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast = join_lookup(large, small, "k")
        shuffled = join_lookup(large, small, "k", byte_limit=10_000)
        assert "BroadcastHashJoin" in _plan(broadcast)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert shuffled.count() == 50


def test_left_anti_keeps_unmatched_rows_either_way(spark):
    large = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    small = spark.createDataFrame([(2,), (None,)], "k int")
    for limit in (10, 1):
        got = join_lookup(large, small, "k", "left_anti", limit=limit)
        assert sorted(r.k if r.k is not None else -1 for r in got.collect()) == [-1, 1]


def test_lookups_are_freed_once_their_block_ends(spark):
    outer, inner = spark.range(5), spark.range(3)
    join_lookup(spark.range(9), outer, "id").count()
    with lookups_until_written():
        assert join_lookup(spark.range(9), inner, "id").count() == 3
        assert inner.storageLevel.useMemory
    assert not inner.storageLevel.useMemory and outer.storageLevel.useMemory
