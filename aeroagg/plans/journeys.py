"""How soon a traveller can be anywhere, changing between scheduled flights.

A journey may wait at an airport, so an earlier arrival is never worse than a later one.
One earliest arrival per airport is therefore all that has to be known.  Every round takes
the flights that leave airports reached earlier than before, until no arrival improves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.joins import join_lookup, release_lookups
from aeroagg.plans.common import archive_fields
from aeroagg.plans.rotations import clock_minutes
from aeroagg.session import ensure_checkpoint_dir

DAY = 86_400
# Seconds a traveller needs to change flights.
CHANGE = 1_800


def timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scheduled flights ``origin, dest, day, leaves, arrives`` with the number of their ``lines``.

    Times are seconds since 1970 of the local clock.  A flight whose arrival clock is smaller than its
    departure clock arrives on the next day.
    """
    f = F.col("f")
    clock = [T.int_or_fail(T.field(f, pos), "scheduled time") for pos in (T.POS_CRS_DEP_TIME, T.POS_CRS_ARR_TIME)]
    flights = archive_fields(spark, data_dir).select(
        T.field(f, T.POS_ORIGIN).alias("origin"), T.field(f, T.POS_DEST).alias("dest"),
        F.unix_date(T.flight_date(f)).cast("bigint").alias("date"), clock[0].alias("out"), clock[1].alias("in"))
    counted = flights.groupBy("origin", "dest", "date", "out", "in").agg(F.count(F.lit(1)).alias("lines"))
    day = F.col("date") * DAY
    return counted.select("origin", "dest", day.alias("day"), (day + clock_minutes(F.col("out")) * 60).alias("leaves"), (
        day + clock_minutes(F.col("in")) * 60 + F.when(F.col("in") < F.col("out"), DAY).otherwise(0)).alias("arrives"), "lines")


def earliest_arrivals(flights: DataFrame, source: str, start: int) -> DataFrame:
    """``airport, arrives`` (seconds) for every airport that can be reached from ``source``, left at ``start`` or later."""
    spark = flights.sparkSession
    ensure_checkpoint_dir(spark)
    reached = spark.createDataFrame([(source, start, None)], "airport string, arrives bigint, old bigint").checkpoint()
    while True:
        better = reached.where("old is null or arrives < old")
        if better.isEmpty():
            release_lookups()
            return reached.select("airport", "arrives")
        wait = F.when(F.col("airport") == source, 0).otherwise(CHANGE)
        ready = better.select(F.col("airport").alias("origin"), (F.col("arrives") + wait).alias("ready"))
        offers = join_lookup(flights, ready, "origin").where("leaves >= ready").groupBy(
            F.col("dest").alias("airport")).agg(F.min("arrives").alias("arrives"))
        known = reached.select("airport", "arrives", F.col("arrives").alias("old"))
        reached = known.unionByName(offers.withColumn("old", F.lit(None).cast("bigint"))).groupBy("airport").agg(
            F.min("arrives").alias("arrives"), F.min("old").alias("old")).checkpoint()


def earliest_arrival_by_airport(spark: SparkSession, data_dir: str, source: str | None = None,
                                start: dt.datetime | None = None) -> DataFrame:
    """The earliest arrival at every airport for a traveller who starts at ``source`` at ``start`` (UTC).

    Every scheduled flight counts, flown or not.  Changing takes 30 minutes.  Without ``source``
    the journey starts at the origin with the most data lines, ties going to the smallest code,
    and without ``start`` at midnight before the first flight.
    """
    ensure_checkpoint_dir(spark)
    every = timetable(spark, data_dir).checkpoint()
    if source is None:
        first = every.where("origin <> ''").groupBy("origin").agg(F.sum("lines").alias("n")).orderBy(F.desc("n"), "origin").first()
        source = first["origin"] if first else None
    begin = every.agg(F.min("day")).first()[0] if start is None else int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    if source is None or begin is None:
        return spark.createDataFrame([], "airport string, arrives timestamp")
    flights = every.where("origin <> '' and dest <> ''").select("origin", "dest", "leaves", "arrives")
    return earliest_arrivals(flights, source, begin).select("airport", F.timestamp_seconds("arrives").alias("arrives"))
