"""How delays travel between flights: missed passenger connections and aircraft turnarounds.

The archive may hold several versions of a flight (repeated lines, later deliveries).  Both
jobs first take the latest one, by landing time, file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.plans.common import DATA_LINES_SQL, archive_fields

# Minutes between a scheduled arrival and the departures a traveller can still change to.
SHORTEST_CHANGE, LONGEST_CHANGE = 30, 180
# Arrivals and departures meet in stretches of the day as long as that window, so a window touches two at most.
BUCKET = LONGEST_CHANGE - SHORTEST_CHANGE + 1
# Minutes from which a flight counts as late.
LATE = 15
# Texts in place of a tail number that name no aircraft.
NO_TAIL = ("", "0", "NA", "UNKNOW")

DELIVERED = ("landed_at", "file_name", "line_no")


def clock_minutes(hmm: Column) -> Column:
    """Minutes since midnight of an ``hmm`` clock value: 5 is 00:05 and 1430 is 14:30."""
    return (F.floor(hmm / 100) * 60 + hmm % 100).cast("int")


def latest_versions(flights: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per ``key`` with the ``values`` of its latest delivered line."""
    newest = F.max(F.struct(*DELIVERED, *values)).alias("_newest")
    return flights.groupBy(*key).agg(newest).select(*key, *[F.col(f"_newest.{v}").alias(v) for v in values])


def scheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, clock times, codes and raw delays of every data line of the archive, with its delivery."""
    names = {"year": T.POS_YEAR, "month": T.POS_MONTH, "day": T.POS_DAY, "out": T.POS_CRS_DEP_TIME, "crs_arr": T.POS_CRS_ARR_TIME,
             "carrier": T.POS_CARRIER, "flight_num": T.POS_FLIGHT_NUM, "tail": T.POS_TAIL, "origin": T.POS_ORIGIN, "dest": T.POS_DEST,
             "arr": T.POS_ARR_DELAY, "dep": T.POS_DEP_DELAY}
    # Fields are taken out once; otherwise every check of a field would take it out again, and the
    # generated code would grow past what can be compiled.
    texts = archive_fields(spark, data_dir, keep=DELIVERED).select(
        *DELIVERED, *[T.computed_once(T.field(F.col("f"), pos)).alias(name) for name, pos in names.items()])
    number = lambda name: T.int_or_fail(F.col(name), name)
    return texts.select(
        *DELIVERED, F.make_date(number("year"), number("month"), number("day")).alias("flight_date"), number("out").alias("crs_dep"),
        "crs_arr", "carrier", "flight_num", "tail", "origin", "dest",
        T.reported_delay(F.col("arr")).alias("arr_delay"), T.reported_delay(F.col("dep")).alias("dep_delay"))


def missed_connections_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled connections between flights of one carrier per airport, and how many broke by a late first flight.

    A connection is two flights of a carrier on one date, the second leaving the first's
    destination, for elsewhere than its origin, 30 to 180 minutes after the scheduled arrival.
    Clock times are taken as they stand, also for flights that arrive after midnight.  Arrivals
    and departures are joined by stretches of the day, and flights that agree in all that counts
    here travel as one row with their number.
    """
    key = ["flight_date", "crs_dep", "carrier", "flight_num", "origin", "dest"]
    flights = latest_versions(scheduled_flights(spark, data_dir), key, ["crs_arr", "arr_delay", "dep_delay"]).where(
        "arr_delay is not null and dep_delay is not null")
    arrival = clock_minutes(T.int_or_fail(F.col("crs_arr"), "scheduled arrival"))
    departure = clock_minutes(F.col("crs_dep"))
    place = ["carrier", "flight_date", "airport", "bucket"]

    def counted(side: DataFrame, *columns: str) -> DataFrame:
        return side.repartition(*place).groupBy(*place, *columns).count()

    first = flights.select("carrier", "flight_date", F.col("dest").alias("airport"), F.col("origin").alias("from"),
                           arrival.alias("due"), (arrival + F.col("arr_delay")).alias("arrived"))
    first = first.withColumn("bucket", F.explode(F.array_distinct(F.array(*[
        F.floor((F.col("due") + change) / BUCKET) for change in (SHORTEST_CHANGE, LONGEST_CHANGE)]))))
    second = flights.select("carrier", "flight_date", F.col("origin").alias("airport"), F.col("dest").alias("to"),
                            departure.alias("leaves"), (departure + F.col("dep_delay")).alias("left"),
                            F.floor(departure / BUCKET).alias("bucket")).where(F.col("to") != F.col("airport"))
    pairs = counted(first, "from", "due", "arrived").withColumnRenamed("count", "ins").join(
        counted(second, "to", "leaves", "left").withColumnRenamed("count", "outs"), place)
    pairs = pairs.where((F.col("to") != F.col("from")) & (F.col("leaves") - F.col("due")).between(SHORTEST_CHANGE, LONGEST_CHANGE))
    ways = F.col("ins") * F.col("outs")
    return pairs.groupBy("airport").agg(
        F.sum(ways).alias("connections"), F.sum(F.when(F.col("arrived") > F.col("left"), ways).otherwise(0)).alias("missed"))


# Latest version of each flight or leg, by the columns given for {key}.
_LATEST_SQL = """,
parsed AS (
  SELECT landed_at, file_name, line_no, make_date(CAST(f[1] AS INTEGER), CAST(f[2] AS INTEGER), CAST(f[3] AS INTEGER)) AS flight_date,
         CAST(f[6] AS INTEGER) AS crs_dep, CAST(f[8] AS INTEGER) AS crs_arr, f[9] AS carrier, f[10] AS flight_num, f[11] AS tail,
         f[17] AS origin, f[18] AS dest, TRY_CAST(nullif(f[15], 'NA') AS INTEGER) AS arr_delay, TRY_CAST(nullif(f[16], 'NA') AS INTEGER) AS dep_delay
  FROM dl
), latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
"""

MISSED_CONNECTIONS_BY_AIRPORT_SQL = DATA_LINES_SQL + _LATEST_SQL.format(key="flight_date, crs_dep, carrier, flight_num, origin, dest") + """,
times AS (SELECT *, crs_dep // 100 * 60 + crs_dep % 100 AS dep, crs_arr // 100 * 60 + crs_arr % 100 AS arr
          FROM latest WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL)
SELECT a.dest AS airport, count(*) AS connections, count(*) FILTER (WHERE a.arr + a.arr_delay > b.dep + b.dep_delay) AS missed
FROM times a JOIN times b ON a.carrier = b.carrier AND a.flight_date = b.flight_date AND a.dest = b.origin
WHERE b.dest <> b.origin AND b.dest <> a.origin AND b.dep - a.arr BETWEEN 30 AND 180 GROUP BY 1"""


def turnaround_knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, how much of an aircraft's late arrival is passed on to its next departure that day.

    A turnaround is two neighbouring legs of a tail number on one date, the second leaving where
    the first arrived.  Lines are dealt once, by tail and date; picking the latest version of a
    leg and pairing neighbours both happen there.
    """
    day = ["tail", "flight_date"]
    lines = scheduled_flights(spark, data_dir).where(~F.col("tail").isin(*NO_TAIL)).repartition(*day)
    legs = latest_versions(lines, [*day, "crs_dep", "origin", "dest"], ["arr_delay", "dep_delay"]).where("dep_delay is not null")
    order = Window.partitionBy(*day).orderBy("crs_dep", "origin", "dest")
    turns = legs.select("dest", F.col("arr_delay").alias("in"), F.lead("origin").over(order).alias("next_origin"),
                        F.lead("dep_delay").over(order).alias("out")).where("dest = next_origin and in is not null")
    late = F.col("in") >= LATE
    return turns.groupBy(F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("turnarounds"), F.count(F.when(late, 1)).alias("late_in"),
        F.count(F.when(late & (F.col("out") >= LATE), 1)).alias("late_both"),
        F.sum(F.greatest(F.least("in", "out"), F.lit(0)).cast("bigint")).alias("passed_on_min"))


TURNAROUND_KNOCK_ON_DELAYS_SQL = DATA_LINES_SQL + _LATEST_SQL.format(key="flight_date, crs_dep, tail, origin, dest") + """,
turns AS (
  SELECT dest, arr_delay, lead(origin) OVER day AS next_origin, lead(dep_delay) OVER day AS out_delay
  FROM latest WHERE tail NOT IN ('', '0', 'NA', 'UNKNOW') AND dep_delay IS NOT NULL
  WINDOW day AS (PARTITION BY tail, flight_date ORDER BY crs_dep, origin, dest))
SELECT dest AS airport, count(*) AS turnarounds, count(*) FILTER (WHERE arr_delay >= 15) AS late_in,
       count(*) FILTER (WHERE arr_delay >= 15 AND out_delay >= 15) AS late_both,
       CAST(sum(greatest(least(arr_delay, out_delay), 0)) AS BIGINT) AS passed_on_min
FROM turns WHERE dest = next_origin AND arr_delay IS NOT NULL GROUP BY 1"""
