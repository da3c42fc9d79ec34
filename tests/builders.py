"""Builders for small frames of made-up flight-record lines and the tables that hold them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


LANDED = dt.datetime(2008, 1, 5, 12, 0, 0)


def flight(origin="AAA", dest="BBB", delay="5", year=2007, month=1, day=1, carrier="XX", tail="N100",
           dep_delay="0", crs_dep="0800", distance="300", cancelled="0", code="", diverted="0",
           causes=("NA", "NA", "NA", "NA", "NA"), crs_arr="0855", flight_num="100", weekday="1") -> str:
    """One 29-field flight-record line.  The flights are made up for the tests."""
    fields = [str(year), str(month), str(day), weekday, "0805", crs_dep, "0900", crs_arr, carrier, flight_num, tail,
              "55", "55", "40", delay, dep_delay, origin, dest, distance, "5", "10", cancelled, code, diverted,
              *causes]
    return ",".join(fields)


HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,"
          "TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,"
          "TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
          "LateAircraftDelay")


def lines_frame(spark: SparkSession, values, file_name: str = "ontime/2007/01/p000.csv",
                landed_at: dt.datetime = LANDED) -> DataFrame:
    """A frame shaped like the archive table: ``file_name, line_no, value, landed_at``."""
    rows = [(file_name, i + 1, v, landed_at) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string, landed_at timestamp")


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write each frame as ``<folder>/<name>.parquet`` and return ``folder``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
