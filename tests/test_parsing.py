"""Line parsing: header marker, field positions, strict delays, route keys, line status."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeroagg.functions import tokens as T
from aeroagg.operators.records import (
    build_route_key, drop_header_lines, fill_missing_delay, parse_route_delay, project_flight_fields,
)
from tests.builders import HEADER, flight, lines_frame


def _values(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_header_dropped_wherever_it_appears(spark):
    df = lines_frame(spark, [HEADER, flight(), "﻿" + HEADER, flight(origin="CCC"), HEADER + "\r"])
    kept = drop_header_lines(df)
    assert kept.count() == 2


def test_header_marker_is_case_sensitive(spark):
    df = lines_frame(spark, ["year,month,x"])
    assert drop_header_lines(df).count() == 1


def test_na_is_zero_and_still_counted(spark):
    obs = parse_route_delay(lines_frame(spark, [flight(delay="NA"), flight(delay="-7")]))
    assert sorted(_values(obs, "route", "delay")) == [("AAA-BBB", -7), ("AAA-BBB", 0)]


@pytest.mark.parametrize("token,value", [("+12", 12), ("07", 7), ("-05", -5), ("2147483647", 2147483647)])
def test_signed_and_zero_padded_delays(spark, token, value):
    obs = parse_route_delay(lines_frame(spark, [flight(delay=token)]))
    assert _values(obs, "delay") == [(value,)]


@pytest.mark.parametrize("token", ["5.0", "na", "N/A", " 12", "12 ", "-", "", "2147483648", "１２", "١"])
def test_malformed_delay_fails_the_job(spark, token):
    obs = parse_route_delay(lines_frame(spark, [flight(delay=token)]))
    with pytest.raises(PySparkException):
        obs.collect()


def test_short_line_fails_the_job(spark):
    obs = parse_route_delay(lines_frame(spark, ["2007,1,1,1,0805,0800,0900,0855,XX,100,N1,55,55,40,5,0,AAA"]))
    with pytest.raises(PySparkException):
        obs.collect()


def test_blank_line_fails_the_job(spark):
    with pytest.raises(PySparkException):
        parse_route_delay(lines_frame(spark, [""])).collect()


def test_routes_are_directed_and_kept_as_written(spark):
    vals = [flight("AAA", "BBB"), flight("BBB", "AAA"), flight("aaa", "BBB"), flight("AAA", ""),
            flight("CCC", "CCC")]
    routes = sorted(r[0] for r in _values(parse_route_delay(lines_frame(spark, vals)), "route"))
    assert routes == ["AAA-", "AAA-BBB", "BBB-AAA", "CCC-CCC", "aaa-BBB"]


def test_line_of_exactly_eighteen_fields_with_carriage_return(spark):
    short = ",".join(flight().split(",")[:18]) + "\r"
    obs = parse_route_delay(lines_frame(spark, [short]))
    assert _values(obs, "route", "delay") == [("AAA-BBB", 5)]


def test_carriage_return_only_leaves_the_last_field(spark):
    line = flight(delay="-3") + "\r"
    assert _values(parse_route_delay(lines_frame(spark, [line])), "route", "delay") == [("AAA-BBB", -3)]


def test_quoted_comma_shifts_later_fields(spark):
    # TailNum holding a quoted comma: the split is not CSV-aware, so fields move right by one.
    line = flight(tail='"N1,X"', delay="40", dep_delay="NA")
    obs = parse_route_delay(lines_frame(spark, [line]))
    f = line.split(",")
    assert _values(obs, "route") == [(f"{f[16]}-{f[17]}",)]


def test_project_fill_build_compose(spark):
    df = lines_frame(spark, [flight(delay="NA", origin="X", dest="Y")])
    out = df.transform(project_flight_fields).transform(fill_missing_delay).transform(build_route_key)
    assert _values(out, "route", "delay", "arr_delay_raw") == [("X-Y", 0, "NA")]


def test_line_status_order(spark):
    vals = [HEADER, "  \t", "a,b,c", flight(delay="5.0"), flight(), flight(delay="NA")]
    df = lines_frame(spark, vals).select(T.line_status("value").alias("s"))
    assert [r.s for r in df.collect()] == ["header", "blank", "short", "bad_delay", "ok", "ok"]


def test_field_beyond_the_line_is_null(spark):
    df = lines_frame(spark, ["a,b"]).select(T.field(T.fields_of("value"), 5).alias("x"))
    assert df.collect()[0].x is None


def test_parsing_stays_in_the_jvm(spark):
    obs = parse_route_delay(lines_frame(spark, [flight()]))
    plan = obs._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert obs.select(F.col("route")).count() == 1
