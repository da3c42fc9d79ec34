"""Delay profiles and rankings within groups over a few made-up flights, with results stated by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from aeroagg.plans import groups
from tests.builders import HEADER, flight, lines_frame, write_tables

LATER = {"origin": "BBB", "dest": "AAA", "year": 2008, "month": 2, "day": 3, "weekday": "7", "carrier": "YY", "tail": "N200",
         "crs_dep": "0859", "distance": "249"}
LINES = [HEADER, flight(delay="30"), flight(delay="-15", crs_dep="2400", distance="250"),
         flight(dest="CCC", delay="NA", crs_dep="0005", distance="NA", cancelled="1", code="A"),
         flight(delay="7", **LATER), flight(delay="NA", diverted="1", **LATER)]
NEW_YEAR, FEBRUARY = dt.date(2007, 1, 1), dt.date(2008, 2, 3)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    airports = spark.createDataFrame(
        [("AAA", "Alpha", "A", "S1", "USA", 1.0, 1.0), ("BBB", "Beta", "B", None, "USA", 1.0, 1.0)],
        "code string, name string, city string, state string, country string, latitude double, longitude double")
    return write_tables(spark, str(tmp_path_factory.mktemp("flights") / "d"), flight_lines=lines_frame(spark, LINES), airports=airports)


@pytest.mark.parametrize("job, want", [
    (groups.state_pair_delays, {("S1", None, 3, 15, 5), (None, "S1", 2, 7, 3)}),
    (groups.unknown_airport_codes, {("CCC", 0, 1)}),
])
def test_breakdowns(spark, data, job, want):
    rows = [tuple(r) for r in job(spark, data).collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("job, first, second", [
    (groups.top_k_per_origin, ("AAA",), ("BBB",)),
    (groups.top_k_per_carrier, ("XX",), ("YY",)),
    (groups.top_k_per_year, (2007,), (2008,)),
    (groups.top_k_per_month, (2007, 1), (2008, 2)),
    (groups.top_routes_per_origin_state, ("S1",), (None,)),
])
def test_best_route_of_each_group(spark, data, job, first, second):
    rows = [tuple(r) for r in job(spark, data, k=1).collect()]
    assert set(rows) == {(*first, "AAA-BBB", 7, 1), (*second, "BBB-AAA", 3, 1)} and len(rows) == 2


def test_best_entries_over_all_years(spark, data):
    found = groups.merge_yearly_top_k(spark, data, k=2).select("year", "route", "avg_delay").collect()
    assert {tuple(r) for r in found} == {(2007, "AAA-BBB", 7), (2008, "BBB-AAA", 3)}
