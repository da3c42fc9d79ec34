"""Jobs over single flights, on hand-stated rows.  The flights are made up for the tests."""

from __future__ import annotations

import datetime as dt
import heapq
import os
import random
import tempfile

import pytest

from aeroagg.plans import comparisons, journeys, plausibility, rotations
from aeroagg.sources.sinks import latest_run
from tests.builders import HEADER, flight, lines_frame, write_tables

DAY1, DAY2 = dt.datetime(2008, 1, 5), dt.datetime(2008, 2, 5)


def archive(spark, *deliveries, incoming=()):
    """A data folder whose archive holds the lines of each (name, landing time, lines)."""
    frames = [lines_frame(spark, values, name, landed) for name, landed, values in deliveries]
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionByName(frame)
    tables = {"flight_lines": every}
    if incoming:
        tables["incoming_lines"] = lines_frame(spark, *incoming)
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), **tables)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_missed_connections(spark):
    into = dict(origin="AAA", dest="HUB", crs_dep="0700", crs_arr="0900", flight_num="1")
    out = dict(origin="HUB", dest="CCC", flight_num="2")
    data = archive(spark, ("a.csv", DAY1, [
        HEADER, flight(**into, delay="5"),
        flight(**out, crs_dep="930", crs_arr="1100"),                          # exactly 30 minutes: made
        flight(**out, crs_dep="1200", crs_arr="1300", dep_delay="-20"),        # exactly 180 minutes: made at first
        flight(**out, crs_dep="1201", crs_arr="1300"),                         # too late to count
        flight(**out, crs_dep="929", crs_arr="1100"),                          # too early to count
        flight(**(out | {"dest": "AAA"}), crs_dep="1000", crs_arr="1100"),     # back to where it came from
        flight(**(out | {"dest": "HUB"}), crs_dep="1000", crs_arr="2300"),     # leaves for the same airport
        flight(**out, crs_dep="1000", crs_arr="1100", carrier="YY"),           # another carrier
        flight(**out, crs_dep="1000", crs_arr="1100", day=2),                  # another date
        flight(**out, crs_dep="1000", crs_arr="1100", delay="NA"),             # never arrived
    ]), ("b.csv", DAY2, [flight(**into, delay="170")]))                        # a later version of the first flight
    assert rows(rotations.missed_connections_by_airport(spark, data)) == [("HUB", 2, 2)]


def test_turnarounds(spark):
    leg = lambda dep, origin, dest, **more: flight(crs_dep=dep, origin=origin, dest=dest, **more)
    data = archive(spark, ("a.csv", DAY1, [
        leg("0600", "AAA", "BBB", delay="20", dep_delay="0"), leg("0900", "BBB", "CCC", delay="14", dep_delay="15"),
        leg("1200", "CCC", "DDD", delay="NA", dep_delay="-3"), leg("1500", "DDD", "AAA", delay="60", dep_delay="9"),
        leg("1600", "XXX", "YYY", delay="60", dep_delay="50"), leg("1700", "AAA", "BBB", delay="1", dep_delay="NA"),
        leg("0700", "AAA", "BBB", delay="60", dep_delay="0", tail="NA"), leg("0900", "BBB", "CCC", dep_delay="60", tail="NA"),
        leg("0700", "AAA", "BBB", delay="60", dep_delay="0", tail="N9"), leg("0900", "BBB", "CCC", dep_delay="60", tail="N9", day=2),
    ]), ("b.csv", DAY2, [leg("0900", "BBB", "CCC", delay="14", dep_delay="12")]))
    assert rows(rotations.turnaround_knock_on_delays(spark, data)) == [("BBB", 1, 1, 0, 12), ("CCC", 1, 0, 0, 0)]


def test_carriers_beside_their_routes(spark):
    data = archive(spark, ("a.csv", DAY1, [
        flight("A", "B", delay="10", carrier="XX"), flight("A", "B", delay="30", carrier="YY"), flight("A", "B", delay="NA", carrier="YY"),
        flight("C", "D", delay="-7", carrier="ZZ"), flight("C", "E", delay="4", carrier="XX")]))
    got = {r[0]: r[1:] for r in rows(comparisons.carrier_delay_route_adjusted(spark, data))}
    assert got == {"XX": (2, 7.0, pytest.approx((40 / 3 + 4) / 2)), "YY": (2, 15.0, pytest.approx(40 / 3)), "ZZ": (1, -7.0, -7.0)}


def test_cube_tells_subtotals_from_empty_codes(spark):
    data = archive(spark, ("a.csv", DAY1, [flight("", "B", delay="-7"), flight("", "B", delay="0"), flight("A", "B", delay="9", year=2008)]))
    cube = {tuple(r)[:5]: tuple(r)[5:] for r in comparisons.delay_cube(spark, data).collect()}
    assert cube["", None, None, None, None] == (3, 2, 0)
    assert cube["origin", None, None, None, ""] == (2, -7, -3) and cube["year+origin", 2008, None, None, "A"] == (1, 9, 9)
    assert len({k[0] for k in cube}) == 16 and sum(v[0] for k, v in cube.items() if k[0] == "month+carrier") == 3


def test_chronic_routes_count_unbroken_months(spark):
    months = {"A": [(2006, 11), (2006, 12), (2007, 1), (2007, 3)], "B": [(2007, 1)], "C": [(2006, 11), (2007, 1), (2007, 3), (2007, 4)]}
    late = {"A": "30", "B": "90", "C": "60"}
    data = archive(spark, ("a.csv", DAY1, [flight(r, "Z", delay=late[r], year=y, month=m) for r in months for y, m in months[r]]))
    assert rows(comparisons.chronic_delayed_routes(spark, data, k=2)) == [
        ("A-Z", 3, 2, 1, 2007, 3), ("B-Z", 1, 1, 1, 2007, 1), ("C-Z", 4, 2, 1, 2007, 4)]


def test_contradictory_lines(spark):
    good = dict(dep_delay="0", delay="0")  # 2007-01-01 is a Monday, and the builder's flights last as long as scheduled
    lines = [HEADER, "", flight(**good), flight(**good, day=2), flight("aaa", **good), flight(**good, cancelled="1"), flight(dep_delay="3", delay="4"),
             flight(dep_delay="NA", delay="4"), flight(**good, month=2, day=30), ",".join(flight("AA", **good).split(",")[:18]),
             ",".join(flight(**good).split(",")[:18]), flight(delay="N/A")]
    data = archive(spark, ("a.csv", DAY1, [flight()]), incoming=(lines, "i.csv", DAY1))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = plausibility.contradictory_incoming_lines(spark, data, out)
    assert [(r.line_no, r.problem) for r in got.orderBy("line_no").collect()] == [
        (4, "date"), (5, "airport"), (6, "cancelled"), (7, "delay"), (9, "date"), (10, "airport")]
    rest = spark.read.parquet(latest_run(spark, f"{out}/plausible"))
    assert sorted(r.line_no for r in rest.collect()) == [3, 8, 11]


def brute_force_arrivals(flown, source, start):
    """Earliest arrivals by always continuing from the airport reached first."""
    best, queue = {}, [(start, source)]
    while queue:
        at, airport = heapq.heappop(queue)
        if airport in best:
            continue
        best[airport] = at
        ready = at if airport == source else at + dt.timedelta(minutes=30)
        for origin, dest, leaves, arrives in flown:
            if origin == airport and leaves >= ready:
                heapq.heappush(queue, (arrives, dest))
    return best


def test_earliest_arrivals_equal_brute_force(spark):
    rng = random.Random(2)
    lines, flown = [flight("HUB", "A0", crs_dep="2350", crs_arr="5")] * 60 + [flight("", "A1"), flight("A1", "")], []
    for _ in range(250):
        origin, dest = (rng.choice(["HUB", *[f"A{i}" for i in range(14)]]) for _ in "ab")
        lines.append(flight(origin, dest, day=rng.randint(1, 3), crs_dep=str(rng.randrange(24) * 100 + rng.randrange(60)),
                            crs_arr=str(rng.randrange(24) * 100 + rng.randrange(60))))
    for line in lines:
        f = line.split(",")
        if f[16] and f[17]:
            day = dt.datetime(int(f[0]), int(f[1]), int(f[2]))
            clock = [day + dt.timedelta(minutes=int(t) // 100 * 60 + int(t) % 100) for t in (f[5], f[7])]
            flown.append((f[16], f[17], clock[0], clock[1] + dt.timedelta(days=int(f[7]) < int(f[5]))))
    data = archive(spark, ("a.csv", DAY1, lines))
    start = dt.datetime(2007, 1, 1)
    assert dict(rows(journeys.earliest_arrival_by_airport(spark, data))) == brute_force_arrivals(flown, "HUB", start)
    later = dt.datetime(2007, 1, 2, 13)
    assert dict(rows(journeys.earliest_arrival_by_airport(spark, data, "A3", later))) == brute_force_arrivals(flown, "A3", later)


def _land(spark, folder, name, landed, values):
    lines_frame(spark, values, f"{name}.csv", landed).write.parquet(f"{folder}/landing/{name}")
