"""Monthly trends and rolling windows, typed records, the route network, approximate answers."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, deque

import numpy as np
import pytest

from aeroagg.plans import approx, network, routes, trends
from aeroagg.plans.routes import route_delay_totals
from tests.builders import HEADER, flight, lines_frame, write_tables


def _data(spark, tmp_path, values, name="data"):
    return write_tables(spark, str(tmp_path / name), flight_lines=lines_frame(spark, values))


def test_monthly_trend_skips_months_without_flights(spark, tmp_path):
    vals = [flight(delay="10", month=1), flight(delay="20", month=1), flight(delay="-7", month=4),
            flight(delay="NA", month=4), flight(delay="5", month=5, year=2008), HEADER]
    data = _data(spark, tmp_path, vals)
    got = [(r.year, r.month, r.flight_count, r.avg_delay, r.prev_avg_delay, r.change)
           for r in trends.route_monthly_trend(spark, data).orderBy("year", "month").collect()]
    assert got == [(2007, 1, 2, 15, None, None), (2007, 4, 2, -3, 15, -18), (2008, 5, 1, 5, -3, 8)]


def test_cumulative_last_month_equals_totals(spark, tmp_path):
    rng = random.Random(5)
    vals = [flight(origin=rng.choice("AB"), delay=str(rng.randint(-30, 90)), month=rng.randint(1, 12))
            for _ in range(200)]
    data = _data(spark, tmp_path, vals)
    cum = trends.cumulative_route_delay(spark, data).orderBy("year", "month").collect()
    last = {}
    for r in cum:
        last[r.route] = (r.cum_delay_sum, r.cum_flights)
    totals = {r.route: (r.delay_sum, r.flight_count) for r in route_delay_totals(spark, data).collect()}
    assert last == totals


def test_new_routes_by_month(spark, tmp_path):
    vals = [flight("A", "B", month=3), flight("A", "B", month=1), flight("B", "A", month=1), flight("C", "D", month=2)]
    got = {r.route: (r.first_month, r.routes_started)
           for r in trends.new_routes_by_month(spark, _data(spark, tmp_path, vals)).collect()}
    assert got == {"A-B": (1, 2), "B-A": (1, 2), "C-D": (2, 1)}


def test_rolling_window_spans_calendar_days(spark, tmp_path):
    vals = [flight(delay="10", month=1, day=1), flight(delay="20", month=1, day=28),
            flight(delay="40", month=1, day=29), flight(delay="NA", month=2, day=25)]
    got = [(r.flight_date, r.window_flights, r.window_delay_sum, r.window_avg_delay)
           for r in trends.rolling_origin_delay_28d(spark, _data(spark, tmp_path, vals)).orderBy("flight_date").collect()]
    d = dt.date
    assert got == [(d(2007, 1, 1), 1, 10, 10), (d(2007, 1, 28), 2, 30, 15), (d(2007, 1, 29), 2, 60, 30),
                   (d(2007, 2, 25), 2, 40, 20)]


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "src string, dst string, weight bigint")


PAIRS = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("C", "D", 5), ("E", "F", 1), ("G", "G", 4), ("D", "H", 1)]


def test_hops_match_breadth_first_search(spark):
    got = {r.code: r.hops for r in network.reachability_hops(_edges(spark, PAIRS), "A").collect()}
    adj = {}
    for a, b, _ in PAIRS:
        adj.setdefault(a, []).append(b)
    want, queue = {"A": 0}, deque(["A"])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    assert got == want
    assert {r.code: r.hops for r in network.reachability_hops(_edges(spark, PAIRS), "Q").collect()} == {"Q": 0}


def test_components_named_by_smallest_code(spark):
    got = {r.code: r.component for r in network.connected_components(_edges(spark, PAIRS)).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "H": "A", "E": "E", "F": "E", "G": "G"}


def test_importance_rank_solves_the_linear_system(spark):
    got = {r.code: r.score for r in network.importance_rank(_edges(spark, PAIRS)).collect()}
    nodes = sorted(got)
    ix = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, k in PAIRS:
        w[ix[a], ix[b]] += k
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * p.T - 0.85 / n * np.outer(np.ones(n), dangling)
    want = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[c] - want[ix[c]]) for c in nodes) < 1e-9


def _delay_lines(n_routes=30, seed=9):
    rng = random.Random(seed)
    vals = []
    for i in range(n_routes):
        for _ in range(rng.randint(1, 60)):
            d = "NA" if rng.random() < 0.1 else str(rng.randint(-40, 200))
            vals.append(flight(origin=f"O{i % 7}", dest=f"D{i:02d}", delay=d, tail=f"T{rng.randint(0, 90)}",
                               carrier=rng.choice(["C1", "C2"])))
    return vals


def test_quantiles_within_rank_error(spark, tmp_path):
    vals = _delay_lines()
    data = _data(spark, tmp_path, vals)
    by_route = {}
    for v in vals:
        f = v.split(",")
        if f[14] != "NA":
            by_route.setdefault(f"{f[16]}-{f[17]}", []).append(int(f[14]))
    for r in approx.approx_route_delay_quantiles(spark, data).collect():
        xs = sorted(by_route[r.route])
        n = len(xs)
        assert r.reported == n
        for p, got in ((0.5, r.median_delay), (0.9, r.p90_delay)):
            target = math.ceil(p * n)
            assert min(abs(i + 1 - target) for i, x in enumerate(xs) if x == got) <= max(0.01 * n, 1)


def test_distinct_counts_within_five_percent(spark, tmp_path):
    vals = _delay_lines()
    data = _data(spark, tmp_path, vals)
    fields = [v.split(",") for v in vals]
    dests, tails = {}, {}
    for f in fields:
        dests.setdefault(f[16], set()).add(f[17])
        tails.setdefault(f[8], set()).add(f[10])
    for r in approx.approx_distinct_destinations(spark, data).collect():
        assert abs(r.destinations - len(dests[r.origin])) <= round(0.05 * len(dests[r.origin]))
    for r in approx.approx_distinct_tails_by_carrier(spark, data).collect():
        assert abs(r.tails - len(tails[r.carrier])) <= round(0.05 * len(tails[r.carrier]))


def test_full_sample_equals_exact_averages(spark, tmp_path):
    data = _data(spark, tmp_path, _delay_lines())
    exact = {r.route: (r.delay_sum // r.flight_count if r.delay_sum >= 0 else -((-r.delay_sum) // r.flight_count))
             for r in route_delay_totals(spark, data).collect()}
    full = {r.route: r.avg_delay for r in approx.sampled_route_averages(spark, data, fraction=1.0).collect()}
    assert full == exact
    part = approx.sampled_route_averages(spark, data, fraction=0.5, seed=1).collect()
    assert 0 < sum(r.sampled_flights for r in part) < sum(1 for _ in _delay_lines())


def test_frequent_keys_keep_their_error_bound(spark):
    rng = random.Random(3)
    keys = ["hot"] * 9000 + [f"k{int(rng.paretovariate(0.6)) % 5000}" for _ in range(21000)] + [None] * 50
    rng.shuffle(keys)
    exact = Counter(k for k in keys if k)
    rows = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    for tracked in (96, 12_288):
        got = approx.frequent_keys(rows, "key", 20, parts=4, tracked=tracked).collect()
        assert got[0].key == "hot" and [r.rnk for r in got] == list(range(1, len(got) + 1))
        assert all(0 <= r.n - exact[r.key] <= r.max_error for r in got)
        left_out = max(n for k, n in exact.items() if k not in {r.key for r in got})
        largest_error = 3.5 / tracked * len(keys)
        assert left_out <= max(got[-1].n if len(got) == 20 else 0, 2 * largest_error)
    assert [(r.key, r.n) for r in got] == sorted(exact.items(), key=lambda e: (-e[1], e[0]))[:20]
    assert approx.frequent_keys(rows.where("false"), "key", 20).collect() == []


def test_approximate_busiest_routes_equal_exact_ones_while_sketches_hold_all(spark, tmp_path):
    folder = _data(spark, tmp_path, _delay_lines())
    want = [(r.route, r.flight_count, r.rnk) for r in routes.busiest_routes(spark, folder, k=10).collect()]
    got = approx.approx_busiest_routes(spark, folder, k=10).collect()
    assert [(r.route, r.flight_count, r.rnk) for r in got] == want
