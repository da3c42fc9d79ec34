"""Totals, truncated averages, merging, and exact rankings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aeroagg.operators.aggregates import merge_route_totals, route_avg_delay, route_delay_totals
from aeroagg.operators.ranking import merge_top_k, rank_order, sequential_rank, top_k_per_group, top_k_routes


def _obs(spark, rows):
    return spark.createDataFrame(rows, "route string, delay int")


def test_average_truncates_toward_zero(spark):
    obs = _obs(spark, [("A-B", -7), ("A-B", 0), ("C-D", 7), ("C-D", 0), ("E-F", -1), ("E-F", -1), ("E-F", 1)])
    got = {r.route: r.avg_delay for r in route_avg_delay(route_delay_totals(obs)).collect()}
    assert got == {"A-B": -3, "C-D": 3, "E-F": 0}


def test_totals_are_64_bit(spark):
    big = 2_000_000_000
    obs = _obs(spark, [("A-B", big), ("A-B", big), ("A-B", big)])
    row = route_delay_totals(obs).collect()[0]
    assert row.delay_sum == 3 * big and row.flight_count == 3
    assert dict(route_delay_totals(obs).dtypes) == {"route": "string", "delay_sum": "bigint", "flight_count": "bigint"}


def test_merge_over_any_split_equals_whole(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A-B", "B-A", "C-C", "A-"]), rng.randint(-60, 300)) for _ in range(400)]
    whole = {tuple(r) for r in route_delay_totals(_obs(spark, rows)).collect()}
    for parts in (2, 5):
        cuts = [rows[i::parts] for i in range(parts)]
        merged = merge_route_totals(*[route_delay_totals(_obs(spark, c)) for c in cuts if c])
        assert {tuple(r) for r in merged.collect()} == whole


def test_merge_needs_input():
    with pytest.raises(ValueError):
        merge_route_totals()


def _avgs(spark, rows):
    return spark.createDataFrame(rows, "route string, avg_delay int")


def test_ties_go_to_the_smaller_route_and_the_cut_is_hard(spark):
    avgs = _avgs(spark, [("B-C", 10), ("A-C", 10), ("A-B", 10), ("Z-Z", 50), ("C-A", 9)])
    got = [(r.route, r.avg_delay, r.rnk) for r in top_k_routes(avgs, k=3).orderBy("rnk").collect()]
    assert got == [("Z-Z", 50, 1), ("A-B", 10, 2), ("A-C", 10, 3)]


def test_top_k_gives_min_k_n_rows(spark):
    avgs = _avgs(spark, [("A-B", 1), ("B-A", 2)])
    assert top_k_routes(avgs, k=100).count() == 2
    assert top_k_routes(avgs, k=0).count() == 0


def test_ranking_orders_numerically_across_wide_gaps(spark):
    avgs = _avgs(spark, [("A-B", 2_000_000_000), ("B-A", -2_000_000_000), ("C-D", 0)])
    assert [r.route for r in top_k_routes(avgs).orderBy("rnk").collect()] == ["A-B", "C-D", "B-A"]


def test_utf8_byte_order_for_ties(spark):
    avgs = _avgs(spark, [("É-A", 1), ("Z-A", 1), ("a-A", 1)])
    assert [r.route for r in top_k_routes(avgs).orderBy("rnk").collect()] == ["Z-A", "a-A", "É-A"]


def test_per_group_top_k_and_merge_equal_global_top_k(spark):
    rng = random.Random(11)
    rows = [(f"R{i:03d}", rng.randint(-20, 60), rng.choice(["x", "y", "z"])) for i in range(300)]
    df = spark.createDataFrame(rows, "route string, avg_delay int, g string")
    per = top_k_per_group(df, ["g"], k=10)
    assert per.groupBy("g").count().where("count > 10").count() == 0
    groups = [per.where(F.col("g") == g) for g in ("x", "y", "z")]
    merged = {(r.route, r.avg_delay) for r in merge_top_k(*groups, k=10).collect()}
    direct = {(r.route, r.avg_delay) for r in top_k_routes(df.select("route", "avg_delay"), k=10).collect()}
    assert merged == direct


def test_merge_keeps_a_route_present_twice(spark):
    a = _avgs(spark, [("A-B", 10)])
    b = _avgs(spark, [("A-B", 8)])
    assert sorted(r.avg_delay for r in merge_top_k(a, b, k=5).collect()) == [8, 10]


def test_sequential_rank_numbers_every_row_in_order(spark):
    rows = [(f"R{i:04d}", (i * 37) % 101 - 50) for i in range(1000)]
    df = _avgs(spark, rows).repartition(7)
    got = sorted((r.rnk, r.route) for r in sequential_rank(df, rank_order()).collect())
    want = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert [r for r, _ in got] == list(range(1, 1001))
    assert [route for _, route in got] == [route for route, _ in want]


def test_global_top_k_plan_is_bounded(spark):
    avgs = _avgs(spark, [("A-B", 1)])
    plan = top_k_routes(avgs, k=5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
