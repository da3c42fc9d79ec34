"""Stored route-average text, report files, and idempotent loads of a new drop."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import PySparkException

from aeroagg.operators.records import drop_malformed_pairs, malformed_pairs, parse_route_averages
from aeroagg.operators.ranking import top_k_routes
from aeroagg.plans import incoming, stored
from aeroagg.sources.sinks import latest_run, write_top_routes
from tests.builders import HEADER, flight, lines_frame, write_tables


def _stored(spark, values, file_name="runs/r1/part-00000"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_two_field_rule(spark):
    vals = ["A-B\t5", "B-C\t6\t", "C-D\t", "D-E", "", "E-F\t1\t2", "F-G\t\t3", "\t7", "G-H\t-2\t\t"]
    df = _stored(spark, vals)
    kept = sorted(r.value for r in drop_malformed_pairs(df).collect())
    assert kept == sorted(["A-B\t5", "B-C\t6\t", "\t7", "G-H\t-2\t\t"])
    assert malformed_pairs(df).count() == len(vals) - len(kept)
    parsed = sorted((r.route, r.avg_delay) for r in parse_route_averages(df).collect())
    assert parsed == [("", 7), ("A-B", 5), ("B-C", 6), ("G-H", -2)]


@pytest.mark.parametrize("bad", ["A-B\tNA", "A-B\t5.0", "A-B\t 5", "A-B\t99999999999"])
def test_stored_value_must_be_an_integer(spark, bad):
    with pytest.raises(PySparkException):
        parse_route_averages(_stored(spark, [bad])).collect()


def test_repeated_routes_stay(spark):
    df = _stored(spark, ["A-B\t5", "A-B\t7"])
    assert parse_route_averages(df).count() == 2


def _part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_report_is_one_ordered_tab_separated_file(spark, tmp_path):
    avgs = spark.createDataFrame([("B-A", 3), ("A-B", 3), ("C-D", 10), ("D-C", -1)], "route string, avg_delay int")
    root = str(tmp_path / "top")
    path = write_top_routes(top_k_routes(avgs.repartition(4), k=3), root)
    files = _part_files(path)
    assert len(files) == 1
    assert open(files[0], "rb").read() == b"C-D\t10\nA-B\t3\nB-A\t3\n"


def _drop_tables(spark, folder):
    # Made-up archive and drop: one good file, one re-delivered file and malformed lines.
    early, late = dt.datetime(2008, 11, 1), dt.datetime(2008, 11, 2)
    archive = lines_frame(spark, [HEADER, flight(delay="10"), flight(delay="NA")], "ontime/2008/10/a.csv", early)
    drop = lines_frame(spark, [HEADER, flight(origin="N", delay="4"), "", "1,2,3", flight(delay="x")],
                       "incoming/2008/11/b.csv", early)
    again = lines_frame(spark, [HEADER, flight(origin="N", delay="8")], "incoming/2008/11/b.csv", late)
    totals = spark.createDataFrame([("b1", "AAA-BBB", 30, 3, early), ("b1", "AAA-BBB", 30, 3, early)],
                                   "batch_id string, route string, delay_sum bigint, flight_count bigint, "
                                   "computed_at timestamp")
    return write_tables(spark, folder, flight_lines=archive, incoming_lines=drop.unionByName(again),
                        route_totals=totals)


def test_append_is_idempotent(spark, tmp_path):
    data = _drop_tables(spark, str(tmp_path / "data"))
    out = str(tmp_path / "archive")
    first = sorted(tuple(r) for r in incoming.append_incoming_to_archive(spark, data, out).collect())
    second = sorted(tuple(r) for r in incoming.append_incoming_to_archive(spark, data, out).collect())
    assert first == second
    assert len(first) == 3 + 2 + 2


def test_upsert_is_idempotent_and_counts_the_first_delivery(spark, tmp_path):
    data = _drop_tables(spark, str(tmp_path / "data"))
    out = str(tmp_path / "totals")
    first = {r.route: tuple(r) for r in incoming.upsert_route_totals(spark, data, out).collect()}
    second = {r.route: tuple(r) for r in incoming.upsert_route_totals(spark, data, out).collect()}
    assert first == second
    assert first["AAA-BBB"] == ("AAA-BBB", 30, 3, 10)
    assert first["N-BBB"] == ("N-BBB", 4, 1, 4)


def test_every_status_is_found(spark, tmp_path):
    data = _drop_tables(spark, str(tmp_path / "data"))
    statuses = {r.status for r in incoming.validate_incoming_lines(spark, data).collect()}
    assert statuses == {"header", "blank", "short", "bad_delay", "ok"}


def test_stored_jobs_on_small_tables(spark, tmp_path):
    vals = ["A-B\t5", "B-C\t9", "C-D\t", "A-B\t6"]
    data = write_tables(spark, str(tmp_path / "data"), stored_averages=_stored(spark, vals))
    top = [(r.route, r.avg_delay) for r in stored.rerank_stored_averages(spark, data).orderBy("rnk").collect()]
    assert top == [("B-C", 9), ("A-B", 6), ("A-B", 5)]
    assert [r.value for r in stored.dropped_stored_lines(spark, data).collect()] == ["C-D\t"]


def test_overwrite_output_hides_earlier_runs(spark, tmp_path):
    from aeroagg.sources.sinks import overwrite_output
    root = str(tmp_path / "out")
    overwrite_output(spark.createDataFrame([("old",), ("stale",)], "value string"), root)
    overwrite_output(spark.createDataFrame([("new",)], "value string"), root)
    assert [r.value for r in spark.read.text(latest_run(spark, root)).collect()] == ["new"]


def test_one_pass_equals_two_stages_and_ignores_partitioning(spark, tmp_path):
    import random
    from aeroagg.plans import routes
    rng = random.Random(8)
    vals = [HEADER] + [flight(rng.choice("ABCD"), rng.choice("EFGH"), delay=rng.choice(["NA", str(rng.randint(-50, 300))]))
                       for _ in range(500)]
    data = write_tables(spark, str(tmp_path / "d"), flight_lines=lines_frame(spark, vals).repartition(5))
    one = [tuple(r) for r in routes.top_delayed_routes(spark, data, k=7, output_dir=str(tmp_path / "r1")).collect()]
    two = [tuple(r) for r in routes.top_delayed_routes_staged(
        spark, data, k=7, averages_dir=str(tmp_path / "a"), output_dir=str(tmp_path / "r2")).collect()]
    assert sorted(one) == sorted(two)
    again = routes.top_delayed_routes_of(lines_frame(spark, vals).repartition(13), k=7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(one)
