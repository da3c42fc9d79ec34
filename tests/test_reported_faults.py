"""Loads that stop or grow, lines with missing fields, reports and their folders, with results stated by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aeroagg.operators import joins
from aeroagg.plans import deliveries, groups, incoming, network, routes
from aeroagg.sources import sinks
from tests.builders import HEADER, flight, lines_frame, write_tables

NO_TOTALS = "batch_id string, route string, delay_sum bigint, flight_count bigint, computed_at timestamp"


def test_a_stopped_load_restarts_and_a_grown_drop_adds_only_new_files(spark, tmp_path, monkeypatch):
    stored = spark.createDataFrame([("b", "AAA-BBB", 10, 2, dt.datetime(2008, 1, 1))], NO_TOTALS)
    one, two = (lines_frame(spark, [flight(delay=d), "bad"], file_name=f) for d, f in (("8", "in/1"), ("20", "in/2")))
    data = write_tables(spark, str(tmp_path / "a"), route_totals=stored, incoming_lines=one)
    grown = write_tables(spark, str(tmp_path / "b"), route_totals=stored, incoming_lines=one.union(two))
    state = str(tmp_path / "state")
    write, calls = incoming.write_table, []

    def stops(*args, **kwargs):
        calls.append(args[1])
        if len(calls) == 2:
            raise KeyboardInterrupt
        return write(*args, **kwargs)

    monkeypatch.setattr(incoming, "write_table", stops)
    with pytest.raises(KeyboardInterrupt):
        incoming.upsert_route_totals(spark, data, state)
    for folder, want in ((data, (18, 3, 6)), (data, (18, 3, 6)), (grown, (38, 4, 9)), (grown, (38, 4, 9))):
        assert [tuple(r)[1:] for r in incoming.upsert_route_totals(spark, folder, state).collect()] == [want]


def test_loads_keep_one_default_folder(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "d"), flight_lines=lines_frame(spark, [flight()]),
                        incoming_lines=lines_frame(spark, [flight()], file_name="in/1"))
    assert [incoming.append_incoming_to_archive(spark, data).count() for _ in range(2)] == [2, 2]


def test_inventory_repeats_and_directions(spark, tmp_path):
    lines = [HEADER, flight(delay="7"), flight(delay="7"), HEADER, flight(origin="BBB", dest="AAA", delay="-3"), flight(dest="CCC")]
    data = write_tables(spark, str(tmp_path / "d"), flight_lines=lines_frame(spark, lines))
    assert [tuple(r)[2:] for r in deliveries.flight_file_inventory(spark, data).collect()] == [(6, 2, 4, 1, 1)]
    assert [(r["value"], r["copies"], r["first_line_no"]) for r in deliveries.repeated_line_report(spark, data).collect()] == [
        (flight(delay="7"), 2, 2)]
    assert [tuple(r) for r in routes.route_direction_asymmetry(spark, data).collect()] == [("AAA-BBB", 7, -3, 10)]
    joins.release_lookups()
    assert not joins._kept


def test_named_report_has_all_fields_for_unknown_airports(spark, tmp_path):
    airports = spark.createDataFrame([("AAA", "Alpha", None, None, "USA", 1.0, 1.0)], "code string, name string, city string, "
                                     "state string, country string, latitude double, longitude double")
    data = write_tables(spark, str(tmp_path / "d"), flight_lines=lines_frame(spark, [flight()]), airports=airports)
    out = str(tmp_path / "report")
    columns = len(groups.top_delayed_routes_named(spark, data, output_dir=out).columns)
    found = [os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.startswith("part-")]
    assert [len(line.split("\t")) for f in found for line in open(f, encoding="utf-8").read().splitlines()] == [columns]


def test_folder_of_text_files_to_a_report(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    (source / "1.csv").write_text("\n".join([HEADER, flight(delay="-7"), flight(delay="NA")]) + "\n")
    (source / "2.csv").write_text("\r\n".join([flight(origin="BBB", dest="CCC", delay="9"), flight(origin="ZZZ", delay="9")]) + "\r\n")
    routes.folder_to_route_report(spark, str(source), out, 1)
    path = routes.folder_to_route_report(spark, str(source), out, 3)
    (part,) = [f for f in os.listdir(path) if f.startswith("part-")]
    assert open(os.path.join(path, part), "rb").read() == b"BBB-CCC\t9\nZZZ-BBB\t9\nAAA-BBB\t-3\n"
    assert sinks.read_report_lines(spark, out).count() == 3


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_output_may_not_overlap_with_input(spark, tmp_path, scheme):
    source = str(tmp_path / "lines")
    spark.createDataFrame([("a",)], "value string").write.text(source)
    lines = spark.read.text(scheme + source)
    with pytest.raises(ValueError):
        sinks.overwrite_output(lines, source)
    sinks.overwrite_output(lines, scheme + source + "-sibling")


def test_scores_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("A", "B", 1), ("B", "C", 1), ("C", "A", 2), ("A", "C", 3)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError):
        network.importance_rank(edges, max_rounds=2)
