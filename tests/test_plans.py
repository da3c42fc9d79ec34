"""Plan shapes: what Spark will run, checked before any data is large."""

from __future__ import annotations

import contextlib
import io

from aeroagg.plans import deliveries, routes
from aeroagg.plans.routes import top_delayed_routes_of
from tests.builders import HEADER, flight, lines_frame, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_one_shuffle_and_a_bounded_top_k(spark, tmp_path):
    path = str(tmp_path / "lines")
    lines_frame(spark, [HEADER] + [flight(origin=f"O{i % 5}", delay=str(i)) for i in range(50)]) \
        .repartition(4).write.parquet(path)
    lines = spark.read.parquet(path)
    plan = top_delayed_routes_of(lines).select("route", "avg_delay")._jdf.queryExecution() \
        .optimizedPlan().toString()
    physical = _plan(top_delayed_routes_of(lines))
    assert physical.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in physical
    assert "EvalPython" not in physical and "PythonUDF" not in plan
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        top_delayed_routes_of(lines).explain("formatted")
    formatted = out.getvalue()
    assert "ReadSchema: struct<value:string>" in formatted
    assert "StringContains(value,Year,Month)" in formatted


def test_each_line_is_split_once(spark):
    lines = lines_frame(spark, [flight()])
    physical = _plan(top_delayed_routes_of(lines).select("route"))
    assert physical.count("split(") <= 2


def test_archive_is_scanned_once_and_no_line_text_is_shuffled(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "d"), flight_lines=lines_frame(spark, [flight(), flight(origin="BBB", dest="AAA")]))
    assert _plan(routes.route_direction_asymmetry(spark, data)).count("FileScan") == 1
    for line in _plan(deliveries.flight_file_inventory(spark, data)).splitlines():
        assert "hashpartitioning" not in line or "value" not in line
