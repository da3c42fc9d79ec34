"""Each job with reference SQL gives the same rows as that SQL run by DuckDB over the same tables.

A job ``foo`` in a plans module is paired with the module constant ``FOO_SQL``.
"""

from __future__ import annotations

import datetime
import importlib
import math
import os
import pkgutil
from decimal import Decimal

import duckdb
import pytest

import aeroagg.plans

TABLES = ("flight_lines", "incoming_lines", "stored_averages", "route_totals", "airports")


def _pairs():
    found = []
    for info in pkgutil.iter_modules(aeroagg.plans.__path__):
        mod = importlib.import_module(f"aeroagg.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append((f"{info.name}.{job.__name__}", job, getattr(mod, name)))
    return sorted(found, key=lambda t: t[0])


PAIRS = _pairs()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_every_plan_module_has_paired_jobs():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, tables, name, job, sql):
    folder, con = tables
    df = job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    got = _rows(tuple(r) for r in df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want
