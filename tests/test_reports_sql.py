"""Every report with reference SQL equals that SQL run on DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from thermograph.plans import reports, stations, steps
from thermograph.plans import sql as reference_sql

from helpers import frames_equal

TABLES = ("city_readings", "country_readings", "city_lines", "country_lines")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", reference_sql.available())
def test_report_matches_reference_sql(spark, folder, duck, name):
    job = next(getattr(module, name) for module in (reports, steps, stations) if hasattr(module, name))
    got = job(spark, folder).toPandas()
    want = duck.execute(reference_sql.load(name)).df()
    frames_equal(got, want)
