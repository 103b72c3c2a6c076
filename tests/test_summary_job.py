"""The whole summary job from landing folders, with the database write captured."""

from __future__ import annotations

import os

import pytest

from thermograph.plans import landing_jobs
from thermograph.sinks import jdbc

from test_golden import CITY_CSV, COUNTRY_CSV, EXPECTED


def _land(scratch, bad_line=None):
    for kind, text in (("city", CITY_CSV), ("country", COUNTRY_CSV)):
        folder = os.path.join(scratch, kind)
        os.makedirs(folder)
        if bad_line and kind == "country":
            text = text + "\n" + bad_line
        with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")


@pytest.fixture()
def captured(monkeypatch):
    calls = []

    def fake_write(tables, url, properties=None, mode="append", **kw):
        calls.append((url, dict(properties or {}), mode, {k: v.collect() for k, v in tables.items()}))

    monkeypatch.setattr(landing_jobs, "write_tables", fake_write)
    return calls


def test_job_writes_the_six_tables(spark, scratch, captured):
    _land(scratch)
    landing_jobs.run_summary_job(
        spark,
        os.path.join(scratch, "city"),
        os.path.join(scratch, "country"),
        url="jdbc:example://db",
        properties={"user": "u"},
        mode="overwrite",
    )
    ((url, props, mode, tables),) = captured
    assert (url, props, mode) == ("jdbc:example://db", {"user": "u"}, "overwrite")
    def order(r):
        return (r[0], r[1], -1 if r[2] is None else r[2])

    got = [
        (name, row[0], None if len(row) == 4 else row[1], *row[-3:])
        for name, rows in tables.items()
        for row in rows
    ]
    assert sorted(got, key=order) == sorted(EXPECTED, key=order)


def test_job_fails_on_malformed_line_by_default(spark, scratch, captured):
    # A deliberately corrupted line, made up for the test.
    _land(scratch, bad_line="2001-02-30,1.0,0.5,Norland")
    with pytest.raises(Exception, match="malformed line"):
        landing_jobs.run_summary_job(
            spark, os.path.join(scratch, "city"), os.path.join(scratch, "country"), url="jdbc:x"
        )


def test_job_quarantines_on_request(spark, scratch, captured):
    _land(scratch, bad_line="2001-02-30,1.0,0.5,Norland")
    quarantine = os.path.join(scratch, "quarantine")
    landing_jobs.run_summary_job(
        spark,
        os.path.join(scratch, "city"),
        os.path.join(scratch, "country"),
        url="jdbc:x",
        on_error="reject",
        quarantine=quarantine,
    )
    (r,) = spark.read.parquet(quarantine).collect()
    assert (r.line, r.reason) == ("2001-02-30,1.0,0.5,Norland", "bad_date")
    assert len(captured) == 1


def test_sink_rejects_unknown_mode(spark):
    with pytest.raises(ValueError):
        jdbc.write_tables({}, "jdbc:x", mode="upsert")


def test_command_line_writes_a_report(spark, data_root, scratch):
    from thermograph.__main__ import main

    out = os.path.join(scratch, "cities_year")
    main(["report", "cities_year", "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_views_answer_sql(spark, data_root):
    from thermograph.plans.views import register_views

    names = register_views(spark, os.path.join(data_root, "sf0.001"), prefix="t_")
    assert "t_cities_year" in names and "t_city_readings" in names
    n = spark.sql("SELECT count(*) FROM t_cities_year WHERE mintemp <= avgtemp AND avgtemp <= maxtemp").first()[0]
    assert n == spark.table("t_cities_year").count() > 0


def test_command_line_summary_takes_credentials_from_environment(spark, scratch, captured, monkeypatch):
    from thermograph.__main__ import main

    _land(scratch)
    # Made-up credentials for the test.
    monkeypatch.setenv("THERMOGRAPH_DB_USER", "reader")
    monkeypatch.setenv("THERMOGRAPH_DB_PASSWORD", "not-a-real-password")
    main([
        "summary", "--city", os.path.join(scratch, "city"), "--country", os.path.join(scratch, "country"),
        "--url", "jdbc:example://db", "--driver", "org.example.Driver", "--mode", "overwrite",
    ])
    ((url, props, mode, tables),) = captured
    assert url == "jdbc:example://db" and mode == "overwrite"
    assert props == {"driver": "org.example.Driver", "user": "reader", "password": "not-a-real-password"}
    assert sorted(tables) == sorted(
        ["cities_year", "cities_century", "cities_whole_period",
         "countries_year", "countries_century", "countries_whole_period"]
    )


def test_a_malformed_country_line_stops_the_job_before_any_write(spark, scratch, monkeypatch):
    # A deliberately corrupted line, made up for the test.
    _land(scratch, bad_line="2000-13-01,1.0,0.1,Norland")
    asked = []
    monkeypatch.setattr(landing_jobs, "write_tables", lambda *a, **k: asked.append(a))
    folders = os.path.join(scratch, "city"), os.path.join(scratch, "country")
    with pytest.raises(Exception, match="malformed line"):
        landing_jobs.run_summary_job(spark, *folders, url="jdbc:example://db")
    with pytest.raises(ValueError, match="quarantine"):
        landing_jobs.run_summary_job(spark, *folders, url="jdbc:example://db", on_error="reject")
    assert not asked


def test_names_get_the_databases_own_text_type_unless_one_is_given():
    options = {}

    class Writer:
        def mode(self, mode):
            return self

        def option(self, name, value):
            options[name] = value
            return self

        def jdbc(self, url, table, properties):
            options["table"] = table

    class Frame:
        write = Writer()

        def repartition(self, n):
            return self

    jdbc.write_tables({"cities_year": Frame()}, "jdbc:example://db")
    assert options == {"batchsize": "10000", "table": "cities_year"}
    jdbc.write_tables({"cities_year": Frame()}, "jdbc:example://db", name_type="TEXT")
    assert options["createTableColumnTypes"] == "city TEXT"
