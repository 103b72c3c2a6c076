"""Ingest and current readings from the command line."""

from __future__ import annotations

import datetime as dt
import os

from thermograph.__main__ import main
from thermograph.plans.current import CurrentReadings
from thermograph.schemas import CITY_READINGS


def test_ingest_writes_readings_and_quarantine(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up lines for the test, the last one deliberately malformed.
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as file:
        file.write("dt,temp,spread,country\n2000-01-01,1.5,0.1,Norland\n2000-13-01,1.5,0.1,Norland\n")
    out, rejects = os.path.join(scratch, "out"), os.path.join(scratch, "rejects")
    main(["ingest", "country", "--landing", landing, "--out", out, "--quarantine", rejects])
    assert [(r.line_no, r.avg_temp) for r in spark.read.parquet(out).collect()] == [(2, 1.5)]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(rejects).collect()] == [(3, "bad_date")]


def test_current_merges_what_was_loaded_since_the_last_run(spark, scratch):
    def row(temp, loaded):
        loaded = dt.datetime(2024, 1, loaded, tzinfo=dt.timezone.utc)
        return (dt.date(2000, 1, 1), temp, 0.1, "Oslo", "Norway", "59N", "10E", loaded)

    readings, table = os.path.join(scratch, "readings"), os.path.join(scratch, "table")
    # Made-up deliveries of one month: each corrects the one before.
    spark.createDataFrame([row(1.0, 1), row(2.0, 10), row(3.0, 20)], CITY_READINGS).write.parquet(readings)
    for until, temp in (("2024-01-05", 1.0), ("2024-01-10", 1.0), ("2024-01-15", 2.0), ("2024-01-15", 2.0), ("2024-02-01", 3.0)):
        main(["current", "--readings", readings, "--table", table, "--until", until])
        assert [r.avg_temp for r in CurrentReadings(spark, table).read().collect()] == [temp]
