"""Work folders come from the session's shared checkpoint folder."""

from __future__ import annotations

import datetime as dt

import pytest

from thermograph.plans import reports, stations
from thermograph.schemas import CITY_READINGS
from thermograph.session import checkpoint_root, work_folder


def test_work_folders_are_unique_and_below_the_shared_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_folder(spark, "store"), work_folder(spark, "store")
    assert a != b and a.startswith(root + "/store-") and b.startswith(root + "/store-")


@pytest.mark.parametrize("plan, job", [(reports, "duplicate_city_readings"), (stations, "station_month_archive")])
def test_jobs_with_many_groups_give_each_task_a_few_mb(spark, scratch, monkeypatch, plan, job):
    row = {"dt": dt.date(2000, 1, 1), "avg_temp": 1.0, "city": "A", "latitude": "1N", "longitude": "1E"}
    row["loaded_at"] = dt.datetime(2001, 1, 1)
    rows = [tuple(row.get(name) for name in CITY_READINGS.names)] * 2
    spark.createDataFrame(rows, CITY_READINGS).write.parquet(f"{scratch}/city_readings.parquet")
    name, sizes, write = "spark.sql.files.maxPartitionBytes", [], plan.stored

    def watched(frame, purpose):
        sizes.append(spark.conf.get(name))
        return write(frame, purpose)

    monkeypatch.setattr(plan, "stored", watched, raising=False)
    before = spark.conf.get(name)
    assert getattr(plan, job)(spark, scratch).count() == 1
    assert sizes == ["8m"] and spark.conf.get(name) == before
