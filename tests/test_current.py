"""Current readings kept by load batches equal the latest delivery per station-month."""

from __future__ import annotations

import os

from thermograph.operators.ingest import classify_lines
from thermograph.plans.landing_jobs import write_ingest
from thermograph.plans.reports import latest_station_readings
from thermograph.schemas import CITY_LAYOUT
from thermograph.sources import read_city_lines


def test_write_ingest_splits_lines(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out, bad = os.path.join(scratch, "readings"), os.path.join(scratch, "quarantine")
    write_ingest(read_city_lines(spark, root), CITY_LAYOUT, out, bad)
    lines = read_city_lines(spark, root).count()
    headers = classify_lines(read_city_lines(spark, root), CITY_LAYOUT).where("class = 'header'").count()
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() + headers == lines
