"""Neighbours on the sphere, breaks, estimates and record alerts, against plain versions and planted values."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from thermograph.operators import infill, neighbours, releases, sites
from thermograph.plans import stations
from thermograph.schemas import CITY_READINGS, COUNTRY_READINGS
from thermograph.sinks.bucketed import BucketedTable
from thermograph.streaming import alerts
from thermograph.streaming.alerts import read_alerts, start_record_alerts

UTC = dt.timezone.utc
LOADED = dt.datetime(2025, 1, 1)


def reading(day, value, latitude="10.0N", longitude="20.0E", loaded=LOADED, city="Here", country="Land"):
    return (day, value, 0.5, city, country, latitude, longitude, loaded)


def test_coordinates(spark):
    texts = ["57.05N", "90S", "90.01N", "5E", ".5N", "1.N", "1,5N", "5N\n", " 5N", "-5N", "", None, "007.50S"]
    frame = spark.createDataFrame([(t, "180W") for t in texts], "latitude string, longitude string")
    got = {r.latitude: (r.lat, r.lon) for r in sites.placed(frame).collect()}
    assert got == {"57.05N": (57.05, -180.0), "90S": (-90.0, -180.0), "007.50S": (-7.5, -180.0)}


def nearest(places: np.ndarray, count: int) -> set[tuple[int, int]]:
    lat, lon = np.radians(places).T
    points = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)
    found = set()
    for i, point in enumerate(points):
        far = np.linalg.norm(points - point, axis=1)
        far[i] = np.inf
        last = np.sort(far)[min(count, len(points) - 1) - 1]
        found |= {(i, int(j)) for j in np.flatnonzero(far <= last + 1e-9)}
    return found


@pytest.mark.parametrize("size", [1, 2, 8, 400])
def test_nearest_sites_equal_a_comparison_of_all(spark, size):
    random = np.random.default_rng(size)
    spread = np.c_[np.degrees(np.arcsin(random.uniform(-1, 1, size))), random.uniform(-180, 180, size)]
    if size == 400:
        spread[:150] = [48, 2] + random.normal(0, 0.2, (150, 2))  # a crowded region
        spread[150:170] = np.c_[np.full(20, 89.9), np.arange(20) * 18 - 180]  # around a pole, with ties
        spread[170:190] = np.c_[np.zeros(20), np.where(np.arange(20) % 2, 179.9, -179.9) * 1.0]  # across the date line
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(spread)], "site long, lat double, lon double")
    got = [tuple(r) for r in sites.nearest_sites(frame, 5).collect()]
    assert len(got) == len(set(got))
    assert set(got) == (nearest(spread, 5) if size > 1 else set())


def test_no_comparison_of_all_sites(spark):
    frame = spark.createDataFrame([(1, 1.0, 1.0)], "site long, lat double, lon double")
    plan = sites.nearest_sites(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and all("level" in line for line in plan.split("\n") if "Join Inner" in line)


def test_break_is_found_where_it_was_planted(spark):
    series = [("moved", y, 1.5 if y >= 1990 else 0.0) for y in range(1970, 2000) if y != 1985]
    series += [("even", y, 1.0) for y in range(1970, 2000)] + [("short", y, float(y)) for y in range(1970, 1979)]
    # Equal scores on both sides of the middle: the earlier split counts.
    series += [("twice", 1970 + i, float(5 <= i < 10)) for i in range(15)]
    frame = spark.createDataFrame(series, "name string, year int, difference double")
    got = {r.name: r for r in neighbours.strongest_breaks(frame, ["name"]).collect()}
    assert set(got) == {"moved", "twice"}
    moved = got["moved"]
    assert (moved.years, moved.break_year) == (29, 1990)
    assert moved.shift == pytest.approx(1.5) and moved.score == pytest.approx(29)
    assert (got["twice"].break_year, got["twice"].shift) == (1975, pytest.approx(0.5))


def test_estimates_beat_seasonal_means_on_held_out_years(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = stations.missing_temperature_infill(spark, folder).toPandas()
    assert np.isfinite(got["estimate"]).all()
    month = pd.to_datetime(got["dt"])
    check = got.assign(year=month.dt.year, month=month.dt.month)[got["role"] == "check"]
    assert (check["year"] % 10 == 0).all()
    values = pd.read_parquet(f"{folder}/city_readings.parquet").dropna(subset="avg_temp")
    day = pd.to_datetime(values["dt"])
    site = ["latitude", "longitude"]
    values = values.assign(year=day.dt.year, month=day.dt.month).groupby([*site, "year", "month"])["avg_temp"].mean().reset_index()
    plain = values[values["year"] % 10 != 0].groupby([*site, "month"])["avg_temp"].mean().rename("plain").reset_index()
    check = check.merge(plain, on=[*site, "month"])
    ours, theirs = ((check[name] - check["avg_temp"]).abs().mean() for name in ("estimate", "plain"))
    assert len(check) > 1000 and ours <= 1.02 * theirs


def test_estimates_do_not_see_the_year_they_are_checked_on(spark):
    def estimates(value):
        rows = [reading(dt.date(y, m, 1), float(m + y % 7), lat) for y in range(1995, 2006) for m in (1, 7) for lat in ("10N", "11N", "12N")]
        rows = [(*r[:1], value, *r[2:]) if r[0].year == 2000 and r[5] == "10N" else r for r in rows]
        rows.append(reading(dt.date(2000, 3, 1), value, "10N"))  # a month seen in a held-out year only
        found = infill.infill(spark.createDataFrame(rows, CITY_READINGS)).where("latitude = '10N' AND year(dt) = 2000")
        return {(r.dt, r.role): r.estimate for r in found.collect()}

    first, second = estimates(5.0), estimates(-40.0)
    assert len(first) == 12 and first.keys() == second.keys()
    assert all(first[k] == pytest.approx(second[k], abs=1e-9) for k in first)


def test_estimates_without_neighbours_or_rows(spark):
    rows = [reading(dt.date(2000, 1, 1), 3.0), reading(dt.date(2000, 3, 1), 4.0)]
    got = infill.infill(spark.createDataFrame(rows, CITY_READINGS)).collect()
    assert sorted((r.dt.month, r.role) for r in got) == [(1, "check"), (2, "infill"), (3, "check")]
    assert all(np.isfinite(r.estimate) for r in got)
    empty = spark.createDataFrame([], CITY_READINGS)
    assert infill.infill(empty).count() == neighbours.odd_months(empty).count() == neighbours.record_breaks(empty).count() == 0


def test_release_is_cut_at_an_instant(spark):
    since = dt.datetime(2025, 10, 26, 0, 30, tzinfo=UTC)
    rows = [reading(dt.date(1900, 1, 1), v, loaded=since + dt.timedelta(minutes=m)) for v, m in ((1.0, -1), (5.0, 0), (None, 1))]
    empty = spark.createDataFrame([], COUNTRY_READINGS)
    got = releases.release_changes(spark.createDataFrame(rows, CITY_READINGS), empty, since).collect()
    assert {(r.table_name, r.period) for r in got} == {("cities_year", 1900), ("cities_century", 20), ("cities_whole_period", None)}
    assert {(r.change, r.new_readings, r.avgtemp, r.maxtemp, r.prev_avgtemp, r.prev_maxtemp) for r in got} == {
        ("revised", 1, 3.0, 5.0, 1.0, 1.0)
    }
    with pytest.raises(ValueError):
        releases.release_changes(empty, empty, dt.datetime(2025, 1, 1))


def test_alerts_survive_a_stop_between_equal_load_times(spark, scratch):
    def day(i):
        return LOADED + dt.timedelta(days=i)

    january = [reading(dt.date(1900 + i, 1, 1), float(i % 3), loaded=day(i)) for i in range(10)]
    january += [reading(dt.date(1950, 1, 1), 9.0, loaded=day(20)), reading(dt.date(1950, 1, 1), 9.0, loaded=day(20))]
    # The next file goes on with the same load time: its reading is not compared with those two.
    later = [
        reading(dt.date(1951, 1, 1), 8.0, loaded=day(20)), reading(dt.date(1952, 1, 1), 8.5, loaded=day(21)),
        reading(dt.date(1953, 1, 1), -1.0, loaded=day(22)), reading(dt.date(1953, 7, 1), 99.0, loaded=day(22)),
        reading(dt.date(1954, 1, 1), float("nan"), loaded=day(23)), reading(dt.date(1850, 1, 1), 9.5, loaded=day(24)),
    ]
    for name, rows in (("a", january), ("b", later), (None, None)):
        if name:
            spark.createDataFrame(rows, CITY_READINGS).write.parquet(f"{scratch}/landing/{name}")
        start_record_alerts(spark, f"{scratch}/landing", CITY_READINGS, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = sorted((r.dt.year, r.kind, r.avg_temp, r.previous_record, r.past_readings) for r in read_alerts(spark, f"{scratch}/out").collect())
    assert got == [
        (1850, "high", 9.5, 9.0, 15), (1950, "high", 9.0, 2.0, 10), (1950, "high", 9.0, 2.0, 10),
        (1951, "high", 8.0, 2.0, 10), (1953, "low", -1.0, 0.0, 14),
    ]


def test_readings_of_all_stations_are_judged_in_one_sort(spark):
    readings, past = spark.createDataFrame([], CITY_READINGS), spark.createDataFrame([], alerts.PAST)
    plan = alerts.judged(readings, past)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_alerts_are_not_repeated_after_a_failure_behind_them(spark, scratch, monkeypatch):
    def run():
        start_record_alerts(spark, f"{scratch}/landing", CITY_READINGS, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    def fail(*_):
        raise OSError("disk full")

    # A station without a country, and one more reading in a second file.
    rows = [reading(dt.date(1900 + i, 1, 1), float(i), loaded=LOADED + dt.timedelta(days=i), country=None) for i in range(12)]
    spark.createDataFrame(rows[:11], CITY_READINGS).write.parquet(f"{scratch}/landing/a")
    with monkeypatch.context() as broken:
        broken.setattr(BucketedTable, "apply", fail)
        with pytest.raises(Exception, match="disk full"):
            run()
    run()
    spark.createDataFrame(rows[11:], CITY_READINGS).write.parquet(f"{scratch}/landing/b")
    run()
    got = sorted((r.avg_temp, r.previous_record, r.past_readings) for r in read_alerts(spark, f"{scratch}/out").collect())
    assert got == [(10.0, 9.0, 10), (11.0, 10.0, 11)]
