"""Warm spells, withdrawn files, evened records and copied records, against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

from thermograph.operators import analogues, area_index, copies, neighbours, recall
from thermograph.schemas import CITY_READINGS
from thermograph.sources import read_city_readings

from helpers import same_float

LOADED = dt.datetime(2025, 1, 1)


def reading(year, month, value, latitude="10N", longitude="20E", loaded=LOADED):
    return (dt.date(year, month, 1), value, 0.5, "Here", "Land", latitude, longitude, loaded)


def month(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def events_of(hot: dict) -> set:
    """First month, first cell, cells, cell-months and peak of every group of touching cells."""
    left, events = set(hot), set()
    while left:
        todo, event = [left.pop()], []
        while todo:
            at, row, column = cell = todo.pop()
            event.append(cell)
            beside = {(at, row + i, (column + j + 180) % 360 - 180) for i in (-5, 0, 5) for j in (-5, 0, 5)}
            near = (beside | {(at - 1, row, column), (at + 1, row, column)}) & left
            left -= near
            todo += near
        events.add((*min(event), max(event)[0], len({c[1:] for c in event}), len(event), round(max(map(hot.get, event)), 9)))
    return events


def test_heat_events_equal_a_search_from_cell_to_cell(spark, data_root):
    readings = read_city_readings(spark, os.path.join(data_root, "sf0.01"))
    edge = [reading(y, 1, 20.0 * (y == 2005), lat, lon) for y in range(1991, 2021) for lat, lon in
            (("1N", "179E"), ("1N", "179W"), ("89N", "1E"), ("89S", "1E"), ("6N", "174E"))]
    for frame in (readings, spark.createDataFrame(edge, CITY_READINGS)):
        cells = area_index.cell_anomalies(area_index.site_anomalies(frame)).where("anomaly > 1.5").collect()
        want = events_of({(c["month"], int(c["row"]), int(c["column"])): c["anomaly"] for c in cells})
        got = area_index.heat_events(frame).collect()
        assert want and len(got) == len(want)
        assert want == {
            (month(e.first_dt), e.latitude, e.longitude, month(e.last_dt), e.cells, e.cell_months, round(e.peak, 9)) for e in got
        }
    assert len(got) == 3  # the date line joins, the poles don't


def test_recall_equals_tables_built_without_each_file(spark):
    random = np.random.default_rng(3)
    odd = [float("nan"), float("inf"), float("-inf"), None, -0.0]
    rows = [
        (f"file{random.integers(4)}", dt.date(int(random.choice([1899, 1900, 1950])), 1, 1),
         odd[i % 5] if i % 9 == 0 else float(random.integers(-5, 6)), str(random.choice(["A", "B", "C", ""])))
        for i in range(60)
    ] + [("alone", dt.date(2000, 1, 1), 4.0, "D"), ("empty", dt.date(2000, 1, 1), None, "D")]
    city = spark.createDataFrame(rows, "file_name string, dt date, avg_temp double, city string")
    country = spark.createDataFrame([], "file_name string, dt date, avg_temp double, country string")

    def figures(values):
        """Mean, maximum and minimum with NaN as the largest number."""
        order = sorted(values, key=lambda v: (math.isnan(v), v))
        return (sum(values) / len(values), order[-1], order[0]) if values else (None, None, None)

    want, periods = {}, {"cities_year": lambda d: d.year, "cities_century": lambda d: d.year // 100 + 1, "cities_whole_period": lambda d: None}
    usable = [r for r in rows if r[2] is not None]
    for table, period in periods.items():
        for file, name, at in {(r[0], r[3], period(r[1])) for r in usable}:
            same = [r for r in usable if (r[3], period(r[1])) == (name, at)]
            rest = [r[2] for r in same if r[0] != file]
            change = "changed" if rest else "removed"
            want[file, table, name, at] = (change, len(same) - len(rest), *figures([r[2] for r in same]), *figures(rest))
    got = {tuple(r[:4]): tuple(r[4:]) for r in recall.file_recall(city, country).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][:2] == values[:2]
        assert all(a == b or same_float(a, b) for a, b in zip(got[key][2:], values[2:])), (key, got[key], values)


def test_runs_split_where_the_level_jumps():
    levels = np.repeat([0.0, 2.0, -1.0], [12, 9, 14]) + np.tile([0.05, -0.05], 18)[:35]
    assert neighbours.even_runs(levels, 9.0) == [(0, 12), (12, 21), (21, 35)]
    assert neighbours.even_runs(levels, 35.0) == [(0, 35)]
    assert neighbours.even_runs(np.ones(40), 9.0) == [(0, 40)] and neighbours.even_runs(levels[8:17], 1.0) == [(0, 9)]


def test_best_split_is_the_reported_break(spark):
    random = np.random.default_rng(5)
    series = {str(i): random.normal(0, 1, 10 + i).round(1) for i in range(20)}
    rows = [(name, year, float(v)) for name, values in series.items() for year, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "name string, year int, difference double")
    for found in neighbours.strongest_breaks(frame, ["name"]).collect():
        k, score = neighbours._best_split(series[found["name"]])
        assert k == found.break_year and score == pytest.approx(found.score)


def test_homogenised_records_lose_the_jump(spark):
    rows = [
        reading(y, m, 10.0 + m + y % 3 + (3.0 if place == "10N" and y < 1985 else 0.0), place)
        for y in range(1960, 2010) for m in (1, 7) for place in ("10N", "11N", "12N", "13N")
    ] + [reading(1950, 1, 14.0), reading(1990, 1, 5.0, "bad")]
    got = neighbours.homogenised(spark.createDataFrame(rows, CITY_READINGS)).where("latitude = '10N'").collect()
    assert len(got) == 101
    for row in got:
        assert row.adjustment == pytest.approx(-3.0 if row.dt.year < 1985 else 0.0)
        assert row.adjusted == row.avg_temp + row.adjustment


def test_copied_stretches_equal_a_comparison_of_all(spark):
    random = np.random.default_rng(11)
    records = {f"{i}N": dict(enumerate(random.integers(0, 99, 90).astype(float).tolist(), 24000)) for i in range(4)}
    a, b, c, d = records.values()
    b |= {m + 7: a[m] for m in range(24010, 24040)} | {m + 7: a[m] for m in range(24050, 24074)}
    c |= {m: a[m] for m in range(24000, 24024)} | {m: b[m] for m in range(24060, 24083)}  # the second is a month short
    d |= {m: 1.0 for m in range(24000, 24030)}
    a |= {m: 1.0 for m in range(24084, 24090)}
    del b[24020 + 7]
    want = set()
    for (x, one), (y, two) in itertools.permutations(records.items(), 2):
        for lag in range(90):
            if lag == 0 and x > y:
                continue
            same = [m for m in range(24000, 24090) if m in one and one[m] == two.get(m + lag)]
            runs = [[m for _, m in g] for _, g in itertools.groupby(enumerate(same), lambda p: p[1] - p[0])]
            runs = [r for r in runs if len(r) >= 24 and len({one[m] for m in r}) > 1]
            if runs:
                want.add((x, y, lag, len(runs), sum(map(len, runs)), runs[0][0], runs[-1][-1]))
    rows = [reading(m // 12, m % 12 + 1, v, place) for place, record in records.items() for m, v in record.items()]
    rows += [(*r[:1], -50.0, *r[2:7], LOADED - dt.timedelta(days=1)) for r in rows[:40]]  # replaced by later deliveries
    got = copies.record_copies(spark.createDataFrame(rows, CITY_READINGS)).collect()
    assert len(want) >= 2
    assert want == {(r.latitude, r.copy_latitude, r.lag, r.stretches, r.months, month(r.first_dt), month(r.last_dt)) for r in got}


def test_jobs_on_empty_tables(spark):
    empty = spark.createDataFrame([], CITY_READINGS)
    for job in (area_index.heat_events, area_index.rate_influence, neighbours.homogenised, analogues.climate_analogues, copies.record_copies):
        assert job(empty).collect() == []
