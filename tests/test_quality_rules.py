"""Tie and NULL rules of the quality reports on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import re

from thermograph.operators.quality import (
    conflicting_readings,
    late_readings,
    latest_readings,
    station_gaps,
    year_coverage,
)
from thermograph.schemas import CITY_READINGS

NAN = float("nan")


def _frame(spark, rows):
    # Made-up deliveries for the test: (dt, temp, unc, city, country, loaded_at day).
    return spark.createDataFrame(
        [
            (dt.date(*d), t, u, c, k, "1.00N", "2.00E", dt.datetime(2025, 1, day))
            for d, t, u, c, k, day in rows
        ],
        CITY_READINGS,
    )


def test_late_needs_a_strictly_earlier_load_of_a_newer_month(spark):
    rows = [
        ((2000, 3, 1), 1.0, None, "A", "X", 5),
        ((2000, 1, 1), 1.0, None, "A", "X", 5),  # same load time as March: not late
        ((2000, 2, 1), 1.0, None, "A", "X", 6),  # March loaded earlier: late
        ((2000, 2, 1), 1.0, None, "A", "X", 6),  # a repeat is reported again
        ((1999, 1, 1), 1.0, None, "A", None, 7),  # another station (null country)
        ((2001, 1, 1), 1.0, None, "A", None, 8),
    ]
    got = sorted((r.dt, r.newest_dt_before) for r in late_readings(_frame(spark, rows)).collect())
    assert got == [(dt.date(2000, 2, 1), dt.date(2000, 3, 1))] * 2


def test_latest_delivery_tie_breaks(spark):
    rows = [
        ((2000, 1, 1), 5.0, 0.1, "A", "X", 1),
        ((2000, 1, 1), None, 0.1, "A", "X", 2),  # later NULL hides the value
        ((2000, 2, 1), 1.0, None, "A", "X", 3),
        ((2000, 2, 1), 2.0, None, "A", "X", 3),  # same load: larger temperature wins
        ((2000, 3, 1), 2.0, None, "A", "X", 3),
        ((2000, 3, 1), 2.0, 0.5, "A", "X", 3),  # then larger uncertainty, NULL lowest
        ((2000, 4, 1), 2.0, 0.5, "A", "X", 3),
        ((2000, 4, 1), NAN, 0.1, "A", "X", 3),  # NaN is the largest temperature
        ((2000, 1, 1), 7.0, 0.1, "A", None, 1),  # null country is its own station
    ]
    got = {
        (r.country, r.dt.month): (r.avg_temp, r.avg_temp_uncertainty)
        for r in latest_readings(_frame(spark, rows)).collect()
    }
    assert got[("X", 1)] == (None, 0.10000000149011612)
    assert got[("X", 2)][0] == 2.0
    assert got[("X", 3)] == (2.0, 0.5)
    assert math.isnan(got[("X", 4)][0])
    assert got[(None, 1)][0] == 7.0
    assert len(got) == 5


def test_conflicts_count_nan_as_a_value(spark):
    rows = [
        ((2000, 1, 1), 1.0, None, "A", "X", 1),
        ((2000, 1, 1), 1.0, None, "A", "X", 2),
        ((2000, 1, 1), None, None, "A", "X", 3),
        ((2000, 2, 1), 1.0, None, "A", "X", 1),
        ((2000, 2, 1), NAN, None, "A", "X", 2),
        ((2000, 2, 1), NAN, None, "A", "X", 3),
        ((2000, 3, 1), 1.0, None, "A", "X", 1),
        ((2000, 3, 1), 1.5, None, "A", "X", 2),
    ]
    got = {r.dt.month: r for r in conflicting_readings(_frame(spark, rows)).collect()}
    assert set(got) == {2, 3}
    assert got[2]["values"] == 2 and got[2].low == 1.0 and math.isnan(got[2].high) and got[2].rows == 3
    assert (got[3]["values"], got[3].low, got[3].high, got[3].rows) == (2, 1.0, 1.5, 2)


def _exchanged_keys(df):
    """Keys by which the plan deals rows, without their numbers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)]


def test_coverage_counts_months_within_one_group_a_year(spark):
    rows = [
        ((2000, 1, 1), 1.0, None, "A", "X", 1),
        ((2000, 1, 1), 2.0, None, "A", "X", 2),
        ((2000, 12, 1), NAN, None, "A", "Y", 1),
        ((2000, 5, 1), None, None, "A", "X", 1),
        ((2001, 5, 1), None, None, "A", "X", 1),
    ]
    found = year_coverage(_frame(spark, rows))
    assert _exchanged_keys(found) == ["city, year"]  # months are no groups of their own
    assert sorted(map(tuple, found.collect())) == [("A", 2000, 4, 3, 2), ("A", 2001, 1, 0, 0)]


def test_gaps_within_and_between_years(spark):
    months = [(2000, 1), (2000, 1), (2000, 4), (2002, 4), (2002, 5), (2003, 6)]
    rows = [((y, m, 1), 1.0, None, "A", None, 1) for y, m in months]
    rows += [((2001, 3, 1), None, None, "A", None, 1), ((2010, 1, 1), 1.0, None, "B", None, 1)]
    readings = _frame(spark, rows)

    def found(least):
        return sorted((r.gap_start, r.gap_end, r.missing_months) for r in station_gaps(readings, least).collect())

    between = (dt.date(2000, 5, 1), dt.date(2002, 3, 1), 23)
    assert found(13) == [between]
    assert found(2) == [(dt.date(2000, 2, 1), dt.date(2000, 3, 1), 2), between, (dt.date(2002, 6, 1), dt.date(2003, 5, 1), 12)]
    assert "city, country, latitude, longitude, year" in _exchanged_keys(station_gaps(readings))
