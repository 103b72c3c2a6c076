"""Invariants of the summaries on generated readings."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermograph.operators.summaries import period_stats, rollup_partials, yearly_partials

# Made-up readings for the tests: a few names (one only in upper case),
# dates across century boundaries, nulls and repeats.
reading = st.tuples(
    st.sampled_from(["Ålby", "ÅLBY", "Twin", "L'Anse", "Isles, Outer"]),
    st.dates(min_value=dt.date(1895, 1, 1), max_value=dt.date(2005, 12, 1)).map(
        lambda d: d.replace(day=1)
    ),
    st.one_of(st.none(), st.integers(-400, 400).map(lambda i: i / 8)),
)
readings = st.lists(reading, min_size=1, max_size=60)
SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _frame(spark, rows):
    return spark.createDataFrame(
        [(d, t, c, d.isoformat()) for c, d, t in rows],
        "dt date, avg_temp double, city string, tag string",
    )


def _as_dict(df, keys):
    return {tuple(r[k] for k in keys): (r.avgtemp, r.maxtemp, r.mintemp) for r in df.collect()}


@SETTINGS
@given(rows=readings)
def test_rollups_equal_direct_aggregates(spark, rows):
    df = _frame(spark, rows)
    partials = yearly_partials(df, ["city"])
    for grain, keys in (("year", ["city", "year"]), ("century", ["city", "century"]), ("whole", ["city"])):
        direct = _as_dict(period_stats(df, ["city"], grain), keys)
        rolled = _as_dict(rollup_partials(partials, ["city"], grain), keys)
        assert direct.keys() == rolled.keys()
        for k, (avg, mx, mn) in direct.items():
            r_avg, r_max, r_min = rolled[k]
            assert abs(avg - r_avg) < 1e-9 and mx == r_max and mn == r_min
            assert mn <= avg <= mx


def _median_by_hand(values):
    nums = sorted(v for v in values if v == v)
    ordered = nums + [v for v in values if v != v]  # NaN after every number
    n = len(ordered)
    lo, hi = ordered[(n + 1) // 2 - 1], ordered[n // 2]
    return (lo + hi) / 2


# Made-up temperatures for the test: edges of one-degree bins, negatives,
# repeats, infinities and NaN.
temps = st.one_of(
    st.sampled_from([-1.0, -0.5, 0.0, 0.999, 1.0, 2.5, float("inf"), float("-inf"), float("nan")]),
    st.integers(-40, 40).map(lambda i: i / 4),
)


@SETTINGS
@given(groups=st.lists(st.lists(temps, min_size=1, max_size=30), min_size=1, max_size=4))
def test_exact_median_matches_plain_median(spark, groups):
    from thermograph.operators.climate import exact_median

    rows = [(g, t) for g, values in enumerate(groups) for t in values]
    df = spark.createDataFrame(rows, "g int, avg_temp double")
    got = {r.g: (r.median_temp, r.readings) for r in exact_median(df, ["g"]).collect()}
    assert set(got) == set(range(len(groups)))
    for g, values in enumerate(groups):
        want = _median_by_hand(values)
        m, n = got[g]
        assert n == len(values)
        assert (m != m and want != want) or m == want, (values, m, want)
