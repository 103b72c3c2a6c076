"""Forecast, clusters, top-k and approximate statistics against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest

from thermograph.operators.clusters import climate_clusters
from thermograph.operators.forecast import monthly_forecast
from thermograph.operators.ranking import top_k_with_ties


def _readings(spark, rows):
    return spark.createDataFrame(rows, "dt date, avg_temp double, city string")


def _synthetic(seed=3):
    """Made-up monthly readings for the test: three climate families with a trend."""
    rnd = random.Random(seed)
    families = {
        "polar": (-15.0, 12.0),
        "temperate": (10.0, 8.0),
        "tropical": (27.0, 1.5),
    }
    rows = []
    for fam, (mean, amp) in families.items():
        for i in range(5):
            city = f"{fam}-{i}"
            for year in range(1960 + i, 2001):
                for month in range(1, 13):
                    if rnd.random() < 0.05:
                        continue
                    t = mean + amp * math.cos((month - 7) * math.pi / 6) + 0.02 * (year - 1960)
                    t += rnd.uniform(-0.5, 0.5)
                    rows.append((dt.date(year, month, 1), round(t, 3), city))
                    if rnd.random() < 0.02:
                        rows.append((dt.date(year, month, 1), None, city))
    rows.append((dt.date(2000, 1, 1), 5.0, "single-year"))
    return rows


def _forecast_by_hand(rows, months, base_years):
    """Forecasts of cities that have readings of every calendar month in the normal period."""
    df = pd.DataFrame(rows, columns=["dt", "avg_temp", "city"]).dropna()
    df["at"] = [d.year * 12 + d.month - 1 for d in df["dt"]]
    df["month"] = df["at"] % 12
    out = {}
    for city, g in df.groupby("city"):
        m = g.groupby(["at", "month"], as_index=False)["avg_temp"].mean()
        season = g.groupby("month")["avg_temp"].mean()
        x, y = m["at"] / 12, m["avg_temp"] - m["month"].map(season)
        slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum() if len(m) > 1 else 0.0
        last = int(g["at"].max())
        base = g[g["at"] > last - 12 * base_years]
        if base["month"].nunique() < 12:
            continue
        for at in range(last + 1, last + months + 1):
            b = base[base["month"] == at % 12]
            out[(city, dt.date(at // 12, at % 12 + 1, 1))] = b["avg_temp"].mean() + slope * (at - b["at"].mean()) / 12
    return out


def test_forecast_matches_hand_computation(spark):
    rows = _synthetic()
    got = {
        (r.city, r.dt): r.forecast_temp
        for r in monthly_forecast(_readings(spark, rows), horizon=3, base_years=10).collect()
    }
    want = _forecast_by_hand(rows, 36, 10)
    assert got.keys() >= want.keys()
    assert len(got) == 36 * len({city for _, t, city in rows if t is not None})
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6, k


def test_clusters_recover_climate_families(spark):
    rows = [r for r in _synthetic() if r[2] != "single-year"]
    got = {r.city: r.cluster for r in climate_clusters(_readings(spark, rows), k=3).collect()}
    families = {}
    for city, cluster in got.items():
        families.setdefault(city.split("-")[0], set()).add(cluster)
    assert all(len(c) == 1 for c in families.values())
    assert len({next(iter(c)) for c in families.values()}) == 3


def test_bucketed_top_k_equals_plain_rank(spark):
    rnd = random.Random(5)
    # Made-up values with many ties and a few NaN for the test.
    rows = [
        (g, f"item{i}", rnd.choice([1.0, 2.0, 2.0, 3.0, float("nan")] + [rnd.randint(0, 50) / 2]))
        for g in range(3)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "g int, item string, v double")
    for desc in (True, False):
        plain = top_k_with_ties(df, ["g"], "v", 10, descending=desc)
        bucketed = top_k_with_ties(df, ["g"], "v", 10, descending=desc, buckets=16, bucket_on=["item"])
        a = sorted((r.g, r.item, r["rank"]) for r in plain.collect())
        b = sorted((r.g, r.item, r["rank"]) for r in bucketed.collect())
        assert a == b and len(a) >= 30


@pytest.fixture()
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, v, q, slack):
    n = len(values)
    smaller = sum(1 for x in values if _lt(x, v))
    at_most = sum(1 for x in values if not _lt(v, x))
    return smaller <= q * n + slack * n and at_most >= q * n - slack * n


def _lt(a, b):
    if math.isnan(a):
        return False
    if math.isnan(b):
        return True
    return a < b


def test_approx_percentiles_within_rank_error(spark, sf001):
    from thermograph.plans import reports

    got = reports.approx_country_percentiles(spark, sf001).collect()
    df = pd.read_parquet(f"{sf001}/country_readings.parquet").dropna(subset=["avg_temp"])
    for r in got:
        values = df[df["country"] == r.country]["avg_temp"].tolist()
        assert r.readings == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q, 0.01), (r.country, q, v)


def test_approx_median_within_rank_error(spark, sf001):
    from thermograph.plans import reports

    got = reports.approx_city_century_median(spark, sf001).collect()
    df = pd.read_parquet(f"{sf001}/city_readings.parquet").dropna(subset=["avg_temp"])
    df["century"] = [d.year // 100 + 1 for d in df["dt"]]
    groups = {k: g["avg_temp"].tolist() for k, g in df.groupby(["city", "century"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.city, r.century)]
        assert r.readings == len(values)
        assert _rank_ok(values, r.median_temp, 0.5, 0.01), (r.city, r.century)


def test_approx_distinct_cities_within_error(spark, sf001):
    from thermograph.plans import reports

    df = pd.read_parquet(f"{sf001}/city_readings.parquet")
    df = df[df["country"].notna()]
    exact = df.groupby("country")["city"].nunique()
    rows = df.groupby("country").size()
    got = reports.approx_distinct_cities_per_country(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.country]
        assert abs(r.approx_cities - e) <= (1 if e < 20 else 0.05 * e)
        assert r.readings == rows[r.country]


def test_name_variants_on_odd_spellings(spark):
    # Made-up city names for the test: case, trailing space and decomposed accents.
    rows = [
        (dt.date(2000, 1, 1), 1.0, "Ålby"),
        (dt.date(2000, 2, 1), None, "ÅLBY"),
        (dt.date(2000, 3, 1), 2.0, "ÅlbY "),
        (dt.date(2000, 3, 1), 2.0, "Ål by"),
        (dt.date(2000, 4, 1), 3.0, "Solo"),
    ]
    from thermograph.operators.quality import name_variants

    (r,) = name_variants(_readings(spark, rows)).collect()
    assert r.norm_name == "ålby" and r.spellings == 3 and r.readings == 3
    assert list(r.names) == sorted(["Ålby", "ÅLBY", "ÅlbY "])


def test_forecast_beats_plain_climatology_on_held_out_years(spark):
    rows = [r for r in _synthetic(seed=11) if r[2] != "single-year"]
    train = [r for r in rows if r[0].year <= 1995]
    test = pd.DataFrame([r for r in rows if r[0].year > 1995 and r[1] is not None],
                        columns=["dt", "avg_temp", "city"])
    fc = monthly_forecast(_readings(spark, train), horizon=5, base_years=10).toPandas()
    merged = test.merge(fc, on=["city", "dt"])
    assert len(merged) == len(test)
    model_err = (merged["avg_temp"] - merged["forecast_temp"]).abs().mean()
    tr = pd.DataFrame(train, columns=["dt", "avg_temp", "city"]).dropna()
    tr["month"] = [d.month for d in tr["dt"]]
    clim = tr.groupby(["city", "month"])["avg_temp"].mean().rename("clim").reset_index()
    test["month"] = [d.month for d in test["dt"]]
    naive_err = (test.merge(clim, on=["city", "month"]).eval("avg_temp - clim").abs().mean())
    assert model_err < naive_err


def test_backtest_scores_held_out_years_by_hand(spark):
    from thermograph.operators.forecast import forecast_backtest

    rows = [r for r in _synthetic(seed=13) if r[2] != "single-year"]
    got = {r.city: r for r in forecast_backtest(_readings(spark, rows), holdout_years=4, base_years=10).collect()}
    df = pd.DataFrame(rows, columns=["dt", "avg_temp", "city"]).dropna()
    for city, g in df.groupby("city"):
        cut = max(d.year * 12 + d.month for d in g["dt"]) - 48
        train = [r for r in rows if r[2] == city and r[0].year * 12 + r[0].month <= cut]
        held = g[[d.year * 12 + d.month > cut for d in g["dt"]]]
        want = _forecast_by_hand(train, 96, 10)
        errs = [abs(want[(city, d)] - t) for d, t in zip(held["dt"], held["avg_temp"]) if (city, d) in want]
        assert got[city].months == len(errs)
        assert abs(got[city].mae - sum(errs) / len(errs)) < 1e-9
    # With a real trend in the data, the trend term pays off on average.
    assert sum(r.mae for r in got.values()) < sum(r.normal_mae for r in got.values())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_forecast_on_real_readings_matches_hand_computation(spark, data_root, sf):
    from thermograph.plans.reports import city_temperature_forecast

    folder = os.path.join(data_root, sf)
    df = pd.read_parquet(f"{folder}/city_readings.parquet", columns=["dt", "avg_temp", "city"])
    rows = [
        (d, None if t is None or t != t else float(t), c)
        for d, t, c in df.itertuples(index=False)
    ]
    want = _forecast_by_hand(rows, 60, 30)
    got = {(r.city, r.dt): r.forecast_temp for r in city_temperature_forecast(spark, folder).collect()}
    assert got.keys() >= want.keys()
    assert len(got) == 60 * len({city for _, t, city in rows if t is not None})
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6, k


def test_real_cities_sit_in_their_nearest_cluster(spark, data_root):
    import numpy as np

    from thermograph.operators.clusters import fit_climate_clusters
    from thermograph.sources import read_city_readings

    readings = read_city_readings(spark, os.path.join(data_root, "sf0.01"))
    assigned, centres = fit_climate_clusters(readings, k=6)
    centres = np.array(centres)
    rows = assigned.collect()
    assert len(rows) == readings.where("avg_temp IS NOT NULL AND NOT isnan(avg_temp)").select("city").distinct().count()
    for r in rows:
        profile = np.array([r[f"m{m}"] for m in range(1, 13)])
        dist = ((centres - profile) ** 2).sum(axis=1)
        assert dist[r.cluster] <= dist.min() + 1e-9, r.city
        assert abs(r.mean_temp - profile.mean()) < 1e-9


def test_flat_climate_keeps_its_seasons_after_an_unfinished_year(spark):
    def season(m):
        return 10.0 + 7.0 * math.cos((m - 7) * math.pi / 6)

    rows = [(dt.date(y, m, 1), season(m), "Flat") for y in range(2000, 2010) for m in range(1, 13)]
    rows += [(dt.date(2010, 1, 1), season(1), "Flat"), (dt.date(2010, 1, 1), 4.0, "One reading")]
    got = {(r.city, r.dt): r.forecast_temp for r in monthly_forecast(_readings(spark, rows), horizon=1).collect()}
    assert abs(got["Flat", dt.date(2010, 7, 1)] - 17.0) < 1e-9
    assert min(d for c, d in got if c == "Flat") == dt.date(2010, 2, 1)
    assert len(got) == 24 and all(t is not None for t in got.values())
