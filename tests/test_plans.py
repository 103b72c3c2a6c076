"""Plan shapes the jobs rely on at scale, read from the physical plans."""

from __future__ import annotations

import os

import pytest

from thermograph.plans import landing_jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "job", ["cities_year", "cities_century", "cities_whole_period", "countries_year", "city_decade"]
)
def test_single_grain_summary_has_one_exchange_and_pruned_scan(spark, folder, job):
    df = getattr(reports, job)(spark, folder)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(avg_temp)]" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_line_parsing_splits_each_line_once(spark, folder):
    plan = _plan(landing_jobs.ingest_city_lines(spark, folder))
    assert plan.count("from_csv(") == 1
    assert "Generate inline(array(from_csv(" in plan


def test_full_job_scans_each_input_once(spark, folder):
    df = landing_jobs.temperature_summary_tables(spark, folder)
    df.collect()
    plan = _plan(df)
    # Two inputs, three grains each: the yearly exchange of each input is
    # computed once and reused by the two coarser grains.
    assert plan.count("ReusedExchange") >= 4


@pytest.mark.parametrize(
    "job",
    [
        "late_loaded_readings",
        "anomalous_city_readings",
        "city_vs_country_year",
        "country_input_agreement",
        "country_century_change",
        "orphan_city_countries",
        "city_temperature_forecast",
    ],
)
def test_joins_are_equi_joins(spark, folder, job):
    df = getattr(reports, job)(spark, folder)
    df.collect()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert any(j in plan for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
