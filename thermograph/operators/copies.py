"""Stations that carry long stretches of another station's record, perhaps shifted in time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators.sites import SITE, finite, month_index, month_start, placed
from thermograph.session import stored


def _latest_records(readings: DataFrame) -> DataFrame:
    """Per usable site: its months in order, each with the value loaded last."""
    latest = F.max(F.struct("loaded_at", F.col("avg_temp") + 0.0))["col2"].alias("value")  # -0.0 becomes 0.0
    monthly = readings.where(finite(F.col("avg_temp"))).groupBy(*SITE, month_index().alias("month")).agg(latest)
    sites = placed(monthly.groupBy(*SITE).agg(F.array_sort(F.collect_list(F.struct("month", "value"))).alias("record")))
    return sites.select(
        F.monotonically_increasing_id().alias("site"), *SITE,
        F.col("record.month").alias("months"), F.col("record.value").alias("values"),
    )


def _stretches(least: int):
    """How often, how long, and from when to when two records agree at a lag."""

    def agreement(months, values, copy_months, copy_values, lag: int) -> dict | None:
        common, here, there = np.intersect1d(months + lag, copy_months, assume_unique=True, return_indices=True)
        same = values[here] == copy_values[there]
        common, here = common[same] - lag, here[same]
        edges = np.flatnonzero(np.diff(common) != 1) + 1
        runs = [r for r in np.split(np.arange(len(common)), edges) if len(r) >= least and np.ptp(values[here[r]]) > 0]
        if not runs:
            return None
        first, last = int(common[runs[0][0]]), int(common[runs[-1][-1]])
        return {"stretches": len(runs), "months": sum(map(len, runs)), "first": first, "last": last}

    @F.pandas_udf("stretches long, months long, first int, last int")
    def stretches(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series, lag: pd.Series) -> pd.DataFrame:
        found = [agreement(*row) or {} for row in zip(a, b, c, d, lag)]
        return pd.DataFrame(found, columns=["stretches", "months", "first", "last"]).astype("Int64")

    return stretches


def record_copies(readings: DataFrame, least: int = 24) -> DataFrame:
    """Pairs of sites and lags at which ``least`` or more consecutive months have the same values.

    Every run of ``least`` months has a digest, and equal digests name the pairs
    and lags to compare month by month, so only sites that share a stretch ever
    meet. Runs of one repeated value are no evidence and get no digest; a longer
    stretch in which the value changes has other runs that do.
    """
    records = stored(_latest_records(readings), "records")
    starts = F.when(F.size("months") >= least, F.sequence(F.lit(1), F.size("months") - least + 1))
    runs = records.select("site", "months", "values", F.explode(starts).alias("at")).select(
        "site", F.element_at("months", F.col("at")).alias("month"),
        F.element_at("months", F.col("at") + least - 1).alias("end"), F.slice("values", F.col("at"), least).alias("run"),
    )
    runs = runs.where((F.col("end") - F.col("month") == least - 1) & (F.array_min("run") < F.array_max("run")))
    runs = runs.select("site", "month", F.xxhash64("run").alias("digest"))
    shared = runs.groupBy("digest").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("digest")
    runs = stored(runs.join(shared, "digest"), "shared-runs")
    sites = records.select("site", F.struct(*SITE).alias("name"), "months", "values")
    lag = F.col("copy_month") - F.col("month")
    pairs = (
        runs.join(runs.toDF("digest", "copy", "copy_month"), "digest")
        .where((F.col("site") != F.col("copy")) & (lag >= 0))
        .select("site", "copy", lag.alias("lag"))
        .distinct()
    )
    compared = pairs.join(sites, "site").join(sites.toDF("copy", "copy_name", "copy_months", "copy_values"), "copy")
    compared = compared.where((F.col("lag") > 0) | (F.col("name") < F.col("copy_name")))
    found = compared.withColumn("found", _stretches(least)("months", "values", "copy_months", "copy_values", "lag"))
    found = found.select("name.*", "copy_name", "lag", "found.*").where("stretches > 0")
    return found.select(
        *SITE, *(F.col(f"copy_name.{name}").alias(f"copy_{name}") for name in SITE), F.col("lag").cast("int"),
        "stretches", "months", month_start("first").alias("first_dt"), month_start("last").alias("last_dt"),
    )
