"""Estimates of the monthly temperatures that station records lack.

An estimate is the site's normal for the calendar month, plus a share of what
its neighbours measured above their own normals in that month, plus a share of
how far the climate of all sites lay above normal in the years around it. The
two shares are fitted by least squares over all sites. Every tenth year is held
out of normals, climate and fit, so estimates for those years show the error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators.neighbours import calendar, mean_of, site_series, with_neighbours
from thermograph.operators.sites import SITE, month_start
from thermograph.session import stored

HELD_OUT = 10
_MONTHS = "site long, month int, value double, normal double, near double"


def _normals(grid: np.ndarray, first: int) -> np.ndarray:
    """Mean per record and calendar month over the years that aren't held out."""
    years = (first + np.arange(grid.shape[1])) // 12
    fitted = np.where(years % HELD_OUT == 0, np.nan, grid)
    return np.stack([mean_of(fitted[:, season::12].T) for season in range(12)], axis=1)


def _months(rows: pd.DataFrame) -> pd.DataFrame:
    """Months of a site's record with its value and normal, and what its neighbours were above theirs."""
    rows = pd.concat([rows[rows["neighbour"].isna()], rows[rows["neighbour"].notna()]])
    months = rows["months"].iloc[0]
    first, last = months.min() // 12 * 12, months.max() // 12 * 12 + 11
    # Neighbours' normals need their whole records, the rest only the site's own months.
    start = min(m.min() for m in rows["months"]) // 12 * 12
    whole = calendar(rows, start, max(last, max(m.max() for m in rows["months"]) // 12 * 12 + 11))
    normals = _normals(whole, start)
    grid = whole[:, first - start : last - start + 1]
    above = grid[1:] - np.tile(normals[1:], (1, grid.shape[1] // 12))
    normal = np.where(np.isnan(normals[0]), mean_of(normals[1:]), normals[0])
    found = pd.DataFrame(
        {
            "site": rows["site"].iloc[0], "month": np.arange(first, last + 1), "value": grid[0],
            "normal": np.tile(normal, grid.shape[1] // 12), "near": mean_of(above),
        }
    )
    return found[found["month"].between(months.min(), months.max())]


def _shares(rows: DataFrame) -> tuple[float, float]:
    """Least-squares shares of ``near`` and ``climate`` in what the values are above normal."""
    target = F.col("value") - F.col("normal")
    x, y = F.coalesce("near", F.lit(0.0)), F.coalesce("climate", F.lit(0.0))
    sums = rows.agg(*(F.coalesce(F.sum(a * b), F.lit(0.0)) for a, b in ((x, x), (x, y), (y, y), (x, target), (y, target)))).first()
    near, climate = np.linalg.pinv([[sums[0], sums[1]], [sums[1], sums[2]]]) @ [sums[3], sums[4]]
    return float(near), float(climate)


def infill(readings: DataFrame, count: int = 10, climate_years: int = 5) -> DataFrame:
    """Estimates for months without a value, and for held-out months with one.

    Returns ``latitude``, ``longitude``, ``dt``, ``role`` (``infill`` or
    ``check``), ``avg_temp`` and ``estimate``. Months run from a site's first to
    its last with a value. A site without a normal for a calendar month takes
    its neighbours' mean normal, or else the mean of all fitted values.
    """
    series = site_series(readings)
    months = with_neighbours(series, count).groupBy("site").applyInPandas(_months, _MONTHS)

    def known(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name)).alias(name)

    months = stored(months.select("site", "month", known("value"), known("normal"), known("near")), "site-normals")
    year = F.floor(F.col("month") / 12).cast("int")
    months = months.withColumn("year", year)
    fitted = months.where((F.col("year") % HELD_OUT != 0) & F.col("value").isNotNull())

    around = F.explode(F.sequence(F.col("year") - climate_years, F.col("year") + climate_years))
    yearly = fitted.groupBy("year").agg(F.sum(F.col("value") - F.col("normal")).alias("above"), F.count("normal").alias("n"))
    climate = yearly.select(around.alias("year"), "above", "n").groupBy("year").agg(
        F.try_divide(F.sum("above"), F.sum("n")).alias("climate")
    )
    near, slow = _shares(fitted.join(climate, "year", "left"))
    mean = fitted.agg(F.avg("value")).first()[0] or 0.0

    wanted = months.where(F.col("value").isNull() | (F.col("year") % HELD_OUT == 0)).join(climate, "year", "left")
    estimate = (
        F.coalesce("normal", F.lit(mean))
        + near * F.coalesce("near", F.lit(0.0))
        + slow * F.coalesce("climate", F.lit(0.0))
    )
    return wanted.join(series.select("site", *SITE), "site").select(
        *SITE, month_start("month").alias("dt"),
        F.when(F.col("value").isNull(), "infill").otherwise("check").alias("role"),
        F.col("value").alias("avg_temp"), estimate.alias("estimate"),
    )
