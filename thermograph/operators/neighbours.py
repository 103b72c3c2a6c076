"""What a site measured against what the sites around it measured.

The gap between two sites in a month, less their mean gap in that calendar
month, is what one of them departs from their usual relation. Averaged over a
site's neighbours it shows readings, and whole stretches of a record, that
nothing else in the region bears out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.sites import SITE, month_start, monthly_values, nearest_sites, placed
from thermograph.session import stored

# Yearly differences and scores this close are equal; they differ by rounding alone.
ROUNDING = 1e-9


def site_series(readings: DataFrame) -> DataFrame:
    """One row per usable site: ``site``, its coordinates, and its record as ``months`` and ``values``.

    The record is as long as the calendar allows. The table is written, as every
    site is read again by each of its neighbours.
    """
    record = F.collect_list(F.struct("month", "value")).alias("record")
    sites = placed(monthly_values(readings).groupBy(*SITE).agg(record))
    return stored(
        sites.select(
            F.monotonically_increasing_id().alias("site"), *SITE, "lat", "lon",
            F.col("record.month").alias("months"), F.col("record.value").alias("values"),
        ),
        "site-series",
    )


def with_neighbours(series: DataFrame, count: int) -> DataFrame:
    """Every site's own record (``neighbour`` is NULL) and those of its ``count`` nearest sites."""
    own = series.select("site", F.lit(None).cast("long").alias("neighbour"), "months", "values")
    theirs = nearest_sites(series, count).join(
        series.select(F.col("site").alias("neighbour"), "months", "values"), "neighbour"
    )
    return own.unionByName(theirs)


def calendar(records: pd.DataFrame, first: int, last: int) -> np.ndarray:
    """One row per record, one column per month from ``first`` to ``last``; NaN where it has no value."""
    grid = np.full((len(records), last - first + 1), np.nan)
    for row, months, values in zip(grid, records["months"], records["values"]):
        inside = (months >= first) & (months <= last)
        row[months[inside] - first] = values[inside]
    return grid


def mean_of(grid: np.ndarray) -> np.ndarray:
    """Mean of each column over the rows that have a value; NaN where none has."""
    counts = np.count_nonzero(~np.isnan(grid), axis=0)
    return np.divide(np.nansum(grid, axis=0), counts, out=np.full(counts.shape, np.nan), where=counts > 0)


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    mine = rows["neighbour"].isna()
    own, others = rows[mine], rows[~mine]
    months = own["months"].iloc[0]
    first = months.min() // 12 * 12  # whole years, so that columns twelve apart are one calendar month
    last = months.max() // 12 * 12 + 11
    value = calendar(own, first, last)[0]
    gaps = value - calendar(others, first, last)
    for season in range(12):
        same = gaps[:, season::12]
        same -= mean_of(same.T)[:, None]
    counts = np.count_nonzero(~np.isnan(gaps), axis=0)
    found = np.flatnonzero(counts)
    return pd.DataFrame(
        {
            "site": own["site"].iloc[0], "month": found + first, "value": value[found],
            "difference": mean_of(gaps)[found], "neighbours": counts[found],
        }
    )


def neighbour_differences(series: DataFrame, count: int = 10) -> DataFrame:
    """``site``, ``month``, ``value``, ``difference`` and ``neighbours`` (how many were averaged).

    Only records travel, packed as arrays: one per site and neighbour. A task
    holds one site's at a time.
    """
    return (
        with_neighbours(series, count)
        .groupBy("site")
        .applyInPandas(_differences, "site long, month int, value double, difference double, neighbours int")
    )


def odd_months(readings: DataFrame, limit: float = 4.0, count: int = 10) -> DataFrame:
    """Site months that differ from their ``count`` nearest neighbours by more than ``limit`` degrees."""
    series = site_series(readings)
    odd = neighbour_differences(series, count).where(F.abs("difference") > limit)
    return odd.join(series.select("site", *SITE), "site").select(
        *SITE, month_start("month").alias("dt"), F.col("value").alias("avg_temp"), "difference", "neighbours"
    )


def strongest_breaks(yearly: DataFrame, keys: list[str], least_years: int = 10, least_side: int = 5) -> DataFrame:
    """The split of every series that best tells its years before from those after.

    ``yearly`` has ``keys``, ``year`` and ``difference``. With the mean and the
    standard deviation of a series' n differences, a split after k of them
    scores k and n - k times the squared standardised means of its two sides:
    between 0 and n. The earliest split with the highest score wins. Series of
    fewer than ``least_years`` years, or of equal differences, give no row.
    Returns ``keys``, ``years``, ``break_year``, ``shift`` and ``score``.
    """
    series = Window.partitionBy(*keys)
    ordered = series.orderBy("year")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    d, k, n = F.col("centred"), F.col("k"), F.col("years")
    # Centred on the mean, the sum of the years after a split is the negative sum of those before.
    scored = (
        yearly.withColumns(
            {
                "years": F.count(F.lit(1)).over(series).cast("int"),
                "centred": F.col("difference") - F.avg("difference").over(series),
                "spread": F.max("difference").over(series) - F.min("difference").over(series),
            }
        )
        .where((n >= least_years) & (F.col("spread") > ROUNDING))
        .withColumns({
            "k": (F.row_number().over(ordered) - 1),
            "sum": F.sum(d).over(before),
            "variance": F.avg(d * d).over(series),
        })
        .where((k >= least_side) & (n - k >= least_side))
        .withColumn("score", F.col("sum") ** 2 * (1 / k + 1 / (n - k)) / F.col("variance"))
        .withColumn("best", F.max("score").over(series))
        .where(F.col("score") >= F.col("best") * (1 - ROUNDING))
    )
    pick = F.min(F.struct("year", "k", "sum", "score")).alias("split")
    split = scored.groupBy(*keys, "years").agg(pick).select(*keys, "years", "split.*")
    shift = -F.col("sum") / (n - k) - F.col("sum") / k
    return split.select(
        *keys, "years", F.col("year").alias("break_year"), shift.alias("shift"),
        F.least("score", n.cast("double")).alias("score"),
    )


def yearly_differences(series: DataFrame, count: int = 10) -> DataFrame:
    """``site``, ``year`` and ``difference``: the mean of each year's :func:`neighbour_differences`."""
    year = F.floor(F.col("month") / 12).cast("int")
    monthly = neighbour_differences(series, count)
    return monthly.groupBy("site", year.alias("year")).agg(F.avg("difference").alias("difference"))


def record_breaks(readings: DataFrame, count: int = 10) -> DataFrame:
    """The year in which each site's record most likely jumped against its neighbours."""
    series = site_series(readings)
    return strongest_breaks(yearly_differences(series, count), ["site"]).join(series.select("site", *SITE), "site").select(
        *SITE, "years", "break_year", "shift", "score"
    )


def _best_split(differences: np.ndarray, least_years: int = 10, least_side: int = 5) -> tuple[int, float]:
    """Place and score of the split that :func:`strongest_breaks` finds; a score of 0 without one."""
    n = len(differences)
    if n < least_years or np.ptp(differences) <= ROUNDING:
        return 0, 0.0
    centred = differences - differences.mean()
    k = np.arange(least_side, n - least_side + 1)
    scores = np.cumsum(centred)[k - 1] ** 2 * (1 / k + 1 / (n - k)) / np.mean(centred**2)
    best = int(np.argmax(scores >= scores.max() * (1 - ROUNDING)))
    return int(k[best]), float(scores[best])


def even_runs(differences: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """The parts of a series, in order, that are left once no split scores above ``threshold``."""
    done, todo = [], [(0, len(differences))]
    while todo:
        start, end = todo.pop()
        k, score = _best_split(differences[start:end])
        if score > threshold:
            todo += [(start, start + k), (start + k, end)]
        else:
            done.append((start, end))
    return sorted(done)


def homogenised(readings: DataFrame, threshold: float = 9.0, count: int = 10) -> DataFrame:
    """Every site's monthly record, raised or lowered run by run to the level of its last run.

    Jumps that moves and new instruments left are found against the ``count``
    nearest sites, so what the whole region went through stays. Months before a
    site's first compared year go with its first run; sites that can't be
    compared stay as they are.
    """

    def offsets(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        years, differences = rows["year"].to_numpy(), rows["difference"].to_numpy()
        runs = even_runs(differences, threshold)
        levels = [differences[start:end].mean() for start, end in runs]
        begins = [int(years[start]) for start, _ in runs]
        return pd.DataFrame({"site": [rows["site"].iloc[0]], "begins": [begins], "offsets": [[levels[-1] - x for x in levels]]})

    series = site_series(readings)
    runs = yearly_differences(series, count).groupBy("site").applyInPandas(
        offsets, "site long, begins array<int>, offsets array<double>"
    )
    record = F.inline(F.arrays_zip(F.col("months").alias("month"), F.col("values").alias("avg_temp")))
    months = series.join(runs, "site", "left").select(*SITE, "begins", "offsets", record.alias("month", "avg_temp"))
    begun = F.size(F.filter("begins", lambda begin: begin <= F.floor(F.col("month") / 12)))
    adjustment = F.coalesce(F.element_at("offsets", F.greatest(begun, F.lit(1))), F.lit(0.0))
    return months.select(*SITE, month_start("month").alias("dt"), "avg_temp", adjustment.alias("adjustment")).withColumn(
        "adjusted", F.col("avg_temp") + F.col("adjustment")
    )
