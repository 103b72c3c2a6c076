"""For every site, the place whose earlier climate was most like the climate here today."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.sites import SITE, monthly_values, placed
from thermograph.session import stored

# Grids over the three numbers below: level 0 is one cell, level 1 has edges of WIDEST degrees, each further level half of that.
LEVELS, WIDEST = 14, 64.0
# Distances that differ by less, in degrees, are equal; they differ by rounding alone.
ROUNDING = 1e-9
CELL = ["level", "cx", "cy", "cz"]


def climates(readings: DataFrame, **periods: tuple[int, int]) -> DataFrame:
    """Per usable site and named period: its mean in each calendar month, NULL unless it has all twelve."""
    monthly = monthly_values(readings).withColumn("season", F.col("month") % 12)
    total, year = F.col("value") * F.col("readings"), F.floor(F.col("month") / 12)

    def mean(first: int, last: int) -> Column:
        inside = year.between(first, last)
        return F.try_divide(F.sum(F.when(inside, total)), F.sum(F.when(inside, F.col("readings"))))

    seasons = monthly.groupBy(*SITE, "season").agg(*(mean(*years).alias(name) for name, years in periods.items()))

    def whole(name: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.col(name).isNotNull(), F.struct("season", name))))
        return F.when(F.size(found) == 12, found[name]).alias(name)

    return placed(seasons.groupBy(*SITE).agg(*map(whole, periods)))


def _distance(a: str, b: str) -> Column:
    """Root of the mean squared difference of two climates."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / 12)


def _outline(climate: str) -> list[Column]:
    """Mean, and strength and timing of the yearly cycle: never further apart than the climates themselves."""

    def part(weights: list[float]) -> Column:
        total = sum((F.col(climate)[i] * w for i, w in enumerate(weights)), F.lit(0.0)) / 12
        return F.greatest(F.least(total, F.lit(1e6)), F.lit(-1e6))

    cycle = [2 * math.pi * i / 12 for i in range(12)]
    waves = ([1.0] * 12, [2**0.5 * math.cos(t) for t in cycle], [2**0.5 * math.sin(t) for t in cycle])
    return [part(weights).alias(axis) for axis, weights in zip("xyz", waves)]


def _cells(level: Column) -> list[Column]:
    edge = F.lit(2 * WIDEST) / F.pow(F.lit(2.0), level)
    return [F.when(level == 0, 0).otherwise(F.floor(F.col(axis) / edge)).alias(f"c{axis}") for axis in "xyz"]


def climate_analogues(
    readings: DataFrame, present: tuple[int, int] = (1991, 2020), past: tuple[int, int] = (1951, 1980)
) -> DataFrame:
    """Every site with a ``present`` climate and the other site whose ``past`` climate is nearest, ties included.

    Not all pairs are compared. Three numbers outline a climate. The finest grid
    cell around a site's outline that another site's past climate shares gives a
    first candidate, and its distance bounds the search: only climates whose
    outline lies within it are compared in full.
    """
    sites = climates(readings, now=present, old=past)
    sites = stored(sites.select(F.monotonically_increasing_id().alias("site"), *SITE, "now", "old"), "climates")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")

    def outlined(climate: str) -> DataFrame:
        return sites.where(F.col(climate).isNotNull()).select("site", climate, *_outline(climate))

    past_cells = outlined("old").select("*", levels).select("*", *_cells(F.col("level")))
    samples = past_cells.groupBy(*CELL).agg(F.min("site").alias("low"), F.max("site").alias("high"))
    other = F.when(F.col("low") != F.col("site"), F.col("low")).when(F.col("high") != F.col("site"), F.col("high"))
    seeking = outlined("now")
    first = (
        seeking.select("*", levels)
        .select("site", "level", *_cells(F.col("level")))
        .join(samples, CELL)
        .select("site", "level", other.alias("other"))
        .where("other IS NOT NULL")
        .groupBy("site")
        .agg(F.max_by("other", "level").alias("other"))
    )
    theirs = sites.select(F.col("site").alias("other"), "old")
    bounded = seeking.join(first, "site").join(theirs, "other").withColumn("bound", _distance("now", "old") + ROUNDING)
    # The finest level whose edges are no shorter than the bound.
    level = F.floor(F.log2(F.lit(WIDEST) / F.col("bound"))) + 1
    level = F.greatest(F.least(level, F.lit(LEVELS - 1)), F.lit(0)).cast("int")
    bounded = bounded.select("site", "now", "x", "y", "z", "bound", level.alias("level")).select("*", *_cells(F.col("level")))
    for axis in "xyz":
        around = F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1))
        bounded = bounded.withColumn(f"c{axis}", around)
    candidates = past_cells.select(
        *CELL, F.col("site").alias("analogue"), "old", *(F.col(axis).alias(f"o{axis}") for axis in "xyz")
    )
    apart = F.sqrt(sum(((F.col(axis) - F.col(f"o{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
    compared = (
        bounded.join(candidates, CELL)
        .where((F.col("site") != F.col("analogue")) & (apart <= F.col("bound") + ROUNDING))
        .select("site", "analogue", _distance("now", "old").alias("distance"))
    )
    nearest = F.min("distance").over(Window.partitionBy("site"))
    found = compared.withColumn("nearest", nearest).where(F.col("distance") <= F.col("nearest") + ROUNDING)
    here = sites.select("site", *SITE, _distance("now", "old").alias("own_distance"))
    there = sites.select(F.col("site").alias("analogue"), *(F.col(name).alias(f"analogue_{name}") for name in SITE))
    return found.join(here, "site").join(there, "analogue").select(
        *SITE, *(f"analogue_{name}" for name in SITE), "distance", "own_distance"
    )
