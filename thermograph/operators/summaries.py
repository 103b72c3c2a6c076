"""Mean, maximum and minimum temperature per place and period.

Semantics shared by every summary:

* readings with a NULL temperature are dropped before grouping, so a group
  with only NULLs gives no row;
* every reading weighs the same and repeats all count, so a century or
  whole-record mean is never a mean of yearly means;
* names match exactly (no trimming, case folding or normalisation);
* Spark's float order applies: NaN is larger than every number, wins ``max``
  and makes the mean NaN;
* nothing is rounded.

All statistics of a grain come from one ``agg`` call, i.e. one partial
aggregate per input partition and one shuffle.  The partial (map-side)
aggregate collapses a hot key to one row per partition before the shuffle,
so a city name holding a large share of the rows does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.periods import century_of_year, period_of, year_of
from thermograph.schemas import SUMMARY_TABLES

STAT_COLUMNS = ("avgtemp", "maxtemp", "mintemp")


def with_temperature(readings: DataFrame, value: str = "avg_temp") -> DataFrame:
    """Readings that carry a temperature (NULLs dropped, NaN kept)."""
    return readings.where(F.col(value).isNotNull())


def period_stats(
    readings: DataFrame,
    keys: list[str] | tuple[str, ...],
    grain: str,
    value: str = "avg_temp",
    date: str = "dt",
) -> DataFrame:
    """``keys`` + period column (named after ``grain``) + avgtemp, maxtemp, mintemp.

    ``grain`` is ``year``, ``century``, ``decade`` or ``whole`` (no period column).
    """
    keys = list(keys)
    period = period_of(grain, date)
    cols = [F.col(k) for k in keys]
    if period is not None:
        cols.append(period.alias(grain))
        keys = keys + [grain]
    return (
        with_temperature(readings, value)
        .select(*cols, F.col(value).alias("_t"))
        .groupBy(*keys)
        .agg(
            F.avg("_t").alias("avgtemp"),
            F.max("_t").alias("maxtemp"),
            F.min("_t").alias("mintemp"),
        )
    )


def yearly_partials(readings: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Per key and year: sum, count, max and min of the non-null temperatures.

    These partials roll up exactly to coarser grains: mean = sum(sum) / sum(n).
    """
    return (
        with_temperature(readings)
        .select(*keys, year_of("dt").alias("year"), "avg_temp")
        .groupBy(*keys, "year")
        .agg(
            F.sum("avg_temp").alias("t_sum"),
            F.count("avg_temp").alias("t_n"),
            F.max("avg_temp").alias("t_max"),
            F.min("avg_temp").alias("t_min"),
        )
    )


def rollup_partials(partials: DataFrame, keys: list[str], grain: str) -> DataFrame:
    """Summary at ``grain`` (year, century or whole) from yearly partials."""
    group = [F.col(k) for k in keys]
    if grain == "year":
        group.append(F.col("year"))
    elif grain == "century":
        group.append(century_of_year(F.col("year")).alias("century"))
    elif grain != "whole":
        raise ValueError(f"cannot roll yearly partials up to {grain!r}")
    return partials.groupBy(*group).agg(
        (F.sum("t_sum") / F.sum("t_n")).alias("avgtemp"),
        F.max("t_max").alias("maxtemp"),
        F.min("t_min").alias("mintemp"),
    )


def summary_tables(city: DataFrame, country: DataFrame) -> dict[str, DataFrame]:
    """The six summary tables from city and country readings.

    Each input is aggregated once to yearly partials; the three grains of
    that input are roll-ups of the same partials.  Within one query plan the
    identical partial-aggregate exchange is reused, and a caller writing the
    tables one by one should persist the partials (see ``persist_partials``).
    """
    partials = {"city": yearly_partials(city, ["city"]), "country": yearly_partials(country, ["country"])}
    return {
        name: rollup_partials(partials[entity], [entity], grain)
        for name, (entity, grain) in SUMMARY_TABLES.items()
    }


def union_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """The six tables as one frame: table_name, name, period, avgtemp, maxtemp, mintemp."""
    parts = []
    for name, (entity, grain) in SUMMARY_TABLES.items():
        df = tables[name]
        period = F.col(grain).cast("int") if grain != "whole" else F.lit(None).cast("int")
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(entity).alias("name"),
                period.alias("period"),
                *STAT_COLUMNS,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_columns(base: DataFrame, stat: DataFrame, keys: list[str]) -> DataFrame:
    """Add the statistic columns of ``stat`` to the rows of ``base`` with the same key."""
    return base.join(stat, on=keys, how="left")
