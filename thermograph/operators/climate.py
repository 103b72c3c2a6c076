"""Climate reports built on the period summaries: seasonal profiles,
anomalies, comparisons between inputs, trends and robust statistics.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.periods import century_of, month_of, year_of
from thermograph.operators.quality import STATION, join_on_station
from thermograph.operators.ranking import top_k_with_ties
from thermograph.operators.summaries import period_stats, with_temperature, yearly_partials



def month_climatology(readings: DataFrame, entity: str = "city") -> DataFrame:
    """Per place and calendar month over all years: mean, max, min and years with data."""
    return (
        with_temperature(readings)
        .select(entity, month_of("dt").alias("month"), year_of("dt").alias("year"), "avg_temp")
        .groupBy(entity, "month")
        .agg(
            F.avg("avg_temp").alias("avgtemp"),
            F.max("avg_temp").alias("maxtemp"),
            F.min("avg_temp").alias("mintemp"),
            F.count_distinct("year").cast("int").alias("years"),
        )
    )


def year_anomaly(readings: DataFrame, entity: str) -> DataFrame:
    """Each place-year mean, the place's whole-record mean and their difference.

    The baseline weighs every reading the same, so it comes from the yearly
    sums and counts summed over the place's years.  A place has at most one
    row per calendar year, so the window over a place is small.
    """
    whole = Window.partitionBy(entity)
    return (
        yearly_partials(readings, [entity])
        .select(
            entity,
            "year",
            (F.col("t_sum") / F.col("t_n")).alias("avgtemp"),
            (F.sum("t_sum").over(whole) / F.sum("t_n").over(whole)).alias("baseline"),
        )
        .withColumn("anomaly", F.col("avgtemp") - F.col("baseline"))
    )


def city_vs_country(city: DataFrame, country: DataFrame) -> DataFrame:
    """Yearly mean of each city within its country beside its country's yearly mean."""
    city_year = period_stats(city, ["city", "country"], "year").select(
        "city", "country", "year", F.col("avgtemp").alias("city_avg")
    )
    country_year = period_stats(country, ["country"], "year").select(
        "country", "year", F.col("avgtemp").alias("country_avg")
    )
    return city_year.join(country_year, ["country", "year"]).select(
        "city",
        "country",
        "year",
        "city_avg",
        "country_avg",
        (F.col("city_avg") - F.col("country_avg")).alias("difference"),
    )


def input_agreement(city: DataFrame, country: DataFrame) -> DataFrame:
    """Pooled city readings per country and year against the country readings."""
    pooled = (
        with_temperature(city)
        .where(F.col("country").isNotNull())
        .select("country", year_of("dt").alias("year"), "city", "avg_temp")
        .groupBy("country", "year")
        .agg(F.avg("avg_temp").alias("city_mean"), F.count_distinct("city").alias("cities"))
    )
    country_year = period_stats(country, ["country"], "year").select(
        "country", "year", F.col("avgtemp").alias("country_mean")
    )
    return pooled.join(country_year, ["country", "year"]).select(
        "country",
        "year",
        "city_mean",
        "cities",
        "country_mean",
        (F.col("city_mean") - F.col("country_mean")).alias("difference"),
    )


def century_change(readings: DataFrame, entity: str = "country") -> DataFrame:
    """Change of a place's century mean from the directly preceding century."""
    centuries = period_stats(readings, [entity], "century").select(entity, "century", "avgtemp")
    prev = centuries.select(
        entity,
        (F.col("century") + 1).alias("century"),
        F.col("avgtemp").alias("prev_avgtemp"),
    )
    return centuries.join(prev, [entity, "century"]).select(
        entity,
        "century",
        "avgtemp",
        "prev_avgtemp",
        (F.col("avgtemp") - F.col("prev_avgtemp")).alias("change"),
    )


def warming_trend(readings: DataFrame, entity: str) -> DataFrame:
    """Least-squares slope of yearly mean on year, in degrees per century.

    Every year weighs the same whatever its number of readings.  Places
    with fewer than two years give no row.
    """
    yearly = period_stats(readings, [entity], "year")
    return (
        yearly.groupBy(entity)
        .agg(
            F.count(F.lit(1)).cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope(F.col("avgtemp"), F.col("year").cast("double")) * 100).alias(
                "slope_per_century"
            ),
        )
        .where(F.col("years") >= 2)
    )


_BIG = 9.0e18


def _value_bin(c: str):
    """Order-preserving integer bin of a double: floor for ordinary values,
    extremes for infinities and huge values, and a bin above all for NaN."""
    v = F.col(c)
    return (
        F.when(F.isnan(v), F.lit(9223372036854775807))
        .when(v >= _BIG, F.lit(9223372036854775806))
        .when(v <= -_BIG, F.lit(-9223372036854775808))
        .otherwise(F.floor(v))
    )


def exact_median(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median of the non-null temperatures per key, with their count.

    Three small steps instead of one sort of a whole group:

    1. readings are counted per distinct value (a map-side combined
       aggregate, so repeats and copies collapse);
    2. those counts are totalled per one-degree bin, and a window over a
       group's bins (about a hundred) finds the at most two bins that hold
       the middle ranks;
    3. only the values of those bins are sorted, with the ranks of the bins
       before them added.

    The largest sort is thus the distinct values of one bin of one group.
    NaN sorts after every number; the median of an even count is the mean of
    the two middle values.
    """
    counts = (
        with_temperature(readings)
        .groupBy(*keys, "avg_temp")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("bin", _value_bin("avg_temp"))
    )
    before = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("cnt").alias("bin_n"))
        .withColumn("before", F.coalesce(F.sum("bin_n").over(before), F.lit(0)))
        .withColumn("n", F.sum("bin_n").over(Window.partitionBy(*keys)))
        .withColumn("lo_k", F.floor((F.col("n") + 1) / 2))
        .withColumn("hi_k", F.floor(F.col("n") / 2) + 1)
    )

    def holds(k: str):
        return (F.col("before") < F.col(k)) & (F.col(k) <= F.col("before") + F.col("bin_n"))

    targets = bins.where(holds("lo_k") | holds("hi_k")).select(
        *keys, "bin", "before", "n", "lo_k", "hi_k"
    )
    upto = Window.partitionBy(*keys, "bin").orderBy("avg_temp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.join(targets, [*keys, "bin"]).withColumn(
        "cum", F.col("before") + F.sum("cnt").over(upto)
    )

    def value_at(k: str):
        hit = (F.col("cum") - F.col("cnt") < F.col(k)) & (F.col(k) <= F.col("cum"))
        return F.max(F.when(hit, F.col("avg_temp")))

    return (
        ranked.groupBy(*keys)
        .agg(value_at("lo_k").alias("lo"), value_at("hi_k").alias("hi"), F.first("n").alias("readings"))
        .select(*keys, ((F.col("lo") + F.col("hi")) / 2).alias("median_temp"), "readings")
    )


_LARGEST = sys.float_info.max


def _nan_last(c: str):
    # The quantile sketch orders plain doubles. NaN ranks last, as it does in
    # Spark's sort order, so it takes the place of infinity, and infinity that
    # of the largest finite double.
    infinity = F.lit(float("inf"))
    return F.when(F.isnan(c), infinity).when(F.col(c) == infinity, F.lit(_LARGEST)).otherwise(F.col(c))


def _nan_back(c):
    return F.when(c == F.lit(float("inf")), F.lit(float("nan"))).when(
        c == F.lit(_LARGEST), F.lit(float("inf"))
    ).otherwise(c)


def approx_quantiles(
    readings: DataFrame, keys: list[str], probs: list[float], accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles per key from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries of partitions, so memory does not grow with group size.  Its
    rank error is at most n / ``accuracy``: 0.1% by default, ten times inside
    a 1% requirement, with a sketch small enough for millions of groups.
    """
    t = with_temperature(readings)
    agg = t.groupBy(*keys).agg(
        F.percentile_approx(_nan_last("avg_temp"), probs, accuracy).alias("q"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg


def approx_median(readings: DataFrame, keys: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate median per key within 1/``accuracy`` of n ranks, with exact count."""
    q = approx_quantiles(readings, keys, [0.5], accuracy)
    return q.select(*keys, _nan_back(F.col("q")[0]).alias("median_temp"), "readings")


def approx_percentiles(readings: DataFrame, keys: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per key, with exact count."""
    q = approx_quantiles(readings, keys, [0.1, 0.5, 0.9], accuracy)
    return q.select(
        *keys,
        *[
            _nan_back(F.col("q")[i]).alias(name)
            for i, name in enumerate(("p10", "p50", "p90"))
        ],
        "readings",
    )


def approx_distinct_names(
    readings: DataFrame,
    group: str = "country",
    name: str = "city",
    rsd: float = 0.01,
    alias: str = "approx_cities",
) -> DataFrame:
    """Approximate distinct names per group (HyperLogLog++) and exact row count.

    The sketch has a fixed size per group and merges across partitions; at
    ``rsd`` = 1% the error stays well inside 5%, and small counts are exact.
    """
    return (
        readings.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.approx_count_distinct(name, rsd).alias(alias),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def anomalous_readings(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their
    station's mean for the same calendar month.

    The mean and deviation per station and calendar month are an ordinary
    aggregate (partial per partition, so even a station holding a large share
    of the rows is reduced before the shuffle); they are joined back to the
    rows, where the adaptive planner broadcasts them when small or splits a
    hot key.
    """
    t = F.col("avg_temp")
    with_month = readings.withColumn("_month", month_of("dt"))
    stats = with_month.groupBy(*STATION, "_month").agg(
        F.avg(t).alias("month_mean"), F.stddev_pop(t).alias("month_std")
    )
    mean, std = F.col("month_mean"), F.col("month_std")
    flagged = (
        t.isNotNull()
        & ~F.isnan(t)
        & ~F.isnan(mean)
        & ~F.isnan(std)
        & (std > 0)
        & (F.abs(t - mean) > F.lit(sigmas) * std)
    )
    return (
        join_on_station(with_month.where(t.isNotNull()), stats, ["_month"])
        .where(flagged)
        .select(
            *STATION,
            "dt",
            "avg_temp",
            "loaded_at",
            "month_mean",
            "month_std",
            ((t - mean) / std).alias("zscore"),
        )
    )


def century_top_cities(readings: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """Century means per city, ranked within each century, top ``k`` with ties."""
    means = (
        with_temperature(readings)
        .select("city", century_of("dt").alias("century"), "avg_temp")
        .groupBy("century", "city")
        .agg(F.avg("avg_temp").alias("avgtemp"), F.count(F.lit(1)).alias("readings"))
    )
    return top_k_with_ties(
        means, ["century"], "avgtemp", k, descending=True, buckets=buckets, bucket_on=["city"]
    ).select("century", "city", "avgtemp", "readings", "rank")


def weighted_year_mean(readings: DataFrame, entity: str = "city") -> DataFrame:
    """Yearly mean weighted by inverse squared uncertainty, and the readings that count.

    Readings without a temperature or without a finite, positive uncertainty are
    left out. Scaling all uncertainties by one factor changes nothing.
    """
    u = F.col("avg_temp_uncertainty").cast("double")
    weight = 1 / (F.col("u") * F.col("u"))
    return (
        readings.where(F.col("avg_temp").isNotNull() & (u > 0) & (u < float("inf")))
        .select(entity, year_of("dt").alias("year"), "avg_temp", u.alias("u"))
        .groupBy(entity, "year")
        .agg((F.sum(F.col("avg_temp") * weight) / F.sum(weight)).alias("avgtemp"), F.count(F.lit(1)).alias("readings"))
    )
