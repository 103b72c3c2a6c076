"""What the summary tables lose or change if one landing file turns out wrong and is withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.periods import century_of_year, year_of
from thermograph.operators.summaries import with_temperature
from thermograph.schemas import SUMMARY_TABLES

ROW = ["table_name", "name", "period"]
# Sums leave out what isn't finite and count it instead, as it couldn't be taken out of a sum again.
_COUNTS = ("readings", "nans", "highs", "lows")
_SUMS = ("total", *_COUNTS)


def _mean(total: Column, readings: Column, nans: Column, highs: Column, lows: Column) -> Column:
    """Mean of readings of which some may be NaN or infinite; NULL without any."""
    return (
        F.when(readings == 0, None)
        .when((nans > 0) | ((highs > 0) & (lows > 0)), float("nan"))
        .when(highs > 0, float("inf"))
        .when(lows > 0, float("-inf"))
        .otherwise(F.try_divide(total, readings))
    )


def _by_file(readings: DataFrame, entity: str) -> DataFrame:
    """Sums, counts and extremes per file and row of the tables of ``entity``."""
    value, infinity = F.col("avg_temp"), F.lit(float("inf"))
    odd = {"nans": F.isnan(value), "highs": value == infinity, "lows": value == -infinity}
    rows = with_temperature(readings).select(
        "file_name", F.col(entity).alias("name"), year_of("dt").alias("year"),
        F.when(odd["nans"] | odd["highs"] | odd["lows"], 0.0).otherwise(value).alias("total"),
        F.lit(1).cast("long").alias("readings"), *(test.cast("long").alias(name) for name, test in odd.items()),
        value.alias("high"), value.alias("low"),
    )

    def merged(frame: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _SUMS]
        return frame.groupBy(*keys).agg(*sums, F.max("high").alias("high"), F.min("low").alias("low"))

    periods = {"year": F.col("year"), "century": century_of_year(F.col("year")), "whole": F.lit(None).cast("int")}
    tables = [
        F.struct(F.lit(table).alias("table_name"), periods[grain].alias("period"))
        for table, (kind, grain) in SUMMARY_TABLES.items()
        if kind == entity
    ]
    yearly = merged(rows, "file_name", "name", "year")
    return merged(yearly.select("*", F.inline(F.array(*tables))), "file_name", *ROW)


def file_recall(city: DataFrame, country: DataFrame) -> DataFrame:
    """One row per file and row of a summary table that has temperatures from it.

    ``city`` and ``country`` are accepted readings with their ``file_name``.
    Both figures of a row, with and without the file, come from one aggregate
    per file: means from differences of sums; extremes from the file that holds
    the extreme and the best of all others. No row is computed again per file,
    and no place's files are gathered in one task.
    """
    files = _by_file(city, "city").unionByName(_by_file(country, "country"))
    row = F.struct(*ROW)  # one key that may hold NULLs
    files = files.select(row.alias("row"), "file_name", *_SUMS, "high", "low")
    tables = files.groupBy("row").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _SUMS),
        F.max(F.struct("high", "file_name")).alias("highest"), F.min(F.struct("low", "file_name")).alias("lowest"),
    )
    same = F.col("file_name").eqNullSafe
    second = (
        files.join(tables.select("row", "highest", "lowest"), "row")
        .groupBy("row")
        .agg(
            F.max(F.when(~same(F.col("highest.file_name")), F.col("high"))).alias("next_high"),
            F.min(F.when(~same(F.col("lowest.file_name")), F.col("low"))).alias("next_low"),
        )
    )
    found = files.join(tables.join(second, "row"), "row")
    left = [F.col(f"all_{name}") - F.col(name) for name in _SUMS]
    return found.select(
        "file_name", "row.*",
        F.when(F.col("all_readings") == F.col("readings"), "removed").otherwise("changed").alias("change"), "readings",
        _mean(*(F.col(f"all_{name}") for name in _SUMS)).alias("avgtemp"),
        F.col("highest.high").alias("maxtemp"), F.col("lowest.low").alias("mintemp"),
        _mean(*left).alias("new_avgtemp"),
        F.when(same(F.col("highest.file_name")), F.col("next_high")).otherwise(F.col("highest.high")).alias("new_maxtemp"),
        F.when(same(F.col("lowest.file_name")), F.col("next_low")).otherwise(F.col("lowest.low")).alias("new_mintemp"),
    )
