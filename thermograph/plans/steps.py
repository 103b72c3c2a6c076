"""The summary job's individual steps, each runnable on its own.

Each function takes ``(spark, root)`` and returns the DataFrame one step of
the job produces over the tables of a data folder, so a step can be
inspected, tested or reused in another job: reading landing lines, dropping
headers, parsing, date and period columns, the keyed aggregates, and the
single-statistic tables that the full job computes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.periods import century_of, year_of
from thermograph.operators.ingest import HEADER, classify_lines, rejected_lines
from thermograph.operators.summaries import fill_columns, period_stats, with_temperature
from thermograph.schemas import CITY_LAYOUT, COUNTRY_LAYOUT
from thermograph.sources import (
    read_city_lines,
    read_city_readings,
    read_country_lines,
    read_country_readings,
)

# --- reading and cleaning lines -------------------------------------------------


def scan_city_csv(spark: SparkSession, root: str) -> DataFrame:
    """City landing lines as text: file_name, line_no, line."""
    return read_city_lines(spark, root).select("file_name", "line_no", "line")


def scan_country_csv(spark: SparkSession, root: str) -> DataFrame:
    """Country landing lines as text: file_name, line_no, line."""
    return read_country_lines(spark, root).select("file_name", "line_no", "line")


def _both_classified(spark: SparkSession, root: str) -> DataFrame:
    city = classify_lines(read_city_lines(spark, root), CITY_LAYOUT)
    country = classify_lines(read_country_lines(spark, root), COUNTRY_LAYOUT)
    cols = ["file_name", "line_no", "line", "class"]
    return city.select(F.lit("city").alias("input"), *cols).unionByName(
        country.select(F.lit("country").alias("input"), *cols)
    )


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of both inputs with every header line removed (repeats included)."""
    return (
        _both_classified(spark, root)
        .where(F.col("class") != HEADER)
        .select("input", "file_name", "line_no", "line")
    )


def malformed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Unusable lines of both inputs with the first reason that applies."""
    city = rejected_lines(classify_lines(read_city_lines(spark, root), CITY_LAYOUT))
    country = rejected_lines(classify_lines(read_country_lines(spark, root), COUNTRY_LAYOUT))
    return city.select(F.lit("city").alias("input"), "*").unionByName(
        country.select(F.lit("country").alias("input"), "*")
    )


def parse_reading_dates(spark: SparkSession, root: str) -> DataFrame:
    """First field of each non-header city line and the date it denotes (NULL if none)."""
    lines = read_city_lines(spark, root)
    fields = classify_lines(lines, CITY_LAYOUT).where(F.col("class") != HEADER)
    return fields.select("file_name", "line_no", "dt_text", "dt")


def empty_to_null_measures(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and uncertainty of accepted city lines; empty fields become NULL."""
    return (
        classify_lines(read_city_lines(spark, root), CITY_LAYOUT)
        .where(F.col("class") == "accepted")
        .select("file_name", "line_no", "avg_temp", "avg_temp_uncertainty")
    )


# --- readings to keyed rows -------------------------------------------------------------


def drop_null_temps(spark: SparkSession, root: str) -> DataFrame:
    """City readings that carry a temperature."""
    return with_temperature(read_city_readings(spark, root)).select(
        "dt", "avg_temp", "city", "country"
    )


def project_period_keys(spark: SparkSession, root: str) -> DataFrame:
    """City readings with a temperature, keyed by city, year and century."""
    return with_temperature(read_city_readings(spark, root)).select(
        "city", year_of("dt").alias("year"), century_of("dt").alias("century"), "avg_temp"
    )


def reading_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading months of the city readings with their calendar year."""
    return read_city_readings(spark, root).select("dt").distinct().select(
        "dt", year_of("dt").alias("year")
    )


def reading_century(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading months of the city readings with their century."""
    return read_city_readings(spark, root).select("dt").distinct().select(
        "dt", century_of("dt").alias("century")
    )


# --- keyed aggregates -----------------------------------------------------------------------


def grouped_mean_count(spark: SparkSession, root: str) -> DataFrame:
    """Mean and number of non-null temperatures per city and year."""
    return (
        with_temperature(read_city_readings(spark, root))
        .select("city", year_of("dt").alias("year"), "avg_temp")
        .groupBy("city", "year")
        .agg(F.avg("avg_temp").alias("avgtemp"), F.count("avg_temp").alias("readings"))
    )


def grouped_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest non-null temperature per city and year."""
    return _one_stat(read_city_readings(spark, root), "city", "year", "maxtemp")


def grouped_min(spark: SparkSession, root: str) -> DataFrame:
    """Smallest non-null temperature per city and year."""
    return _one_stat(read_city_readings(spark, root), "city", "year", "mintemp")


def _one_stat(readings: DataFrame, entity: str, grain: str, stat: str) -> DataFrame:
    keys = [entity] if grain == "whole" else [entity, grain]
    return period_stats(readings, [entity], grain).select(*keys, stat)


def fill_stat_columns(spark: SparkSession, root: str) -> DataFrame:
    """cities_year built by adding max and min to the mean table by key."""
    city = read_city_readings(spark, root)
    base = _one_stat(city, "city", "year", "avgtemp")
    stats = period_stats(city, ["city"], "year").select("city", "year", "maxtemp", "mintemp")
    return fill_columns(base, stats, ["city", "year"]).select(
        "city", "year", "avgtemp", "maxtemp", "mintemp"
    )


# --- the eighteen single-statistic tables ------------------------------------------


def _city(spark, root):
    return read_city_readings(spark, root)


def _country(spark, root):
    return read_country_readings(spark, root)


def city_year_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city and year."""
    return _one_stat(_city(spark, root), "city", "year", "avgtemp")


def city_year_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per city and year."""
    return _one_stat(_city(spark, root), "city", "year", "maxtemp")


def city_year_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per city and year."""
    return _one_stat(_city(spark, root), "city", "year", "mintemp")


def city_century_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city and century."""
    return _one_stat(_city(spark, root), "city", "century", "avgtemp")


def city_century_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per city and century."""
    return _one_stat(_city(spark, root), "city", "century", "maxtemp")


def city_century_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per city and century."""
    return _one_stat(_city(spark, root), "city", "century", "mintemp")


def city_whole_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city over its whole record."""
    return _one_stat(_city(spark, root), "city", "whole", "avgtemp")


def city_whole_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per city over its whole record."""
    return _one_stat(_city(spark, root), "city", "whole", "maxtemp")


def city_whole_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per city over its whole record."""
    return _one_stat(_city(spark, root), "city", "whole", "mintemp")


def country_year_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per country and year, from country readings."""
    return _one_stat(_country(spark, root), "country", "year", "avgtemp")


def country_year_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per country and year, from country readings."""
    return _one_stat(_country(spark, root), "country", "year", "maxtemp")


def country_year_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per country and year, from country readings."""
    return _one_stat(_country(spark, root), "country", "year", "mintemp")


def country_century_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per country and century, from country readings."""
    return _one_stat(_country(spark, root), "country", "century", "avgtemp")


def country_century_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per country and century, from country readings."""
    return _one_stat(_country(spark, root), "country", "century", "maxtemp")


def country_century_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per country and century, from country readings."""
    return _one_stat(_country(spark, root), "country", "century", "mintemp")


def country_whole_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per country over its whole record, from country readings."""
    return _one_stat(_country(spark, root), "country", "whole", "avgtemp")


def country_whole_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature per country over its whole record, from country readings."""
    return _one_stat(_country(spark, root), "country", "whole", "maxtemp")


def country_whole_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum temperature per country over its whole record, from country readings."""
    return _one_stat(_country(spark, root), "country", "whole", "mintemp")
