"""Reports over the typed reading tables of a data folder.

Every function takes ``(spark, root)``: a session and the folder holding
``city_readings.parquet`` and ``country_readings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.functions.periods import century_of
from thermograph.operators import climate, quality
from thermograph.operators.clusters import climate_clusters
from thermograph.operators.forecast import forecast_backtest, monthly_forecast
from thermograph.operators.ranking import top_k_with_ties
from thermograph.operators.summaries import period_stats, summary_tables, union_summary
from thermograph.session import small_tasks, stored
from thermograph.sources import read_city_readings, read_country_readings


def _city(spark, root):
    return read_city_readings(spark, root)


def _country(spark, root):
    return read_country_readings(spark, root)


# --- the six summary tables ------------------------------------------------


def cities_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min monthly temperature per city name and calendar year."""
    return period_stats(_city(spark, root), ["city"], "year")


def cities_century(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per city name and century (year div 100 + 1)."""
    return period_stats(_city(spark, root), ["city"], "century")


def cities_whole_period(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per city name over its whole record."""
    return period_stats(_city(spark, root), ["city"], "whole")


def countries_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per country and calendar year, from country readings."""
    return period_stats(_country(spark, root), ["country"], "year")


def countries_century(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per country and century, from country readings."""
    return period_stats(_country(spark, root), ["country"], "century")


def countries_whole_period(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per country over its whole record, from country readings."""
    return period_stats(_country(spark, root), ["country"], "whole")


def summary_union(spark: SparkSession, root: str) -> DataFrame:
    """The six summary tables from the typed readings, as one frame."""
    return union_summary(summary_tables(_city(spark, root), _country(spark, root)))


# --- other groupings ---------------------------------------------------------


def city_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statistics per city within its country (same-named cities apart)."""
    return period_stats(_city(spark, root), ["city", "country"], "year")


def city_decade(spark: SparkSession, root: str) -> DataFrame:
    """Mean, max and min per city name and decade."""
    return period_stats(_city(spark, root), ["city"], "decade")


def city_month_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile per city and calendar month over the whole record."""
    return climate.month_climatology(_city(spark, root), "city")


# --- anomalies and comparisons ----------------------------------------------


def city_year_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """City-year mean minus the city's whole-record mean."""
    return climate.year_anomaly(_city(spark, root), "city")


def country_year_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Country-year mean minus the country's whole-record mean."""
    return climate.year_anomaly(_country(spark, root), "country")


def city_vs_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Each city's yearly mean against its country's yearly mean."""
    return climate.city_vs_country(_city(spark, root), _country(spark, root))


def country_input_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pooled city readings per country and year against the country readings."""
    return climate.input_agreement(_city(spark, root), _country(spark, root))


def country_century_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each country's mean from one century to the next."""
    return climate.century_change(_country(spark, root), "country")


# --- rankings ------------------------------------------------------------------


def warmest_years_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Each city's three warmest years by yearly mean, ties kept."""
    yearly = period_stats(_city(spark, root), ["city"], "year").select("city", "year", "avgtemp")
    return top_k_with_ties(yearly, ["city"], "avgtemp", 3, descending=True)


def coldest_years_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's three coldest years by yearly mean, ties kept."""
    yearly = period_stats(_country(spark, root), ["country"], "year").select(
        "country", "year", "avgtemp"
    )
    return top_k_with_ties(yearly, ["country"], "avgtemp", 3, descending=False)


def hottest_cities_per_century(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the highest century mean in each century, ties kept."""
    return climate.century_top_cities(_city(spark, root), k=10)


# --- quality reports -----------------------------------------------------------


def city_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per city and year: readings, readings with a temperature, months covered."""
    return quality.year_coverage(_city(spark, root), "city")


def duplicate_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered more than once with identical content."""
    with small_tasks(spark):
        return stored(quality.duplicate_readings(_city(spark, root)), "duplicates")


def conflicting_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """Station months reported with more than one different temperature."""
    return quality.conflicting_readings(_city(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City names differing only by case, surrounding white space or composition."""
    return quality.name_variants(_city(spark, root), "city")


def orphan_city_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries named by city readings that have no country readings."""
    return quality.orphan_countries(_city(spark, root), _country(spark, root))


def city_record_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last month with a value, years covered and missing readings per city."""
    return quality.record_span(_city(spark, root), "city")


def late_loaded_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings loaded after newer months of the same station."""
    return quality.late_readings(_city(spark, root))


def latest_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivery per station and month."""
    return quality.latest_readings(_city(spark, root))


# --- robust and approximate statistics ------------------------------------------


def city_century_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median temperature per city name and century."""
    city = _city(spark, root)
    return climate.exact_median(city.withColumn("century", century_of("dt")), ["city", "century"])


def approx_city_century_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median per city name and century (rank error <= 0.1% of n)."""
    city = _city(spark, root)
    return climate.approx_median(city.withColumn("century", century_of("dt")), ["city", "century"])


def approx_country_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per country over its record."""
    return climate.approx_percentiles(_country(spark, root), ["country"])


def approx_distinct_cities_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct city names per country."""
    return climate.approx_distinct_names(_city(spark, root), "country", "city")


# --- trends ----------------------------------------------------------------------


def city_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares warming rate per city in degrees per century."""
    return climate.warming_trend(_city(spark, root), "city")


def country_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares warming rate per country in degrees per century."""
    return climate.warming_trend(_country(spark, root), "country")


def anomalous_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their station-month mean."""
    return climate.anomalous_readings(_city(spark, root))


# --- models ----------------------------------------------------------------------


def city_temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forecast for each city's next five years: recent normal plus trend."""
    return monthly_forecast(_city(spark, root), horizon=5, base_years=30)


def city_climate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cities grouped by k-means on their twelve-month temperature profile."""
    return climate_clusters(_city(spark, root), k=6)


# --- further groupings -----------------------------------------------------------


def city_country_century(spark: SparkSession, root: str) -> DataFrame:
    """Century statistics per city within its country (same-named cities apart)."""
    return period_stats(_city(spark, root), ["city", "country"], "century")


def country_month_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile per country and calendar month, from country readings."""
    return climate.month_climatology(_country(spark, root), "country")


def station_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than a year without a temperature inside each station's record."""
    return quality.station_gaps(_city(spark, root), min_missing=13)


def city_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per city on its last five years, against the seasonal normal."""
    return forecast_backtest(_city(spark, root), holdout_years=5, base_years=30)
