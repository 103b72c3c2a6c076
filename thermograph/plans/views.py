"""Input tables and reports as temporary views, for use from Spark SQL.

    register_views(spark, "/data/climate")
    spark.sql("SELECT * FROM cities_year WHERE city = 'Oslo' ORDER BY year")

Views are lazy: registering them runs nothing, and a query over a view is
planned together with the report behind it, so filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from thermograph.operators import quality
from thermograph.plans import landing_jobs, reports, stations
from thermograph.sources import (
    read_city_lines,
    read_city_readings,
    read_country_lines,
    read_country_readings,
)

INPUTS = {
    "city_readings": read_city_readings,
    "country_readings": read_country_readings,
    "city_lines": read_city_lines,
    "country_lines": read_country_lines,
}

REPORTS = {
    name: getattr(reports, name)
    for name in (
        "cities_year", "cities_century", "cities_whole_period",
        "countries_year", "countries_century", "countries_whole_period",
        "city_country_year", "city_country_century", "city_decade",
        "city_month_climatology", "country_month_climatology",
        "city_year_anomaly", "country_year_anomaly", "city_vs_country_year",
        "country_input_agreement", "country_century_change",
        "warmest_years_per_city", "coldest_years_per_country", "hottest_cities_per_century",
        "city_year_coverage", "conflicting_station_readings",
        "city_name_variants", "orphan_city_countries", "city_record_span", "station_gap_report",
        "late_loaded_readings", "latest_station_readings",
        "city_century_median", "approx_city_century_median", "approx_country_percentiles",
        "approx_distinct_cities_per_country", "city_warming_trend", "country_warming_trend",
        "anomalous_city_readings", "city_temperature_forecast", "city_forecast_backtest", "city_climate_clusters",
    )
}
REPORTS.update(
    {
        "temperature_summary_tables": landing_jobs.temperature_summary_tables,
        "ingest_city_lines": landing_jobs.ingest_city_lines,
        "ingest_country_lines": landing_jobs.ingest_country_lines,
        "malformed_city_lines": landing_jobs.malformed_city_lines,
        "malformed_country_lines": landing_jobs.malformed_country_lines,
        "malformed_line_counts": landing_jobs.malformed_line_counts,
        "landing_file_recall": landing_jobs.landing_file_recall,
        "area_weighted_temperature_index": stations.area_weighted_temperature_index,
        "summary_release_diff": stations.summary_release_diff,
        "city_year_weighted_mean": stations.city_year_weighted_mean,
        # The report writes a work table; a view must not before it is read.
        "duplicate_city_readings": lambda spark, root: quality.duplicate_readings(read_city_readings(spark, root)),
    }
)

# Jobs that write work tables as soon as they are called, so they are no views.
JOBS = {
    "station_neighbour_check": stations.station_neighbour_check,
    "station_record_breaks": stations.station_record_breaks,
    "missing_temperature_infill": stations.missing_temperature_infill,
    "station_month_archive": stations.station_month_archive,
    "homogenised_station_records": stations.homogenised_station_records,
    "regional_heat_events": stations.regional_heat_events,
    "warming_rate_influence": stations.warming_rate_influence,
    "climate_analogues": stations.climate_analogues,
}


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Create or replace a temporary view per input table and report; returns their names."""
    names = []
    for name, read in INPUTS.items():
        read(spark, root).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, job in REPORTS.items():
        job(spark, root).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
