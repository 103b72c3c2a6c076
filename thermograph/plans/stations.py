"""Jobs over station records: quality control, completion, archive and index.

Every function takes ``(spark, root)``: a session and the folder holding
``city_readings.parquet`` and ``country_readings.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermograph.operators import analogues, archive, area_index, climate, infill, neighbours, releases
from thermograph.session import small_tasks, stored
from thermograph.sources import read_city_readings, read_country_readings


def station_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperatures more than 4 degrees off what the ten nearest sites bear out."""
    return neighbours.odd_months(read_city_readings(spark, root), limit=4.0, count=10)


def station_record_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The year in which each site's record most likely jumped against its ten nearest sites."""
    return neighbours.record_breaks(read_city_readings(spark, root), count=10)


def missing_temperature_infill(spark: SparkSession, root: str) -> DataFrame:
    """An estimate for every missing month of a site's record, and for held-out months to judge them by."""
    return infill.infill(read_city_readings(spark, root))


def area_weighted_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly land temperature against the normals of 1991 to 2020, regions weighing by area."""
    return area_index.area_index(read_city_readings(spark, root))


def station_month_archive(spark: SparkSession, root: str) -> DataFrame:
    """All station months, cleaned and without gaps, written as a table and read back."""
    with small_tasks(spark):
        return stored(archive.station_months(read_city_readings(spark, root)), "station-archive")


def summary_release_diff(
    spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Rows of the six summary tables that readings loaded since the previous release add or revise."""
    return releases.release_changes(read_city_readings(spark, root), read_country_readings(spark, root), since)


def city_year_weighted_mean(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean per city in which precise readings weigh more."""
    return climate.weighted_year_mean(read_city_readings(spark, root))


def homogenised_station_records(spark: SparkSession, root: str) -> DataFrame:
    """Monthly records without the jumps that moves and new instruments left, written as a table and read back."""
    return stored(neighbours.homogenised(read_city_readings(spark, root)), "homogenised-records")


def regional_heat_events(spark: SparkSession, root: str) -> DataFrame:
    """Unusually warm spells, each followed across regions and months as one event."""
    return area_index.heat_events(read_city_readings(spark, root))


def warming_rate_influence(spark: SparkSession, root: str) -> DataFrame:
    """The overall warming rate beside the rate without each site, to see whether it hangs on single ones."""
    return area_index.rate_influence(read_city_readings(spark, root))


def climate_analogues(spark: SparkSession, root: str) -> DataFrame:
    """For each site, the place whose climate of 1951 to 1980 was most like the climate here from 1991 to 2020."""
    return analogues.climate_analogues(read_city_readings(spark, root))
