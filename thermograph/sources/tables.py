"""Typed Parquet tables under a data folder, read with fixed schemas.

Every reader passes an explicit schema, so nothing is inferred and a column
that a job does not select is pruned from the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.schemas import CITY_READINGS, COUNTRY_READINGS, LINES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered monthly reading of a city station."""
    return _read(spark, root, "city_readings", CITY_READINGS)


def read_country_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered monthly reading of a country."""
    return _read(spark, root, "country_readings", COUNTRY_READINGS)


def read_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of city CSV files, one row per physical line."""
    return _read(spark, root, "city_lines", LINES)


def read_country_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of country CSV files, one row per physical line."""
    return _read(spark, root, "country_lines", LINES)
