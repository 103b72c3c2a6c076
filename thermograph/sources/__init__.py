"""Readers for the typed reading tables and for raw CSV landing files."""

from thermograph.sources.tables import (
    read_city_lines,
    read_city_readings,
    read_country_lines,
    read_country_readings,
    table_path,
)

__all__ = [
    "read_city_lines",
    "read_city_readings",
    "read_country_lines",
    "read_country_readings",
    "table_path",
]
