"""Calendar buckets of a reading date, as 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("year", "century", "decade", "whole")


def year_of(dt: str | Column = "dt") -> Column:
    """Calendar year of the date."""
    return F.year(dt).cast("int")


def century_of(dt: str | Column = "dt") -> Column:
    """Year div 100 + 1: 1899 -> 19, 1900 -> 20, 2000 -> 21."""
    return (F.floor(F.year(dt) / 100) + 1).cast("int")


def century_of_year(year: Column) -> Column:
    """Century of an integer year column, with the rule of :func:`century_of`."""
    return (F.floor(year / 100) + 1).cast("int")


def decade_of(dt: str | Column = "dt") -> Column:
    """Year rounded down to a multiple of ten: 1990..1999 -> 1990."""
    return (F.floor(F.year(dt) / 10) * 10).cast("int")


def month_of(dt: str | Column = "dt") -> Column:
    """Calendar month, 1 to 12."""
    return F.month(dt).cast("int")


def period_of(grain: str, dt: str | Column = "dt") -> Column | None:
    """Bucket column for a grain name; ``None`` for the whole record."""
    if grain == "year":
        return year_of(dt)
    if grain == "century":
        return century_of(dt)
    if grain == "decade":
        return decade_of(dt)
    if grain == "whole":
        return None
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
