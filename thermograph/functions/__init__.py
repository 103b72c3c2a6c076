"""Column expressions shared by the jobs: calendar buckets and text checks."""

from thermograph.functions.periods import century_of, decade_of, month_of, period_of, year_of
from thermograph.functions.parsing import is_decimal_text, parse_reading_date

__all__ = [
    "century_of",
    "decade_of",
    "is_decimal_text",
    "month_of",
    "parse_reading_date",
    "period_of",
    "year_of",
]
