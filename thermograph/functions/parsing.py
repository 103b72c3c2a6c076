"""Checks and conversions for text fields of landing CSV lines.

All of them are built-in expressions, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure is a decimal number (optional sign, digits, optional fraction and
# exponent) or the literal NaN; an empty field means a missing value.  \z is
# the very end: $ would also match before a last line terminator.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
NAN_TEXT = "NaN"

# A reading date is year-month-day with a 4-digit year and 1- or 2-digit
# month and day, and nothing else on the field.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number or ``NaN``."""
    return c.rlike(DECIMAL_PATTERN) | (c == F.lit(NAN_TEXT))


def parse_reading_date(c: Column) -> Column:
    """The date written in ``c``, or NULL when it is not a real calendar date.

    The shape is checked first, so trailing text, other separators and
    five-digit years are refused; the cast then refuses month 13 and
    30 February, and the last check year 0.  A cast takes a fraction of the time
    of a parser with a format.
    """
    parsed = c.try_cast("date")
    return F.when(c.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def measure_value(c: Column, type_name: str) -> Column:
    """Numeric value of a measure field; NULL for an empty or missing field."""
    return F.when(c != F.lit(""), c.try_cast(type_name))
