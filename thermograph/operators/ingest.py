"""From raw CSV lines to typed readings, with malformed lines set aside.

Rules, in the order they are applied to each line:

* The header is line 1 of the file that sorts first by name.  Every line equal
  to it, ignoring case, is a header line in every file and is dropped.
* Other lines split on commas; a double-quoted field keeps its commas and
  loses its quotes; nothing is trimmed.  Fields past the layout's width are
  ignored.
* ``short_row``: fewer fields than the layout, or an empty last field
  (blank lines included).
* ``bad_date``: the first field is not a real year-month-day date with a
  4-digit year and 1- or 2-digit month and day.
* ``bad_number``: the temperature or uncertainty is non-empty and neither a
  decimal number nor ``NaN``.

Classification is one narrow projection over the lines plus a scalar
subquery for the header, so it runs in the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.parsing import is_decimal_text, measure_value, parse_reading_date
from thermograph.schemas import CITY_LAYOUT, COUNTRY_LAYOUT, LineLayout

HEADER = "header"
ACCEPTED = "accepted"
SHORT_ROW = "short_row"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (SHORT_ROW, BAD_DATE, BAD_NUMBER)

# Spark's CSV reader treats a backslash as the escape character by default;
# landing files follow RFC 4180, where a quote inside a quoted field is doubled.
_CSV_OPTIONS = {"escape": '"'}


def first_header(lines: DataFrame) -> DataFrame:
    """The header text: line 1 of the first file by name, as one row (NULL without lines)."""
    return lines.where(F.col("line_no") == 1).agg(F.min_by("line", "file_name").alias("header"))


def header_of(lines: DataFrame) -> Column:
    """``first_header`` as a scalar subquery."""
    return first_header(lines).scalar()


def _field_schema(layout: LineLayout) -> str:
    return ", ".join(f"f{i} string" for i in range(layout.width))


def classify_lines(
    lines: DataFrame, layout: LineLayout, header: Column | str | None = None
) -> DataFrame:
    """Tag each line with its class and typed fields.

    Adds ``class`` (``header``, ``accepted`` or a reject reason) and the typed
    columns ``dt_text``, ``dt``, ``avg_temp``, ``avg_temp_uncertainty`` and the layout's text
    fields, which are only meaningful on accepted lines.  ``header`` defaults to
    the first line of the first file; streaming jobs pass the text they keep.
    """
    if header is None:
        header = header_of(lines)
    elif isinstance(header, str):
        header = F.lit(header)
    # The fields come out of a generator so that the CSV split runs once per
    # line: a later filter on the class (or on a typed value) cannot be pushed
    # below a generator, whereas through a plain projection the optimizer
    # would copy the split into every reference of the filter condition.
    fields = F.from_csv(F.col("line"), _field_schema(layout), _CSV_OPTIONS)
    parsed = lines.select(*lines.columns, F.inline(F.array(fields)))
    f = [F.col(f"f{i}") for i in range(layout.width)]
    dt = parse_reading_date(f[0])
    bad_measure = (f[1].isNotNull() & ~is_decimal_text(f[1])) | (
        f[2].isNotNull() & ~is_decimal_text(f[2])
    )
    cls = (
        F.when(F.lower(F.col("line")) == F.lower(header), F.lit(HEADER))
        .when(f[-1].isNull(), F.lit(SHORT_ROW))
        .when(dt.isNull(), F.lit(BAD_DATE))
        .when(bad_measure, F.lit(BAD_NUMBER))
        .otherwise(F.lit(ACCEPTED))
    )
    typed = [
        F.coalesce(f[0], F.lit("")).alias("dt_text"),
        dt.alias("dt"),
        measure_value(f[1], "double").alias("avg_temp"),
        measure_value(f[2], "float").alias("avg_temp_uncertainty"),
    ] + [
        F.coalesce(f[3 + i], F.lit("")).alias(name)
        for i, name in enumerate(layout.text_fields)
    ]
    return parsed.select(*[c for c in lines.columns], cls.alias("class"), *typed)


def accepted_readings(classified: DataFrame, layout: LineLayout) -> DataFrame:
    """Typed readings of accepted lines, keyed by file name and line number."""
    return classified.where(F.col("class") == ACCEPTED).select(
        "file_name",
        "line_no",
        "dt",
        "avg_temp",
        "avg_temp_uncertainty",
        *layout.text_fields,
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Unusable lines with their original text and the first reason that applies."""
    return classified.where(F.col("class").isin(*REJECT_REASONS)).select(
        "file_name", "line_no", "line", F.col("class").alias("reason")
    )


def fail_on_rejects(classified: DataFrame) -> DataFrame:
    """Raise a clear error at the first malformed line instead of dropping it.

    The check sits in a filter so the optimizer cannot prune it away with the
    columns a later step does not need.
    """
    message = F.concat(
        F.lit("malformed line ("),
        F.col("class"),
        F.lit(") at "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("line"),
    )
    ok = F.when(F.col("class").isin(*REJECT_REASONS), F.raise_error(message)).otherwise(
        F.lit(True)
    )
    return classified.where(ok.cast("boolean"))


def parse_lines(
    lines: DataFrame,
    layout: LineLayout,
    on_error: str = "fail",
    header: Column | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed readings and rejected lines from raw lines.

    ``on_error='fail'`` raises on the first malformed line when the readings
    are computed; ``on_error='reject'`` sets such lines aside in the second
    frame with their reason.
    """
    if on_error not in ("fail", "reject"):
        raise ValueError("on_error must be 'fail' or 'reject'")
    classified = classify_lines(lines, layout, header)
    rejects = rejected_lines(classified)
    if on_error == "fail":
        classified = fail_on_rejects(classified)
    return accepted_readings(classified, layout), rejects


def parse_city_lines(lines: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """City readings and rejects from raw city CSV lines."""
    return parse_lines(lines, CITY_LAYOUT, on_error)


def parse_country_lines(
    lines: DataFrame, on_error: str = "reject"
) -> tuple[DataFrame, DataFrame]:
    """Country readings and rejects from raw country CSV lines."""
    return parse_lines(lines, COUNTRY_LAYOUT, on_error)


def line_class_counts(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Per file, the number of lines in each class (header, accepted or a reason)."""
    return (
        classify_lines(lines, layout)
        .groupBy("file_name", "class")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.lit(layout.kind).alias("input"), "file_name", "class", "lines")
    )


__all__ = [
    "ACCEPTED",
    "BAD_DATE",
    "BAD_NUMBER",
    "CITY_LAYOUT",
    "COUNTRY_LAYOUT",
    "HEADER",
    "SHORT_ROW",
    "accepted_readings",
    "classify_lines",
    "fail_on_rejects",
    "header_of",
    "line_class_counts",
    "parse_city_lines",
    "parse_country_lines",
    "parse_lines",
    "rejected_lines",
]
