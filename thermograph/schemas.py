"""Schemas of the inputs and of the six summary tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CITY_READINGS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_temp_uncertainty", T.FloatType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COUNTRY_READINGS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_temp_uncertainty", T.FloatType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Raw CSV lines as they land: one row per physical line of a landing file.
LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The union of the six summary tables in one frame.
SUMMARY_UNION = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("avgtemp", T.DoubleType()),
        T.StructField("maxtemp", T.DoubleType()),
        T.StructField("mintemp", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class LineLayout:
    """Positional layout of one kind of landing CSV file.

    ``text_fields`` follow the three leading fields (date, temperature,
    uncertainty) in file order; the last of them must be non-empty.
    """

    kind: str
    text_fields: tuple[str, ...]

    @property
    def width(self) -> int:
        return 3 + len(self.text_fields)

    @property
    def header(self) -> str:
        return ",".join(("dt", "avg_temp", "avg_temp_uncertainty") + self.text_fields)


CITY_LAYOUT = LineLayout("city", ("city", "country", "latitude", "longitude"))
COUNTRY_LAYOUT = LineLayout("country", ("country",))

# The six summary tables: name -> (entity column, grain).
SUMMARY_TABLES: dict[str, tuple[str, str]] = {
    "cities_year": ("city", "year"),
    "cities_century": ("city", "century"),
    "cities_whole_period": ("city", "whole"),
    "countries_year": ("country", "year"),
    "countries_century": ("country", "century"),
    "countries_whole_period": ("country", "whole"),
}
