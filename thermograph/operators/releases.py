"""What a new release of the summary tables changes against the previous one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.periods import century_of_year, year_of
from thermograph.operators.summaries import with_temperature
from thermograph.schemas import SUMMARY_TABLES

_MERGE = {"new_readings": F.sum, "t_sum": F.sum, "t_n": F.sum, "t_max": F.max, "t_min": F.min}
_MERGE |= {f"prev_{name}": merge for name, merge in _MERGE.items() if name.startswith("t_")}


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(merge(name).alias(name) for name, merge in _MERGE.items()))


def release_changes(city: DataFrame, country: DataFrame, since: dt.datetime) -> DataFrame:
    """Every row of the six tables that readings loaded at or after ``since`` add or revise.

    The previous release holds what was loaded before ``since``, a moment with a
    time zone; the new one holds all readings. Both come from one pass over each
    input: yearly sums, counts and extremes, once over all readings and once over
    the earlier ones, which roll up to centuries and whole records.
    """
    if since.tzinfo is None:
        raise ValueError("since needs a time zone")
    before = F.col("loaded_at") < F.lit(since)
    value = F.col("avg_temp")
    parts = []
    for entity, readings in (("city", city), ("country", country)):
        rows = with_temperature(readings).select(
            F.col(entity).alias("name"), year_of("dt").alias("year"),
            F.when(before, 0).otherwise(1).cast("long").alias("new_readings"),
            value.alias("t_sum"), F.lit(1).cast("long").alias("t_n"), value.alias("t_max"), value.alias("t_min"),
            *(F.when(before, value).alias(f"prev_t_{part}") for part in ("sum", "max", "min")),
            F.when(before, 1).otherwise(0).cast("long").alias("prev_t_n"),
        )
        yearly = _merged(rows, "name", "year")
        periods = {"year": F.col("year"), "century": century_of_year(F.col("year")), "whole": F.lit(None).cast("int")}
        tables = [
            F.struct(F.lit(table).alias("table_name"), periods[grain].alias("period"))
            for table, (kind, grain) in SUMMARY_TABLES.items()
            if kind == entity
        ]
        parts.append(_merged(yearly.select("*", F.inline(F.array(*tables))), "table_name", "name", "period"))
    changed = parts[0].unionByName(parts[1]).where("new_readings > 0")
    return changed.select(
        "table_name", "name", "period",
        F.when(F.col("prev_t_n") == 0, "added").otherwise("revised").alias("change"),
        "new_readings",
        (F.col("t_sum") / F.col("t_n")).alias("avgtemp"), F.col("t_max").alias("maxtemp"), F.col("t_min").alias("mintemp"),
        F.try_divide("prev_t_sum", "prev_t_n").alias("prev_avgtemp"),
        F.col("prev_t_max").alias("prev_maxtemp"), F.col("prev_t_min").alias("prev_mintemp"),
    )
