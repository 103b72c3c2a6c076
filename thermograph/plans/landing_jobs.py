"""Jobs over raw CSV lines: ingest, validation reports and the whole summary job.

The ``(spark, root)`` functions read the line tables ``city_lines.parquet``
and ``country_lines.parquet`` (one row per physical line, as landed).  The
``run_summary_job`` entry point reads CSV landing folders directly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from thermograph.operators.ingest import (
    accepted_readings,
    classify_lines,
    line_class_counts,
    parse_lines,
    rejected_lines,
)
from thermograph.operators.recall import file_recall
from thermograph.operators.summaries import (
    rollup_partials,
    union_summary,
    yearly_partials,
)
from thermograph.schemas import CITY_LAYOUT, COUNTRY_LAYOUT, SUMMARY_TABLES
from thermograph.sinks.jdbc import write_tables
from thermograph.sources import read_city_lines, read_country_lines, read_landing_lines


def ingest_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed city readings from raw city lines; malformed lines are set aside."""
    readings, _ = parse_lines(read_city_lines(spark, root), CITY_LAYOUT, on_error="reject")
    return readings


def ingest_country_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed country readings from raw country lines; malformed lines are set aside."""
    readings, _ = parse_lines(read_country_lines(spark, root), COUNTRY_LAYOUT, on_error="reject")
    return readings


def malformed_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable city line with the first reason that applies."""
    return rejected_lines(classify_lines(read_city_lines(spark, root), CITY_LAYOUT))


def malformed_country_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable country line with the first reason that applies."""
    return rejected_lines(classify_lines(read_country_lines(spark, root), COUNTRY_LAYOUT))


def malformed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per input and file: lines that were headers, accepted, or rejected per reason."""
    city = line_class_counts(read_city_lines(spark, root), CITY_LAYOUT)
    country = line_class_counts(read_country_lines(spark, root), COUNTRY_LAYOUT)
    return city.unionByName(country)


def write_ingest(
    lines: DataFrame,
    layout,
    readings_folder: str,
    quarantine_folder: str,
    mode: str = "errorifexists",
) -> None:
    """Write typed readings and the quarantine of rejected lines as Parquet.

    The lines are classified once and kept for the two writes.  ``mode`` is
    ``errorifexists`` (default) or ``append``; existing data is never replaced.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be 'errorifexists' or 'append'")
    classified = classify_lines(lines, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted_readings(classified, layout).write.mode(mode).parquet(readings_folder)
        rejected_lines(classified).write.mode(mode).parquet(quarantine_folder)
    finally:
        classified.unpersist()


def summary_partials(
    city_lines: DataFrame, country_lines: DataFrame, on_error: str = "fail"
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Yearly partials of both inputs and the rejected lines of both."""
    city, city_rejects = parse_lines(city_lines, CITY_LAYOUT, on_error)
    country, country_rejects = parse_lines(country_lines, COUNTRY_LAYOUT, on_error)
    partials = {
        "city": yearly_partials(city, ["city"]),
        "country": yearly_partials(country, ["country"]),
    }
    return partials, city_rejects.unionByName(country_rejects)


def tables_from_partials(partials: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six summary tables rolled up from yearly partials."""
    return {
        name: rollup_partials(partials[entity], [entity], grain)
        for name, (entity, grain) in SUMMARY_TABLES.items()
    }


def temperature_summary_tables(spark: SparkSession, root: str) -> DataFrame:
    """Raw city and country lines to the six summary tables, as one frame.

    Malformed lines are set aside rather than failing the job.  Each input is
    scanned and parsed once: the three grains roll up the same yearly
    partials, and Spark reuses that exchange across the union.
    """
    partials, _ = summary_partials(
        read_city_lines(spark, root), read_country_lines(spark, root), on_error="reject"
    )
    return union_summary(tables_from_partials(partials))


def landing_file_recall(spark: SparkSession, root: str) -> DataFrame:
    """For every landing file, what the six tables lose or change if it is withdrawn."""
    return file_recall(ingest_city_lines(spark, root), ingest_country_lines(spark, root))


def run_summary_job(
    spark: SparkSession,
    city_folder: str,
    country_folder: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    on_error: str = "fail",
    quarantine: str | None = None,
) -> dict[str, DataFrame]:
    """The whole job: CSV landing folders to six database tables over JDBC.

    Reads both folders as text with fixed positional layouts, drops header
    lines (repeats inside files included), fails on a malformed line (or,
    with ``on_error='reject'``, writes it to ``quarantine`` as Parquet with its
    reason), and writes one complete row per key to each table.  The yearly
    partials of both inputs are computed and kept before anything is written,
    so a malformed line in either leaves the database as it was.
    """
    if on_error == "reject" and not quarantine:
        raise ValueError("on_error='reject' needs a quarantine folder for the rejected lines")
    partials, rejects = summary_partials(
        read_landing_lines(spark, city_folder),
        read_landing_lines(spark, country_folder),
        on_error=on_error,
    )
    partials = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in partials.items()}
    try:
        for partial in partials.values():
            partial.count()
        if quarantine and on_error == "reject":
            rejects.write.mode("append").parquet(quarantine)
        tables = tables_from_partials(partials)
        write_tables(tables, url, properties, mode=mode)
        return tables
    finally:
        for p in partials.values():
            p.unpersist()
