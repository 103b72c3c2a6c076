"""The six summary tables to a relational database over JDBC.

Spark's JDBC writer sends rows as batched, parameterised inserts from each
partition; names are bound as parameters, never spliced into SQL, so names
with apostrophes or commas are stored unchanged.  The caller supplies the URL,
the driver class and the credentials.

Save modes: ``append`` (default) adds rows, so two runs into the same tables
double them; ``overwrite`` replaces the contents (with ``truncate`` the table
definition is kept), so reruns leave one copy.  JDBC writes are not atomic
across partitions or tables, and a retried task may repeat appended rows; use
``overwrite`` for reruns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from thermograph.schemas import SUMMARY_TABLES

MODES = ("append", "overwrite")


def write_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10000,
    num_partitions: int = 8,
    name_type: str | None = None,
) -> None:
    """Write each summary table to the database table of the same name.

    ``num_partitions`` caps concurrent connections; ``batch_size`` rows go
    in one round trip.  Columns are lower case: the name column, the period
    column where the table has one, then avgtemp, maxtemp, mintemp.  A new
    table gets the database's own text type for names, which holds names of
    any length, unless ``name_type`` gives another.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    props = dict(properties or {})
    for name, df in tables.items():
        writer = (
            # A shuffle, so that the aggregation before it keeps its own width.
            df.repartition(num_partitions)
            .write.mode(mode)
            .option("batchsize", str(batch_size))
        )
        if name_type:
            writer = writer.option("createTableColumnTypes", f"{SUMMARY_TABLES[name][0]} {name_type}")
        if mode == "overwrite":
            writer = writer.option("truncate", "true")
        writer.jdbc(url, name, properties=props)


def read_tables(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the six summary tables back from the database."""
    props = dict(properties or {})
    return {name: spark.read.jdbc(url, name, properties=props) for name in SUMMARY_TABLES}
