"""Yearly statistics per place maintained from a stream of readings.

A stateful streaming aggregation keeps, per place and year, the partials
(sum, count, max, min) in Spark's state store, checkpointed with the stream's
progress.  No watermark is set: a reading of any age still updates its year,
and state grows only with the number of place-years, which the calendar
bounds.  Each micro-batch emits the updated rows of the keys it touched
(update mode), and the sink replaces those keys in a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph.functions.periods import year_of
from thermograph.streaming.landing import BYTES_PER_BATCH
from thermograph.streaming.store import KeyedTable


def yearly_stats(readings: DataFrame, entity: str) -> DataFrame:
    """Streaming (or batch) aggregation: place, year, avgtemp, maxtemp, mintemp."""
    return (
        readings.where(F.col("avg_temp").isNotNull())
        .select(entity, year_of("dt").alias("year"), "avg_temp")
        .groupBy(entity, "year")
        .agg(
            F.avg("avg_temp").alias("avgtemp"),
            F.max("avg_temp").alias("maxtemp"),
            F.min("avg_temp").alias("mintemp"),
        )
    )


def yearly_schema(entity: str) -> str:
    """Schema of the table the stream maintains."""
    return f"{entity} string, year int, avgtemp double, maxtemp double, mintemp double"


def start_yearly_stream(
    spark: SparkSession,
    source: str,
    schema,
    entity: str,
    table_folder: str,
    checkpoint: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet reading files landing in ``source``.

    Files are taken oldest first, ``bytes_per_batch`` in all per micro-batch.  The
    updated rows of each micro-batch replace their keys in the table at
    ``table_folder``; a replayed micro-batch rewrites the same rows, so the
    table is exact after a restart.
    """
    readings = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{source.rstrip('/')}/*")
    )
    table = KeyedTable(spark, table_folder, [entity, "year"], yearly_schema(entity))
    writer = (
        yearly_stats(readings, entity)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.upsert_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
