"""Record temperatures reported as readings arrive.

A stored table keeps, per station and calendar month, how many readings there
were and their extremes, so a reading is judged without its history. Each
micro-batch is compared with it by one window over all stations, adds its alerts
through a commit log and then updates the table. Both steps are skipped when a
replayed micro-batch has done them, so a stop neither loses nor repeats alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermograph.operators.quality import STATION
from thermograph.operators.sites import finite
from thermograph.sinks.bucketed import BucketedTable
from thermograph.sinks.committed import CommittedAppends

_STATION = "city string, country string, latitude string, longitude string"
ALERTS = (
    f"{_STATION}, dt date, avg_temp double, loaded_at timestamp, "
    "kind string, previous_record double, past_readings bigint"
)
# Per station and calendar month: the latest load time, the readings of that time and all before
# it, each as count, largest and smallest.
PAST = (
    f"{_STATION}, season int, loaded bigint, n bigint, high double, low double, "
    "past_n bigint, past_high double, past_low double"
)
_SEASON = [*STATION, "season"]
_BEGINNING = -(1 << 62)


def judged(readings: DataFrame, known: DataFrame) -> DataFrame:
    """Finite temperatures beside what was loaded strictly before each, and the latest load times.

    ``known`` summarises the readings of earlier micro-batches (see ``latest_summaries``).
    Of each station and calendar month that has new readings, the rows of the
    latest load time are marked ``latest``. Only these and readings beyond all
    earlier ones are returned; rows of ``known`` have no ``avg_temp``.
    """
    value = F.col("avg_temp")
    arrived = readings.where(finite(value)).select(
        *STATION, F.month("dt").alias("season"), F.unix_micros("loaded_at").alias("loaded"),
        F.lit(1).cast("bigint").alias("n"), value.alias("high"), value.alias("low"), "dt", "avg_temp",
    )
    # The two summaries stand before the new readings like two more readings.
    before = known.where("past_n > 0").select(
        *_SEASON, F.lit(_BEGINNING).alias("loaded"), F.col("past_n").alias("n"),
        F.col("past_high").alias("high"), F.col("past_low").alias("low"),
    )
    last = known.select(*_SEASON, "loaded", "n", "high", "low")
    rows = arrived.unionByName(before.unionByName(last), allowMissingColumns=True)
    in_order = Window.partitionBy(*_SEASON).orderBy("loaded")
    past = in_order.rangeBetween(Window.unboundedPreceding, -1)
    season = in_order.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = rows.select(
        "*",
        F.coalesce(F.sum("n").over(past), F.lit(0)).alias("past_n"),
        F.max("high").over(past).alias("past_high"),
        F.min("low").over(past).alias("past_low"),
        ((F.col("loaded") == F.max("loaded").over(season)) & (F.count("avg_temp").over(season) > 0)).alias("latest"),
    )
    return compared.where(F.col("latest") | (value > F.col("past_high")) | (value < F.col("past_low")))


def latest_summaries(rows: DataFrame) -> DataFrame:
    """What later readings are compared with, from the ``latest`` rows of ``judged``."""
    largest = [F.max(name).alias(name) for name in ("loaded", "high", "past_n", "past_high")]
    smallest = [F.min(name).alias(name) for name in ("low", "past_low")]
    return rows.where("latest").groupBy(*_SEASON).agg(F.sum("n").alias("n"), *largest, *smallest)


def record_alerts(rows: DataFrame, least_past: int = 10) -> DataFrame:
    """A row for each reading of ``judged`` that beats all earlier ones of its station and calendar month.

    A reading needs ``least_past`` finite temperatures loaded before it; those
    loaded at the same time don't count. Repeated rows each count, and each give
    an alert. ``kind`` is ``high`` or ``low`` and ``previous_record`` the value
    beaten. Micro-batches must arrive in order of ``loaded_at``; within one, any
    order will do.
    """
    above, below = F.col("avg_temp") > F.col("past_high"), F.col("avg_temp") < F.col("past_low")
    return rows.where((F.col("past_n") >= least_past) & (above | below)).select(
        *STATION, "dt", "avg_temp", F.timestamp_micros("loaded").alias("loaded_at"),
        F.when(above, "high").otherwise("low").alias("kind"),
        F.when(above, F.col("past_high")).otherwise(F.col("past_low")).alias("previous_record"),
        F.col("past_n").alias("past_readings"),
    )


def _replaced(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` with the rows of ``new`` in place of those of the same station and calendar month."""
    same = [stored[name].eqNullSafe(new[name]) for name in _SEASON]
    return stored.join(new, same, "left_anti").unionByName(new)


def start_record_alerts(
    spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over Parquet reading files landing below ``source``; alerts are added to ``out``.

    Each micro-batch takes all files that have arrived. What is known of earlier
    readings is kept in the checkpoint folder.
    """
    alerts = CommittedAppends(spark, out, ALERTS)
    known = BucketedTable(spark, f"{checkpoint.rstrip('/')}/past", _SEASON, PAST)

    def handle(batch: DataFrame, epoch: int) -> None:
        token = f"{epoch:012d}"
        last = known.last_token()
        if last is not None and token <= last:
            return
        rows = judged(batch, known.read()).persist()
        try:
            alerts.append(record_alerts(rows), epoch)
            known.apply(latest_summaries(rows), token, _replaced)
        finally:
            rows.unpersist()

    readings = spark.readStream.schema(schema).parquet(f"{source.rstrip('/')}/*")
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts that the stream has committed."""
    return CommittedAppends(spark, out, ALERTS).read()
