"""The current readings table: one row per station and month, kept current as
deliveries arrive, so corrections replace earlier values and repeats collapse.

It is a bucketed table (``thermograph.sinks.bucketed``) keyed by station and
month.  Merging a load batch rewrites only the buckets of the station-months
it touches, keeping for each the delivery that ``latest_readings`` would
pick: latest ``loaded_at``, then larger temperature, then larger
uncertainty, NULLs lowest.  Merging is idempotent per batch token.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators.quality import STATION, latest_readings
from thermograph.plans.incremental import batch_token, committed_cutoff, instant
from thermograph.sinks.bucketed import BucketedTable

CURRENT_SCHEMA = (
    "city string, country string, latitude string, longitude string, dt date, "
    "avg_temp double, avg_temp_uncertainty float, loaded_at timestamp"
)


class CurrentReadings:
    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.table = BucketedTable(spark, folder, STATION + ["dt"], CURRENT_SCHEMA, buckets)

    def merge(self, deliveries: DataFrame, token: str) -> bool:
        """Merge a batch of deliveries; returns whether the batch was new."""

        def keep_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
            return latest_readings(stored.unionByName(new.select(*stored.columns)))

        batch = latest_readings(deliveries)
        return self.table.apply(batch, token, keep_latest)

    def read(self) -> DataFrame:
        return self.table.read()


def merge_in_load_batches(
    current: CurrentReadings, readings: DataFrame, cutoffs: list[_dt.datetime]
) -> int:
    """Merge readings batch by batch of ``loaded_at``, as ``merge_load_batches``
    does: batch k is [cutoff[k-1], cutoff[k]), committed under cutoff[k], the
    first starting at the last committed cutoff."""
    merged = 0
    lower = committed_cutoff(current.table.last_token())
    for upper in sorted(map(instant, cutoffs)):
        if lower is not None and upper <= lower:
            continue
        cond = F.col("loaded_at") < F.lit(upper)
        if lower is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lower))
        merged += int(current.merge(readings.where(cond), batch_token(upper)))
        lower = upper
    return merged
