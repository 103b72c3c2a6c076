"""A keyed table that micro-batches update by replacing the rows of their keys.

``upsert_batch(batch, epoch)`` is a ``foreachBatch`` sink: the rows of the
keys present in the batch replace the stored rows of those keys, and every
other row stays.  The table is bucketed (``thermograph.sinks.bucketed``), so
an epoch rewrites only the buckets its keys fall in; an epoch already
committed is skipped on replay, and a replay after a crash before the commit
rewrites the same rows, so no key is ever stored twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.sinks.bucketed import BucketedTable


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema, buckets: int = 64):
        self.keys = keys
        self.table = BucketedTable(spark, folder, keys, schema, buckets)

    def read(self) -> DataFrame:
        """The current table."""
        return self.table.read()

    def upsert_batch(self, batch: DataFrame, epoch: int) -> None:
        keys = self.keys

        def replace(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.join(new.select(*keys), keys, "left_anti").unionByName(new)

        self.table.apply(batch, f"{epoch:012d}", replace)
