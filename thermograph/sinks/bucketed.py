"""A keyed Parquet table updated batch by batch, rewriting only touched buckets.

Rows are spread over ``buckets`` hash buckets of their key.  A batch writes
new files only for the buckets its keys fall in, into a new version folder,
and then appends one commit row naming the version, the batch's token and the
buckets it rewrote.  The current table is, for every bucket, the files of the
latest committed version that rewrote it.

* Cost per batch follows the keys the batch touches, not the table size.
* Every attempt writes a fresh folder; a batch that dies before its commit
  row leaves a folder nobody reads, and nothing is ever overwritten.  The commit row is the point of
  no return, so merges that add to stored values are applied exactly once.
* The number of buckets is fixed by the first commit; a table opened with
  another number keeps its own.
* A batch whose token is not newer than the last commit is skipped.

Layout: ``<folder>/v<version>-<attempt>/bucket=<b>/*.parquet`` and ``<folder>/_commits``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("token", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("bucket_count", T.IntegerType()),
    ]
)


class BucketedTable:
    """Versioned, hash-bucketed Parquet table keyed by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: list[str],
        schema: T.StructType | str,
        buckets: int = 64,
        bucket_keys: list[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.bucket_keys = list(bucket_keys or keys)
        self.schema = schema
        self.buckets = buckets
        self._state: tuple[tuple[int, str] | None, dict[int, str]] | None = None

    # --- commit log ---------------------------------------------------------------
    #
    # The log grows by one row per batch, so it is never collected whole:
    # Spark reduces it to the latest commit and, per bucket, the latest
    # version that rewrote it (at most ``buckets`` rows).

    def _load_state(self) -> tuple[tuple[int, str] | None, dict[int, str]]:
        if self._state is None:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.folder}/_commits")
                last = log.orderBy(F.col("version").desc()).select("version", "token", "bucket_count").first()
                latest = (
                    log.select("version", "path", F.explode("buckets").alias("bucket"))
                    .groupBy("bucket")
                    .agg(F.max_by("path", "version").alias("path"))
                    .collect()
                )
            except Exception as exc:  # nothing committed yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                last, latest = None, []
            if last is not None and last.bucket_count:
                self.buckets = last.bucket_count
            self._state = (
                None if last is None else (last.version, last.token),
                {r.bucket: r.path for r in latest},
            )
        return self._state

    def last_token(self) -> str | None:
        last = self._load_state()[0]
        return None if last is None else last[1]

    def _bucket_paths(self, only: set[int] | None = None) -> list[str]:
        latest = self._load_state()[1]
        return [f"{p}/bucket={b}" for b, p in sorted(latest.items()) if only is None or b in only]

    # --- reading ------------------------------------------------------------------------

    def bucket_of(self) -> F.Column:
        self._load_state()
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_keys]), F.lit(self.buckets)).cast("int")

    def read(self, only: set[int] | None = None) -> DataFrame:
        """The current rows (of the given buckets only, if ``only`` is set)."""
        paths = self._bucket_paths(only)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # --- writing ------------------------------------------------------------------------

    def apply(self, batch: DataFrame, token: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` into the table, rewriting only the buckets it touches.

        ``combine(stored, batch)`` returns the new rows of the touched buckets
        from their stored rows and the batch; it must keep every key of the
        batch.  Returns whether it committed.
        """
        last = self.last_token()
        if last is not None and token <= last:
            return False
        batch = batch.persist()
        try:
            # At most ``buckets`` small integers come back to the driver.
            touched = sorted(
                r[0] for r in batch.select(self.bucket_of().alias("b")).distinct().collect()
            )
            last_commit, latest = self._load_state()
            version = last_commit[0] + 1 if last_commit else 1
            # A fresh folder per attempt: a retry never overwrites anything.
            path = f"{self.folder}/v{version}-{uuid.uuid4().hex[:12]}"
            if touched:
                stored = self.read(set(touched))
                merged = combine(stored, batch).withColumn("bucket", self.bucket_of())
                (
                    merged.repartition("bucket")
                    .write.mode("errorifexists")
                    .partitionBy("bucket")
                    .parquet(path)
                )
        finally:
            batch.unpersist()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(version, token, path, touched, now, self.buckets)], _COMMIT_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(f"{self.folder}/_commits")
        latest.update({b: path for b in touched})
        self._state = ((version, token), latest)
        return True
