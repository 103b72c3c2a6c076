"""The bucketed table rewrites only touched buckets and commits exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from thermograph.sinks.bucketed import BucketedTable

SCHEMA = "k string, v bigint"


def _add(stored, new):
    return stored.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))


def _rows(table):
    return sorted((r.k, r.v) for r in table.read().collect())


def test_merges_touch_only_their_buckets(spark, scratch):
    folder = os.path.join(scratch, "t")
    table = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=16)
    first = spark.createDataFrame([(f"key{i}", 1) for i in range(40)], SCHEMA)
    assert table.apply(first, "001", _add)
    one = spark.createDataFrame([("key7", 5)], SCHEMA)
    assert table.apply(one, "002", _add)
    (v2,) = [d for d in os.listdir(folder) if d.startswith("v2-")]
    written = [d for d in os.listdir(os.path.join(folder, v2)) if d.startswith("bucket=")]
    assert len(written) == 1
    assert _rows(table) == sorted([(f"key{i}", 6 if i == 7 else 1) for i in range(40)])


def test_replayed_token_is_skipped_and_restart_reads_commits(spark, scratch):
    folder = os.path.join(scratch, "t")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    table = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=4)
    assert table.apply(batch, "001", _add)
    assert not table.apply(batch, "001", _add)
    restarted = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=4)
    assert not restarted.apply(batch, "001", _add)
    assert _rows(restarted) == [("a", 1), ("b", 2)]


def test_uncommitted_version_is_invisible(spark, scratch):
    folder = os.path.join(scratch, "t")
    table = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=4)
    table.apply(spark.createDataFrame([("a", 1)], SCHEMA), "001", _add)
    # A version folder written by a job that died before its commit row.
    spark.createDataFrame([("a", 100, 0)], "k string, v bigint, bucket int").write.partitionBy(
        "bucket"
    ).parquet(os.path.join(folder, "v2-crashed"))
    restarted = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=4)
    assert _rows(restarted) == [("a", 1)]
    assert restarted.apply(spark.createDataFrame([("a", 1)], SCHEMA), "002", _add)
    assert _rows(restarted) == [("a", 2)]


def test_reopening_with_another_bucket_count_keeps_every_key(spark, scratch):
    folder = os.path.join(scratch, "t")
    first = spark.createDataFrame([(f"key{i}", 1) for i in range(40)], SCHEMA)
    BucketedTable(spark, folder, ["k"], SCHEMA, buckets=4).apply(first, "001", _add)
    other = BucketedTable(spark, folder, ["k"], SCHEMA, buckets=8)
    other.apply(spark.createDataFrame([(f"key{i}", 1) for i in range(5)], SCHEMA), "002", _add)
    assert _rows(other) == sorted((f"key{i}", 2 if i < 5 else 1) for i in range(40))
