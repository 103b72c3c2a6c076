"""Session helpers: a sensible local session, the shared work folder and tables in it."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("thermograph")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local session without one gets a fresh folder of its own; a cluster
    session without a shared folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local context (Spark Connect)
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job") from None
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="thermograph-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to the shared work folder and read back.

    Later steps read the written rows, so lost executors cost no recomputation,
    numbers assigned before the write stay as they are, and the planner knows
    the table's size.
    """
    path = work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@contextlib.contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run meanwhile give each task a few MB of a table, so that more rows make more tasks.

    A task that groups rows into almost as many groups holds nearly all it is
    given, many times larger than in the files.
    """
    before = {name: spark.conf.get(name, None) for name in _TASK_SIZES}
    for name, size in _TASK_SIZES.items():
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, size in before.items():
            if size is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, size)
