"""Tables that outlive an executor, and small helpers."""

from __future__ import annotations

import contextlib
import ctypes
import gc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tokens import encoder
from thermograph.session import stored

__all__ = ["release_memory", "small_batches", "stored", "text_or_empty"]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextlib.contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs started meanwhile hand texts to Python a few MB at a time.

    Batches are counted in rows otherwise, however long the texts, and an
    executor holds several copies of each.
    """
    before = spark.conf.get(_BATCH_BYTES, None)
    spark.conf.set(_BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_BYTES)
        else:
            spark.conf.set(_BATCH_BYTES, before)


def release_memory(encoders: bool = True) -> None:
    """Give back what earlier steps left in this Python worker, as workers go from step to step.

    Without ``encoders``, those in use keep the words that they know.
    """
    if encoders:
        encoder.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed memory otherwise
        trim(0)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
