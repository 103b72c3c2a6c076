"""Top-k per group with ties kept, computed without one task per group.

``rank`` is 1 plus the number of rows of the group that order strictly before
the row (SQL ``RANK``).  Spark's float order applies: NaN is larger than
every number and NaNs tie with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(col: str, descending: bool):
    return F.col(col).desc() if descending else F.col(col).asc()


def top_k_with_ties(
    df: DataFrame,
    group: list[str],
    order_col: str,
    k: int,
    descending: bool = True,
    buckets: int = 0,
    bucket_on: list[str] | None = None,
) -> DataFrame:
    """Rows whose rank within ``group`` by ``order_col`` is at most ``k``; adds ``rank``.

    With ``buckets`` > 0 the rows of a group are first spread over that many
    hash buckets of ``bucket_on`` and cut to their bucket's top ``k`` (ties
    kept).  Every row of the true top ``k`` survives that cut, and any row
    outside it still has at least ``k`` survivors ranked strictly before it,
    so ranking the survivors again gives the exact answer.  This keeps a group
    with very many rows (say, all cities of one century) from being sorted in
    a single task.
    """
    order = _order(order_col, descending)
    if buckets and buckets > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in (bucket_on or df.columns)]), F.lit(buckets)).cast("int")
        local = Window.partitionBy(*group, "_bucket").orderBy(order)
        df = (
            df.withColumn("_bucket", salt)
            .withColumn("_local_rank", F.rank().over(local))
            .where(F.col("_local_rank") <= k)
            .drop("_bucket", "_local_rank")
        )
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
