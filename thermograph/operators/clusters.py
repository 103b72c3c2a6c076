"""Clusters of cities with similar seasonal temperature profiles.

A city's profile is its mean temperature in each calendar month over its
whole record (12 numbers); a month without data takes the mean of the
city's other months.  Profiles are grouped with k-means from Spark ML, which
runs each iteration as a distributed aggregate over the profiles.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.periods import month_of
from thermograph.operators.summaries import with_temperature

MONTHS = list(range(1, 13))


def seasonal_profiles(readings: DataFrame, entity: str = "city") -> DataFrame:
    """One row per place: m1..m12 monthly means (gaps filled), mean_temp, seasonal_range."""
    t = with_temperature(readings).where(~F.isnan("avg_temp"))
    wide = (
        t.select(entity, month_of("dt").alias("month"), "avg_temp")
        .groupBy(entity)
        .pivot("month", MONTHS)
        .agg(F.avg("avg_temp"))
    )
    months = [F.col(str(m)) for m in MONTHS]
    present = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in months)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in months)
    fill = total / present
    return wide.select(
        entity,
        *[F.coalesce(F.col(str(m)), fill).alias(f"m{m}") for m in MONTHS],
    ).select(
        "*",
        (sum(F.col(f"m{m}") for m in MONTHS) / 12).alias("mean_temp"),
        (F.greatest(*[F.col(f"m{m}") for m in MONTHS]) - F.least(*[F.col(f"m{m}") for m in MONTHS])).alias(
            "seasonal_range"
        ),
    )


def fit_climate_clusters(
    readings: DataFrame, k: int = 6, seed: int = 7, entity: str = "city"
) -> tuple[DataFrame, list[list[float]]]:
    """Cluster assignments (with the twelve-month profiles) and the k centres; none without temperatures."""
    profiles = seasonal_profiles(readings, entity)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0)), []
    features = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features").transform(
        profiles
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    assigned = model.transform(features).drop("features")
    return assigned.withColumn("cluster", F.col("cluster").cast("int")), centres


def climate_clusters(
    readings: DataFrame, k: int = 6, seed: int = 7, entity: str = "city"
) -> DataFrame:
    """Place, cluster (0..k-1), mean_temp and seasonal_range of its profile."""
    assigned, _ = fit_climate_clusters(readings, k, seed, entity)
    return assigned.select(entity, "cluster", "mean_temp", "seasonal_range")
