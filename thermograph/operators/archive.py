"""An analysis-ready archive of station months from raw deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.quality import normal_name
from thermograph.operators.sites import SITE, month_index, month_start

_STATION = ["name", *SITE]


def _most_frequent(spellings: DataFrame, column: str) -> DataFrame:
    """Per station, its most frequent ``column``; ties go to the first in code-point order."""
    counts = spellings.groupBy(*_STATION, column).agg(F.sum("readings").alias("readings"))
    return counts.groupBy(*_STATION).agg(F.min(F.struct(-F.col("readings"), F.col(column)))[column].alias(column))


def station_months(readings: DataFrame) -> DataFrame:
    """Every month of every station's record, with its latest delivery.

    A station is a city, however it is spelled (letter case, surrounding white
    space, Unicode composition), at one exact latitude and longitude. ``status``
    is ``observed``, ``missing`` (the latest delivery has no temperature, which
    hides earlier ones) or ``absent`` (nothing was delivered); ``deliveries``
    counts all rows of the month. Of deliveries loaded at the same time the
    larger temperature counts, then the larger uncertainty. City and country are
    spelled as most of the station's rows spell them.
    """
    spellings = readings.groupBy("city", "country", *SITE).agg(F.count(F.lit(1)).alias("readings"))
    names = readings.groupBy("city").agg(F.count(F.lit(1)).alias("rows")).select("city", normal_name("city").alias("name"))
    spellings = spellings.join(names, "city")
    labels = _most_frequent(spellings, "city").join(
        _most_frequent(spellings.where("country <> ''"), "country"), _STATION, "left"
    )

    latest = F.max(F.struct("loaded_at", "avg_temp", "avg_temp_uncertainty")).alias("latest")
    months = (
        readings.join(names, "city")
        .groupBy(*_STATION, month_index().alias("month"))
        .agg(latest, F.count(F.lit(1)).alias("deliveries"))
        .join(labels, _STATION)
    )
    # Each month also stands for the months up to the station's next one.
    following = F.lead("month").over(Window.partitionBy(*_STATION).orderBy("month"))
    filled = months.withColumn("next", F.coalesce(following, F.col("month") + 1)).withColumn(
        "at", F.explode(F.sequence(F.col("month"), F.col("next") - 1))
    )
    delivered = F.col("at") == F.col("month")

    def measured(name: str) -> Column:
        return F.when(delivered, F.col(f"latest.{name}")).alias(name)

    status = F.when(~delivered, "absent").when(F.col("latest.avg_temp").isNull(), "missing").otherwise("observed")
    return filled.select(
        "city", "country", *SITE, month_start("at").alias("dt"), measured("avg_temp"), measured("avg_temp_uncertainty"),
        status.alias("status"), F.when(delivered, F.col("deliveries")).otherwise(0).alias("deliveries"),
    )
