"""Monthly temperature forecast per city: recent seasonal normal plus trend.

Readings are first reduced to one row per city and month; the model works on
these alone:

* the seasonal normal: the mean temperature of each calendar month over the
  city's last ``base_years`` years of record (the climate "normal" period);
* the trend: the least-squares slope of each month's departure from its calendar
  month's mean over the whole record, so an unfinished year doesn't tilt it.

The forecast for a month is its normal plus the trend since the middle of the
readings behind the normal. It starts with the month after the city's last
reading and covers every calendar month: a month without readings in the normal
period takes its mean over the whole record, and one without any the average
season of all cities, shifted to the city's level. A city whose readings all lie
in one month has no trend and keeps its normals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.periods import month_of, year_of
from thermograph.operators.summaries import with_temperature


def monthly_means(readings: DataFrame, entity: str = "city") -> DataFrame:
    """Sum and number of temperatures per place and month (``at`` counts months from year 0).

    NaN readings count as missing, like NULLs.
    """
    t = with_temperature(readings).where(~F.isnan("avg_temp"))
    at = year_of("dt") * 12 + month_of("dt") - 1
    return t.groupBy(entity, at.alias("at")).agg(F.sum("avg_temp").alias("t_sum"), F.count("avg_temp").alias("t_n"))


def forecast_months(monthly: DataFrame, months: int, base_years: int, entity: str) -> DataFrame:
    """Forecast of the next ``months`` months from the rows of ``monthly_means``."""
    month = (F.col("at") % 12).alias("month")
    mean = F.sum("t_sum") / F.sum("t_n")
    center = F.sum(F.col("at") * F.col("t_n")) / F.sum("t_n")
    season = monthly.groupBy(entity, month).agg(mean.alias("season"), center.alias("season_center"))
    departures = monthly.withColumn("month", month).join(season, [entity, "month"])
    trends = departures.groupBy(entity).agg(
        F.max("at").alias("last"),
        F.coalesce(F.regr_slope(F.col("t_sum") / F.col("t_n") - F.col("season"), F.col("at") / 12.0), F.lit(0.0)).alias(
            "trend_per_year"
        ),
    )
    recent = (
        monthly.join(trends.select(entity, "last"), entity)
        .where(F.col("at") > F.col("last") - 12 * base_years)
        .groupBy(entity, month)
        .agg(mean.alias("normal"), center.alias("normal_center"))
    )
    average = season.groupBy("month").agg(F.avg("season").alias("average"))
    level = season.join(average, "month").groupBy(entity).agg(
        F.avg(F.col("season") - F.col("average")).alias("level"), F.avg("season").alias("own_mean")
    )
    normals = (
        trends.join(level, entity)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .join(season, [entity, "month"], "left")
        .join(recent, [entity, "month"], "left")
        .join(average, "month", "left")
        .withColumn(
            "normal_temp", F.coalesce("normal", "season", F.col("level") + F.col("average"), F.col("own_mean"))
        )
        .withColumn("center", F.coalesce("normal_center", "season_center", "last"))
    )
    ahead = F.sequence(F.col("last") + 1, F.col("last") + months)
    future = normals.withColumn("at", F.explode(F.filter(ahead, lambda at: at % 12 == F.col("month"))))
    trend = F.col("trend_per_year") * (F.col("at") - F.col("center")) / 12
    return future.select(entity, "at", (F.col("normal_temp") + trend).alias("forecast_temp"), "normal_temp", "trend_per_year")


def monthly_forecast(
    readings: DataFrame, horizon: int = 5, base_years: int = 30, entity: str = "city"
) -> DataFrame:
    """Forecast rows for ``horizon`` years: place, dt (first of month), forecast_temp, normal_temp, trend_per_year."""
    found = forecast_months(monthly_means(readings, entity), 12 * horizon, base_years, entity)
    date = F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return found.select(entity, date.alias("dt"), "forecast_temp", "normal_temp", "trend_per_year")


def forecast_backtest(
    readings: DataFrame, holdout_years: int = 5, base_years: int = 30, entity: str = "city"
) -> DataFrame:
    """Accuracy of the forecast on each place's last ``holdout_years`` years.

    The model is fitted on the months before these and forecasts them; each
    held-out monthly mean is compared with its forecast and with the seasonal
    normal alone (no trend). One row per place with months on both sides, whose
    gap between them is under ``holdout_years``: months, mae, bias (mean
    forecast minus actual) and normal_mae.
    """
    monthly = monthly_means(readings, entity)
    last = monthly.groupBy(entity).agg((F.max("at") - 12 * holdout_years).alias("cut"))
    tagged = monthly.join(last, entity)
    train = tagged.where("at <= cut").drop("cut")
    held = tagged.where("at > cut").select(entity, "at", (F.col("t_sum") / F.col("t_n")).alias("actual"))
    scored = held.join(forecast_months(train, 24 * holdout_years, base_years, entity), [entity, "at"])
    return scored.groupBy(entity).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.abs(F.col("forecast_temp") - F.col("actual"))).alias("mae"),
        F.avg(F.col("forecast_temp") - F.col("actual")).alias("bias"),
        F.avg(F.abs(F.col("normal_temp") - F.col("actual"))).alias("normal_mae"),
    )
