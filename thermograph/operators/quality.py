"""Data-quality reports over delivered readings.

A station is (city, country, latitude, longitude) matched exactly; NULL
country equals NULL country because grouping and window partitioning treat
NULLs as one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.functions.periods import month_of, year_of

STATION = ["city", "country", "latitude", "longitude"]
READING_CONTENT = ["dt", "avg_temp", "avg_temp_uncertainty", "city", "country", "latitude", "longitude"]


def months_held() -> Column:
    """The calendar months of a group's ``dt`` as bits, January the lowest.

    So a group needs one number, where distinct months would each be a group.
    """
    return F.bit_or(F.call_function("shiftleft", F.lit(1), month_of("dt") - 1))


def year_coverage(readings: DataFrame, entity: str = "city") -> DataFrame:
    """Per place and year: rows, rows with a temperature, months with a temperature."""
    dated = F.when(F.col("avg_temp").isNotNull(), F.col("dt")).alias("dt")
    return (
        readings.select(entity, year_of("dt").alias("year"), dated, "avg_temp")
        .groupBy(entity, "year")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count("avg_temp").alias("with_temp"),
            F.bit_count(F.coalesce(months_held(), F.lit(0))).cast("int").alias("months"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sets of rows equal in all content columns (load time ignored) with 2+ rows."""
    return (
        readings.groupBy(*READING_CONTENT)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Station months reported with two or more different non-null temperatures."""
    return (
        readings.groupBy(*STATION, "dt")
        .agg(
            F.count_distinct("avg_temp").cast("int").alias("values"),
            F.min("avg_temp").alias("low"),
            F.max("avg_temp").alias("high"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("values") >= 2)
    )


@F.pandas_udf(T.StringType())
def normal_name(names):
    """NFC form, surrounding white space removed, lower-cased (Unicode default mapping)."""
    import unicodedata

    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def name_variants(readings: DataFrame, entity: str = "city") -> DataFrame:
    """Normal forms shared by two or more exact spellings.

    Rows are first reduced to one per exact spelling (a partial aggregate), so
    the Python normalisation runs once per distinct name, not once per row.
    """
    spellings = readings.groupBy(entity).agg(F.count(F.lit(1)).alias("readings")).where(
        F.col(entity).isNotNull()
    )
    return (
        spellings.withColumn("norm_name", normal_name(F.col(entity)))
        .groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("spellings"),
            F.sort_array(F.collect_list(entity)).alias("names"),
            F.sum("readings").alias("readings"),
        )
        .where(F.col("spellings") >= 2)
    )


def orphan_countries(city: DataFrame, country: DataFrame) -> DataFrame:
    """Countries named by city readings (non-null, non-empty) with no country readings."""
    named = (
        city.where(F.col("country").isNotNull() & (F.col("country") != ""))
        .groupBy("country")
        .agg(F.count_distinct("city").alias("cities"), F.count(F.lit(1)).alias("readings"))
    )
    known = country.select("country").where(F.col("country").isNotNull()).distinct()
    return named.join(known, "country", "left_anti")


def record_span(readings: DataFrame, entity: str = "city") -> DataFrame:
    """First and last month with a value, years covered, readings and NULL readings."""
    has_temp = F.col("avg_temp").isNotNull()
    return (
        readings.groupBy(entity)
        .agg(
            F.min(F.when(has_temp, F.col("dt"))).alias("first_dt"),
            F.max(F.when(has_temp, F.col("dt"))).alias("last_dt"),
            F.count_distinct(F.when(has_temp, year_of("dt"))).cast("int").alias("years"),
            F.count("avg_temp").alias("readings"),
            F.count_if(~has_temp).alias("null_readings"),
        )
        .where(F.col("readings") > 0)
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Rows loaded after a newer month of the same station, with that newest month.

    ``newest_dt_before`` is the latest ``dt`` among the station's rows loaded
    strictly earlier; a row is late when that is after its own ``dt``.  Rows
    are first reduced to the latest month per station and load instant (a
    partial aggregate, so repeated deliveries collapse before any shuffle);
    the running maximum runs over those load instants, and the result joins
    back to the rows, where the adaptive planner splits a hot key.
    """
    per_load = readings.groupBy(*STATION, "loaded_at").agg(F.max("dt").alias("_max_dt"))
    earlier = (
        Window.partitionBy(*STATION)
        .orderBy("loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newest = per_load.select(
        *STATION, "loaded_at", F.max("_max_dt").over(earlier).alias("newest_dt_before")
    )
    return (
        join_on_station(readings, newest, ["loaded_at"])
        .where(F.col("newest_dt_before") > F.col("dt"))
        .select(*READING_CONTENT, "loaded_at", "newest_dt_before")
    )


def join_on_station(rows: DataFrame, per_key: DataFrame, extra: list[str]) -> DataFrame:
    """Join per-station values back to rows; NULL country matches NULL country."""
    keys = STATION + extra
    right = per_key.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys], *[c for c in per_key.columns if c not in keys]
    )
    cond = [rows[c].eqNullSafe(right[f"_k_{c}"]) for c in keys]
    return rows.join(right, cond).drop(*[f"_k_{c}" for c in keys])


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per station and month: the latest delivery.

    Ties on ``loaded_at`` go to the larger temperature, then the larger
    uncertainty, NULLs lowest.  A ``max`` over a struct in that order is an
    ordinary aggregate with a partial step, so each partition collapses
    repeats and re-deliveries before the shuffle rather than shipping every
    delivery to a window.
    """
    pick = F.max(
        F.struct(
            F.col("loaded_at").alias("loaded_at"),
            F.col("avg_temp").alias("avg_temp"),
            F.col("avg_temp_uncertainty").alias("avg_temp_uncertainty"),
        )
    ).alias("kept")
    return readings.groupBy(*STATION, "dt").agg(pick).select(
        *STATION,
        "dt",
        "kept.avg_temp",
        "kept.avg_temp_uncertainty",
        "kept.loaded_at",
    )


def station_gaps(readings: DataFrame, min_missing: int = 13) -> DataFrame:
    """Runs of at least ``min_missing`` consecutive months without a temperature
    inside each station's record (between its first and last month with one).

    Months with a value are reduced to one row per station and year first, so
    the window, which spans one station, sorts a row a year.  Each month is
    then compared with the one before it, be it of the same year or earlier.
    """
    years = (
        readings.where(F.col("avg_temp").isNotNull())
        .select(*STATION, F.year("dt").alias("year"), "dt")
        .groupBy(*STATION, "year")
        .agg(months_held().alias("held"))
    )
    held = F.filter(F.sequence(F.lit(0), F.lit(11)), lambda m: F.getbit("held", m) == 1)
    months = years.select(*STATION, "year", F.transform(held, lambda m: F.col("year") * 12 + m).alias("months"))
    earlier = F.lag(F.array_max("months")).over(Window.partitionBy(*STATION).orderBy("year"))
    pairs = F.arrays_zip(F.col("months").alias("m"), F.concat(F.array("earlier"), "months").alias("prev_m"))
    gaps = (
        months.withColumn("earlier", earlier)
        .select(*STATION, F.inline(pairs).alias("m", "prev_m"))
        .where(F.col("m") - F.col("prev_m") - 1 >= min_missing)
    )

    def to_date(idx):
        return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))

    return gaps.select(
        *STATION,
        to_date(F.col("prev_m") + 1).alias("gap_start"),
        to_date(F.col("m") - 1).alias("gap_end"),
        (F.col("m") - F.col("prev_m") - 1).cast("int").alias("missing_months"),
    )
