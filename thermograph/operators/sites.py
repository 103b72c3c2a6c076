"""Measuring sites on the globe, and which of them are near each other.

A site is one exact pair of latitude and longitude texts, whatever the city at
it is called. A reading is usable if its temperature is finite and both texts
are coordinates: digits, an optional decimal fraction, and the hemisphere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE = ["latitude", "longitude"]

# Grids over the cube around the unit sphere. Level 0 is one cell; each further
# level halves the edge, down to about 6 km on the ground.
LEVELS = 13
# Distances on the unit sphere that differ by less (6 mm on the ground) are equal.
SAME_DISTANCE = 1e-9


def degrees(text: Column, positive: str, negative: str, most: int) -> Column:
    """Signed degrees of a coordinate such as ``57.05N``; NULL if it isn't one."""
    number = F.regexp_extract(text, rf"\A([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]\z", 1)
    value = F.when(number != "", number).cast("double")
    return F.when(value <= most, F.when(text.endswith(negative), -value).otherwise(value))


def finite(value: Column) -> Column:
    """Whether ``value`` is a number: neither NULL, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def month_index(dt: str | Column = "dt") -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return (F.year(dt) * 12 + F.month(dt) - 1).cast("int")


def month_start(index: str) -> Column:
    """First day of the month that :func:`month_index` numbers."""
    month = F.col(index)
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def placed(rows: DataFrame) -> DataFrame:
    """Rows at usable sites, with signed degrees as ``lat`` and ``lon``.

    Apply it to few rows per site, as reading coordinates is slow. They are read
    in a generator, which the optimizer neither repeats nor moves below an
    aggregate, to every single reading.
    """
    lat = degrees(F.col("latitude"), "N", "S", 90).alias("lat")
    lon = degrees(F.col("longitude"), "E", "W", 180).alias("lon")
    return rows.select("*", F.inline(F.array(F.struct(lat, lon)))).where("lat IS NOT NULL AND lon IS NOT NULL")


def monthly_values(readings: DataFrame) -> DataFrame:
    """``latitude``, ``longitude``, ``month``, ``value`` and ``readings``, from finite temperatures.

    The value is the mean of a site's temperatures in a month; repeated rows all
    count. Coordinates are not checked yet (see :func:`placed`).
    """
    return (
        readings.where(finite(F.col("avg_temp")))
        .groupBy(*SITE, month_index().alias("month"))
        .agg(F.avg("avg_temp").alias("value"), F.count(F.lit(1)).alias("readings"))
    )


def _cell(level: Column) -> list[Column]:
    edge = F.lit(4.0) / F.pow(F.lit(2.0), level)
    return [F.floor((F.col(axis) + 1) / edge).alias(f"c{axis}") for axis in "xyz"]


def nearest_sites(sites: DataFrame, count: int = 10) -> DataFrame:
    """``site`` and ``neighbour``: the ``count`` nearest other sites of every site.

    ``sites`` has a unique ``site`` and its degrees ``lat`` and ``lon``. Sites as
    far away as the last one all count; where there are fewer others, all do.

    Every site searches at the scale of its surroundings. The finest grid cell
    around it that holds more than ``count`` sites bounds how far the last
    neighbour can be, so only the cells within that distance are compared: in
    crowded regions small cells, in empty ones large cells with few sites.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    places = sites.select(
        "site", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    cells = places.select("*", levels).select("*", *_cell(F.col("level")))
    cell = ["level", "cx", "cy", "cz"]
    crowded = cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > count)
    finest = cells.join(crowded, cell).groupBy("site").agg(F.max("level").alias("finest"))

    # Two sites of one cell are at most its diagonal apart, less than two edges.
    edge = F.lit(4.0) / F.pow(F.lit(2.0), F.col("finest"))
    reach = F.when(F.col("finest") > 0, edge * 3**0.5 + SAME_DISTANCE).otherwise(4.0)
    seeking = (
        places.join(finest, "site", "left")
        .withColumn("finest", F.coalesce("finest", F.lit(0)))
        .select("site", "x", "y", "z", reach.alias("reach"), F.greatest(F.col("finest") - 1, F.lit(0)).alias("level"))
        .select("*", *_cell(F.col("level")))
    )
    for axis in "xyz":
        around = F.explode(F.sequence(F.col(f"c{axis}") - 1, F.col(f"c{axis}") + 1))
        seeking = seeking.withColumn(f"c{axis}", around)
    others = cells.select(*cell, F.col("site").alias("neighbour"), *(F.col(a).alias(f"n{a}") for a in "xyz"))
    distance = F.sqrt(sum(((F.col(a) - F.col(f"n{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
    found = (
        seeking.join(others, cell)
        .where("site <> neighbour")
        .select("site", "neighbour", "reach", distance.alias("distance"))
        .where("distance <= reach")
    )
    order = Window.partitionBy("site").orderBy("distance")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.nth_value("distance", count).over(whole)
    return (
        found.withColumn("last", last)
        .where(F.col("last").isNull() | (F.col("distance") <= F.col("last") + SAME_DISTANCE))
        .select("site", "neighbour")
    )
