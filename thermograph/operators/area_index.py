"""Land temperature by region: one index in which regions weigh by area, not by number of stations,
how much its trend owes to single sites, and warm spells followed across regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.operators.components import connected_components
from thermograph.operators.sites import SITE, month_start, monthly_values, placed
from thermograph.session import stored

CELL = ["month", "row", "column"]


def _cell(degrees: str, size: float, last: float) -> Column:
    """Lower edge of the cell; the far end of the scale belongs to the cell before it."""
    return F.least(F.floor(F.col(degrees) / size) * size, F.lit(last - size))


def site_anomalies(readings: DataFrame, first_year: int = 1991, last_year: int = 2020, size: float = 5.0) -> DataFrame:
    """Per site and month: its cell (``row``, ``column``), ``readings``, and ``above``, what they lie above normal in sum.

    A site's normal is its mean per calendar month from ``first_year`` to
    ``last_year``; readings without one are left out. Normals and months come
    from one aggregate of the readings per site and month.
    """
    monthly = monthly_values(readings).withColumn("season", F.col("month") % 12)
    total = F.col("value") * F.col("readings")
    base = F.floor(F.col("month") / 12).between(first_year, last_year)
    # The period is a condition inside the sums, so both uses of the aggregate share its shuffle.
    normals = monthly.groupBy(*SITE, "season").agg(
        F.try_divide(F.sum(F.when(base, total)), F.sum(F.when(base, F.col("readings")))).alias("normal")
    )
    normals = placed(normals.where("normal IS NOT NULL")).select(
        *SITE, "season", "normal", _cell("lat", size, 90.0).alias("row"),
        # Longitude 180 is the same meridian as -180.
        F.when(F.col("lon") == 180, F.lit(-180.0)).otherwise(_cell("lon", size, 180.0)).alias("column"),
    )
    above = (F.col("value") - F.col("normal")) * F.col("readings")
    return monthly.join(normals, [*SITE, "season"]).select(*SITE, *CELL, above.alias("above"), "readings")


def cell_anomalies(sites: DataFrame, size: float = 5.0) -> DataFrame:
    """Mean anomaly of each cell's readings in a month, its number of sites, and its weight by area."""
    return (
        sites.groupBy(*CELL)
        .agg(
            (F.sum("above") / F.sum("readings")).alias("anomaly"), F.count(F.lit(1)).alias("sites"),
            F.sum("above").alias("cell_above"), F.sum("readings").alias("cell_readings"),
        )
        .withColumn("weight", F.cos(F.radians(F.col("row") + size / 2)))
    )


def area_index(readings: DataFrame, first_year: int = 1991, last_year: int = 2020, size: float = 5.0) -> DataFrame:
    """``dt``, ``anomaly``, ``cells`` and ``sites`` per month that has an anomaly.

    What the readings of a cell of ``size`` degrees lie above their sites'
    normals is averaged, repeats counted, and the cells by the cosine of their
    middle latitude.
    """
    return (
        cell_anomalies(site_anomalies(readings, first_year, last_year, size), size)
        .groupBy("month")
        .agg(
            (F.sum(F.col("anomaly") * F.col("weight")) / F.sum("weight")).alias("anomaly"),
            F.count(F.lit(1)).alias("cells"),
            F.sum("sites").alias("sites"),
        )
        .select(month_start("month").alias("dt"), "anomaly", "cells", "sites")
    )


def _line_sums(x: Column, y: Column, present: Column) -> list[Column]:
    """What a least-squares line needs to know of its points."""
    parts = {"n": F.lit(1).cast("long"), "x": x, "xx": x * x, "y": y, "xy": x * y}
    return [F.coalesce(F.sum(F.when(present, part)), F.lit(0)).alias(name) for name, part in parts.items()]


def _century_rate(n: Column, x: Column, xx: Column, y: Column, xy: Column) -> Column:
    """Slope per 1200 months; NULL from fewer than two of them."""
    return F.try_divide(n * xy - x * y, (n * xx - x * x).cast("double")) * 1200


def rate_influence(readings: DataFrame, first_year: int = 1991, last_year: int = 2020, size: float = 5.0) -> DataFrame:
    """The warming rate of :func:`area_index`, in degrees per century, beside the rate without each site.

    A site changes the index only in its own months, and there only its own
    cell. So the index isn't computed again for every site: its part is taken
    out of the sums of its cells, these out of the sums of their months, and the
    months out of the sums behind the line.
    """
    sites = stored(site_anomalies(readings, first_year, last_year, size), "site-anomalies")
    cells = cell_anomalies(sites, size)
    weight, running = F.col("weight"), F.col("month").cast("long") - 12 * 1900
    months = cells.groupBy("month").agg(
        F.sum(F.col("anomaly") * weight).alias("sum"), F.sum("weight").alias("area"), F.count(F.lit(1)).alias("cells")
    )
    months = stored(months, "index-months")
    names = ["n", "x", "xx", "y", "xy"]
    whole = months.agg(*_line_sums(running, F.col("sum") / F.col("area"), F.lit(True)))
    whole = whole.select(F.struct(*names)).scalar()

    left = F.col("cell_readings") - F.col("readings")
    others = F.try_divide(F.col("cell_above") - F.col("above"), left)
    alone = left == 0
    rest = F.col("sum") - F.col("anomaly") * weight + F.when(alone, 0.0).otherwise(others * weight)
    area = F.col("area") - F.when(alone, weight).otherwise(0.0)
    parts = (
        sites.join(cells.drop("sites"), CELL)
        .join(months, "month")
        .select(
            *SITE, running.alias("at"), (F.col("sum") / F.col("area")).alias("with"),
            F.when(~alone | (F.col("cells") > 1), rest / area).alias("without"),
        )
    )
    before = _line_sums(F.col("at"), F.col("with"), F.lit(True))
    after = _line_sums(F.col("at"), F.col("without"), F.col("without").isNotNull())
    changed = parts.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("months"), F.struct(*before).alias("before"), F.struct(*after).alias("after")
    )
    changed = changed.withColumn("whole", whole)
    without = [F.col(f"whole.{name}") - F.col(f"before.{name}") + F.col(f"after.{name}") for name in names]
    return changed.select(
        *SITE, "months", _century_rate(*(F.col(f"whole.{name}") for name in names)).alias("rate"),
        _century_rate(*without).alias("rate_without"),
    )


def heat_events(readings: DataFrame, threshold: float = 1.5, size: int = 5) -> DataFrame:
    """Warm spells: cells more than ``threshold`` degrees above normal, linked across regions and months.

    Two hot cells belong together if they adjoin in one month, corners included
    and across the date line, or are one cell in consecutive months. A
    cell-month has a number that grows with month, latitude and longitude, so an
    event's smallest number says where and when it began.
    """
    rows, columns = 180 // size, 360 // size
    at_row, at_column = ((F.col(name) + edge) / size for name, edge in (("row", 90), ("column", 180)))

    def number(month: Column, row: Column, column: Column) -> Column:
        return (month.cast("long") * rows + row.cast("long")) * columns + F.pmod(column.cast("long"), F.lit(columns))

    hot = cell_anomalies(site_anomalies(readings, size=size), size).where(F.col("anomaly") > threshold)
    hot = stored(hot.withColumn("node", number(F.col("month"), at_row, at_column)), "hot-cells")
    # Each link is found from one of its ends. Rows beyond the pole would be numbers of the next month.
    beside = [number(F.col("month"), at_row, at_column + 1), number(F.col("month") + 1, at_row, at_column)]
    north = [F.when(at_row < rows - 1, number(F.col("month"), at_row + 1, at_column + i)) for i in (-1, 0, 1)]
    links = hot.select(F.col("node").alias("a"), F.explode(F.array(*beside, *north)).alias("b"))
    links = links.join(hot.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    events = hot.join(connected_components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("event"))
    found = events.agg(
        F.max("month").alias("last"), F.countDistinct("row", "column").alias("cells"),
        F.count(F.lit(1)).alias("cell_months"), F.max("anomaly").alias("peak"),
        F.sum(F.col("anomaly") * F.col("weight")).alias("severity"),
    ).withColumn("first", F.floor(F.col("event") / (rows * columns)).cast("int"))
    return found.select(
        month_start("first").alias("first_dt"),
        (F.floor(F.col("event") / columns) % rows * size - 90).cast("int").alias("latitude"),
        (F.col("event") % columns * size - 180).cast("int").alias("longitude"),
        month_start("last").alias("last_dt"), "cells", "cell_months", "peak", "severity",
    )
