"""End to end: CSV lines to the six summary tables on a small hand-made fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermograph.operators.summaries import union_summary
from thermograph.plans.landing_jobs import summary_partials, tables_from_partials

from helpers import lines_frame

# Made-up readings for the test: places, dates and values are invented.
CITY_CSV = """dt,temp,uncertainty,city,country,lat,lon
1743-11-01,6.0,1.75,Ålby,Norland,57.05N,10.33E
1743-12-01,,,Ålby,Norland,57.05N,10.33E
1899-12-01,-2.5,0.5,Ålby,Norland,57.05N,10.33E
1900-01-01,-4.0,0.5,Ålby,Norland,57.05N,10.33E
1900-07-01,17.0,,Ålby,Norland,57.05N,10.33E
DT,TEMP,UNCERTAINTY,CITY,COUNTRY,LAT,LON
1999-12-01,10.0,0.25,Twin,Norland,50.00N,4.00W
2000-01-01,0.0,0.25,Twin,Norland,50.00N,4.00W
2000-01-01,27.0,0.25,Twin,Sudland,30.00S,20.00E
2000-01-01,27.0,0.25,Twin,Sudland,30.00S,20.00E
2000-02-01,-0.5,0.25,L'Anse,Sudland,45.00S,21.00E
2000-03-01,-1.5,0.25,L'Anse,Sudland,45.00S,21.00E
2000-03-01,,,Void,Sudland,80.00S,0.00E"""

COUNTRY_CSV = """dt,temp,uncertainty,country
1899-12-01,1.0,0.5,Norland
1900-01-01,-3.0,,Norland
1900-02-01,,,Norland
1999-06-01,14.0,0.25,Norland
2000-01-01,20.0,0.25,Côte d'Azur
2000-02-01,23.0,0.25,Côte d'Azur
2001-01-01,26.0,0.25,"Isles, Outer"
2001-01-01,,,Iceshelf"""

EXPECTED = [
    ("cities_year", "Ålby", 1743, 6.0, 6.0, 6.0),
    ("cities_year", "Ålby", 1899, -2.5, -2.5, -2.5),
    ("cities_year", "Ålby", 1900, 6.5, 17.0, -4.0),
    ("cities_year", "Twin", 1999, 10.0, 10.0, 10.0),
    ("cities_year", "Twin", 2000, 18.0, 27.0, 0.0),
    ("cities_year", "L'Anse", 2000, -1.0, -0.5, -1.5),
    ("cities_century", "Ålby", 18, 6.0, 6.0, 6.0),
    ("cities_century", "Ålby", 19, -2.5, -2.5, -2.5),
    ("cities_century", "Ålby", 20, 6.5, 17.0, -4.0),
    ("cities_century", "Twin", 20, 10.0, 10.0, 10.0),
    ("cities_century", "Twin", 21, 18.0, 27.0, 0.0),
    ("cities_century", "L'Anse", 21, -1.0, -0.5, -1.5),
    ("cities_whole_period", "Ålby", None, 4.125, 17.0, -4.0),
    ("cities_whole_period", "Twin", None, 16.0, 27.0, 0.0),
    ("cities_whole_period", "L'Anse", None, -1.0, -0.5, -1.5),
    ("countries_year", "Norland", 1899, 1.0, 1.0, 1.0),
    ("countries_year", "Norland", 1900, -3.0, -3.0, -3.0),
    ("countries_year", "Norland", 1999, 14.0, 14.0, 14.0),
    ("countries_year", "Côte d'Azur", 2000, 21.5, 23.0, 20.0),
    ("countries_year", "Isles, Outer", 2001, 26.0, 26.0, 26.0),
    ("countries_century", "Norland", 19, 1.0, 1.0, 1.0),
    ("countries_century", "Norland", 20, 5.5, 14.0, -3.0),
    ("countries_century", "Côte d'Azur", 21, 21.5, 23.0, 20.0),
    ("countries_century", "Isles, Outer", 21, 26.0, 26.0, 26.0),
    ("countries_whole_period", "Norland", None, 4.0, 14.0, -3.0),
    ("countries_whole_period", "Côte d'Azur", None, 21.5, 23.0, 20.0),
    ("countries_whole_period", "Isles, Outer", None, 26.0, 26.0, 26.0),
]


def _rows(df):
    return sorted(
        (tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2])
    )


def test_golden_fixture_gives_the_six_tables(spark):
    city = lines_frame(spark, {"city.csv": CITY_CSV})
    country = lines_frame(spark, {"country.csv": COUNTRY_CSV})
    partials, rejects = summary_partials(city, country, on_error="fail")
    got = _rows(union_summary(tables_from_partials(partials)))
    want = sorted(EXPECTED, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
    assert got == want
    assert rejects.count() == 0


def test_row_order_and_partitioning_do_not_matter(spark):
    city = lines_frame(spark, {"city.csv": CITY_CSV})
    country = lines_frame(spark, {"country.csv": COUNTRY_CSV})
    base = _rows(union_summary(tables_from_partials(summary_partials(city, country, "fail")[0])))
    shuffled = _rows(
        union_summary(
            tables_from_partials(
                summary_partials(
                    city.repartition(5).orderBy(F.rand(7)),
                    country.repartition(3).orderBy(F.rand(3)),
                    "fail",
                )[0]
            )
        )
    )
    assert base == shuffled


def test_case_variants_stay_apart(spark):
    from thermograph.operators.summaries import period_stats

    # Made-up readings for the test.
    df = spark.createDataFrame(
        [("2000-01-01", 1.0, "Oslo"), ("2000-02-01", 3.0, "OSLO"), ("2000-03-01", 5.0, "Oslo ")],
        "dt string, avg_temp double, city string",
    ).withColumn("dt", F.to_date("dt"))
    got = {r.city: r.avgtemp for r in period_stats(df, ["city"], "year").collect()}
    assert got == {"Oslo": 1.0, "OSLO": 3.0, "Oslo ": 5.0}


def test_nan_wins_max_and_spreads_through_mean(spark):
    from thermograph.operators.summaries import period_stats

    df = spark.createDataFrame(
        [("2000-01-01", 1.0, "A"), ("2000-02-01", float("nan"), "A"), ("2000-03-01", None, "A")],
        "dt string, avg_temp double, city string",
    ).withColumn("dt", F.to_date("dt"))
    row = period_stats(df, ["city"], "whole").collect()[0]
    assert row.maxtemp != row.maxtemp and row.avgtemp != row.avgtemp and row.mintemp == 1.0


@pytest.mark.parametrize("grain,expected", [("year", 1899), ("century", 19), ("decade", 1890)])
def test_period_buckets(spark, grain, expected):
    from thermograph.functions.periods import period_of

    got = spark.range(1).select(period_of(grain, F.to_date(F.lit("1899-12-01")))).first()[0]
    assert got == expected


def test_century_boundaries(spark):
    from thermograph.functions.periods import century_of

    df = spark.createDataFrame([("1899-12-01",), ("1900-01-01",), ("1999-12-01",), ("2000-01-01",)], "d string")
    got = [r[0] for r in df.select(century_of(F.to_date("d"))).collect()]
    assert got == [19, 20, 20, 21]


def test_union_has_the_declared_schema(spark):
    from thermograph.schemas import SUMMARY_UNION

    city = lines_frame(spark, {"city.csv": CITY_CSV})
    country = lines_frame(spark, {"country.csv": COUNTRY_CSV})
    df = union_summary(tables_from_partials(summary_partials(city, country, "fail")[0]))
    got = [(f.name, f.dataType) for f in df.schema.fields]
    assert got == [(f.name, f.dataType) for f in SUMMARY_UNION.fields]
