"""Malformed landing lines: one reason per line, fail or reject on request."""

from __future__ import annotations

import pytest

from thermograph.operators.ingest import classify_lines, parse_lines
from thermograph.schemas import COUNTRY_LAYOUT

from helpers import lines_frame

HEADER = "dt,avg_temp,avg_temp_uncertainty,country"

# Made-up lines for the test, several deliberately corrupted.
CASES = [
    ("not-a-date,1.0,0.5,Norland", "bad_date"),
    ("2013-13-01,1.0,0.5,Norland", "bad_date"),
    ("2013-01-05 junk,1.0,0.5,Norland", "bad_date"),
    ("2013/01/01,1.0,0.5,Norland", "bad_date"),
    ("0000-00-00,1.0,0.5,Norland", "bad_date"),
    ("2013-02-30,1.0,0.5,Norland", "bad_date"),
    ("2013-1-5,1.0,0.5,Norland", "accepted"),
    ("2013-01-01,abc,0.5,Norland", "bad_number"),
    ("2013-01-01,1.0,abc,Norland", "bad_number"),
    ("2013-01-01, ,0.5,Norland", "bad_number"),
    ("2013-01-01,1O.5,0.5,Norland", "bad_number"),
    ("2013-01-01,--,0.5,Norland", "bad_number"),
    ("2013-01-01,n/a,0.5,Norland", "bad_number"),
    ("2013-01-01,NaN,0.5,Norland", "accepted"),
    ("2013-01-01,-1.5e2,+0.5,Norland", "accepted"),
    ("2013-01-01,1.0,0.5,", "short_row"),
    ("2013-01-01,1.0", "short_row"),
    ("", "short_row"),
    ("not-a-date,abc", "short_row"),
    ("2013-01-01,1.0,0.5,Norland,extra", "accepted"),
    ('2013-01-01,1.0,0.5,"Isles, Outer"', "accepted"),
    ("DT,AVG_TEMP,AVG_TEMP_UNCERTAINTY,COUNTRY", "header"),
    ("2013-01-01,,,Norland", "accepted"),
    ("2012-2-29,1.0,0.5,Norland", "accepted"),
    ("2013-02-29,1.0,0.5,Norland", "bad_date"),
    ("1900-02-29,1.0,0.5,Norland", "bad_date"),
    ("2000-02-29,1.0,0.5,Norland", "accepted"),
    ("0999-01-01,1.0,0.5,Norland", "accepted"),
    ("999-01-01,1.0,0.5,Norland", "bad_date"),
    ("2013-001-01,1.0,0.5,Norland", "bad_date"),
    (" 2013-01-01,1.0,0.5,Norland", "bad_date"),
    ("2013-01-01,1.,0.5,Norland", "accepted"),
    ("2013-01-01,.5,0.5,Norland", "bad_number"),
    ("2013-01-01,Infinity,0.5,Norland", "bad_number"),
    ("2013-01-01,nan,0.5,Norland", "bad_number"),
]


def test_each_line_gets_its_first_reason(spark):
    text = "\n".join([HEADER] + [line for line, _ in CASES])
    lines = lines_frame(spark, {"a.csv": text})
    got = {
        r.line_no: r["class"]
        for r in classify_lines(lines, COUNTRY_LAYOUT).select("line_no", "class").collect()
    }
    assert got[1] == "header"
    for i, (line, want) in enumerate(CASES, start=2):
        assert got[i] == want, (line, got[i], want)


def test_accepted_values_are_typed(spark):
    text = "\n".join([HEADER, "2013-1-5,NaN,,Norland", '2013-01-01,-1.5e2,0.25,"Isles, Outer",x'])
    readings, rejects = parse_lines(lines_frame(spark, {"a.csv": text}), COUNTRY_LAYOUT, "reject")
    rows = sorted(readings.collect(), key=lambda r: r.line_no)
    assert str(rows[0].dt) == "2013-01-05" and rows[0].avg_temp != rows[0].avg_temp
    assert rows[0].avg_temp_uncertainty is None
    assert rows[1].avg_temp == -150.0 and rows[1].country == "Isles, Outer"
    assert rejects.count() == 0


def test_reject_mode_quarantines_with_reason(spark):
    text = "\n".join([HEADER, "2013-01-01,abc,0.5,Norland", "2013-01-01,1.0,0.5,Norland"])
    readings, rejects = parse_lines(lines_frame(spark, {"a.csv": text}), COUNTRY_LAYOUT, "reject")
    assert readings.count() == 1
    (r,) = rejects.collect()
    assert (r.file_name, r.line_no, r.line, r.reason) == ("a.csv", 2, "2013-01-01,abc,0.5,Norland", "bad_number")


def test_fail_mode_raises_on_malformed_line(spark):
    text = "\n".join([HEADER, "2013-01-01,abc,0.5,Norland"])
    readings, _ = parse_lines(lines_frame(spark, {"a.csv": text}), COUNTRY_LAYOUT, "fail")
    with pytest.raises(Exception, match="malformed line"):
        readings.select("country").collect()


def test_header_is_taken_from_first_file_and_dropped_everywhere(spark):
    files = {"b.csv": "DT,Avg_Temp,AVG_TEMP_UNCERTAINTY,Country\n2000-01-01,1.0,0.1,X", "a.csv": HEADER}
    readings, rejects = parse_lines(lines_frame(spark, files), COUNTRY_LAYOUT, "reject")
    assert readings.count() == 1 and rejects.count() == 0


def test_empty_and_header_only_inputs_give_no_rows(spark):
    from thermograph.schemas import LINES

    empty = spark.createDataFrame([], LINES)
    readings, rejects = parse_lines(empty, COUNTRY_LAYOUT, "fail")
    assert readings.count() == 0 and rejects.count() == 0
    header_only = lines_frame(spark, {"a.csv": HEADER})
    readings, rejects = parse_lines(header_only, COUNTRY_LAYOUT, "fail")
    assert readings.count() == 0 and rejects.count() == 0


def test_a_number_or_date_before_a_line_terminator_is_malformed(spark):
    from pyspark.sql import functions as F

    from thermograph.functions.parsing import is_decimal_text, parse_reading_date

    # Deliberately corrupted fields, made up for the test.
    rows = [(f"1.0{end}", f"2000-01-01{end}") for end in ("", "\u2028", "\u0085", "\n")]
    found = spark.createDataFrame(rows, "n string, d string").select(is_decimal_text(F.col("n")), parse_reading_date(F.col("d")).isNotNull())
    assert [tuple(r) for r in found.collect()] == [(True, True)] + [(False, False)] * 3


def test_infinity_and_nan_stay_apart_in_approximate_medians(spark):
    import datetime as dt

    from thermograph.operators.climate import approx_median

    inf, nan = float("inf"), float("nan")
    rows = [(dt.date(2000, m, 1), t, "A") for m, t in enumerate([1.0, inf, inf, inf, nan], 1)]
    (row,) = approx_median(spark.createDataFrame(rows, "dt date, avg_temp double, city string"), ["city"]).collect()
    assert row.median_temp == inf
