"""Ingest of the line tables against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from thermograph.plans import landing_jobs

DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")


def _classify(line, header, width):
    if line.lower() == header.lower():
        return "header", None
    fields = next(csv.reader([line])) if line else []
    if len(fields) < width or fields[width - 1] == "":
        return "short_row", None
    day = None
    if DATE.fullmatch(fields[0]):
        y, m, d = (int(p) for p in fields[0].split("-"))
        try:
            day = dt.date(y, m, d)
        except ValueError:
            day = None
    if day is None:
        return "bad_date", None
    for f in fields[1:3]:
        if f != "" and not (NUMBER.fullmatch(f) or f == "NaN"):
            return "bad_number", None
    return "accepted", (day, fields)


def _expected(path, width):
    rows = pq.read_table(path).to_pylist()
    first = min((r for r in rows if r["line_no"] == 1), key=lambda r: r["file_name"])
    out = []
    for r in rows:
        cls, parsed = _classify(r["line"], first["line"], width)
        out.append((r["file_name"], r["line_no"], cls, parsed))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("kind,width", [("city", 7), ("country", 4)])
def test_malformed_lines_match(spark, folder, kind, width):
    want = sorted(
        (f, n, c) for f, n, c, _ in _expected(f"{folder}/{kind}_lines.parquet", width)
        if c not in ("header", "accepted")
    )
    got = sorted(
        (r.file_name, r.line_no, r.reason)
        for r in getattr(landing_jobs, f"malformed_{kind}_lines")(spark, folder).collect()
    )
    assert got == want


@pytest.mark.parametrize("kind,width", [("city", 7), ("country", 4)])
def test_accepted_lines_match(spark, folder, kind, width):
    want = {}
    for f, n, c, parsed in _expected(f"{folder}/{kind}_lines.parquet", width):
        if c == "accepted":
            day, fields = parsed
            temp = None if fields[1] == "" else float(fields[1])
            want[(f, n)] = (day, temp, tuple(fields[3:width]))
    got = {}
    for r in getattr(landing_jobs, f"ingest_{kind}_lines")(spark, folder).collect():
        text = tuple(r[c] for c in r.__fields__[5:])
        got[(r.file_name, r.line_no)] = (r.dt, r.avg_temp, text)
    assert got.keys() == want.keys()
    for k, (day, temp, text) in want.items():
        g = got[k]
        assert g[0] == day and g[2] == text
        assert (g[1] is None and temp is None) or g[1] == temp or (g[1] != g[1] and temp != temp)


def test_line_counts_add_up(spark, folder):
    counts = landing_jobs.malformed_line_counts(spark, folder).toPandas()
    for kind in ("city", "country"):
        total = pq.read_metadata(f"{folder}/{kind}_lines.parquet").num_rows
        assert counts[counts["input"] == kind]["lines"].sum() == total
    accepted = counts[(counts["input"] == "city") & (counts["class"] == "accepted")]["lines"].sum()
    assert accepted == landing_jobs.ingest_city_lines(spark, folder).count()


def _mean(s):
    # NaN makes the mean NaN.
    return float(s.to_numpy().mean())


def _max(s):
    # NaN is larger than every number.
    v = s.to_numpy()
    return float("nan") if (v != v).any() else float(v.max())


def _min(s):
    v = s.to_numpy()
    nums = v[v == v]
    return float(nums.min()) if len(nums) else float("nan")


def test_line_counts_match_plain_rules(spark, folder):
    want = {}
    for kind, width in (("city", 7), ("country", 4)):
        for f, _, c, _ in _expected(f"{folder}/{kind}_lines.parquet", width):
            want[(kind, f, c)] = want.get((kind, f, c), 0) + 1
    got = {
        (r.input, r.file_name, r["class"]): r.lines
        for r in landing_jobs.malformed_line_counts(spark, folder).collect()
    }
    assert got == want


def test_summary_tables_from_lines_match_plain_rules(spark, folder):
    import pandas as pd

    from helpers import frames_equal

    parts = []
    for kind, width, tables in (
        ("city", 7, ("cities_year", "cities_century", "cities_whole_period")),
        ("country", 4, ("countries_year", "countries_century", "countries_whole_period")),
    ):
        rows = [
            (parsed[1][3], parsed[0].year, float(parsed[1][1]))
            for _, _, c, parsed in _expected(f"{folder}/{kind}_lines.parquet", width)
            if c == "accepted" and parsed[1][1] != ""
        ]
        df = pd.DataFrame(rows, columns=["name", "year", "t"])
        df["century"] = df["year"] // 100 + 1
        for table, period in zip(tables, ("year", "century", None)):
            keys = ["name"] + ([period] if period else [])
            g = df.groupby(keys)["t"].agg([_mean, _max, _min]).reset_index()
            g["period"] = g[period] if period else None
            g["table_name"] = table
            parts.append(
                g.rename(columns={"_mean": "avgtemp", "_max": "maxtemp", "_min": "mintemp"})[
                    ["table_name", "name", "period", "avgtemp", "maxtemp", "mintemp"]
                ]
            )
    want = pd.concat(parts, ignore_index=True)
    want["period"] = want["period"].astype("float")
    got = landing_jobs.temperature_summary_tables(spark, folder).toPandas()
    got["period"] = got["period"].astype("float")
    frames_equal(got, want)


def test_step_queries_match_plain_rules(spark, folder):
    from thermograph.plans import steps

    expected = {}
    for kind, width in (("city", 7), ("country", 4)):
        expected[kind] = _expected(f"{folder}/{kind}_lines.parquet", width)
    want_bad = sorted(
        (kind, f, n, c)
        for kind, rows in expected.items()
        for f, n, c, _ in rows
        if c in ("short_row", "bad_date", "bad_number")
    )
    got_bad = sorted(
        (r.input, r.file_name, r.line_no, r.reason)
        for r in steps.malformed_readings(spark, folder).collect()
    )
    assert got_bad == want_bad

    want_measures = {
        (f, n): (None if p[1][1] == "" else float(p[1][1]))
        for f, n, c, p in expected["city"]
        if c == "accepted"
    }
    got_measures = {
        (r.file_name, r.line_no): r.avg_temp
        for r in steps.empty_to_null_measures(spark, folder).collect()
    }
    assert got_measures.keys() == want_measures.keys()
    for k, v in want_measures.items():
        g = got_measures[k]
        assert (g is None and v is None) or g == v or (g != g and v != v)

    dates = {
        (r.file_name, r.line_no): r.dt for r in steps.parse_reading_dates(spark, folder).collect()
    }
    for f, n, c, p in expected["city"]:
        if c == "header":
            assert (f, n) not in dates
        elif c in ("accepted", "bad_number"):
            assert dates[(f, n)] is not None
        elif c == "bad_date":
            assert dates[(f, n)] is None
