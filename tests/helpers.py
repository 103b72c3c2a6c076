"""Shared helpers for the tests: building line tables and comparing frames."""

from __future__ import annotations

import datetime as dt
import math

from thermograph.schemas import LINES


def lines_frame(spark, files: dict[str, str]):
    """A raw-lines table from {file name: file text}, one row per physical line."""
    received = dt.datetime(2025, 1, 1)
    rows = []
    for i, (name, text) in enumerate(sorted(files.items())):
        for n, line in enumerate(text.split("\n"), start=1):
            rows.append((name, n, line, received + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, LINES)


def same_float(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def _plain(v):
    import pandas as pd

    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def frames_equal(got, want, tol=1e-9):
    """Compare two pandas frames as unordered bags of rows, floats with a tolerance."""
    import pandas as pd

    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    # Sort by every column, exact ones first: a nullable integer column such
    # as a period arrives as float in pandas but still identifies the row.
    keys = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])] + [
        c for c in got.columns if pd.api.types.is_float_dtype(got[c])
    ]

    def prep(df):
        df = df.copy()
        for c in df.columns:
            if hasattr(df[c], "dt") and getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
            if isinstance(df[c].dtype, pd.Int32Dtype | pd.Int64Dtype):  # as pandas reads nullable numbers from Spark
                df[c] = df[c].astype(float)
            if df[c].dtype == object:
                df[c] = df[c].map(_plain)
        return df.sort_values(keys, na_position="first").reset_index(drop=True)

    g, w = prep(got), prep(want)
    for c in g.columns:
        for x, y in zip(g[c].tolist(), w[c].tolist()):
            if isinstance(x, float) or isinstance(y, float):
                assert same_float(x, y, tol), (c, x, y)
            else:
                same = (x == y) or (x is None and y is None) or (
                    x != x and y != y
                )
                assert same, (c, x, y)
