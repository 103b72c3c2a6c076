"""Line classification on generated lines against the plain-Python rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermograph.operators.ingest import classify_lines
from thermograph.schemas import COUNTRY_LAYOUT

from helpers import lines_frame
from test_ingest_reference import _classify

HEADER = COUNTRY_LAYOUT.header

# Made-up field values for the test, many of them deliberately malformed.
dates = st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.dates().map(lambda d: f"{d.year:04d}-{d.month}-{d.day}"),
    st.sampled_from(["2013-13-01", "2013-02-30", "0000-00-00", "not-a-date", "2013/01/01",
                     "2013-01-01 00:00:00", "", "13-01-01", "2013-1-1x"]),
)
numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda x: repr(float(x))),
    st.integers(-100, 100).map(str),
    st.sampled_from(["", "NaN", "abc", " ", "1O.5", "--", "n/a", "+1.5", "-2e3", "1.", ".5", "inf"]),
)
names = st.one_of(
    st.sampled_from(["Norland", "Côte d'Azur", "", " Oslo ", "ÅLBY"]),
    st.text(alphabet="ab ,", min_size=1, max_size=6),
)


def _quote(field: str) -> str:
    return f'"{field}"' if "," in field else field


lines = st.builds(
    lambda d, t, u, c, extra, width: ",".join(
        ([d, t, u, _quote(c)] + ([extra] if extra is not None else []))[:width]
    ),
    dates, numbers, numbers, names, st.one_of(st.none(), st.just("extra")), st.integers(0, 5),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_classes_match_plain_rules(spark, batch):
    text = "\n".join([HEADER] + batch)
    got = {
        r.line_no: r["class"]
        for r in classify_lines(lines_frame(spark, {"a.csv": text}), COUNTRY_LAYOUT)
        .select("line_no", "class")
        .collect()
    }
    for n, line in enumerate([HEADER] + batch, start=1):
        assert got[n] == _classify(line, HEADER, 4)[0], (line, got[n])
