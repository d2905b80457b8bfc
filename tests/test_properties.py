"""Property checks of the column functions against plain Python on generated inputs."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlog.functions import int_text, utc_date, utc_datetime_text, utc_hour, text_to_epoch

INT32 = (-(2**31), 2**31 - 1)


def python_int_text(s, low, high):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if low <= v <= high else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" +-0123456789.eE-xO\t", max_size=14),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.integers(min_value=-999, max_value=999).map(lambda v: f"  {v} "),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_int_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(int_text("s", "int"), int_text("s", "bigint")).collect()]
    want = [(python_int_text(v, *INT32), python_int_text(v, -(2**63), 2**63 - 1)) for v in values]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-62135596800, max_value=253402300799), min_size=200, max_size=200))
def test_utc_fields_match_python(spark, epochs):
    df = spark.createDataFrame([(e,) for e in epochs], "t bigint")
    got = df.select(utc_date("t"), utc_hour("t"), utc_datetime_text("t"),
                    text_to_epoch(utc_datetime_text("t"))).collect()
    base = datetime.datetime(1970, 1, 1)
    for e, (d, h, text, back) in zip(epochs, got):
        when = base + datetime.timedelta(seconds=e)
        assert d == when.date() and h == when.hour
        assert text == f"{when.year:04d}-{when.month:02d}-{when.day:02d} {when:%H:%M:%S}"
        assert back == e
