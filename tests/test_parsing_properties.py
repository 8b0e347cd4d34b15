"""Property checks: parsers never raise and agree with plain Python parsing."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridemart.functions import parse_date, parse_decimal, parse_int, parse_local_timestamp

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=12),
    st.from_regex(r"\A[+-]?[0-9]{0,6}(\.[0-9]{0,3})?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\Z"),
)


def _collect(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _expected_int(v):
    if v is None:
        return None
    t = v.strip(" ")
    import re

    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or (m.group(2) == "" and m.group(3) is None) or t in ("", "+", "-"):
        return None
    digits = m.group(2) or "0"
    n = int(m.group(1) + digits)
    return n if -(2**31) <= n < 2**31 else None


def _expected_decimal(v):
    if v is None:
        return None
    import re

    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    d = Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 10 else None


def _expected_date(v):
    if v is None:
        return None
    t = v.strip(" ")
    try:
        if len(t) == 10 and t[4] == "-" and t[7] == "-" and t.replace("-", "").isdigit():
            return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None
    return None


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsers_match_python(spark, values):
    assert _collect(spark, values, parse_int) == [_expected_int(v) for v in values]
    assert _collect(spark, values, parse_decimal) == [_expected_decimal(v) for v in values]
    assert _collect(spark, values, parse_date) == [_expected_date(v) for v in values]
    stamps = _collect(spark, values, parse_local_timestamp)
    assert len(stamps) == len(values)
