"""Address parsing and day normalisation against plain-Python versions of the
same rules, on generated strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagscope.functions.days import normalize_day
from tagscope.functions.ipv4 import ipv4_to_long, is_public

OCTET_TEXT = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["", "01", "001", "0255", " 1", "a", "-1", "1e2"]))
ADDRESS = st.one_of(
    st.lists(OCTET_TEXT, min_size=3, max_size=5).map(".".join),
    st.text(alphabet="0123456789. :abcdef", max_size=20),
)


def python_number(text):
    if not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", text):
        return None
    parts = [int(p) for p in text.split(".")]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]


def python_public(text):
    n = python_number(text)
    if n is None:
        return False
    return not (167772160 <= n <= 184549375 or 2886729728 <= n <= 2887778303 or 3232235520 <= n <= 3232301055)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ADDRESS, min_size=50, max_size=120))
def test_address_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip STRING")
    got = [(r.ip, r.n, r.p) for r in df.select("ip", ipv4_to_long("ip").alias("n"), is_public("ip").alias("p")).collect()]
    assert got == [(t, python_number(t), python_public(t)) for t in texts]


DAY_TEXT = st.one_of(
    st.builds(
        lambda y, m, d, pad, time: f"{y:04d}-{m:02d}-{d:02d}" if pad else f"{y}-{m}-{d}" + time,
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.booleans(),
        st.sampled_from(["", " 10:00:00", " 1:05", "T10:00", " junk", "0"]),
    ),
    st.text(alphabet="0123456789-: NA/", max_size=20),
)


def python_day(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DAY_TEXT, min_size=50, max_size=120))
def test_day_normalisation_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "dt STRING")
    got = [(r.dt, r.d) for r in df.select("dt", normalize_day("dt").alias("d")).collect()]
    assert got == [(t, python_day(t)) for t in texts]
