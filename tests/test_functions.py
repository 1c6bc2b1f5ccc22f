"""Column functions on hand-picked edge values."""

import datetime as dt

import pytest

from tagscope.functions.days import is_exact_day_text, normalize_day
from tagscope.functions.documents import is_json_object
from tagscope.functions.ipv4 import ipv4_to_long, is_private_number, is_public, is_valid_ipv4

IPS = {
    "8.8.8.8": (134744072, True, True),
    "10.0.0.0": (167772160, False, True),
    "10.0.0.1": (167772161, False, False),
    "10.255.255.255": (184549375, False, True),
    "010.1.2.3": (167838211, False, False),
    "172.15.255.255": (2886729727, True, True),
    "172.16.0.0": (2886729728, False, True),
    "172.31.255.255": (2887778303, False, True),
    "172.32.0.0": (2887778304, True, True),
    "192.167.255.255": (3232235519, True, True),
    "192.168.0.0": (3232235520, False, True),
    "192.168.255.255": (3232301055, False, True),
    "192.169.0.0": (3232301056, True, True),
    "100.64.7.21": (1681917717, True, True),
    "127.0.0.1": (2130706433, True, True),
    "255.255.255.255": (4294967295, True, True),
    "0.0.0.0": (0, True, True),
    "300.1.1.1": (None, False, False),
    "256.0.0.1": (None, False, False),
    "1.2.3": (None, False, False),
    "1.2.3.4.5": (None, False, False),
    " 1.2.3.4": (None, False, False),
    "1.2.3.4 ": (None, False, False),
    "::ffff:1.2.3.4": (None, False, False),
    "2001:db8::1": (None, False, False),
    "unknown": (None, False, False),
    "": (None, False, False),
    "1.2.3.0004": (None, False, False),
    "١.٢.٣.٤": (None, False, False),
}


def test_address_numbers_and_policies(spark):
    df = spark.createDataFrame([(k,) for k in IPS] + [(None,)], "ip STRING")
    got = {
        r.ip: (r.n, r.pub, r.leg)
        for r in df.select("ip", ipv4_to_long("ip").alias("n"), is_public("ip").alias("pub"), is_public("ip", "legacy").alias("leg")).collect()
    }
    assert got.pop(None) == (None, False, False)
    assert got == IPS


def test_private_flag_matches_number_ranges(spark):
    df = spark.createDataFrame([(k,) for k in IPS], "ip STRING")
    for r in df.select("ip", is_private_number(ipv4_to_long("ip")).alias("p"), is_valid_ipv4("ip").alias("v")).collect():
        n = IPS[r.ip][0]
        assert r.v == (n is not None)
        assert r.p == (None if n is None else (167772160 <= n <= 184549375 or 2886729728 <= n <= 2887778303 or 3232235520 <= n <= 3232301055))


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError):
        is_public("ip", "strict")


DAYS = {
    "2020-06-01": dt.date(2020, 6, 1),
    "2020-6-1": dt.date(2020, 6, 1),
    "2020-06-1": dt.date(2020, 6, 1),
    "2020-06-01 10:00:00": dt.date(2020, 6, 1),
    "2020-06-01 10:00": dt.date(2020, 6, 1),
    "20200601": None,
    "N/A": None,
    "0000-00-00": None,
    "2020-13-01": None,
    "2020-02-30": None,
    "2020-06-01T10:00:00": None,
    " 2020-06-01": None,
    "": None,
}


def test_day_normalisation(spark):
    df = spark.createDataFrame([(k,) for k in DAYS] + [(None,)], "dt STRING")
    got = {r.dt: r.d for r in df.select("dt", normalize_day("dt").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == DAYS
    exact = {r.dt: r.e for r in df.select("dt", is_exact_day_text("dt").alias("e")).collect()}
    assert [k for k, v in exact.items() if v] == ["2020-06-01"]


def test_json_object_detection(spark):
    cases = {
        '{"a":1}': True, ' {"a": {"b": [1]}} ': True, "{}": True, '{"a":1} x': False, '{"a":': False,
        "": False, "[1,2]": False, '"s"': False, '{"a":1,"a":2}': False, "null": False,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "doc STRING")
    got = {r.doc: r.ok for r in df.select("doc", is_json_object("doc").alias("ok")).collect()}
    assert got.pop(None) is False
    assert got == cases
