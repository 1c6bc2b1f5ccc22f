"""IPv4 address parsing and the private-range tests, as Column expressions.

Validity and the private ranges are decided by anchored regular expressions
on the text, so an address filter is two pattern matches inside whole-stage
codegen rather than a split and four casts per test.  ``ipv4_to_long`` gives
the address number where a query reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet, 0-255, one to three digits, a leading zero allowed.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Exactly four octets separated by dots, and nothing else.
VALID_IPV4 = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

# RFC 1918 private ranges as inclusive (first, last) address numbers:
# 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE_RANGES = (
    (167772160, 184549375),
    (2886729728, 2887778303),
    (3232235520, 3232301055),
)
# The same three ranges as prefixes of a valid address text.
PRIVATE_PREFIX = r"^(0?10\.|172\.0?(1[6-9]|2[0-9]|3[01])\.|192\.168\.)"

# The legacy address test excludes only numbers strictly between
# 167772160 and 184549375, the interior of 10/8; it is kept so that scores
# stay comparable with earlier runs.  As text: first octet 10, except the
# two bounds.
LEGACY_EXCLUDED_OPEN_RANGE = (167772160, 184549375)
_TEN = r"^0?10\."
_TEN_BOUNDS = r"^0?10\.(0{1,3}\.0{1,3}\.0{1,3}|255\.255\.255)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_ipv4(ip: Column | str) -> Column:
    """True when the text is four decimal octets of 0-255, else False."""
    return F.coalesce(_col(ip).rlike(VALID_IPV4), F.lit(False))


def ipv4_to_long(ip: Column | str) -> Column:
    """The 32-bit number of a dotted-quad address as a bigint, NULL when the
    text is malformed.  Never fails and is never negative."""
    ip = _col(ip)
    parts = F.split(ip, r"\.")
    o = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    return F.when(ip.rlike(VALID_IPV4), o[0] * 16777216 + o[1] * 65536 + o[2] * 256 + o[3])


def is_private_number(n: Column) -> Column:
    """True inside 10/8, 172.16/12 or 192.168/16 (inclusive), NULL for NULL."""
    test = None
    for lo, hi in PRIVATE_RANGES:
        t = n.between(F.lit(lo), F.lit(hi))
        test = t if test is None else (test | t)
    return test


def is_private_text(ip: Column | str) -> Column:
    """For a valid address text: whether it lies in a private range."""
    return _col(ip).rlike(PRIVATE_PREFIX)


def is_public(ip: Column | str, policy: str = "rfc1918") -> Column:
    """Whether an address should be scored.

    ``policy="rfc1918"`` keeps valid addresses outside the three private
    ranges (bounds inclusive).  ``policy="legacy"`` keeps valid addresses
    not strictly inside 10/8 (the legacy test).
    Malformed and NULL addresses are never public.
    """
    ip = _col(ip)
    if policy == "rfc1918":
        test = ip.rlike(VALID_IPV4) & ~ip.rlike(PRIVATE_PREFIX)
    elif policy == "legacy":
        test = ip.rlike(VALID_IPV4) & (~ip.rlike(_TEN) | ip.rlike(_TEN_BOUNDS))
    else:
        raise ValueError(f"unknown ip_policy {policy!r}; use 'rfc1918' or 'legacy'")
    return F.coalesce(test, F.lit(False))
