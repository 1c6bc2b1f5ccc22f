"""Day handling: normalising the free-text ``dt`` column to a date.

``dt`` arrives mostly as ``yyyy-MM-dd`` but also with a time part, without
zero padding, as ``yyyyMMdd`` and as junk.  Only year-month-day written with
hyphens (month and day with or without a leading zero), optionally followed
by a space and a time, normalises; everything else maps to NULL without
failing the job.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with hyphens, optionally a space and an H:mm[:ss[.fff]] time.
DAY_TEXT = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_day(dt: Column | str) -> Column:
    """The calendar date a ``dt`` text stands for, or NULL.

    The anchored pattern decides which texts qualify; Spark's own string to
    date cast (a hand-written parser, cheaper than a formatter) then reads
    the date part and yields NULL for invalid calendar dates such as
    ``2020-13-01`` or ``0000-00-00``.
    """
    dt = _col(dt)
    return F.when(dt.rlike(DAY_TEXT), dt.try_cast("date"))


def may_normalize_between(dt: Column | str, start: str, end: str) -> Column:
    """A test that every text normalising to a day in ``[start, end]`` passes,
    made of text prefixes only.  The scan can evaluate it on file statistics
    and on partition names, so other days aren't read; the exact test is
    still needed after it."""
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if first == last:
        prefixes = {f"{first.year:04d}-{m}-{d}" for m in _spellings(first.month) for d in _spellings(first.day)}
    else:
        months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
        prefixes = {f"{n // 12:04d}-{m}-" for n in months for m in _spellings(n % 12 + 1)}
    dt = _col(dt)
    return functools.reduce(Column.__or__, (dt.startswith(p) for p in sorted(prefixes)), F.lit(False))


def _spellings(n: int) -> set[str]:
    """A month or day with and without its leading zero."""
    return {str(n), f"{n:02d}"}


def is_exact_day_text(dt: Column | str) -> Column:
    """True when ``dt`` is written exactly ``yyyy-MM-dd`` and is a valid date."""
    dt = _col(dt)
    return F.coalesce(
        dt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & dt.try_cast("date").isNotNull(),
        F.lit(False),
    )


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch of ``day`` 00:00 UTC, independent of the
    session time zone."""
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def arrived_before_cutoff(ingest_ts: Column | str, day: Column, days_after: int = 2) -> Column:
    """True when ``ingest_ts`` is before ``day`` 00:00 UTC plus ``days_after`` days."""
    return F.unix_micros(_col(ingest_ts)) < day_start_micros(day) + F.lit(days_after * MICROS_PER_DAY)


def today_text() -> str:
    """Today's date in UTC as ``yyyy-MM-dd``: the default day of a run."""
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def check_day_text(day: str) -> str:
    """Validate a ``yyyy-MM-dd`` parameter; it is bound as a literal, never
    spliced into SQL text."""
    return _dt.date.fromisoformat(day).isoformat()


def day_range(start: str, end: str) -> list[str]:
    """Every calendar day from ``start`` to ``end`` inclusive."""
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    return [(s + _dt.timedelta(days=i)).isoformat() for i in range((e - s).days + 1)]
