"""Day slices of the observation table.

``slice_day`` matches the stored text exactly and so prunes a table
partitioned by ``dt``; ``slice_normalized_day`` first normalises the text so
that ``2020-06-01 10:00:00`` and ``2020-6-1`` match too; ``slice_date_range``
compares text, inclusive at both ends.  Days are bound as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.days import check_day_text, may_normalize_between, normalize_day, today_text


def slice_day(obs: DataFrame, day: str | None = None, dt_col: str = "dt") -> DataFrame:
    """Rows whose ``dt`` text equals ``day`` (default: today, UTC)."""
    day = check_day_text(day or today_text())
    return obs.where(F.col(dt_col) == F.lit(day))


def slice_normalized_day(obs: DataFrame, day: str, dt_col: str = "dt") -> DataFrame:
    """Rows whose ``dt`` normalises to ``day``; junk never matches nor fails.
    The possible spellings of the day are tested in the scan."""
    day = check_day_text(day)
    return obs.where(may_normalize_between(dt_col, day, day) & (normalize_day(dt_col) == F.lit(day).cast("date")))


def slice_date_range(obs: DataFrame, start: str, end: str, dt_col: str = "dt") -> DataFrame:
    """Rows with ``start <= dt <= end`` compared as text (code point order)."""
    start, end = check_day_text(start), check_day_text(end)
    return obs.where(F.col(dt_col).between(F.lit(start), F.lit(end)))


def with_day(obs: DataFrame, dt_col: str = "dt", name: str = "day") -> DataFrame:
    """Adds the normalised date of ``dt`` (NULL when it does not normalise)."""
    return obs.withColumn(name, normalize_day(dt_col))
