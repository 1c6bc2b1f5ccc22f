"""A small progress table: the keys (such as days) a resumable job has
finished.  It is written only after the data for those keys has committed,
so a key listed here is complete."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def completed_keys(spark: SparkSession, path: str) -> set[str]:
    """Keys recorded as finished under ``path`` (empty when none yet).

    The list is as long as the job's key range (days of a backfill), never
    proportional to the data."""
    try:
        rows = spark.read.parquet(path).select("key").distinct().collect()
    except AnalysisException:
        return set()
    return {r["key"] for r in rows}


def mark_completed(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Records ``keys`` as finished."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    df = spark.createDataFrame([(k, now) for k in keys], "key STRING, completed_at TIMESTAMP")
    df.coalesce(1).write.mode("append").parquet(path)
