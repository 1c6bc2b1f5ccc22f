"""Fixed-schema readers.

Each reader accepts either a catalog table name or a storage path (a
parquet file or folder; ``root`` folders hold ``<name>.parquet``).  Columns
are cast to the fixed schema on read, so a source that stored ``tagweight``
as a number or ``dt`` as a date or timestamp still yields text.  Only the
columns a query selects are read: Catalyst prunes the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = ("ipid", "tagid", "tagweight", "dt", "ingest_ts")
OBSERVATION_SCHEMA = "ipid STRING, tagid STRING, tagweight STRING, dt STRING, ingest_ts TIMESTAMP"
POINTS_SCHEMA = "tagid STRING, points INT"
SUBJECT_ITEM_SCHEMA = "subject STRING, item STRING"
INDEX_DOCUMENT_SCHEMA = "id STRING, doc STRING, emitted_at TIMESTAMP"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def _load(spark: SparkSession, source: str) -> DataFrame:
    if "/" not in source and spark.catalog.tableExists(source):
        return spark.table(source)
    return spark.read.parquet(source)


def _as_text(df: DataFrame, name: str) -> F.Column:
    """A column as plain text; dates render as yyyy-MM-dd."""
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        return F.lit(None).cast("string").alias(name)
    if dtype == "date":
        return F.date_format(F.col(name), "yyyy-MM-dd").alias(name)
    return F.col(name).cast("string").alias(name)


def read_observations(spark: SparkSession, source: str) -> DataFrame:
    """Observation rows ``ipid, tagid, tagweight, dt, ingest_ts``.

    ``tagweight`` and ``dt`` always come back as text.  Repeats and NULLs are
    kept; the row count equals the source's.
    """
    df = _load(spark, source)
    ts = (
        F.col("ingest_ts").cast("timestamp").alias("ingest_ts")
        if "ingest_ts" in df.columns
        else F.lit(None).cast("timestamp").alias("ingest_ts")
    )
    return df.select(
        _as_text(df, "ipid"), _as_text(df, "tagid"), _as_text(df, "tagweight"), _as_text(df, "dt"), ts
    )


def read_points(spark: SparkSession, source: str) -> DataFrame:
    """The points table ``tagid, points``."""
    df = _load(spark, source)
    return df.select(_as_text(df, "tagid"), F.col("points").cast("int").alias("points"))


def read_subject_items(spark: SparkSession, source: str) -> DataFrame:
    """Generic transactions ``subject, item``."""
    df = _load(spark, source)
    return df.select(_as_text(df, "subject"), _as_text(df, "item"))


def read_index_documents(spark: SparkSession, source: str) -> DataFrame:
    """Queued index documents ``id, doc, emitted_at``."""
    df = _load(spark, source)
    return df.select(
        _as_text(df, "id"), _as_text(df, "doc"), F.col("emitted_at").cast("timestamp").alias("emitted_at")
    )


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_observations(spark, table_path(root, "profile_tag_ip"))


def history(spark: SparkSession, root: str) -> DataFrame:
    """Archived observations; their weights and arrival times are NULL."""
    return read_observations(spark, table_path(root, "profile_tag_history"))


def points(spark: SparkSession, root: str) -> DataFrame:
    return read_points(spark, table_path(root, "tag_points"))


def subject_items(spark: SparkSession, root: str) -> DataFrame:
    return read_subject_items(spark, table_path(root, "subject_items"))


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_index_documents(spark, table_path(root, "index_documents"))
