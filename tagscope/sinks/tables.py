"""Partitioned table writes that replace only the partitions they touch.

Dynamic partition overwrite stages the new files and swaps in each written
partition at commit, so a rerun for the same day yields the same table and
other days are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagscope.session import stored


def write_partitions(df: DataFrame, path: str, partition_cols: list[str] | tuple[str, ...], fmt: str = "parquet") -> None:
    """Writes ``df`` under ``path`` partitioned by ``partition_cols``,
    replacing exactly the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def replace_days(df: DataFrame, path: str, day_col: str, days: list[str]) -> DataFrame:
    """Writes ``df`` under ``path`` partitioned by ``day_col``, replacing every
    day of ``days``: one that has no rows now gets an empty partition.
    Returns the rows written, which are computed once."""
    df = stored(df, "days")
    write_partitions(df, path, [day_col])
    found = {str(r[0]) for r in df.select(day_col).distinct().collect()}  # some of ``days``
    for day in sorted({*days} - found):
        df.drop(day_col).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={day}")
    return df


def read_days(spark: SparkSession, path: str, schema: StructType, day_col: str, start: str, end: str) -> DataFrame:
    """The days from ``start`` to ``end`` of a table that ``replace_days``
    wrote, with the columns and types of the rows written."""
    first, last = (F.lit(d).cast(schema[day_col].dataType) for d in (start, end))
    return spark.read.schema(schema).parquet(path).where(F.col(day_col).between(first, last)).select(schema.names)


def upsert_rows(rows: DataFrame, path: str, day_col: str, keys: list[str]) -> None:
    """Puts ``rows`` into the table under ``path``, partitioned by ``day_col``:
    each replaces the row of its day with the same ``keys``, if there is one.

    Only the days that ``rows`` touch are written again.  They are stored
    aside first, because a partition can't be read and replaced at once."""
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    touched = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(day_col).isin(days))
    others = touched.join(rows.select(day_col, *keys), [day_col, *keys], "left_anti")
    write_partitions(stored(others.unionByName(rows), "upsert"), path, [day_col])


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` to ``path``, replacing whatever was there."""
    df.write.mode("overwrite").format(fmt).save(path)
