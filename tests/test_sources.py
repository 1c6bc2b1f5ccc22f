"""Readers coerce stored types to the fixed schema and accept catalog names."""

import datetime as dt
import os

from tagscope.sources.slices import slice_date_range, slice_day, slice_normalized_day
from tagscope.sources.tables import read_observations, read_points


def test_numbers_dates_and_timestamps_become_text(spark, scratch):
    path = os.path.join(scratch, "typed")
    rows = [("1.2.3.4", "T1", 1, dt.date(2020, 6, 1), dt.datetime(2020, 6, 1, 3)), ("1.2.3.4", "T2", None, None, None)]
    spark.createDataFrame(rows, "ipid STRING, tagid STRING, tagweight INT, dt DATE, ingest_ts TIMESTAMP").write.parquet(path)
    got = read_observations(spark, path)
    assert dict(got.dtypes) == {"ipid": "string", "tagid": "string", "tagweight": "string", "dt": "string", "ingest_ts": "timestamp"}
    assert sorted((r.tagweight, r.dt) for r in got.collect() if r.tagweight) == [("1", "2020-06-01")]
    assert got.count() == 2

    ts_path = os.path.join(scratch, "typed_ts")
    spark.createDataFrame([("a", "T", 0.5, dt.datetime(2020, 6, 1, 10, 0, 0))], "ipid STRING, tagid STRING, tagweight DOUBLE, dt TIMESTAMP").write.parquet(ts_path)
    r = read_observations(spark, ts_path).first()
    assert r.tagweight == "0.5" and r.dt == "2020-06-01 10:00:00" and r.ingest_ts is None
    assert slice_normalized_day(read_observations(spark, ts_path), "2020-06-01").count() == 1


def test_catalog_names_are_read_as_tables(spark):
    spark.createDataFrame([("T1", 3)], "tagid STRING, points BIGINT").createOrReplaceTempView("points_view")
    got = read_points(spark, "points_view")
    assert dict(got.dtypes) == {"tagid": "string", "points": "int"} and got.first().points == 3


def test_slices_bind_days_and_reject_bad_text(spark):
    import pytest

    # Made-up rows covering the day spellings the slices must tell apart.
    obs = spark.createDataFrame(
        [("a", "t", "1", d, None) for d in ["2020-06-01", "2020-6-1", "2020-06-01 05:00:00", "2020-06-07 05:00:00", "20200601", None]],
        "ipid STRING, tagid STRING, tagweight STRING, dt STRING, ingest_ts TIMESTAMP",
    )
    assert [r.dt for r in slice_day(obs, "2020-06-01").collect()] == ["2020-06-01"]
    assert sorted(r.dt for r in slice_normalized_day(obs, "2020-06-01").collect()) == ["2020-06-01", "2020-06-01 05:00:00", "2020-6-1"]
    assert sorted(r.dt for r in slice_date_range(obs, "2020-06-01", "2020-06-07").collect()) == ["2020-06-01", "2020-06-01 05:00:00"]
    with pytest.raises(ValueError):
        slice_day(obs, "2020-06-01' OR '1'='1")
