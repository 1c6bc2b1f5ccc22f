"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("profile_tag_ip", "tag_points", "subject_items", "index_documents", "profile_tag_history")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        items = [norm(x) for x in v]
        if v and all(isinstance(x, dict) or hasattr(x, "asDict") for x in v):
            # Lists of structs compare as multisets here; their order is
            # checked by the unit tests of the operators that build them.
            return tuple(sorted(items, key=repr))
        return tuple(items)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = as_multiset(spark_df.collect())
    want = as_multiset(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    return sum(got.values())
