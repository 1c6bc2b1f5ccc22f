"""Warnings of tags that tend to follow, with late rows and restarts."""

import datetime as dt
import itertools
import os
import random

import pytest

from tagscope.streaming import tag_warnings as W

from .compare import assert_same_rows, duck
from .conftest import data_dir

SCHEMA = "ipid string, tagid string, dt string"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_warnings_match_sql(spark, sf):
    root = data_dir(sf)
    n = assert_same_rows(W.stream_tag_warnings(spark, root), duck(root), W.TAG_WARNINGS_SQL)
    assert n > 0


def add(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_add_move_and_withdraw_warnings(spark, scratch):
    live, archive, state = (os.path.join(scratch, d) for d in ("live", "archive", "state"))
    rules = spark.createDataFrame([("a", "b"), ("c", "b")], "first_tag string, next_tag string")
    add(spark, archive, [("old", "a", "2020-01-05"), ("had", "b", "2020-02-01")])

    def after(rows, given=rules):
        add(spark, live, rows)
        W.start_tag_warnings(spark, live, archive, given, state, until_end=True).awaitTermination()
        return {(r.ipid, r.first_tag): (str(r.warned_day), r.gained_day and str(r.gained_day)) for r in W.current_warnings(spark, state).collect()}

    june = "2020-06-{:02d}".format
    assert after([("x", "a", june(5)), ("y", "a", june(5)), ("old", "a", june(5)), ("had", "a", june(5)), (None, "a", june(5))]) == {
        ("x", "a"): (june(5), None), ("y", "a"): (june(5), None)
    }
    # x gains the tag, by both rules; an earlier sighting moves y's warning.
    assert after([("x", "b", "2020-6-9 10:00"), ("x", "c", june(7)), ("y", "a", june(3)), ("y", "a", june(8)), ("y", "a", "junk")]) == {
        ("x", "a"): (june(5), june(9)), ("x", "c"): (june(7), june(9)), ("y", "a"): (june(3), None)
    }
    # Late rows: x had b before c, and y has had a since May. New rules don't change a job under way.
    assert after([("x", "b", june(6)), ("y", "a", "2020-05-24")], rules.limit(0)) == {("x", "a"): (june(5), june(6))}
    # A stop after writing a batch and before its commit: the batch runs again.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    # An earlier start of c makes its warning valid again.
    assert after([("x", "c", june(1))]) == {("x", "a"): (june(5), june(6)), ("x", "c"): (june(1), june(6))}


def test_any_order_of_arrival_gives_the_same_warnings(spark, scratch):
    rng = random.Random(5)
    day = lambda: str(dt.date(2020, 5, 15) + dt.timedelta(rng.randrange(30)))
    rows = [(f"ip{rng.randrange(25)}", rng.choice("abcd"), day()) for _ in range(150)]
    pairs = [("a", "b"), ("b", "c"), ("a", "d")]
    starts = {}
    for i, t, d in rows:
        starts[i, t] = min(d, starts.get((i, t), d))
    want = set()
    for (i, t), (first, then) in itertools.product(starts, pairs):
        start, gained = starts[i, t], starts.get((i, then))
        if t == first and start >= "2020-05-25" and (gained is None or gained > start):
            want.add((i, first, then, start, gained))
    live, archive, state = (os.path.join(scratch, d) for d in ("live", "archive", "state"))
    add(spark, archive, rows[:30])
    for k in range(30, 150, 40):
        add(spark, live, rows[k : k + 40] + rows[k - 10 : k])
    query = W.start_tag_warnings(spark, live, archive, spark.createDataFrame(pairs, "first_tag string, next_tag string"), state, until_end=True, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(os.listdir(f"{state}/starts")) > 2
    got = {(r.ipid, r.first_tag, r.next_tag, str(r.warned_day), r.gained_day and str(r.gained_day)) for r in W.current_warnings(spark, state).collect()}
    assert got == want and len(want) > 10
