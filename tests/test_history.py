"""Periods, successions and reach changes over archived observations."""

import datetime as dt
import glob
import itertools
import os
from collections import defaultdict

import pytest

from tagscope.operators import history as H
from tagscope.plans import history as plans

from .compare import assert_same_rows, duck
from .conftest import data_dir


def day(text):
    return dt.date.fromisoformat(text)


def seen(spark, rows):
    return spark.createDataFrame([(i, t, day(d)) for i, t, d in rows], "ipid string, tagid string, day date")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["ip_tag_periods", "tag_successions", "tag_reach_changes", "association_rules_rolling"])
def test_job_matches_sql(spark, sf, name):
    root = data_dir(sf)
    n = assert_same_rows(getattr(plans, name)(spark, root), duck(root), getattr(plans, f"{name.upper()}_SQL"))
    assert n > 0


def test_periods_end_at_gaps_only(spark):
    rows = [("a", "t", d) for d in ("2020-02-28", "2020-02-29", "2020-03-01", "2020-03-01", "2020-03-03", "2019-12-31", "2020-01-01")]
    got = sorted(map(tuple, H.tag_periods(seen(spark, rows)).collect()))
    assert got == [
        ("a", "t", day("2019-12-31"), day("2020-01-01")),
        ("a", "t", day("2020-02-28"), day("2020-03-01")),
        ("a", "t", day("2020-03-03"), day("2020-03-03")),
    ]


def test_any_day_is_recovered_from_its_periods_and_a_rerun_replaces_them(spark, scratch):
    root, out = data_dir("sf0.001"), os.path.join(scratch, "periods")
    plans.ip_tag_periods(spark, root, out)
    periods = plans.ip_tag_periods(spark, root, out)
    assert periods.count() == plans.ip_tag_periods(spark, root).count() > 0
    observed = H.sightings(plans.history(spark, root)).distinct().collect()
    for d in ("2019-12-31", "2020-03-01", "2020-05-24"):
        want = sorted((r.ipid, r.tagid) for r in observed if r.day == day(d))
        assert sorted(map(tuple, H.tags_on(periods, d).collect())) == want


def test_successions_match_a_plain_count(spark):
    # One address has 40 tags, which blocks of 8 split.
    rows = [("big", f"t{i}", f"2020-01-{1 + i % 28:02d}") for i in range(40)]
    rows += [(f"ip{i}", t, f"2020-01-{1 + (i * k) % 28:02d}") for i in range(30) for k, t in enumerate(("t1", "t2", "t3", "t4"), 1)]
    rows += [("ip1", "t1", "2020-03-01"), ("same", "t1", "2020-01-01"), ("same", "t2", "2020-01-01")]
    starts = {}
    for i, t, d in rows:
        starts[i, t] = min(day(d), starts.get((i, t), day(d)))
    tags, gaps = defaultdict(dict), defaultdict(list)
    for (i, t), d in starts.items():
        tags[i][t] = d
    for own in tags.values():
        for a, b in itertools.permutations(own, 2):
            if own[a] < own[b]:
                gaps[a, b].append((own[b] - own[a]).days)
    have = {t: sum(t in own for own in tags.values()) for t in {t for _, t in starts}}
    want = {
        (a, b, have[a], len(g), len(g) / len(tags), len(g) / have[a], sum(g) / len(g))
        for (a, b), g in gaps.items() if len(g) / len(tags) > 0.02 and len(g) / have[a] > 0.3
    }
    got = H.tag_successions(seen(spark, rows), 0.02, 0.3, block_size=8).collect()
    assert len(got) == len(want) > 4 and {tuple(r) for r in got} == want


def test_new_and_vanished_tags_are_reported(spark):
    weeks = [day("2020-01-06") + dt.timedelta(7 * i) for i in range(8)]
    rows = [(f"ip{i}", "steady", str(w)) for w in weeks for i in range(3)]
    rows += [("", "new", str(weeks[5])), ("x", "gone", str(weeks[3])), ("x", "gone", str(weeks[3] + dt.timedelta(6)))]
    got = {(r.week, r.tagid): (r.n_ips, r.prev_mean, r.change) for r in H.reach_changes(H.weekly_reach(seen(spark, rows)), str(weeks[0]), str(weeks[7])).collect()}
    fall = {(w, "gone"): (0.0, 0.25, "fall") for w in weeks[4:8]}
    assert got == {(weeks[5], "new"): (1.0, 0.0, "rise"), (weeks[6], "new"): (0.0, 0.25, "fall"), (weeks[7], "new"): (0.0, 0.25, "fall"), **fall}


def test_rolling_rules_extend_their_table_by_new_windows(spark, scratch):
    root, out = data_dir("sf0.001"), os.path.join(scratch, "rules")
    plans.association_rules_rolling(spark, root, "2020-05-30", "2020-06-01", output=out)
    kept = {f: os.path.getmtime(f) for f in glob.glob(f"{out}/window_end=*/*.parquet")}
    table = plans.association_rules_rolling(spark, root, "2020-05-30", "2020-06-02", output=out)
    assert all(os.path.getmtime(f) == t for f, t in kept.items()) and len(glob.glob(f"{out}/window_end=*")) == 4
    fresh = plans.association_rules_rolling(spark, root, "2020-05-30", "2020-06-02")
    assert table.columns == fresh.columns
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, fresh.collect())) != []
