"""The tag forecast against what happened, and recommendations against hidden choices."""

import datetime as dt
import math
import zlib
from collections import Counter, defaultdict

import pytest

from tagscope.operators import recommend
from tagscope.operators.forecast import forecast_tags
from tagscope.operators.history import sightings
from tagscope.operators.names import merged_names, with_merged_names
from tagscope.operators.recommend import recommend_items
from tagscope.plans.history import tag_forecast
from tagscope.plans.rules import item_recommendations
from tagscope.sources.tables import history, subject_items

from .conftest import data_dir


@pytest.mark.parametrize("week_start", ["2020-05-18", "2020-03-02"])
def test_forecast_beats_last_weeks_reach(spark, week_start):
    root = data_dir("sf0.1")
    start = dt.date.fromisoformat(week_start)
    p = {(r["ipid"], r["tagid"]): r["p"] for r in tag_forecast(spark, root, week_start).collect()}
    seen = [(i, t.strip(" "), (d - start).days) for i, t, d in sightings(history(spark, root)).distinct().collect()]
    known, tags = {i for i, _, d in seen if d < 0}, {t for _, t in p}
    assert p.keys() == {(i, t) for i in known for t in tags} and all(0 < x < 1 for x in p.values())
    before = Counter(t for _, t in {(i, t) for i, t, d in seen if -7 <= d < 0})
    carried = {(i, t) for i, t, d in seen if 0 <= d < 7}

    def loss(guess):
        return -sum(math.log(guess(k) if k in carried else 1 - guess(k)) for k in p) / len(p)

    assert loss(p.get) <= 0.95 * loss(lambda k: (before[k[1]] + 0.5) / (len(known) + 1))


def test_later_and_repeated_rows_change_no_forecast(spark):
    day = dt.date(2020, 3, 2)
    rows = [(f"ip{i}", f"t{i % 3} ", day - dt.timedelta(1 + i * k % 80)) for i in range(40) for k in range(1, 6)]
    tags = spark.createDataFrame([("t0",), ("t1",), ("never",)], "tagid string")

    def forecast(rows):
        seen = spark.createDataFrame(rows, "ipid string, tagid string, day date")
        return sorted(map(tuple, forecast_tags(seen, tags, "2020-03-02").collect()))

    found = forecast(rows)
    assert len(found) == 40 * 3
    assert forecast(rows * 2 + [("ip1", "t0", day), ("new", "t1", day + dt.timedelta(3))]) == found


def test_hidden_choices_are_recommended(spark):
    rows = subject_items(spark, data_dir("sf0.1"))
    owned = defaultdict(set)
    for subject, item in with_merged_names(rows, merged_names(rows)).select("subject", "item").dropna().distinct().collect():
        owned[subject].add(item)
    hidden = {s: min(items, key=lambda i: zlib.crc32((s + i).encode())) for s, items in owned.items() if len(items) >= 5}
    for s, item in hidden.items():
        owned[s].discard(item)
    popular = [i for i, _ in Counter(i for items in owned.values() for i in items).most_common()]
    usual = sum(hidden[s] in [i for i in popular[: len(owned[s]) + 10] if i not in owned[s]][:10] for s in hidden)
    rest = spark.createDataFrame([(s, i) for s, items in owned.items() for i in items], "subject string, item string")
    found = sum(hidden.get(r["subject"]) == r["item"] for r in recommend_items(rest).collect())
    assert len(hidden) >= 5000 and found >= 1.3 * usual


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_subject_gets_ten_new_items(spark, sf):
    rows = subject_items(spark, data_dir(sf))
    owned, found = defaultdict(set), defaultdict(dict)
    for subject, item in with_merged_names(rows, merged_names(rows)).select("subject", "item").dropna().collect():
        owned[subject].add(item)
    for subject, rank, item in item_recommendations(spark, data_dir(sf)).collect():
        assert rank not in found[subject]
        found[subject][rank] = item
    every = set().union(*owned.values())
    for subject, items in owned.items():
        new = found[subject]
        assert sorted(new) == list(range(1, min(10, len(every - items)) + 1))
        assert len(set(new.values())) == len(new) and items.isdisjoint(new.values())


def test_few_items_are_all_recommended(spark):
    rows = [("all", "a"), ("all", "b"), ("all", "c"), ("one", "a"), ("one", "a"), (None, "d"), ("x", None)]
    found = recommend_items(spark.createDataFrame(rows, "subject string, item string")).collect()
    assert sorted(map(tuple, found)) == [("one", 1, "b"), ("one", 2, "c")]
    assert recommend_items(spark.createDataFrame([], "subject string, item string")).count() == 0


def test_candidates_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([(f"s{i % 9}", f"i{i % 7}") for i in range(40)], "subject string, item string")
    plan = recommend_items(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
