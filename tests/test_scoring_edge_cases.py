"""Scoring on hand-built observations covering the address and entry rules."""

import json

import pytest

from tagscope.operators.scoring import score_observations
from tagscope.plans.documents import score_documents
from tagscope.plans.scoring import score_day
from tagscope.sources.points import PointsTableError, checked_points, points_problems

# Points made up for these tests; the four base tags are worth 24.
POINTS = {"forum_09": 8, "mobile_01": 4, "night_02": 7, "travel_01": 1, "video_03": 12}
BASE = ["mobile_01", "night_02", "travel_01", "video_03"]
DAY = "2020-06-07"
SCHEMA = "ipid STRING, tagid STRING, tagweight STRING, dt STRING, ingest_ts TIMESTAMP"


def points_table(spark):
    return spark.createDataFrame(list(POINTS.items()), "tagid STRING, points INT")


def observations(spark):
    rows = []

    def ip(addr, fifth=None, weight="1", day=DAY):
        for t in BASE:
            rows.append((addr, t, "1", day, None))
        if fifth is not None:
            rows.append((addr, fifth, weight, day, None))

    ip("8.8.8.8", "forum_09")
    ip("1.2.3.4")
    ip("5.5.5.5", "mobile_01")
    ip("9.9.9.9", "mobile_01", "2")
    ip("6.6.6.6", "unheard_01")
    ip("7.7.7.7", "forum_09", None)
    for addr in ["10.1.2.3", "10.0.0.0", "10.255.255.255", "172.16.0.1", "192.168.1.1", "172.32.0.1", "not-an-ip", "300.1.1.1"]:
        ip(addr, "forum_09")
    ip("4.4.4.4", "forum_09", day="2020-06-06")
    assert len(rows) == 74
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = {"rfc1918": {"8.8.8.8": 32, "9.9.9.9": 28, "6.6.6.6": 24, "7.7.7.7": 32, "172.32.0.1": 32}}
EXPECTED["legacy"] = EXPECTED["rfc1918"] | dict.fromkeys(["10.0.0.0", "10.255.255.255", "172.16.0.1", "192.168.1.1"], 32)


@pytest.mark.parametrize("policy", ["rfc1918", "legacy"])
def test_scores_under_both_policies(spark, policy):
    got = score_day(observations(spark), points_table(spark), DAY, ip_policy=policy).collect()
    assert {r.ip: r.score for r in got} == EXPECTED[policy]
    assert all(r.tag_time == DAY for r in got)


def test_document_of_an_address_with_two_weights(spark):
    scores = score_day(observations(spark), points_table(spark), DAY)
    doc = score_documents(scores.where("ip = '9.9.9.9'")).first()
    assert doc.id == "2020-06-07_9.9.9.9"
    assert json.loads(doc.doc, object_pairs_hook=list) == [
        ("ip", "9.9.9.9"),
        ("sorce", 28),
        ("tag_time", "2020-06-07"),
        ("tagList", "{mobile_01:1, mobile_01:2, night_02:1, travel_01:1, video_03:1}"),
        ("mobile_01", 4),
        ("night_02", 7),
        ("travel_01", 1),
        ("video_03", 12),
    ]


def test_null_weight_is_the_bare_tag(spark):
    got = score_day(observations(spark), points_table(spark), DAY).where("ip = '7.7.7.7'").first()
    assert "{forum_09, " in got.tag_list and "forum_09:" not in got.tag_list


def test_padded_tag_scores_and_fixed_keys_win(spark):
    # One address whose tags include a padded spelling and a tag named like
    # a fixed document key.
    rows = [("2.2.2.2", t, "1", DAY, None) for t in BASE] + [("2.2.2.2", " forum_09", "1", DAY, None), ("2.2.2.2", "sorce", "1", DAY, None)]
    scores = score_day(spark.createDataFrame(rows, SCHEMA), points_table(spark), DAY)
    r = scores.first()
    assert r.score == 32
    assert r.tag_points["forum_09"] == 8 and r.tag_points["sorce"] == 0
    doc = json.loads(score_documents(scores).first().doc, object_pairs_hook=list)
    assert [k for k, _ in doc].count("sorce") == 1 and dict(doc)["sorce"] == 32


def test_multi_day_pass_equals_single_days(spark):
    obs = observations(spark)
    both = score_observations(obs, points_table(spark), group_keys=("dt",)).collect()
    assert {(r.dt, r.ip) for r in both if r.dt == DAY} == {(DAY, ip) for ip in EXPECTED["rfc1918"]}
    assert [(r.ip, r.score) for r in both if r.dt == "2020-06-06"] == [("4.4.4.4", 32)]


def test_points_table_with_repeats_is_rejected(spark):
    bad = spark.createDataFrame([("T1", 1), ("T1", 2), (" T2", 3)], "tagid STRING, points INT")
    with pytest.raises(PointsTableError):
        checked_points(bad)
    problems = sorted((r.tagid, r.problem) for r in points_problems(bad).collect())
    assert problems == [(" T2", "padded"), ("T1", "repeated"), ("T1", "repeated")]


def test_a_padded_tag_alone_blocks_scoring(spark):
    with pytest.raises(PointsTableError, match="padded"):
        checked_points(spark.createDataFrame([("T1", 1), (" T2", 3)], "tagid STRING, points INT"))
