"""Profile builders on hand-built rows: order, NULL weights, round trips."""

from pyspark.sql import functions as F

from tagscope.operators import profiles as P
from tagscope.plans.profiles import ip_activity_span

SCHEMA = "ipid STRING, tagid STRING, tagweight STRING, dt STRING, ingest_ts TIMESTAMP"


def obs(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_entries_sorted_with_null_weight_first(spark):
    df = obs(spark, [("a", "t2", "1", "d"), ("a", "t1", "2", "d"), ("a", "t1", None, "d"), ("a", "t1", "2", "d"), (None, "t", "1", "d"), ("b", None, "1", "d")])
    prof = P.profile_set(df).collect()
    assert len(prof) == 1
    assert [tuple(e) for e in prof[0].entries] == [("t1", None), ("t1", "2"), ("t2", "1")]
    assert prof[0].n_entries == 3


def test_parallel_lists_keep_repeats_in_step(spark):
    df = obs(spark, [("a", "t2", "1", "d"), ("a", "t1", "2", "d"), ("a", "t1", None, "d"), ("a", "t1", "2", "d")])
    r = P.profile_lists(df).first()
    assert r.tagid == ["t1", "t1", "t1", "t2"]
    assert r.tagweight == [None, "2", "2", "1"]


def test_explode_undoes_profile_set(spark):
    df = obs(spark, [("a", "t1", "1", "d"), ("a", "t1", "1", "d"), ("a", "t2", None, "d"), ("b", " t3", "", "d")])
    back = sorted(tuple(r) for r in P.explode_profile(P.profile_set(df)).collect())
    dedup = sorted((r.tagid, r.tagweight, r.ipid) for r in P.dedupe_observations(df).collect())
    assert back == dedup


def test_encode_and_decode_entries(spark):
    df = obs(spark, [("a", "t1", "1", "d"), ("a", "t2", None, "d"), ("a", "t3", "", "d"), ("a", "t4:x", "5", "d"), ("a", " t5 ", "1", "d")])
    enc = P.encode_entries(P.dedupe_observations(df))
    got = {r.tagid: r.entry for r in enc.collect()}
    assert got == {"t1": "t1:1", "t2": "t2", "t3": "t3:", "t4:x": "t4:x:5", " t5 ": " t5 :1"}
    dec = {r.entry: (r.tag, r.tagweight) for r in P.decode_entries(enc).collect()}
    assert dec == {"t1:1": ("t1", "1"), "t2": ("t2", None), "t3:": ("t3", ""), "t4:x:5": ("t4", "x"), " t5 :1": ("t5", "1")}


def test_weight_conflicts_count_null_once(spark):
    df = obs(spark, [("a", "t1", "1", "d"), ("a", "t1", None, "d"), ("a", "t1", None, "d"), ("a", "t1", "2", "d"), ("a", "t2", "1", "d")])
    r = P.weight_conflicts(df).collect()
    assert [(x.tagid, x.weights, x.n_weights) for x in r] == [("t1", [None, "1", "2"], 3)]


def test_preview_is_top_n_by_address(spark):
    df = obs(spark, [(f"ip{k:02d}", "t", "1", "d") for k in range(30)])
    prev = P.preview_profiles(P.profile_set(df), 20)
    assert [r.ipid for r in prev.collect()] == [f"ip{k:02d}" for k in range(20)]
    assert "TakeOrderedAndProject" in prev._jdf.queryExecution().executedPlan().toString()


def test_tag_list_text(spark):
    df = obs(spark, [("a", "t2", "1", "d"), ("a", "t1", None, "d"), ("a", "T0", "3", "d")])
    assert P.tag_list_texts(df).first().tag_list == "{T0:3, t1, t2:1}"
    assert P.tag_list_texts(df).where(F.col("ipid") == "a").count() == 1


def test_activity_span_counts_days_and_tags_apart(spark, scratch):
    rows = [("1.1.1.1", "a", "2020-06-07"), ("1.1.1.1", "a", "2020-6-8"), ("1.1.1.1", None, "2020-06-08"), ("1.1.1.2", None, "2020-06-07"), ("1.1.1.2", "b", "junk")]
    obs = spark.createDataFrame(rows, "ipid STRING, tagid STRING, dt STRING")
    obs.selectExpr("ipid", "tagid", "'1' AS tagweight", "dt", "timestamp'2020-06-07 10:00:00' AS ingest_ts").write.parquet(f"{scratch}/profile_tag_ip.parquet")
    found = ip_activity_span(spark, scratch)
    assert {(r.ipid, r.active_days, r.n_rows, r.n_tags) for r in found.collect()} == {("1.1.1.1", 2, 3, 1), ("1.1.1.2", 1, 1, 0)}
    # Counting both at once would copy every row for each count.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
