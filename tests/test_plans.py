"""Physical plans: pruning, pushdown, no Python in the hot path, no
cartesian products, map-side limits."""

from tagscope.plans import rules, scoring
from tagscope.sources.slices import slice_normalized_day
from tagscope.sources.tables import observations, table_path

from .conftest import data_dir


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_day_partitioned_table_is_pruned(spark, scratch):
    root = data_dir("sf0.001")
    observations(spark, root).write.partitionBy("dt").parquet(table_path(scratch, "profile_tag_ip"))
    spark.read.parquet(table_path(root, "tag_points")).write.parquet(table_path(scratch, "tag_points"))
    df = scoring.ip_scores(spark, scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2020-06-07" in plan
    cols = ["ip", "score", "tag_time", "tag_list"]
    assert sorted(tuple(r[c] for c in cols) for r in df.collect()) == sorted(
        tuple(r[c] for c in cols) for r in scoring.ip_scores(spark, root).collect()
    )


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = planned(scoring.ip_scores(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ipid:string,tagid:string,tagweight:string,dt:string>" in plan
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2020-06-07), IsNotNull(ipid), IsNotNull(tagid)]" in plan


def test_no_python_in_flagship_plans(spark):
    root = data_dir("sf0.001")
    for df in (scoring.ip_scores(spark, root), rules.association_rules(spark, root), scoring.daily_ip_scores_backfill(spark, root)):
        plan = executed(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_rule_mining_has_no_cartesian_product(spark):
    root = data_dir("sf0.001")
    for df in (rules.association_rules(spark, root), rules.candidate_pairs(spark, root), rules.rule_metrics(spark, root, counting="rows")):
        plan = executed(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_points_table_is_broadcast(spark):
    plan = executed(scoring.ip_scores(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = executed(scoring.top_ips_by_score_daily(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_entries_are_deduplicated_before_collecting(spark):
    plan = executed(scoring.ip_scores(spark, data_dir("sf0.001")))
    # Map-side dedupe, a shuffle on the whole entry, then one on the address.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(ipid#" in plan and "partial_collect_list" in plan


def test_spellings_of_a_day_are_tested_in_the_scan(spark):
    obs = observations(spark, data_dir("sf0.001"))
    for df in (slice_normalized_day(obs, "2020-06-01"), rules.tag_transactions_by_day(obs, "2020-05-25", "2020-06-10")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "StringStartsWith(dt,2020-06-" in plan.split("PushedFilters")[1]


def test_score_reports_collect_no_arrays(spark):
    root = data_dir("sf0.001")
    for job in (scoring.top_ips_by_score_daily, scoring.ip_score_daily_trend, scoring.score_anomalies, scoring.network_scores):
        assert "collect_" not in planned(job(spark, root))
