"""Properties that hold on any input: order and partitioning do not matter,
repeats change nothing in distinct mode, metric bounds, join identities."""

from pyspark.sql import functions as F

from tagscope.operators import rules as R
from tagscope.plans.rules import tag_transactions
from tagscope.plans.scoring import score_day
from tagscope.sources.tables import observations, points

from .conftest import data_dir

ROOT = "odd"


def as_set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_scores_ignore_order_and_partitioning(spark):
    obs, pts = observations(spark, data_dir(ROOT)), points(spark, data_dir(ROOT))
    cols = ["ip", "score", "tag_list"]
    base = as_set(score_day(obs, pts, "2020-06-07"), cols)
    shuffled = obs.orderBy(F.rand(7)).repartition(13)
    assert as_set(score_day(shuffled, pts, "2020-06-07"), cols) == base
    assert as_set(score_day(obs.unionByName(obs), pts, "2020-06-07"), cols) == base


def test_distinct_rules_ignore_repeats_and_partitioning(spark):
    tx = tag_transactions(observations(spark, data_dir(ROOT)), "2020-06-01")
    cols = ["item_a", "item_b", "n_a", "n_b", "n_ab", "support", "conf_a_b", "conf_b_a"]
    base = as_set(R.all_rule_metrics(tx), cols)
    assert as_set(R.all_rule_metrics(tx.unionByName(tx).repartition(5)), cols) == base
    assert as_set(R.all_rule_metrics(tx.orderBy(F.rand(3)), block_size=4), cols) == base


def test_metric_bounds_in_distinct_mode(spark):
    tx = tag_transactions(observations(spark, data_dir(ROOT)), "2020-06-01")
    m = R.all_rule_metrics(tx)
    bad = m.where(
        ~((F.col("support") > 0) & (F.col("support") <= F.least("conf_a_b", "conf_b_a")) & (F.greatest("conf_a_b", "conf_b_a") <= 1))
    )
    assert m.count() > 0 and bad.count() == 0


def test_joined_pairs_are_candidates_with_a_count(spark):
    tx = tag_transactions(observations(spark, data_dir(ROOT)), "2020-06-01")
    counts = R.item_counts(tx)
    pairs = R.pair_counts(R.basket_pairs(R.baskets(tx)))
    joined = R.join_pair_counts(pairs, counts)
    via_candidates = R.candidate_pairs(counts).join(pairs, ["item_a", "item_b"])
    cols = ["item_a", "item_b", "n_a", "n_b", "n_ab"]
    assert as_set(joined, cols) == as_set(via_candidates, cols)


def test_pruned_and_unpruned_strong_rules_agree(spark):
    tx = tag_transactions(observations(spark, data_dir(ROOT)), "2020-06-01")
    cols = ["item_a", "item_b", "support"]
    pruned = R.mine_rules(tx, 0.01, 0.5)
    unpruned = R.filter_strong_rules(R.all_rule_metrics(tx), 0.01, 0.5)
    assert as_set(pruned, cols) == as_set(unpruned, cols)


def test_rows_mode_equals_distinct_without_repeats(spark):
    tx = tag_transactions(observations(spark, data_dir(ROOT)), "2020-06-01").distinct()
    cols = ["item_a", "item_b", "n_a", "n_b", "n_ab", "support"]
    assert as_set(R.all_rule_metrics(tx, "rows"), cols) == as_set(R.all_rule_metrics(tx, "distinct"), cols)
