"""Rule mining on small hand-built transactions with known answers."""

import pytest

from tagscope.operators import rules as R


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def example(spark):
    # Three subjects and the items they chose; the classic six-row example.
    data = [("a", "google"), ("a", "apple"), ("a", "mi"), ("b", "google"), ("b", "apple"), ("c", "google")]
    return spark.createDataFrame(data, "subject STRING, item STRING")


def test_item_counts_and_subjects(example):
    assert rows(R.item_counts(example), ["item", "n"]) == [("apple", 2), ("google", 3), ("mi", 1)]
    assert R.subject_count(example).first()["n_subjects"] == 3


@pytest.mark.parametrize("counting", ["distinct", "rows"])
def test_metrics_of_every_pair(example, counting):
    got = rows(R.all_rule_metrics(example, counting), ["item_a", "item_b", "n_a", "n_b", "n_ab", "support", "conf_a_b", "conf_b_a"])
    assert got == [
        ("google", "apple", 3, 2, 2, pytest.approx(2 / 3), pytest.approx(2 / 3), 1.0),
        ("mi", "apple", 1, 2, 1, pytest.approx(1 / 3), 1.0, 0.5),
        ("mi", "google", 1, 3, 1, pytest.approx(1 / 3), 1.0, pytest.approx(1 / 3)),
    ]


@pytest.mark.parametrize("counting", ["distinct", "rows"])
def test_strict_thresholds_keep_one_rule(example, counting):
    got = rows(R.mine_rules(example, 0.01, 0.5, counting), ["item_a", "item_b"])
    # (mi, apple) has conf_b_a exactly 0.5, which is not above 0.5.
    assert got == [("google", "apple")]


def test_candidates_include_pairs_that_never_cooccur(spark, example):
    solo = example.unionByName(spark.createDataFrame([("d", "solo")], "subject STRING, item STRING"))
    cand = R.candidate_pairs(R.item_counts(solo))
    assert cand.count() == 6
    joined = R.join_pair_counts(R.pair_counts(R.basket_pairs(R.baskets(solo))), R.item_counts(solo))
    assert joined.count() == 3
    assert R.subject_count(solo).first()["n_subjects"] == 4


def test_duplicate_rows_under_both_countings(spark):
    # Repeated deliveries of the same choice.
    tx = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("a", "y"), ("b", "x")], "subject STRING, item STRING")
    cols = ["item_a", "item_b", "n_a", "n_b", "n_ab", "support", "conf_a_b", "conf_b_a"]
    assert rows(R.all_rule_metrics(tx, "distinct"), cols) == [("y", "x", 1, 2, 1, 0.5, 1.0, 0.5)]
    assert rows(R.all_rule_metrics(tx, "rows"), cols) == [("y", "x", 2, 3, 4, 2.0, 2.0, pytest.approx(4 / 3))]
    assert rows(R.mine_rules(tx, counting="distinct"), ["item_a"]) == []
    assert rows(R.mine_rules(tx, counting="rows"), ["item_a"]) == [("y",)]


def test_greater_item_first_by_code_point(spark):
    # Upper case sorts before lower case, accented letters after both.
    tx = spark.createDataFrame([("s", "Zeta"), ("s", "alpha"), ("s", "émile")], "subject STRING, item STRING")
    got = rows(R.pair_counts(R.basket_pairs(R.baskets(tx))), ["item_a", "item_b"])
    assert got == [("alpha", "Zeta"), ("émile", "Zeta"), ("émile", "alpha")]


def test_block_split_pairs_equal_plain_pairs(spark):
    # One heavy subject with 700 items and many light ones, paired with a
    # block size far below the heavy basket, must give every pair once.
    heavy = [("heavy", f"i{k:04d}") for k in range(700)]
    light = [(f"s{s}", f"i{(s * 7 + j) % 50:04d}") for s in range(60) for j in range(4)]
    tx = spark.createDataFrame(heavy + light, "subject STRING, item STRING")
    pairs = R.basket_pairs(R.baskets(tx), block_size=64)
    got = sorted((r.subject, r.item_a, r.item_b) for r in pairs.collect())
    want = []
    by_subject = {}
    for s, i in heavy + light:
        by_subject.setdefault(s, set()).add(i)
    for s, items in by_subject.items():
        its = sorted(items)
        for x in range(len(its)):
            for y in range(x + 1, len(its)):
                want.append((s, its[y], its[x]))
    assert got == sorted(want)


def test_candidate_pairs_block_split(spark):
    counts = spark.createDataFrame([(f"t{k:03d}", k + 1) for k in range(300)], "item STRING, n BIGINT")
    cand = R.candidate_pairs(counts, block_size=32)
    got = sorted((r.item_a, r.item_b, r.n_a, r.n_b) for r in cand.collect())
    want = sorted((f"t{b:03d}", f"t{a:03d}", b + 1, a + 1) for a in range(300) for b in range(a + 1, 300))
    assert got == want


def test_rows_mode_cannot_prune(spark, example):
    with pytest.raises(ValueError):
        R.all_rule_metrics(example, "rows", prune_below_support=0.01)


def test_pairs_from_rows_equal_pairs_from_baskets(spark):
    heavy = [("heavy", f"i{k:04d}") for k in range(500)] * 2
    light = [(f"s{s}", f"i{(s * 7 + j) % 50:04d}") for s in range(60) for j in range(4)]
    tx = spark.createDataFrame(heavy + light, "subject STRING, item STRING")
    for counting in ("distinct", "rows"):
        sic = R.subject_item_counts(tx, counting)
        a = sorted(tuple(r) for r in R.subject_item_pairs(sic, block_size=32).collect())
        b = sorted(tuple(r) for r in R.basket_pairs(R.baskets(tx, counting), block_size=32).collect())
        assert a == b and len(a) > 124750
