"""Weights, passes and budgets of mixed sources."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagscope.llm.mixing import find_weights, mix_sources, token_count
from tests.llm.rows import documents, sentence


def _sources(spark, tokens):
    return spark.createDataFrame(list(tokens.items()), "source string, tokens long")


def test_target_entropy(spark):
    tokens = {"a": 900_000, "b": 90_000, "c": 10_000}
    found = find_weights(_sources(spark, tokens), target_entropy=0.8)
    weights = [(w / 1e6) ** found.exponent / found.total for w in tokens.values()]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8, abs=1e-6)


def test_repetition_limit(spark):
    tokens = {"a": 900_000, "b": 90_000, "c": 10_000}
    found = find_weights(_sources(spark, tokens), max_repeats=3.0)
    passes = {s: found.budget * (w / 1e6) ** found.exponent / found.total / w for s, w in tokens.items()}
    assert passes["a"] == pytest.approx(1) and passes["c"] == pytest.approx(3, abs=1e-6)
    with pytest.raises(ValueError):
        find_weights(_sources(spark, tokens), max_repeats=1.0, budget=5e6)


def test_documents_are_passed_as_often_as_their_source_should_be(spark):
    docs = documents(spark, [sentence(i, 20) for i in range(2000)], source="large")
    docs = docs.unionByName(documents(spark, [sentence(i, 20) for i in range(500)], first_id=5000, source="small"))
    rows = mix_sources(docs, max_repeats=1.5).collect()
    uses = defaultdict(Counter)
    for r in rows:
        uses[r["source"]][r["doc_id"]] += 1
    assert set(uses["large"].values()) == {1} and len(uses["large"]) == 2000
    assert set(uses["small"].values()) == {1, 2} and len(uses["small"]) == 500
    assert uses["small"].total() == pytest.approx(750, rel=0.02)
    order = [r["source"] for r in sorted(rows, key=lambda r: (r["pass"], r["block_order"], r["order"])) if r["pass"] == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) > 50  # sources alternate


def test_budget_below_one_pass_takes_a_part(spark):
    docs = documents(spark, [sentence(i, 20) for i in range(3000)])
    rows = mix_sources(docs, max_repeats=2.0, budget=30_000.0, tokens=F.size(F.split("text", " "))).collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == pytest.approx(1500, rel=0.02)


def test_a_source_without_spaces_gets_its_share(spark):
    texts = ["the river rose in the night", "河水在夜里上涨，田野被淹", "theriverroseinthenight" * 9, "12345 !!", " \n", ""]
    found = documents(spark, texts).select("doc_id", token_count(F.col("text"))).collect()
    assert [n for _, n in sorted(found)] == [7, 9, 50, 2, 1, 0]
    # Without spaces, equal texts have an eighth fewer bytes and are passed that much more often, not twice.
    spaced = [sentence(i, 40) for i in range(600)]
    docs = documents(spark, spaced, source="spaced").unionByName(documents(spark, [t.replace(" ", "") for t in spaced], first_id=1000, source="joined"))
    uses = Counter(r["source"] for r in mix_sources(docs, max_repeats=2.0).collect())
    assert uses["joined"] == pytest.approx(uses["spaced"], rel=0.2)
