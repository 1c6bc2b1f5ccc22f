"""Accuracy on labelled documents that the classifiers did not learn from."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.llm.quality_classifier import classify_quality
from tagscope.llm.toxicity import classify_toxicity
from tests.conftest import data_dir
from tests.llm.rows import LAYOUT, sentence


def _halves(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    first = F.xxhash64("doc_id") % 2 == 0
    return docs, labels.where(first), labels.where(~first)


def _pairs(labels, found, label):
    """Label and verdict of every labelled document."""
    verdict = found.toDF("doc_id", "verdict")
    rows = labels.where(f"{label} is not null").join(verdict, "doc_id").select(label, F.col("verdict").cast("int"), "quality").collect()
    return np.array(rows, dtype=float).T


def test_quality_of_unseen_documents(spark):
    docs, known, unseen = _halves(spark)
    y, p, _ = _pairs(unseen, classify_quality(docs, known).select("doc_id", "kept"), "quality")
    assert (p[y == 1] == 1).mean() >= 0.98
    assert (p[y == 0] == 0).mean() >= 0.95


def test_toxicity_of_unseen_documents(spark):
    docs, known, unseen = _halves(spark)
    y, p, quality = _pairs(unseen, classify_toxicity(docs, known).select("doc_id", "toxic"), "toxic")
    assert (p[y == 0] == 0).mean() >= 0.995
    assert (p[(y == 1) & (quality == 1)] == 1).mean() >= 0.97
    # Of toxic junk, such as one word repeated, a part has nothing in it that tells.
    assert (p[y == 1] == 1).mean() >= 0.88


def test_sparse_sites_lean_toward_the_corpus(spark):
    good, bad = (lambda i: sentence(i, 60)), (lambda i: "### $$$ !! " * 20)
    rows = [(i, good(i), "en", "good", 0) for i in range(200)] + [(i, bad(i), "en", "bad", 0) for i in range(200, 400)] + [(400, bad(0), "en", "new", 0)]
    docs = spark.createDataFrame(rows, LAYOUT)
    labels = docs.select("doc_id", (F.col("source") == "good").cast("int").alias("quality"))
    found = {r["doc_id"]: r for r in classify_quality(docs, labels).collect()}
    assert found[0]["site_posterior"] > found[400]["site_posterior"] > found[200]["site_posterior"]
    assert found[0]["kept"] and not found[200]["kept"] and not found[400]["kept"]


def test_posteriors_equal_a_plain_version(spark):
    texts = [sentence(i, 60) if i % 5 > i // 150 else "### $$$ !! " * (i % 7 + 2) for i in range(600)]
    rows = [(i, t, ("en", "de")[i % 2], f"site{i // 150}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, LAYOUT)
    quality = {i: int(t.startswith("w")) for i, t in enumerate(texts) if i % 3 == 0}
    found = {r["doc_id"]: r for r in classify_quality(docs, spark.createDataFrame(list(quality.items()), "doc_id long, quality int")).collect()}
    prior = (sum(quality.values()) + 0.5) / (len(quality) + 1)
    good = {i: 1 / (1 + math.exp(-r["evidence"]) * (1 - prior) / prior) for i, r in found.items()}

    def shrunk(groups, around):
        """Posterior per place from the probabilities of its documents."""
        rate = {k: sum(v) / len(v) for k, v in groups.items()}
        between = sum(len(v) * (rate[k] - around[k]) ** 2 for k, v in groups.items())
        chance = sum(around[k] * (1 - around[k]) for k in groups)
        possible = sum(len(v) * around[k] * (1 - around[k]) for k, v in groups.items())
        real = max(between - chance, 0) / possible
        strength = max(min(1 / real - 1, 1e6), 1) if real else 1e6
        return {k: (sum(v) + strength * around[k]) / (len(v) + strength) for k, v in groups.items()}

    sites, paths = defaultdict(list), defaultdict(list)
    for i, _, lang, source, _ in rows:
        sites[source].append(good[i])
        paths[source, lang].append(good[i])
    site = shrunk(sites, dict.fromkeys(sites, sum(good.values()) / len(good)))
    path = shrunk(paths, {k: site[k[0]] for k in paths})
    for i, _, lang, source, _ in rows:
        r = found[i]
        assert (r["site_posterior"], r["path_posterior"]) == pytest.approx((site[source], path[source, lang]))
        odds = math.exp(r["evidence"]) * path[source, lang] / (1 - path[source, lang])
        assert r["probability"] == pytest.approx(odds / (1 + odds), abs=1e-6)
