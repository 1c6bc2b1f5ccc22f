"""Scores against a small model of dictionaries, and the sum of its probabilities."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tagscope.llm.language_model import score_texts
from tagscope.session import shared_dir
from tests.conftest import data_dir
from tests.llm.rows import documents


def _factors(counts):
    have = Counter(counts.values())
    common = 6 * have[6] / have[1] if have[1] else 1
    factors = dict.fromkeys(range(1, 6), 1.0)
    for r in factors:
        if have[1] and have[r] and have[r + 1] and common < 1:
            d = ((r + 1) * have[r + 1] / (r * have[r]) - common) / (1 - common)
            factors[r] = d if 0 < d <= 1 else 1.0
    return lambda n: n * factors.get(n, 1.0)


class Katz:
    def __init__(self, texts):
        lines = [[*t.split(), ""] for t in texts]
        self.n = Counter(w for x in lines for w in x)
        self.pairs = Counter(p for x in lines for p in zip(x, x[1:]))
        self.total = sum(self.n.values())
        single, double = _factors(self.n), _factors(self.pairs)
        mass = sum(map(single, self.n.values())) / self.total
        scale = min(1, self.total / (self.total + 1) / mass)
        self.p = {w: single(n) * scale / self.total for w, n in self.n.items()}
        self.unseen = 1 - sum(self.p.values())
        self.after, self.backoff = {}, dict.fromkeys(self.n, 1.0)
        for a in self.n:
            own = {b: double(n) / self.n[a] for (x, b), n in self.pairs.items() if x == a}
            if own:
                shrink = min(1, self.n[a] / (self.n[a] + 1) / sum(own.values()))
                self.after |= {(a, b): p * shrink for b, p in own.items()}
                self.backoff[a] = (1 - shrink * sum(own.values())) / (1 - sum(self.p[b] for b in own))

    def probability(self, word, before=None):
        if (before, word) in self.after:
            return self.after[before, word]
        return self.backoff.get(before, 1.0) * self.p.get(word, self.unseen)


@pytest.mark.parametrize("min_share", [0.0, 1e-4, 0.01, 1.0])
def test_scores_match_a_model_of_dictionaries(spark, min_share):
    rng = random.Random(3)
    texts = [" ".join(f"t{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(30))) for _ in range(300)]
    train = [t for i, t in enumerate(texts, 1) if zlib.crc32(str(i).encode()) % 7 != 2]
    model = Katz(train)
    for before in [None, *list(model.n)[:50]]:
        assert sum(model.probability(w, before) for w in model.n) + model.probability(None, before) == pytest.approx(1)
    distinct = len(model.n)
    for r in score_texts(documents(spark, texts), min_share=min_share).collect():
        tokens = [*texts[r["doc_id"] - 1].split(), ""]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 7 == 2)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in model.n for t in tokens), model.total)
        assert r["base_score"] == pytest.approx(sum(math.log10((model.n[t] + 1) / (model.total + distinct + 1)) for t in tokens))
        assert r["score"] == pytest.approx(sum(math.log10(model.probability(t, b)) for b, t in zip([None, *tokens], tokens)))


def test_unseen_texts_score_better_than_by_single_words(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    r = score_texts(docs).where("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert r["s"] > r["b"]


def test_stored_tables_stay_smaller_than_the_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(f"t{rng.randrange(3000)}" for _ in range(2000)) for _ in range(400)]  # most pairs occur once
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    assert score_texts(documents(spark, texts)).count() == len(texts)
    assert size() - before < sum(map(len, texts))
