"""Toxicity categories by a chain of classifiers.

The categories are predicted one after the other; each linear model sees,
besides the words of the text, what the models before it said.  So that the
later models learn from predictions as uncertain as those they will get, the
earlier ones' predictions on the training texts come from models fitted
without the text in question (out of fold).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.logistic import fit, hashed_sample, predict
from tagscope.llm.words import text_slices, whole
from tagscope.session import stored

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count like words; inflected and compound words share them.
BEGINNINGS = (4, 5, 6, 7)


@dataclass(frozen=True)
class Chain:
    """The words that count, and the weights per category, in order."""

    words: list[str]
    weights: dict[str, np.ndarray]

    def log_odds(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per category."""
        x = word_rates(texts, self.words)
        for w in self.weights.values():
            x = np.column_stack([x, predict(x, w)])
        return x[:, len(self.words) :]


def word_rates(texts: list[str], words: list[str]) -> np.ndarray:
    """How common each of ``words`` is in each text: 1 if it is every
    hundredth word or more often.  An entry that ends in ``*`` stands for
    all longer words that begin so."""
    place = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(texts), len(words)))
    known: dict[str, list[int]] = {}
    for row, text in enumerate(texts):
        found = Counter(_WORD.findall(text.lower()))
        for word, n in found.items():
            places = known.get(word)
            if places is None:
                forms = [word, *(f"{word[:k]}*" for k in BEGINNINGS if k < len(word))]
                places = known[word] = [place[f] for f in forms if f in place]
            for i in places:
                x[row, i] += n
        x[row] *= 100 / max(found.total(), 1)
    return np.minimum(x, 1)


def telling_words(labelled: DataFrame, category: str, n: int, min_documents: int = 5) -> list[str]:
    """The ``n`` words and word beginnings whose presence depends most on the category (chi squared)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    lengths = F.array(*map(F.lit, BEGINNINGS))
    begun = F.flatten(F.transform(words, lambda w: F.transform(F.filter(lengths, lambda k: k < F.char_length(w)), lambda k: F.concat(F.substring(w, F.lit(1), k), F.lit("*")))))
    found = labelled.select(F.explode(F.array_distinct(F.concat(words, begun))).alias("word"), F.col(category).alias("y"))
    total, ones = labelled.agg(F.count("*"), F.sum(category)).first()
    if not ones or ones == total:
        return []
    counts = found.groupBy("word").agg(F.count("*").alias("n"), F.sum("y").alias("y")).where(F.col("n") >= min_documents)
    expected = F.col("n") * F.lit(ones / total)
    score = F.pow(F.col("y") - expected, 2) / (expected * F.lit(1 - ones / total) * (1 - F.col("n") / F.lit(total + 1)))
    return [r["word"] for r in counts.orderBy(score.desc(), "word").limit(n).collect()]


def train_chain(labelled: DataFrame, categories: list[str], words_per_category: int = 128, folds: int = 5, ridge: float = 0.2) -> Chain:
    """Fits a chain on ``labelled`` (``doc_id, text`` and a 0/1 column per
    category), a table small enough for one machine."""
    words = sorted({w for c in categories for w in telling_words(labelled, c, words_per_category)})

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = word_rates([t or "" for t in b.column(1).to_pylist()], words).astype(np.float32)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([r.tobytes() for r in x], pa.binary()), *b.columns[2:]], ["doc_id", "x", *categories])

    layout = "doc_id long, x binary, " + ", ".join(f"`{c}` int" for c in categories)
    rows = labelled.select("doc_id", "text", *categories).mapInArrow(rates, layout).toPandas().sort_values("doc_id")
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.float32).reshape(len(rows), len(words)).astype(float)
    fold, weights = np.arange(len(rows)) % folds, {}
    for c in categories:
        y = rows[c].to_numpy(float)
        weights[c] = fit(x, y, ridge)
        if c == categories[-1]:
            break
        unseen = np.zeros(len(rows))
        for k in range(folds):
            unseen[fold == k] = predict(x[fold == k], fit(x[fold != k], y[fold != k], ridge))
        x = np.column_stack([x, unseen])
    return Chain(words, weights)


def label_categories(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic, toxic_prose, toxic_junk``: whether a text is toxic,
    and whether it is so as otherwise good prose or as junk."""
    toxic, good = F.max("toxic"), F.max("quality")
    return labels.where("toxic is not null and quality is not null").groupBy("doc_id").agg(
        toxic.cast("int").alias("toxic"), (toxic * good).cast("int").alias("toxic_prose"), (toxic * (1 - good)).cast("int").alias("toxic_junk")
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the boolean ``toxic`` and
    the probabilities ``p_toxic_prose, p_toxic_junk, p_toxic``.

    ``labels`` has ``doc_id, quality, toxic``.  The chain is fitted on at
    most ``max_labelled`` labelled documents, picked by a hash of their id.
    A NULL text counts as empty.  Without labels nothing is called toxic."""
    categories = ["toxic_prose", "toxic_junk", "toxic"]  # the verdict comes last and builds on the kinds
    picked = hashed_sample(label_categories(labels).join(docs.select("doc_id").distinct(), "doc_id"), max_labelled)
    picked = stored(picked, "toxicity")
    labelled = stored(docs.select("doc_id", whole("text").alias("text")).join(picked, "doc_id"), "toxicity")
    chain = train_chain(labelled, categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            p = 1 / (1 + np.exp(-np.clip(chain.log_odds(texts), -35, 35)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(p[:, -1] >= threshold), *(pa.array(p[:, i]) for i in range(3))], ["doc_id", "toxic", *(f"p_{c}" for c in categories)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, toxic boolean, p_toxic_prose double, p_toxic_junk double, p_toxic double")
