"""Document quality from the text and from where it was found.

A logistic model judges the text alone, by its words and byte sequences.  What it says of all documents of a
site, and of each path below the site, gives these places a quality of their
own.  A place with few documents tells little, so its posterior is shrunk
toward that of the place around it: the path toward the site, the site
toward the corpus.  How strongly is itself estimated from how much places of
that level differ (empirical Bayes).  The place's posterior then takes the
part of the prior, and the text's evidence is added to it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.logistic import fit, hashed_sample, predict
from tagscope.llm.words import text_slices, whole
from tagscope.session import stored

#: Hash values of byte sequences, and as many of words.
BINS = 256
#: Bytes of a text looked at together.
PIECE = 1 << 20


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text: how common the three-byte sequences and the words of
    each hash value are in it (1 from a twentieth on), its length, and the
    share of distinct words.  Letters count in lower case."""
    x = np.zeros((len(texts), 2 * BINS + 2), np.float32)
    bins: dict[bytes, int] = {}
    for row, text in zip(x, texts):
        data = text.lower().encode()
        counts, codes = np.zeros(BINS), np.frombuffer(data, np.uint8)
        for start in range(0, len(codes) - 2, PIECE):
            part = codes[start : start + PIECE + 2].astype(np.uint32)
            triples = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
            counts += np.bincount(triples >> np.uint32(24), minlength=BINS)
        row[:BINS] = np.minimum(20 * counts / max(len(codes) - 2, 1), 1)
        words = Counter(data.split())
        n = max(words.total(), 1)
        for word, times in words.items():
            at = bins.get(word)
            if at is None:
                at = bins[word] = BINS + zlib.crc32(word) % BINS
            row[at] += times
        row[BINS : 2 * BINS] = np.minimum(20 * row[BINS : 2 * BINS] / n, 1)
        row[-2:] = min(np.log1p(words.total()) / 10, 1), len(words) / n
    return x


def _labelled_features(docs: DataFrame, marks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and quality of the documents in ``marks``, a bounded table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for quality, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([quality, pa.array([r.tobytes() for r in text_features(texts)], pa.binary())], ["quality", "x"])

    # Rows repeated under one id count once.
    labelled = docs.select("doc_id", whole("text").alias("text")).join(marks, "doc_id").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("text").alias("text"))
    rows = labelled.select(F.col("quality").cast("double"), "text").mapInArrow(run, "quality double, x binary").toPandas()
    return np.frombuffer(b"".join(map(bytes, rows["x"])), np.float32).reshape(len(rows), -1 if len(rows) else 2 * BINS + 2), rows["quality"].to_numpy(float)


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _posteriors(places: DataFrame, around: Column) -> DataFrame:
    """Adds ``posterior`` to ``places`` (``n, good``): the mean of the
    place's documents and of as many imagined ones with the quality
    ``around`` it as the spread between places warrants."""
    rate = F.col("good") / F.col("n")
    spread = places.agg(
        F.sum(F.col("n") * F.pow(rate - around, 2)).alias("between"),
        F.sum(around * (1 - around)).alias("chance"),
        F.sum(F.col("n") * around * (1 - around)).alias("possible"),
    ).first()
    between, chance, possible = (x or 0.0 for x in spread)
    # Method of moments: what chance alone does not explain is a real difference.
    real = max(between - chance, 0.0) / possible if possible else 0.0
    strength = min(1 / real - 1, 1e6) if real > 0 else 1e6
    return places.withColumn("posterior", (F.col("good") + F.lit(max(strength, 1.0)) * around) / (F.col("n") + F.lit(max(strength, 1.0))))


def classify_quality(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, evidence`` (log likelihood
    ratio of the text), ``site_posterior, path_posterior, probability`` and
    ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The text model is fitted on at
    most ``max_labelled`` labelled documents, picked by a hash of their id;
    the posteriors use all documents.  NULL texts count as empty, NULL sites
    and paths as places of their own.  Without labels every document gets an
    even chance, and stays."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = stored(hashed_sample(marks.join(docs.select("doc_id").distinct(), "doc_id"), max_labelled), "quality_classifier")
    x, y = _labelled_features(docs, picked)
    weights = fit(x, y, ridge=0.1)
    prior = (y.sum() + 0.5) / (len(y) + 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([keys, pa.array(predict(text_features(texts), weights), pa.float64())], ["key", "log_odds"])

    keys = F.struct(F.col("doc_id"), F.col(site).alias("site"), F.col(path).alias("path")).alias("key")
    kinds = docs.select(keys).schema["key"].dataType.simpleString()
    judged = stored(docs.select(keys, "text").mapInArrow(judge, f"key {kinds}, log_odds double").select("key.*", "log_odds"), "quality_classifier")
    paths = stored(judged.groupBy("site", "path").agg(F.count("*").alias("n"), F.sum(_probability(F.col("log_odds"))).alias("good")), "quality_classifier")
    n, good = paths.agg(F.sum("n"), F.sum("good")).first()
    corpus = F.lit(good / n if n else prior)
    sites = _posteriors(paths.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), corpus)
    sites = sites.select(F.col("site").alias("_site"), F.col("posterior").alias("site_posterior"))
    nested = stored(paths.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site"), "quality_classifier")
    places = stored(_posteriors(nested, F.col("site_posterior")), "quality_classifier")
    places = places.select(F.col("site").alias("_site"), F.col("path").alias("_path"), "site_posterior", F.col("posterior").alias("path_posterior"))

    found = judged.join(places, F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path")))
    evidence = F.col("log_odds") - F.lit(float(np.log(prior / (1 - prior))))
    probability = _probability(evidence + _logit(F.col("path_posterior")))
    return found.select(
        "doc_id", evidence.alias("evidence"), "site_posterior", "path_posterior", probability.alias("probability"), (probability >= threshold).alias("kept")
    )
