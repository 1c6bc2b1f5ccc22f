"""Logistic regression on a bounded sample, in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the constant last, by Newton's method; the constant is not
    penalised.  Labels of one kind only give a constant model."""
    x = np.column_stack([features, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    if not len(labels):
        return w
    w[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if labels.min() == labels.max():
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        largest = np.abs(step).max()
        w += step * min(1.0, 5 / max(largest, 1e-9))
        if largest < 1e-4:
            break
    return w


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds."""
    return features @ weights[:-1] + weights[-1]


def hashed_sample(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the least hashes of ``doc_id``, or all if there are
    fewer.  Rows whose hash can't be among these are dropped first, so what
    the tasks send does not grow with their number."""
    digest = F.xxhash64("doc_id")
    share = min(1.0, (n + 6 * n**0.5) / max(rows.count(), 1))
    return rows.where(digest <= int((share - 0.5) * (2**64 - 2**12))).orderBy(digest, "doc_id").limit(n)
