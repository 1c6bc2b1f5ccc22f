"""Whitening of embedding vectors: their projections on the directions in
which they vary most, each scaled to variance one.

The covariance of all distinct vectors is added up by the tasks; its size
depends on the number of dimensions only.  Its leading eigenvectors come from
FEAST: inertia counts (how many eigenvalues lie above a number) place an
interval around the wanted eigenvalues, a contour integral over solutions of
shifted systems projects a random block onto the eigenvectors of that
interval, and Rayleigh-Ritz extracts them.  The count also tells when all of
them have been found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagscope.llm.vectors import integers, summed, usable_vectors
from tagscope.session import stored


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues
    of the symmetric matrix ``a``, by Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        rest = a[k + 1 :, k + 1 :]
        p = 2 * (rest @ v) / size
        w = p - (p @ v) / size * v
        rest -= np.outer(v, w) + np.outer(w, v)
        reflected = a[k + 1 :, k] - 2 * (v @ a[k + 1 :, k]) / size * v
        a[k + 1 :, k] = a[k, k + 1 :] = reflected
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, number: float) -> int:
    """Eigenvalues above ``number``, by the signs of the pivots of the shifted
    matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for d, e in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = d - number - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(a: np.ndarray, wanted: int, points: int = 8, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of the positive semidefinite matrix
    ``a``, falling, and their unit eigenvectors as columns.

    Fewer are returned when the rest is zero up to rounding.  Eigenvalues that
    are equal to the last wanted one are found together with it, since no
    interval can part them."""
    n, scale = len(a), np.trace(a)
    if not n or not scale > 0:
        return np.zeros(0), np.zeros((n, 0))
    a = a / scale  # all eigenvalues now lie between 0 and 1
    shape = tridiagonal(a)
    floor = 100 * n * np.finfo(float).eps
    wanted = min(wanted, count_above(*shape, floor))

    def eigenvalue(k: int) -> float:
        """The k-th greatest, by bisection."""
        low, high = -floor, 1.0 + floor
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(*shape, middle) >= k else (low, middle)
        return low

    inside, last = wanted, eigenvalue(wanted)
    while inside < n and last - (after := eigenvalue(inside + 1)) < 1e-8 * last:
        inside += 1
        last = after
    top = eigenvalue(1)
    low = (last + eigenvalue(inside + 1)) / 2 if inside < n else last / 2
    high = top + (last - low)
    expected = count_above(*shape, low)
    centre, radius = (high + low) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(points) + 0.5) / points)  # the lower half circle mirrors the upper
    block = np.random.default_rng(seed).normal(size=(n, min(n, 3 * inside // 2 + 4)))
    best = np.inf
    for _ in range(100):
        projected = sum((radius * t * np.linalg.solve((centre + radius * t) * np.eye(n) - a, block)).real for t in turns) / points
        q, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(q.T @ a @ q)
        block = q @ mix
        found = (values > low) & (values < high)
        error = np.abs(a @ block[:, found] - block[:, found] * values[found]).max(initial=0)
        complete = found.sum() == expected
        # Rounding ends the progress: the pairs are then as exact as doubles allow.
        if complete and (error < np.finfo(float).eps or error >= best / 2):
            break
        best = min(best, error) if complete else np.inf
    else:
        raise ArithmeticError(f"found {found.sum()} of {expected} eigenvalues")
    order = np.flatnonzero(found)[::-1][:wanted]
    return values[order] * scale, block[:, order]


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones: the number ``n`` of distinct
    vectors, their sums per dimension, the components (unit columns) with
    their variances, and each one's share of the whole variance.
    ``identity_error`` is the greatest difference between the covariance of
    the whitened distinct vectors and the identity."""

    scale: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.components / np.sqrt(self.variances)


def _covariance(fit: DataFrame, values, n: int, width: int) -> np.ndarray:
    """Of what ``values`` gives for each batch, centred already."""

    def products(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for b in batches:
            x = values(np.frombuffer(b"".join(b.column(0).to_pylist()), np.int32).reshape(b.num_rows, -1))
            total += x.T @ x
        return total

    return summed(fit, products, (width, width), np.float64) / n


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256) -> Whitening:
    """Learns from usable vectors (``embedding``), in integers: an entry ``c``
    counts as ``floor(scale * c)``.  Equal vectors count once."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [row.tobytes() for row in integers(b.column(0), scale).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["x"])

    fit = stored(vectors.select("embedding").mapInArrow(packed, "x binary").distinct(), "whitening")
    first = fit.first()
    width = len(first.x) // 4 if first else 0

    def sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((1, width + 1), np.int64)
        for b in batches:
            x = np.frombuffer(b"".join(b.column(0).to_pylist()), np.int32).reshape(b.num_rows, width)
            total[0] += np.append(x.sum(axis=0, dtype=np.int64), b.num_rows)
        return total

    total = summed(fit, sums, (1, width + 1), np.int64)[0]
    n, total = int(total[-1]), total[:-1]
    mean = total / max(n, 1)
    covariance = _covariance(fit, lambda x: x - mean, n, width) if n else np.zeros((0, 0))
    variances, found = leading_eigenpairs(covariance, components)
    learned = Whitening(scale, n, total, found, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    k = len(variances)
    if not k:
        return learned
    error = np.abs(_covariance(fit, learned.project, n, k) - np.eye(k)).max()
    return Whitening(scale, n, total, found, variances, learned.explained, float(error))


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """One row per usable vector (``vec_id, embedding``) and component:
    ``vec_id, component`` (from 1), ``deviation`` (squared distance from the
    mean times ``n`` squared, exact) and ``whitened``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, k = learned.n, len(learned.variances)
        high, low = learned.sums >> 31, learned.sums & ((1 << 31) - 1)
        of_sums = sum(int(s) ** 2 for s in learned.sums)
        for b in batches:
            x = integers(b.column(1), learned.scale)
            # (n x - S)^2 = n^2 x^2 - 2 n x S + S^2.  The products of x fit 64 bits; the rest is done in Python's integers.
            squares, with_high, with_low = (x * x).sum(axis=1), x @ high, x @ low
            deviation = [n * n * a - 2 * n * ((h << 31) + l) + of_sums for a, h, l in zip(squares.tolist(), with_high.tolist(), with_low.tolist())]
            rows = np.repeat(np.arange(b.num_rows), k)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)),
                    pa.array([deviation[r] for r in rows], pa.decimal128(38, 0)),
                    pa.array(learned.project(x).ravel()),
                ],
                ["vec_id", "component", "deviation", "whitened"],
            )

    if not len(learned.variances):
        vectors = vectors.where("false")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double")


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256) -> tuple[DataFrame, Whitening]:
    """Whitens all usable vectors by what they teach.

    Vectors that are NULL, hold NULL or non-finite entries, or differ in
    length from most others are left out.  Rows repeated under one id each
    give rows.  Directions in which nothing varies give no component, so
    equal vectors alone give an empty result.  Scaled entries beyond 2**23
    count as that."""
    usable = usable_vectors(vectors.select("vec_id", "embedding"))
    learned = fit_whitening(usable, components, scale)
    return whiten(usable, learned), learned
