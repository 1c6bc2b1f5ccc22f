"""Whitened vectors against a dense eigensolver."""

import numpy as np
import pytest

from tagscope.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten_vectors

LAYOUT = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [9, 9, 9, 9, 9, 1], [3, 2, 1, 1, 1, 1, 1], [1, 1 - 1e-6, 0.9, 0.1], [4, 1e-9, 0, 0, 0], [7], np.geomspace(1, 1e-6, 40), np.linspace(1, 2, 90)])
def test_leading_eigenpairs(values):
    values = np.sort(np.array(values, float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, vectors = leading_eigenpairs(a, 4)
    k = min(4, (values > 0).sum())
    assert np.allclose(found, values[:k], rtol=1e-11, atol=1e-14) and len(found) == k
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * values[0]
    shape = tridiagonal(a)
    for number in (values[:-1] + values[1:])[np.diff(values) < -1e-3 * values[0]] / 2:
        assert count_above(*shape, number) == (values > number).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(700, 16)) * np.geomspace(1, 0.05, 16)) @ rng.normal(size=(16, 16)) + 3
    x = np.vstack([x, x[:50]]).astype(np.float32)
    odd = [(-1, None), (-2, [float("nan")] * 16), (-3, [float("-inf")] * 16), (-4, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, LAYOUT).repartition(5)
    got, learned = whiten_vectors(rows)
    whole = np.floor(x.astype(float) * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert learned.n == n == 700 and learned.identity_error < 1e-9
    assert np.allclose(learned.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    want = (whole - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    result = {(r.vec_id, r.component): r for r in got.collect()}
    assert len(result) == 4 * len(x)
    signs = np.sign([result[0, c].whitened * want[0, c - 1] for c in range(1, 5)])
    for (i, c), r in result.items():
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[i], sums))
        assert abs(r.whitened - signs[c - 1] * want[i, c - 1]) < 1e-9


def test_flat_equal_and_no_vectors(spark):
    line = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(9)], LAYOUT)
    got, learned = whiten_vectors(line)
    assert [r.component for r in got.collect()] == [1] * 9 and abs(learned.explained[0] - 1) < 1e-12
    for rows in ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        assert whiten_vectors(spark.createDataFrame(rows, LAYOUT))[0].count() == 0
