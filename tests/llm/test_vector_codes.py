"""Codes against a plain comparison of every part with every entry."""

import numpy as np
import pytest

from tagscope.llm.vector_codes import build_tree, compress_vectors, nearest

LAYOUT = "vec_id long, embedding array<float>, label int"


def plain(rows, parts, entries, rounds, scale):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * scale).astype(int).reshape(len(rows), parts, -1)
    books = x[np.argsort([r[0] for r in rows], kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        d = ((x[:, :, None, :] - books[None]) ** 2).sum(-1)
        code = d.argmin(-1)
        if r < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = x[code[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    return code, d.min(-1).sum(1), books


@pytest.mark.parametrize("entries,scale", [(256, 1024), (40, 4)])
def test_codes_equal_a_plain_search(spark, entries, scale):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(int(i), (centres[i % 12] + rng.normal(size=16) / 8).astype(np.float32).tolist(), None if i % 5 == 0 else int(i % 3)) for i in rng.permutation(900)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [float("inf")] + [0.0] * 15, 1), (-4, [None] + [0.0] * 15, 1), (-5, [0.0] * 8, 1)]
    code, error, books = plain(rows, 4, entries, 4, scale)
    coded, got_books = compress_vectors(spark.createDataFrame(rows + odd, LAYOUT).repartition(5), entries=entries, scale=scale)
    assert (got_books == books).all()
    got = {r.vec_id: r for r in coded.collect()}
    assert len(got) == len(rows)
    by_label = {}
    for (_, _, label), e in zip(rows, error):
        by_label[label] = by_label.get(label, 0) + int(e)
    for (i, _, label), c, e in zip(rows, code, error):
        assert (got[i].code, got[i].error, got[i].label_error) == (bytes(c.tolist()).hex(), e, by_label[label])


def test_tree_finds_the_nearest_of_many_ties():
    rng = np.random.default_rng(2)
    for span, dims in ((2, 3), (50, 4), (1 << 23, 64)):
        points, queries = rng.integers(-span, span, (256, dims)), rng.integers(-span, span, (500, dims))
        points[100:130] = points[:30]
        d = ((queries[:, None] - points[None]) ** 2).sum(-1)
        number, best = nearest(build_tree(points, np.arange(256)), queries)
        assert (number == d.argmin(1)).all() and (best == d.min(1)).all()


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [3e38] * 8, None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, LAYOUT))
    assert books.shape == (4, 3, 2) and sorted(r.code for r in coded.collect()) == ["00000000", "00000000", "02020202"]
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1)], LAYOUT))
    assert coded.count() == 0 and books.size == 0
