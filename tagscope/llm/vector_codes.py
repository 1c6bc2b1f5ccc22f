"""Compression of vectors to a few bytes each.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest entry in a codebook of that part.  The codebooks are fitted by
alternating two steps: assign all parts to their nearest entries, then move
each entry to the mean of its parts.

The nearest entry is found in a geometric near-neighbour access tree over
the codebook.  A node holds a few split points; each remaining entry belongs
to the nearest of them, and the node stores how near and how far the entries
of each child are from every split point.  By the triangle inequality these
ranges rule out whole children for a query.  A child is passed over only if
all its entries are strictly farther than the best found, with a margin for
rounding; candidates are compared by exact integer distances, so ties go to
the lower number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.vectors import integers, summed, usable_vectors
from tagscope.session import stored

#: Split points of a tree node, and entries that are left unsplit.
SPLITS, LEAF = 12, 16
#: Far above the rounding error of a distance, relative to its size.
MARGIN = 1e-12
#: Vectors handled at once in a task.
ROWS = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``."""
    if a.size and max(np.abs(a).max(), np.abs(b).max(initial=0)) ** 2 * a.shape[1] < 1 << 50:
        # Every term is an integer that a double holds exactly.
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


@dataclass
class Node:
    """Split points (or the entries of a leaf) with their numbers, the child
    of each split point, and the least and greatest distance from split point
    ``i`` to the entries below child ``j``."""

    points: np.ndarray
    numbers: np.ndarray
    children: list["Node | None"] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None


def build_tree(points: np.ndarray, numbers: np.ndarray) -> Node:
    """The tree over ``points``; ``numbers`` rise."""
    if len(points) <= LEAF:
        return Node(points, numbers)
    chosen, to_chosen = [0], squared_distances(points, points[:1])
    while len(chosen) < SPLITS and to_chosen.min(axis=1).any():
        chosen.append(int(to_chosen.min(axis=1).argmax()))  # the farthest from all split points so far
        to_chosen = np.hstack([to_chosen, squared_distances(points, points[chosen[-1:]])])
    if len(chosen) == 1:  # all entries are alike
        return Node(points[:1], numbers[:1])
    order = np.argsort(chosen)
    chosen, distance = np.array(chosen)[order], np.sqrt(to_chosen[:, order])
    owner = distance.argmin(axis=1)
    owner[chosen] = -1
    node = Node(points[chosen], numbers[chosen], near=np.zeros((len(chosen),) * 2), far=np.zeros((len(chosen),) * 2))
    for j in range(len(chosen)):
        own = np.flatnonzero(owner == j)
        node.children.append(build_tree(points[own], numbers[own]) if len(own) else None)
        if len(own):
            node.near[:, j], node.far[:, j] = distance[own].min(axis=0), distance[own].max(axis=0)
    return node


def nearest(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each query."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    number = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        exact = squared_distances(queries[rows], node.points)
        at = exact.argmin(axis=1)  # the lowest number of equal distances
        d, k = exact[np.arange(len(rows)), at], node.numbers[at]
        better = (d < best[rows]) | ((d == best[rows]) & (k < number[rows]))
        best[rows[better]], number[rows[better]] = d[better], k[better]
        distance = np.sqrt(exact)
        for j, child in enumerate(node.children):
            if child is None:
                continue
            reach = np.sqrt(best[rows])[:, None]
            margin = MARGIN * (distance + reach + node.far[:, j])
            possible = (distance - reach <= node.far[:, j] + margin) & (distance + reach >= node.near[:, j] - margin)
            left = rows[possible.all(axis=1)]
            if len(left):
                visit(child, left)

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return number, best


def _assigned(batches: Iterable[pa.RecordBatch], trees: list[Node], scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their parts ``(row, part, entry)``, and the
    number and squared distance of the codebook entry of each part."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            some = batch.slice(at, ROWS)
            parts = integers(some.column("embedding"), scale).reshape(some.num_rows, len(trees), -1)
            found = [nearest(tree, parts[:, p]) for p, tree in enumerate(trees)]
            yield some, parts, np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _trees(codebooks: np.ndarray) -> list[Node]:
    return [build_tree(book, np.arange(len(book))) for book in codebooks]


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks ``[part, entry, position]`` for usable vectors (``vec_id,
    embedding``), in integers: entry ``x`` of a vector counts as
    ``floor(scale * x)``.

    They start as the parts of the vectors with the smallest ids (NULL ids
    last).  In each round all parts go to their nearest entries, whose new
    position is the mean of their parts, rounded down; an entry without parts
    stays.  Tasks send one sum per entry, and the driver holds the codebooks
    only."""
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries)
    start = integers(first.toArrow().column("embedding").combine_chunks(), scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, start.shape[1] // parts).transpose(1, 0, 2)
    if not books.size:
        return books
    size, width = books.shape[1:]
    for _ in range(rounds):
        trees = _trees(books)

        def sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((parts * size, width + 1), np.int64)
            for _, x, numbers, _ in _assigned(batches, trees, scale):
                rows = (numbers + np.arange(parts) * size).ravel()
                order = np.argsort(rows, kind="stable")
                starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
                counted = np.hstack([x.reshape(-1, width), np.ones((len(rows), 1), np.int64)])
                total[rows[order][starts]] += np.add.reduceat(counted[order], starts, axis=0)
            return total

        total = summed(vectors.select("embedding"), sums, (parts * size, width + 1), np.int64).reshape(parts, size, width + 1)
        n = total[:, :, -1:]
        books = np.where(n > 0, total[:, :, :-1] // np.maximum(n, 1), books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, scale: int = 1024) -> DataFrame:
    """One row per usable vector (``vec_id, embedding, label``): ``vec_id``,
    ``code`` (two hex digits per part), ``error`` (squared distance between
    the vector and what the code stands for) and ``label_error`` (the sum of
    ``error`` over the vector's label; vectors without a label belong
    together)."""
    trees = _trees(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, numbers, distances in _assigned(batches, trees, scale):
            codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), some.column("label"), pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))], ["vec_id", "label", "code", "error"])

    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = vectors.select("vec_id", "label", "embedding").mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    coded = stored(coded, "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(stored(by_label, "vector_codes"), F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error")


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors (see ``encode_vectors``) and the
    codebooks that give the codes their meaning.

    Vectors that are NULL, hold NULL or non-finite entries, or differ in
    length from most others get no code.  Rows repeated under one id each
    count and each get a code.  Scaled entries beyond 2**23 count as that."""
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    usable = usable_vectors(vectors.select("vec_id", "label", "embedding"))
    books = fit_codebooks(usable, parts, entries, rounds, scale)
    return encode_vectors(usable, books, scale), books
