"""Connected components of an undirected graph given as an edge DataFrame.

Alternates two star operations until the edges stop changing: the large
star ties every greater neighbour of a vertex to the least vertex around it,
the small star does the same for the lesser neighbours.  Chains shrink by a
constant factor each round, so the number of rounds grows with the logarithm
of the longest path.  It ends only when nothing changes; there is no limit
on rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.session import stored


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """``a, b, least``: each pair with the least vertex among ``a`` and all
    its partners.  The minima are stored first, so that a vertex with very
    many partners is split over tasks in the join."""
    least = pairs.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return pairs.join(stored(least, "components"), "a")


def _edges(a: Column, b: Column) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` with ``component`` the least vertex of its
    component.  Vertices are those with at least one edge to another vertex;
    edges with a NULL end and loops are ignored."""
    now = edges.select(*_edges(F.col(src), F.col(dst))).where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("a") != F.col("b")))
    now, before = stored(now.distinct(), "components"), None
    while True:
        state = now.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if state == before:
            break
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least_neighbour(stored(large, "components"))
        tied = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where(F.col("a") != F.col("b"))
        now = stored(tied.distinct(), "components")
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    )
