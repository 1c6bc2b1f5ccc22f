"""Near duplicates by SimHash fingerprints.

A fingerprint of 64 bits is cut into ``blocks`` pieces.  Two fingerprints
that differ in at most ``max_bits`` bits agree on at least
``blocks - max_bits`` whole pieces, so every close pair meets in a bucket of
some choice of that many pieces.  Within a bucket all members are compared;
a bucket reports only links that tie its groups together, not every close
pair.  Buckets above a size are split into chunks that meet pairwise in
separate rows, so none grows without bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.words import packed
from tagscope.operators.graph import connected_components
from tagscope.session import stored


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of the XXH64 hashes (seed 42) of the word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounds the memory that a very long text needs
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp``: the fingerprint as a signed long.  A text without words
    has fingerprint zero, a NULL text too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint_of(t.as_py(), shingle) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _pieces(blocks: int) -> list[int]:
    """A mask per piece; their sizes differ by one bit at most."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _bucket_keys(fp: Column, blocks: int, max_bits: int) -> Column:
    """Array of the buckets of a fingerprint: which pieces, and their bits."""
    masks = [sum(c) for c in combinations(_pieces(blocks), blocks - max_bits)]
    return F.array(*(F.struct(F.lit(i).cast("short").alias("choice"), fp.bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)))


def bucket_links(fps: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly what the close pairs of one bucket connect:
    each member to the group it belongs to, found breadth first."""
    links, free = [], np.ones(len(fps), dtype=bool)
    for first in range(len(fps)):
        if not free[first]:
            continue
        free[first] = False
        front = [first]
        while front:
            at = front.pop()
            near = np.flatnonzero(free & (np.bitwise_count(fps ^ fps[at]) <= max_bits))
            free[near] = False
            links += [(int(ids[at]), int(ids[n])) for n in near]
            front += near.tolist()
    return links


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 6, chunk: int = 1024) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    Every link counts, however large the groups.  More ``blocks`` make
    buckets more selective at the price of more of them; six suit up to some
    hundred million distinct fingerprints.  Rows with a NULL id get a
    fingerprint and their group's component, but never name it, unless the
    group has no other id."""
    if not max_bits < blocks <= 32:
        raise ValueError("blocks must exceed max_bits and be at most 32")
    prints = stored(fingerprints(docs, shingle), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "simhash")
    members = distinct.where("id is not null").select("fp", "id", F.explode(_bucket_keys(F.col("fp"), blocks, max_bits)).alias("key"))
    large = stored(members.groupBy("key").count().where(F.col("count") > chunk).select("key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")), "simhash")
    dealt = members.join(large, "key", "left").select(
        "key", "fp", "id", F.coalesce("chunks", F.lit(1)).alias("chunks"),
    ).withColumn("own", F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int"))
    # Chunk i meets chunk j in the row (i, j); a chunk alone is the row (0, 0).
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    dealt = dealt.select("key", "fp", "id", "own", other)
    rows = (
        dealt.groupBy("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_list(F.struct("fp", "id")).alias("m"))
        .where(F.size("m") > 1)
        .select(F.col("m.fp").alias("fps"), F.col("m.id").alias("ids"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps, ids = b.column(0), b.column(1)
            at = fps.offsets.to_numpy()
            f, i = fps.values.to_numpy().view(np.uint64), ids.values.to_numpy()
            links = [x for a, z in zip(at, at[1:]) for x in bucket_links(f[a:z], i[a:z], max_bits)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(links, columns=["src", "dst"], dtype="int64"), preserve_index=False)

    links = rows.mapInArrow(link, "src long, dst long")
    groups = connected_components(links)
    named = distinct.join(groups, F.col("id") == F.col("vertex"), "left").select(F.col("fp"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(stored(named, "simhash"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest
    id; columns unchanged.  Only the ids to drop are joined to the texts."""
    found = near_duplicates(docs, shingle, max_bits)
    gone = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct(), "simhash")
    return packed(docs).join(gone, F.col("row.doc_id") == F.col("_gone"), "left_anti").select("row.*")
