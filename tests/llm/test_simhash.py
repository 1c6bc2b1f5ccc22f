"""Fingerprints and their links against all pairs compared one by one."""

import random

import numpy as np
import xxhash

from tagscope.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.rows import documents, sentence


def fingerprint(text, shingle=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    ids, fps = np.array(list(prints)), np.array(list(prints.values()), dtype=np.uint64)
    close = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= max_bits
    least = ids.copy()
    while True:
        new = np.where(close, least[None, :], ids.max()).min(axis=1)
        if (new == least).all():
            return dict(zip(ids.tolist(), least.tolist()))
        least = new


def edited_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one TWO", "a b c d", "  x"]
    for seed in range(12):
        words = sentence(seed, 150).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return texts


def test_links_match_a_comparison_of_all_pairs(spark):
    texts = edited_texts()
    want = {i + 1: fingerprint(t) for i, t in enumerate(texts)}
    groups = components(want, 4)
    assert len(set(groups.values())) < len(set(want.values()))
    # Chunks of three split every bucket, so the rows of chunk pairs are tested too.
    for chunk in (3, 1024):
        got = near_duplicates(documents(spark, texts), chunk=chunk).collect()
        assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{f:016x}" for i, f in want.items()}
        assert {r["doc_id"]: r["component_id"] for r in got} == groups


def test_one_document_of_each_group_stays(spark):
    texts = edited_texts()
    groups = components({i + 1: fingerprint(t) for i, t in enumerate(texts)}, 4)
    kept = drop_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
