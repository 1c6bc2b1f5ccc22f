"""A Katz backoff language model of words, and its score of every text.

The model has all single words and all pairs of the training texts.  Counts
up to five are discounted by Good and Turing's estimate.  What a word history
loses to discounts is shared among the words never seen after it, in
proportion to their single-word probability, so each history's probabilities
add up to one; the words never seen at all count as one entry.

No table of pairs is built, because moving and storing it is dearer than the
texts themselves.  Blocks of documents ask for what they need instead:

1. A block lists its distinct words and pairs with their counts, dealt to
   buckets by hash.  A bucket adds up the counts of all blocks and answers
   each of them in the order asked, so answers carry no keys.
2. Each pair belongs to one of its blocks, which adds it to the history of its
   first word.  Words of several blocks get their histories added up as in 1.
3. A block scores its documents with these answers.

Texts are read anew for each step.  All passes must see the same blocks, so
``docs`` has to be a stored table or a plain filter of one; a difference is
detected and ends the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.words import text_slices
from tagscope.session import stored

#: Counts above this are not discounted.
TRUSTED = 5
#: Text bytes in a block, which bounds a task's memory; a longer text is a block of its own.
BLOCK_BYTES = 12 << 20
#: Words and pairs are dealt to a bucket for each ``BUCKET_BYTES`` of text, which bounds a bucket, and to ``LEAST_BUCKETS`` at least.
BUCKET_BYTES, LEAST_BUCKETS = 16 << 20, 512
#: What a block asks for.
WORDS, PAIRS, HISTORIES = 1, 2, 3

ASKED = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("steps", pa.binary()), ("sums", pa.binary())])
ANSWERED = pa.schema([f for f in ASKED if f.name != "steps"])
ASKED_SQL = "block long, kind int, bucket int, steps binary, sums binary"
ANSWERED_SQL = "block long, kind int, bucket int, sums binary"


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training; a NULL id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: the first bytes of all, then the second bytes and
    so on, since high bytes are much alike."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def _unpack(packed: bytes, kind: type | str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


class Tokens:
    """The tokens of a block of texts: lower-case (A-Z) words, and the end of
    each text.  ``words`` has the 63-bit hash of each distinct token,
    ``codes`` the tokens in order as indices of it, ``docs`` their text."""

    def __init__(self, words: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> None:
        self.words, self.codes, self.sizes = words, codes.astype(np.int64), sizes
        self.docs = np.repeat(np.arange(len(sizes)), sizes)
        self.follows = self.docs[:-1] == self.docs[1:]

    @classmethod
    def of(cls, texts: list[str]) -> Tokens:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        # An empty word after the last one is the end of the text.
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        ended = pc.if_else(pc.equal(trimmed, none), trimmed, pc.binary_join_element_wise(trimmed, none, space))
        parts = pc.ascii_split_whitespace(ended)
        coded = parts.flatten().dictionary_encode()
        words = (xxhash.xxh64_intdigest(w) >> 1 for w in coded.dictionary.cast(pa.large_binary()).to_pylist())
        return cls(np.fromiter(words, np.int64, len(coded.dictionary)), coded.indices.to_numpy(), pc.list_value_length(parts).to_numpy())

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of neighbours as indices of their two words, and
        which pair each token but the first of a text ends."""
        pair, at = np.unique(self.codes[:-1][self.follows] * len(self.words) + self.codes[1:][self.follows], return_inverse=True)
        return *np.divmod(pair, max(len(self.words), 1)), at

    def pair_keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The 63-bit hashes of pairs."""
        return self.words[a] ^ (self.words[b] >> 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, Tokens]]:
    """Per block: its id, the document ids, which are held out, and the tokens."""
    for n, (ids, texts) in enumerate(text_slices(batches, BLOCK_BYTES)):
        tokens = Tokens.of(texts)
        # The id covers the words, so blocks of two passes meet only if they are the same.
        block = xxhash.xxh64_intdigest(tokens.words.tobytes(), (TaskContext.get().partitionId() << 32) + n) >> 1
        doc_ids, held = ids.flatten()
        yield block, doc_ids, held.to_numpy(zero_copy_only=False), tokens


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(F.col("doc_id").cast("long"), held_out().alias("held_out")).alias("id"), "text")


def _ask(buckets: int, block: int, kind: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """Rows that ask for the sums of ``values`` over all blocks, by key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.searchsorted(keys[order], np.arange(1, buckets) * ((1 << 63) // buckets))
    rows = [
        (block, kind, bucket, _pack(np.diff(keys[at], prepend=0)), _pack(np.stack([v[at] for v in values]).astype(float)))
        for bucket, at in enumerate(np.split(order, cuts))
        if len(at)
    ]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(ASKED), ASKED)], ASKED)


def _answer(asked: pa.Table) -> pa.Table:
    """For all rows of a bucket the sums by key, then at one of the blocks that
    share a key how many they are, and zero at the others."""
    keys = [np.cumsum(_unpack(x, np.int64)) for x in asked["steps"].to_pylist()]
    values = np.concatenate([_unpack(x, float).reshape(-1, len(k)) for x, k in zip(asked["sums"].to_pylist(), keys)], axis=1)
    _, first, at, blocks = np.unique(np.concatenate(keys), return_index=True, return_inverse=True, return_counts=True)
    shared = np.zeros(len(at))
    shared[first] = blocks
    sums = np.stack([*(np.bincount(at, v)[at] for v in values), shared])
    found = [_pack(x) for x in np.split(sums, np.cumsum([len(k) for k in keys])[:-1], axis=1)]
    return pa.table([asked["block"], asked["kind"], asked["bucket"], pa.array(found, pa.binary())], ANSWERED)


def _add_up(asked: DataFrame) -> DataFrame:
    return asked.groupBy("kind", "bucket").applyInArrow(_answer, ANSWERED_SQL)


def _read(answers: pa.Table, kind: int, keys: np.ndarray) -> np.ndarray:
    """The answers to ``_ask`` in the order of ``keys``, a row per value."""
    size = 3 if kind == HISTORIES else 2
    rows = sorted((bucket, sums) for k, bucket, sums in zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "sums"))) if k == kind)
    sums = np.concatenate([np.zeros((size, 0)), *(_unpack(s, float).reshape(size, -1) for _, s in rows)], axis=1)
    if sums.shape[1] != len(keys):
        raise ValueError("the documents changed between two reads of their table")
    found = np.empty_like(sums)
    found[:, np.argsort(keys, kind="stable")] = sums
    return found


def count_grams(docs: DataFrame, buckets: int) -> DataFrame:
    """``block, kind, bucket, sums``: how often the words and pairs of each
    block occur in all training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, held, t in _blocks(batches):
            trained = ~held[t.docs]
            yield from _ask(buckets, block, WORDS, t.words, np.bincount(t.codes, trained, len(t.words))).to_batches()
            a, b, at = t.pairs()
            yield from _ask(buckets, block, PAIRS, t.pair_keys(a, b), np.bincount(at, trained[1:][t.follows], len(a))).to_batches()

    return _add_up(_texts(docs).mapInArrow(run, ASKED_SQL))


def counts_of_counts(answers: DataFrame) -> dict[int, dict[int, tuple[int, int]]]:
    """For words and for pairs: how many occur once, twice and so on, and how
    often in all; those above ``TRUSTED + 1`` times stand together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grams, uses = np.zeros((2, 3, TRUSTED + 3))
            for kind, packed in zip(b["kind"].to_pylist(), b["sums"].to_pylist()):
                n, shared = _unpack(packed, float).reshape(2, -1)
                n = n[shared > 0]
                at = np.minimum(n, TRUSTED + 2).astype(np.int64)
                grams[kind] += np.bincount(at, minlength=TRUSTED + 3)
                uses[kind] += np.bincount(at, n, TRUSTED + 3)
            kind, n = grams.nonzero()
            yield pa.RecordBatch.from_pydict({"kind": kind, "n": n, "grams": grams[kind, n].astype(np.int64), "uses": uses[kind, n].astype(np.int64)})

    rows = answers.select("kind", "sums").mapInArrow(run, "kind long, n long, grams long, uses long")
    found: dict[int, dict[int, tuple[int, int]]] = {WORDS: {}, PAIRS: {}}
    for kind, n, grams, uses in rows.where("n > 0").groupBy("kind", "n").agg(F.sum("grams"), F.sum("uses")).collect():
        found[kind][n] = grams, uses
    return found


def discounts(have: dict[int, int]) -> np.ndarray:
    """Katz's factor for each count up to ``TRUSTED``, of how many words or
    pairs have each count; one where the corpus has too few for the estimate."""
    factors = np.ones(TRUSTED + 1)
    if not have.get(1):
        return factors
    common = (TRUSTED + 1) * have.get(TRUSTED + 1, 0) / have[1]
    for r in range(1, TRUSTED + 1):
        if have.get(r) and have.get(r + 1) and common < 1:
            d = ((r + 1) * have[r + 1] / (r * have[r]) - common) / (1 - common)
            factors[r] = d if 0 < d <= 1 else 1.0
    return factors


def _discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n <= TRUSTED, factors[np.minimum(n, TRUSTED).astype(np.int64)], 1.0)


def score_texts(docs: DataFrame, min_share: float = 1e-4) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``, scores in log10.

    The model learns from the documents that are not held out.  ``base_score``
    is that of an add-one model of single words.  A NULL text is an empty one,
    which has one token, its end.  Rows repeated under one id count as one
    document with their mean scores.  ``min_share`` has no effect any more:
    frequent words are looked up like all others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)
    answers = stored(count_grams(docs, buckets), "language_model")
    have = counts_of_counts(answers)
    total, distinct = sum(uses for _, uses in have[WORDS].values()), sum(grams for grams, _ in have[WORDS].values())
    word_factors, pair_factors = (discounts({n: grams for n, (grams, _) in have[kind].items()}) for kind in (WORDS, PAIRS))
    kept_mass = sum(uses * (word_factors[n] if n <= TRUSTED else 1.0) for n, (_, uses) in have[WORDS].items()) / max(total, 1)
    # A corpus without words seen once still leaves something for unseen ones.
    scale = min(1.0, total / (total + 1) / kept_mass) if kept_mass else 1.0
    unseen = 1 - scale * kept_mass

    def learned(texts: pa.Table, answers: pa.Table) -> tuple:
        """The tokens of a block and their pairs, with the model's figures but
        for histories, of which it has the part of its own pairs."""
        if texts.num_rows != 1:
            raise ValueError("the documents changed between two reads of their table")
        t = Tokens(*(_unpack(texts[c][0].as_py(), kind) for c, kind in (("words", np.int64), ("codes", np.uint32), ("sizes", np.uint32))))
        n, shared = _read(answers, WORDS, t.words)
        p = np.where(n > 0, _discounted(n, word_factors) * scale / max(total, 1), unseen)
        a, b, at = t.pairs()
        n_pair, own = _read(answers, PAIRS, t.pair_keys(a, b))
        count, own = _discounted(n_pair, pair_factors), (own > 0) & (n_pair > 0)
        parts = np.stack([np.bincount(a[own], x[own], len(n)) for x in (count, p[b])])
        # The histories of words that no other block has are complete.
        return t, n, p, a, b, at, count, parts, (shared != 1) & (n > 0)

    def ask_histories(texts: pa.Table, answers: pa.Table) -> pa.Table:
        t, *_, parts, asked = learned(texts, answers)
        return _ask(buckets, texts["block"][0].as_py(), HISTORIES, t.words[asked], *parts[:, asked])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        t, n, p, a, b, at, count, histories, asked = learned(texts, answers)
        histories[:, asked] = _read(answers, HISTORIES, t.words[asked])[:2]
        kept, lower = histories
        with np.errstate(divide="ignore", invalid="ignore"):
            # At least one use in (n + 1) is left to words not seen after the history.
            p_each = np.minimum(1 / n, n / (n + 1) / kept)
            backoff = np.where(kept > 0, (1 - p_each * kept) / (1 - lower), 1.0)
            p_pair = np.where(count > 0, count * p_each[a], backoff[a] * p[b])
        log_p = np.log10(p)[t.codes]
        log_p[1:][t.follows] = np.log10(p_pair)[at]
        base = np.log10((n + 1) / (total + distinct + 1))[t.codes]
        sums = [np.bincount(t.docs, x, len(t.sizes)) for x in ((n > 0)[t.codes], base, log_p)]
        return pa.table([texts["ids"].combine_chunks().flatten(), t.sizes.astype(float), *sums], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, _, t in _blocks(batches):
            packed = [_pack(x) for x in (t.words, t.codes.astype(np.uint32), t.sizes.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in packed)], ["block", "ids", "words", "codes", "sizes"])

    texts = _texts(docs).mapInArrow(run, "block long, ids array<long>, words binary, codes binary, sizes binary").groupBy("block")
    histories = _add_up(texts.cogroup(answers.groupBy("block")).applyInArrow(ask_histories, ASKED_SQL))
    scored = texts.cogroup(answers.unionByName(histories).groupBy("block")).applyInArrow(score, "doc_id long, n_tokens double, n_known double, base_score double, score double")
    means = scored.groupBy("doc_id").agg(*(F.avg(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return means.select(
        "doc_id",
        held_out().alias("held_out"),
        F.round("n_tokens").cast("long").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
