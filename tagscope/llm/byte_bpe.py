"""Byte-level BPE encoding and decoding with a given vocabulary.

Tokens never cross the pre-tokens ("words") that a split pattern finds, and
a corpus repeats its words, so each distinct word is encoded once:

1. Documents are split; a block of documents lists its distinct words, dealt
   to buckets by hash.  (A word costs one entry per block, not one per use.)
2. A bucket brings a word's entries of all blocks together, encodes it once
   and answers every block.
3. A block's documents, as word numbers by position, meet the answers and
   are put together again.

Documents are split twice, once for steps 1 and once for step 3, because
moving the word numbers is dearer.  Both passes must see the same blocks, so
``docs`` has to be a stored table or a plain filter of one; a difference is
detected and ends the job.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tagscope.llm.words import text_slices

#: The split pattern of the vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text bytes in a block, which bounds a task's memory; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Buckets that distinct words are dealt to.
BUCKETS = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def default_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, list[str], pa.Array, list[np.ndarray]]]:
    """Per block: its id, its distinct words, the document ids, and each
    document as the numbers of its words by position."""
    split = regex.compile(PATTERN).findall
    for n, (ids, column) in enumerate(text_slices(batches, size)):
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        texts = [np.fromiter(map(numbers.__getitem__, split(t)), dtype="<u4") for t in column]
        # The id covers the words, so blocks of two passes meet only if they are the same.
        block = xxhash.xxh64_intdigest("\n".join(numbers).encode(), (TaskContext.get().partitionId() << 32) + n) >> 1
        yield block, list(numbers), ids, texts


def _pack(values: np.ndarray | bytes) -> bytes:
    """Compressed numbers (as little-endian unsigned 32-bit integers) or text."""
    return zstandard.compress(values if isinstance(values, bytes) else values.astype("<u4").tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), dtype="<u4")


def distinct_words(docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS) -> DataFrame:
    """``block, bucket, steps, sizes, words``: the distinct words of each
    block of documents, dealt to buckets by hash.  A row packs the words of
    one bucket: their numbers in rising order, as differences, their lengths
    and their joined text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _, _ in _blocks(batches, block_bytes):
            at = pd.util.hash_array(np.array(words, dtype=object), categorize=False) % buckets if words else np.zeros(0, np.uint64)
            order = np.argsort(at, kind="stable")
            found, first = np.unique(at[order], return_index=True)
            rows = []
            for bucket, numbers in zip(found.tolist(), np.split(order, first[1:])):
                own = [words[n] for n in numbers.tolist()]
                sizes = np.fromiter(map(len, own), dtype="<u4", count=len(own))
                rows.append((block, bucket, _pack(np.diff(numbers, prepend=0)), _pack(sizes), _pack("".join(own).encode())))
            yield from pa.Table.from_pandas(pd.DataFrame(rows, columns=["block", "bucket", "steps", "sizes", "words"]), schema=layout, preserve_index=False).to_batches()

    layout = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("steps", pa.binary()), ("sizes", pa.binary()), ("words", pa.binary())])
    return docs.select("doc_id", "text").mapInArrow(run, "block long, bucket int, steps binary, sizes binary, words binary")


def word_numbers(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``block, doc_id, numbers``: each document as the numbers of its words
    by position, compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, ids, texts in _blocks(batches, block_bytes):
            packed = pa.array([_pack(t) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), ids, packed], ["block", "doc_id", "numbers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block long, doc_id long, numbers binary")


def encode(docs: DataFrame, ranks_path: str | None = None, block_bytes: int = BLOCK_BYTES, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_tokens, ids`` per row of ``docs``, with the ids packed as
    little-endian unsigned 32-bit integers, the layout of training shards.

    A NULL text counts as empty and has no tokens.  Special tokens are not
    recognised: their text is encoded like any other."""
    ranks = read_ranks(ranks_path or default_ranks())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        last, known = None, {}
        for b in batches:
            rows = []
            for block, bucket, steps, sizes, words in zip(*(c.to_pylist() for c in b.columns)):
                if bucket != last:
                    last, known = bucket, {}
                text, ends = zstandard.decompress(words).decode(), np.cumsum(_unpack(sizes)).tolist()
                tokens = []
                for start, end in zip([0, *ends], ends):
                    w = text[start:end]
                    t = known.get(w)
                    if t is None:
                        t = known[w] = encode_word(w)
                    tokens.append(t)
                rows.append((block, steps, _pack(np.array([len(t) for t in tokens])), _pack(np.array(list(chain.from_iterable(tokens))))))
            yield from pa.Table.from_pandas(pd.DataFrame(rows, columns=layout.names), schema=layout, preserve_index=False).to_batches()

    layout = pa.schema([("block", pa.int64()), ("steps", pa.binary()), ("sizes", pa.binary()), ("ids", pa.binary())])
    words = distinct_words(docs, block_bytes, buckets).repartition("bucket").sortWithinPartitions("bucket")
    answers = words.mapInArrow(answer, "block long, steps binary, sizes binary, ids binary")

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        none = [np.zeros(0, np.int64)]
        numbers = np.concatenate(none + [np.cumsum(_unpack(x), dtype=np.int64) for x in words["steps"].to_pylist()])
        sizes = np.concatenate(none + [_unpack(x) for x in words["sizes"].to_pylist()]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, "<u4")] + [_unpack(x) for x in words["ids"].to_pylist()])
        start, size = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        if not len(numbers) and any(len(_unpack(t)) for t in texts["numbers"].to_pylist()):
            raise ValueError("the documents changed between two reads of their table")
        start[numbers], size[numbers] = np.cumsum(sizes) - sizes, sizes
        packed = []
        for t in texts["numbers"]:
            w = _unpack(t.as_py())
            n = size[w]
            ends = np.cumsum(n)
            packed.append(ids[np.repeat(start[w] - ends + n, n) + np.arange(ends[-1] if len(w) else 0)].tobytes())
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()), "ids": pa.array(packed, pa.binary())})

    return word_numbers(docs, block_bytes).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that its packed
    ``ids`` stand for.  The token-byte table, fixed in size by the
    vocabulary, is joined to the ids in each task; an unknown id ends the job."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path or default_ranks()).items()}
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(b.schema.get_field_index("ids"))
            texts = [None if i is None else b"".join(map(tokens.__getitem__, np.frombuffer(i, dtype="<u4").tolist())) for i in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.binary())], [*b.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))
