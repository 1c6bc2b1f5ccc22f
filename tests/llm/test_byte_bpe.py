"""Token ids against the tokenizer library, and the exact round trip."""

import os

import numpy as np
import pytest
import tiktoken

from tagscope.llm.byte_bpe import PATTERN, decode, default_ranks, encode, read_ranks
from tests.conftest import data_dir
from tests.llm.rows import documents


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_and_round_trip(spark, name):
    texts = [None, "", "Hello  world, it's 3.14!\n\n  end ", "<|endoftext|>", "żółć 漢字 \U0001f468‍\U0001f469", "a" * 5000, " " * 300 + "x", "\x00  y"]
    path = os.path.join(os.path.dirname(default_ranks()), name)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    # Blocks of 64 bytes and three buckets, so that words of many blocks meet.
    found = decode(encode(documents(spark, texts), path, block_bytes=64, buckets=3), path).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"] - 1] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert r["n_tokens"] == len(own.encode_ordinary(text))
        assert bytes(r["decoded"]) == text.encode()


def test_whole_table_round_trip(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})
    for r in decode(encode(docs)).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_unknown_ids_end_the_job(spark):
    wrong = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x7f"))], "doc_id long, ids binary")
    with pytest.raises(Exception, match="KeyError"):
        decode(wrong).collect()
