"""From raw documents to packed training tokens.

Each stage reads all that the one before it kept, as a stored table.  The
first four return the columns of ``documents``; the last returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.llm.byte_bpe import decode, encode
from tagscope.llm.exact_dedup import drop_exact_duplicates
from tagscope.llm.mixing import in_training_order
from tagscope.llm.quality_rules import keep_good_documents
from tagscope.llm.simhash import drop_near_duplicates
from tagscope.session import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, and site furniture."""
    return keep_good_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats small sources up to twice and puts all in training order."""
    return in_training_order(docs, max_repeats=2.0)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return decode(encode(docs))


STAGES = [
    ("quality rules", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mixing", mixing),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``, each stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
