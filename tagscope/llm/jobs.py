"""Jobs over whole tables of a folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.llm import byte_bpe, exact_dedup, html_text, language_model, license_scan, mixing, quality_classifier, quality_rules, repeated_text, simhash, toxicity, vector_codes, whitening


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training order of all documents with no source passed more than
    twice: ``doc_id, source, pass, block_order, order``."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=2.0).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, max_bits=4)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the
    text decoded from them."""
    found = byte_bpe.decode(byte_bpe.encode(_table(spark, root, "documents")))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.duplicate_groups(_table(spark, root, "documents"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_documents(_table(spark, root, "documents")).drop("removed_lines")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def licensed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice or text in any document."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language model's score of every document."""
    return language_model.score_texts(_table(spark, root, "documents"))


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality classifier's verdict on every document."""
    return quality_classifier.classify_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document is toxic, and in which way."""
    return toxicity.classify_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every usable embedding, with a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the four directions of greatest variance."""
    found, learned = whitening.whiten_vectors(_table(spark, root, "embeddings"))
    share = F.element_at(F.array(*map(F.lit, learned.explained.tolist() or [None])), F.col("component"))
    return found.select(
        "vec_id", "component", F.lit(learned.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", share.alias("explained"), F.lit(learned.identity_error).alias("identity_error"),
    )


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that
    occur more than once."""
    found = repeated_text.remove_repeats(_table(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
