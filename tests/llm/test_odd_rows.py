"""Every text job on odd rows and on empty tables."""

import pytest
from pyspark.sql import functions as F

from tagscope.llm import byte_bpe, exact_dedup, html_text, language_model, license_scan, mixing, quality_classifier, quality_rules, simhash, toxicity
from tests.llm.rows import odd_documents


def _labels(docs):
    return docs.sparkSession.createDataFrame([(4, 1, 0), (5, 1, 1), (7, 0, 0), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")


ROW_PER_ROW = {
    "simhash": lambda d: simhash.near_duplicates(d),
    "bpe": lambda d: byte_bpe.decode(byte_bpe.encode(d)),
    "exact duplicates": lambda d: exact_dedup.duplicate_groups(d),
    "quality rules": lambda d: quality_rules.judge_documents(d),
    "quality classifier": lambda d: quality_classifier.classify_quality(d, _labels(d)),
    "toxicity": lambda d: toxicity.classify_toxicity(d, _labels(d)),
    "html": lambda d: html_text.extract_text(d.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "id")),
}
SAME_COLUMNS = {
    "quality rules": quality_rules.keep_good_documents,
    "exact duplicates": exact_dedup.drop_exact_duplicates,
    "near duplicates": simhash.drop_near_duplicates,
}


@pytest.mark.parametrize("name", ROW_PER_ROW)
def test_every_row_gets_a_result(spark, name):
    docs = odd_documents(spark)
    assert ROW_PER_ROW[name](docs).count() == docs.count()
    assert ROW_PER_ROW[name](docs.where("false")).count() == 0


@pytest.mark.parametrize("name", SAME_COLUMNS)
def test_filters_keep_the_columns(spark, name):
    docs = odd_documents(spark)
    kept = SAME_COLUMNS[name](docs)
    assert kept.dtypes == docs.dtypes
    assert 4 in {r["doc_id"] for r in kept.collect()}
    assert SAME_COLUMNS[name](docs.where("false")).count() == 0


def test_repeated_documents_count_once_in_scores(spark):
    docs = odd_documents(spark)
    scores = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    assert scores.keys() == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert scores[1]["n_tokens"] == scores[2]["n_tokens"] == 1
    assert scores[5]["n_tokens"] == 12
    assert language_model.score_texts(docs.where("false")).count() == 0


def test_licences_and_mixing_take_odd_rows(spark):
    docs = odd_documents(spark)
    assert license_scan.scan_licenses(docs).count() == 0
    assert license_scan.scan_licenses(docs.where("false")).count() == 0
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in docs.collect()}
    assert set(mixed.columns) == {*docs.columns, "block_order", "order"}
    assert mixing.mix_sources(docs.where("false"), max_repeats=2.0).count() == 0
