"""Groups of equal texts against a dictionary of normalised texts."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tagscope.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.conftest import data_dir
from tests.llm.rows import documents


def expected(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    found = {}
    for normal, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            found[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(normal.encode()).hexdigest())
    return found


def test_ties_white_space_and_nulls(spark):
    texts = ["a b", "ab", "a  b", "a\tb ", None, "", " ", " ", "A b", "\U0001f600 x", "\U0001f600x"] + ["copy of one"] * 50
    docs = documents(spark, texts).repartition(9)
    want = expected(dict(enumerate(texts, 1)))
    for runs, fan_in in ((256, 16), (5, 2), (1, 2)):
        found = duplicate_groups(docs, fan_in=fan_in, first_runs=runs).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == want
    assert sorted(r["doc_id"] for r in drop_exact_duplicates(docs).collect()) == sorted(i for i, w in want.items() if w[2])


def test_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    want = expected({r["doc_id"]: r["text"] for r in docs.collect()})
    found = duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == want


def test_rows_repeated_under_one_id_leave_one(spark):
    docs = documents(spark, ["one text"])
    assert drop_exact_duplicates(docs.unionByName(docs).unionByName(docs)).count() == 1


def test_ids_shared_by_different_texts(spark):
    rows = documents(spark, ["some text", "other text", "some text "]).withColumn("doc_id", F.expr("CASE WHEN doc_id < 3 THEN 1 ELSE 2 END"))
    for docs in (rows, rows.unionByName(rows), rows.withColumn("doc_id", F.expr("nullif(doc_id, 1)"))):
        kept = drop_exact_duplicates(docs).collect()
        assert sorted(r["text"].strip() for r in kept) == ["other text", "some text"]
