"""The whole chain from raw documents to tokens on a small table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, sentence


def test_whole_run_keeps_one_of_each_good_text(spark, tmp_path):
    good = [sentence(i, 300) for i in range(20)]
    near = [good[i].replace(f"w{i}x0 ", "edited ", 1) for i in range(3)]
    copies = [t.replace(" ", "\n") for t in good[:5]]
    junk = [None, "", "too short", "again and again " * 50]
    small = [sentence(i, 100) for i in range(50, 53)]
    docs = documents(spark, good + near + copies + junk).unionByName(documents(spark, small, first_id=100, source="small"))
    docs = docs.withColumn("pass", F.col("doc_id") * 10).withColumn("order", F.lit("mine"))
    docs.repartition(3).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    now = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        now = stage(spark, now, str(tmp_path))
        assert now.dtypes == docs.dtypes, name
    rows = now.collect()
    assert all(r["pass"] == 10 * r["doc_id"] and r["order"] == "mine" for r in rows)
    assert {r["doc_id"] for r in rows} == {*range(1, 21), 100, 101, 102}
    uses = [sum(r["doc_id"] == i for r in rows) for i in (1, 100)]
    assert uses == [1, 2]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(final) == len(rows) and all(bytes(r["decoded"]).decode() == texts[r["doc_id"]] for r in final)
