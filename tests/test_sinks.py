"""Index delivery, JSON lines and partitioned writes read back from files."""

import glob
import json
import os

import pytest

from tagscope.plans.scoring import backfill_ip_scores, ip_scores
from tagscope.plans.documents import ip_score_documents
from tagscope.sinks.index import FileBulkTransport, RejectedItemError, deliver, index_actions, read_delivered, with_repeatable_ids
from tagscope.sinks.tables import replace_days, write_partitions

from .conftest import data_dir

DOCS = [("k1", '{"ip":"8.8.8.8","sorce":43}'), ("k2", '{"ip":"9.9.9.9","sorce":38}'), (None, '{"ip":"6.6.6.6","sorce":33}')]


def batch_files(folder):
    return sorted(glob.glob(os.path.join(folder, "*", "*.json")))


def test_bulk_actions_with_and_without_ids(spark, scratch):
    docs = spark.createDataFrame(DOCS, "id STRING, doc STRING").coalesce(1)
    folder = os.path.join(scratch, "index")
    sent = deliver(index_actions(docs, "ip_tag", "_doc", "id"), FileBulkTransport(folder), batch_size=2)
    assert sent == 3
    sizes = [sum(1 for _ in open(f)) for f in batch_files(folder)]
    assert sizes == [2, 1]
    got = sorted(((r["index"], r.doc_type, r.id or "", r.doc) for r in read_delivered(spark, folder).collect()))
    assert got == sorted(("ip_tag", "_doc", i or "", d) for i, d in DOCS)


def test_append_actions_have_no_id_and_type_repo(spark, scratch):
    docs = spark.createDataFrame(DOCS, "id STRING, doc STRING").coalesce(1)
    folder = os.path.join(scratch, "index")
    deliver(index_actions(docs, "ip_tag", "repo", None), FileBulkTransport(folder))
    got = read_delivered(spark, folder).collect()
    assert len(got) == 3 and all(r.id is None and r.doc_type == "repo" for r in got)


def test_empty_partitions_send_nothing(spark, scratch):
    docs = spark.createDataFrame(DOCS[:1], "id STRING, doc STRING").repartition(6)
    folder = os.path.join(scratch, "index")
    deliver(index_actions(docs, "ip_tag"), FileBulkTransport(folder), batch_size=1000)
    assert len(batch_files(folder)) == 1


def test_a_repeated_delivery_replaces_its_batch(spark, scratch):
    docs = spark.createDataFrame([*DOCS, DOCS[2]], "id STRING, doc STRING")
    named = [with_repeatable_ids(docs.repartition(n), "new7") for n in (1, 3)]
    ids = [sorted(r.id for r in d.collect()) for d in named]
    assert ids[0] == ids[1] and len(set(ids[0])) == 4
    transport = FileBulkTransport(os.path.join(scratch, "index"))
    for d in named:
        assert deliver(index_actions(d, "ip_tag"), transport.labelled("new7")) == 4
    assert deliver(index_actions(docs, "ip_tag"), transport.labelled("new8")) == 4
    assert read_delivered(spark, transport.folder).count() == 8


def test_a_day_without_scores_delivers_nothing(spark):
    from tagscope.plans.documents import ip_score_index_load

    assert ip_score_index_load(spark, data_dir("sf0.001"), "1999-01-01").collect() == []


def test_transports_that_send_from_the_workers(spark):
    class Counting:
        """Accepts everything but one document."""

        def send(self, partition, batch_no, actions):
            return [{"id": a["id"], "ok": a["id"] != "bad"} for a in actions]

    docs = spark.createDataFrame(DOCS, "id STRING, doc STRING")
    assert deliver(index_actions(docs, "ip_tag"), Counting(), batch_size=2) == 3
    with pytest.raises(Exception, match="rejected 1 of"):
        deliver(index_actions(docs.selectExpr("'bad' AS id", "doc").limit(1), "ip_tag"), Counting())


def test_rejected_item_fails_the_job(spark, scratch):
    # A truncated document that the transport refuses.
    docs = spark.createDataFrame([("k1", '{"ip":"8.8.8.8"'), ("k2", "{}")], "id STRING, doc STRING").coalesce(1)
    with pytest.raises(Exception) as err:
        deliver(index_actions(docs, "ip_tag"), FileBulkTransport(os.path.join(scratch, "index")))
    assert "RejectedItemError" in str(err.value) or isinstance(err.value, RejectedItemError)


def test_bad_batch_size(spark):
    docs = spark.createDataFrame(DOCS, "id STRING, doc STRING")
    with pytest.raises(ValueError):
        deliver(index_actions(docs, "ip_tag"), FileBulkTransport("/nonexistent"), batch_size=0)


def test_score_documents_written_as_json_lines(spark, scratch):
    root = data_dir("sf0.001")
    out = os.path.join(scratch, "docs")
    docs = ip_score_documents(spark, root, output=out)
    lines = [json.loads(l) for f in glob.glob(os.path.join(out, "part-*")) for l in open(f)]
    assert len(lines) == docs.count() > 0
    assert all(list(d)[:4] == ["ip", "sorce", "tag_time", "tagList"] for d in lines)
    ip_score_documents(spark, root, output=out)
    again = [l for f in glob.glob(os.path.join(out, "part-*")) for l in open(f)]
    assert len(again) == len(lines)


def test_day_partitions_are_replaced_not_appended(spark, scratch):
    root = data_dir("sf0.001")
    out = os.path.join(scratch, "scores")
    first = ip_scores(spark, root, "2020-06-07", output=out).count()
    ip_scores(spark, root, "2020-06-07", output=out)
    ip_scores(spark, root, "2020-06-06", output=out)
    table = spark.read.parquet(out)
    assert table.where("tag_time = '2020-06-07'").count() == first
    assert table.select("tag_time").distinct().count() == 2


def test_backfill_resumes_and_replaces_partial_days(spark, scratch):
    root = data_dir("sf0.001")
    out = os.path.join(scratch, "backfill")
    assert backfill_ip_scores(spark, root, out, "2020-06-01", "2020-06-03", days_per_job=2) == ["2020-06-01", "2020-06-02", "2020-06-03"]
    full = spark.read.parquet(out).count()
    # A rerun finds every day done and writes nothing.
    assert backfill_ip_scores(spark, root, out, "2020-06-01", "2020-06-03") == []
    # Extending the range redoes only the new days.
    assert backfill_ip_scores(spark, root, out, "2020-06-01", "2020-06-04") == ["2020-06-04"]
    # A day left half-written by a stopped run is replaced on resume.
    partial = spark.read.parquet(out).where("tag_time = '2020-06-05'")
    assert partial.count() == 0
    stray = spark.read.parquet(out).where("tag_time = '2020-06-04'").limit(1).drop("tag_time")
    write_partitions(stray.selectExpr("*", "'2020-06-05' AS tag_time"), out, ["tag_time"])
    assert backfill_ip_scores(spark, root, out, "2020-06-05", "2020-06-05") == ["2020-06-05"]
    table = spark.read.parquet(out)
    expected = ip_scores(spark, root, "2020-06-05").count()
    assert table.where("tag_time = '2020-06-05'").count() == expected
    assert table.where("tag_time <= '2020-06-03'").count() == full


def test_rules_by_day_resume(spark, scratch):
    from tagscope.plans.rules import association_rules_by_day, backfill_rules_by_day

    root = data_dir("sf0.01")
    out = os.path.join(scratch, "rules")
    assert backfill_rules_by_day(spark, root, out, "2020-06-01", "2020-06-03", days_per_job=2) == ["2020-06-01", "2020-06-02", "2020-06-03"]
    assert backfill_rules_by_day(spark, root, out, "2020-06-01", "2020-06-04") == ["2020-06-04"]
    table = spark.read.parquet(out)
    want = association_rules_by_day(spark, root, "2020-06-01", "2020-06-04")
    cols = ["item_a", "item_b", "n_ab"]
    assert sorted((str(r.day), *[r[c] for c in cols]) for r in table.collect()) == sorted((str(r.day), *[r[c] for c in cols]) for r in want.collect())


def test_index_loads_quarantine_unsendable_rows(spark, scratch):
    from tagscope.plans.documents import index_bulk_load

    root = data_dir("sf0.01")
    q = os.path.join(scratch, "quarantine")
    sent = index_bulk_load(spark, root, quarantine=q)
    bad = spark.read.parquet(q)
    assert sent.count() + bad.count() == spark.read.parquet(os.path.join(root, "index_documents.parquet")).count()
    assert bad.count() > 0 and "id" in bad.columns


def test_score_index_load_delivers_every_document(spark):
    from tagscope.plans.documents import ip_score_index_load

    root = data_dir("sf0.01")
    docs = sorted((r.id, r.doc) for r in ip_score_documents(spark, root).collect())
    sent = ip_score_index_load(spark, root).collect()
    assert sorted((r.id, r.doc) for r in sent) == docs
    assert all(r["index"] == "ip_tag" and r.doc_type == "_doc" for r in sent)


def test_a_day_without_rows_replaces_the_old_ones(spark, scratch):
    out = os.path.join(scratch, "days")
    days = ["2020-06-01", "2020-06-02"]
    rows = spark.createDataFrame([(1, d) for d in days], "n INT, day STRING")
    assert replace_days(rows, out, "day", days).count() == 2
    assert replace_days(rows.where("false"), out, "day", days[:1]).count() == 0
    assert [str(r.day) for r in spark.read.parquet(out).collect()] == days[1:]


def test_written_scores_and_rules_are_those_returned(spark, scratch):
    from tagscope.plans.rules import association_rules

    root = data_dir("sf0.001")
    for job, day_col in ((ip_scores, "tag_time"), (association_rules, "day")):
        out = os.path.join(scratch, day_col)
        returned = job(spark, root, "2020-06-05", output=out)
        assert returned.count() == spark.read.parquet(out).count() == job(spark, root, "2020-06-05").count() > 0
        assert returned.columns == job(spark, root, "2020-06-05").columns
