"""Score corrections after late arrivals, and the audit of the search index."""

import json
import os

from pyspark.sql import functions as F

from tagscope.functions.documents import document_fields
from tagscope.plans import scoring
from tagscope.plans.documents import audit_index, index_score_audit, index_upsert_state, score_documents
from tagscope.sinks.index import FileBulkTransport, read_delivered
from tagscope.sinks.tables import replace_days
from tagscope.sources.tables import observations, points

from .conftest import data_dir

DAYS = ("2020-06-01", "2020-06-04")


def first_results(spark, root):
    """Scores from the rows there two days after each day began."""
    obs = observations(spark, root).where("unix_micros(ingest_ts) < unix_micros(cast(try_cast(dt as date) as timestamp)) + 172800000000")
    return scoring.score_days(obs, points(spark, root), *DAYS)


def rows(df):
    return sorted((str(r.tag_time), r.ip, r.score, r.tag_list) for r in df.collect())


def test_corrections_turn_first_results_into_full_ones(spark, scratch):
    root, table, sent = data_dir("sf0.01"), os.path.join(scratch, "scores"), os.path.join(scratch, "index")
    first = replace_days(first_results(spark, root), table, "tag_time", ["2020-06-01"])
    full = scoring.score_days(observations(spark, root), points(spark, root), *DAYS)
    assert rows(first) != rows(full)
    found = scoring.ip_score_corrections(spark, root, *DAYS, table=table, transport=FileBulkTransport(sent)).collect()
    assert rows(spark.read.parquet(table)) == rows(full)
    assert spark.read.parquet(table).columns.__contains__("tag_points")
    docs = {r.id: r.doc for r in score_documents(full).collect()}
    delivered = {r.id: r.doc for r in read_delivered(spark, sent).collect()}
    assert delivered == {i: docs[i] for i in (f"{r.tag_time}_{r.ip}" for r in found)}
    # A rerun finds the table corrected: it sends and changes nothing.
    again = os.path.join(scratch, "again")
    assert scoring.ip_score_corrections(spark, root, *DAYS, table=table, transport=FileBulkTransport(again)).count() == len(found)
    assert read_delivered(spark, again).count() == 0
    assert rows(spark.read.parquet(table)) == rows(full)


def test_no_late_rows_no_corrections(spark):
    # Made-up observations that all arrive in time.
    obs = spark.createDataFrame([("8.8.8.8", f"t{i}", None, "2020-06-01", True) for i in range(6)], "ipid string, tagid string, tagweight string, dt string, early boolean")
    pts = spark.createDataFrame([("t1", 3), ("t5", 4)], "tagid string, points int")
    correct = scoring.corrected_scores
    assert correct(obs, pts, day_col="dt").count() == 0
    repeat = obs.limit(1).withColumn("early", F.lit(False))
    assert correct(obs.unionByName(repeat), pts, day_col="dt").count() == 0
    worthless = repeat.withColumn("tagid", F.lit("new"))
    (row,) = correct(obs.unionByName(worthless), pts, day_col="dt").collect()
    assert (row.old_score, row.score) == (7, 7) and "new" in row.tag_list
    # Below the gate at first: two of the six entries come late.
    (row,) = correct(obs.withColumn("early", ~F.col("tagid").isin("t4", "t5")), pts, day_col="dt").collect()
    assert (row.old_score, row.score) == (None, 7)


def test_network_totals_add_up(spark):
    root = data_dir("sf0.01")
    per_day = {r[0]: (r[1], r[2]) for r in scoring.daily_ip_scores_backfill(spark, root).groupBy("tag_time").agg(F.count("*"), F.sum("score")).collect()}
    by_bits = scoring.network_scores(spark, root).groupBy("tag_time", F.split("network", "/")[1].alias("bits")).agg(F.sum("n_ips"), F.sum("score_sum")).collect()
    assert len(by_bits) == 3 * len(per_day) and all((r[2], r[3]) == per_day[r[0]] for r in by_bits)
    odd = spark.createDataFrame([("d", "010.002.3.4", 5), ("d", "10.2.3.004", 7)], "tag_time string, ip string, score bigint")
    assert {r.network: r.n_ips for r in scoring.network_totals(odd).collect()} == {"10.0.0.0/8": 2, "10.2.0.0/16": 2, "10.2.3.0/24": 2}


def test_documents_compare_by_value(spark):
    def fields(text):
        return spark.createDataFrame([(text,)], "doc string").select(document_fields("doc")).first()[0]

    same = ['{"ip":"x","n":10}', ' {"n": 1e1,\n"ip":"\\u0078"}', '{"n":10.00,"ip":"x"}']
    assert len({str(fields(t)) for t in same}) == 1
    others = ['{"ip":"x","n":"10"}', '{"ip":"x"}', '{"ip":"x","n":10,"m":0}', '{"ip":"X","n":10}', '{"ip":"x","n":1e-30}', '{"ip":"x","n":0}', "[]"]
    assert len({str(fields(t)) for t in others + same[:1]}) == len(others) + 1


def test_audit_of_sample_and_fresh_index(spark):
    root = data_dir("sf0.01")
    got = {r.id: r.problem for r in index_score_audit(spark, root).collect()}
    want = {r.id: json.loads(r.doc) for r in score_documents(scoring.score_days(observations(spark, root), points(spark, root))).collect()}
    have = {r.id: json.loads(r.doc) for r in index_upsert_state(spark, root).collect()}
    plain = {i: "missing" if i not in have else "orphan" if i not in want else "outdated" for i in {*want, *have} if want.get(i) != have.get(i)}
    assert got == plain and {"missing", "orphan"} <= set(got.values())
    expected = score_documents(scoring.score_days(observations(spark, root), points(spark, root), *DAYS))
    assert audit_index(expected.withColumn("doc", F.concat(F.lit(" "), "doc")), expected).count() == 0
