"""Score documents and search-index jobs.

Documents are rendered as JSON text by Spark expressions.  Delivery goes
through ``tagscope.sinks.index``; the jobs here that "load" the index use a
file transport under the session's shared folder (or one given by the
caller) and return the actions it received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.documents import REQUIRED_FIELDS, document_fields, is_json_object, score_document
from tagscope.plans.scoring import DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_SCORING_DAY, ip_scores, score_days
from tagscope.session import run_folder
from tagscope.sinks.index import DEFAULT_BATCH_SIZE, FileBulkTransport, deliver, index_actions, read_delivered
from tagscope.sinks.json_lines import write_json_lines
from tagscope.sinks.tables import replace_table
from tagscope.sources.tables import index_documents, observations, points

DEFAULT_INDEX = "ip_tag"


def score_documents(scores: DataFrame) -> DataFrame:
    """``id, doc`` with ``id = tag_time + '_' + ip``, so reruns overwrite."""
    return scores.select(
        F.concat_ws("_", "tag_time", "ip").alias("id"),
        score_document(F.col("ip"), F.col("score"), F.col("tag_time"), F.col("tag_list"), F.col("tag_points")).alias("doc"),
    )


def ip_score_documents(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, output: str | None = None) -> DataFrame:
    """One day's score documents.  With ``output``, writes the ``doc`` values
    one per line as text files, replacing the folder's contents."""
    docs = score_documents(ip_scores(spark, root, day))
    if output:
        write_json_lines(docs, output)
    return docs


def ip_score_index_load(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_SCORING_DAY,
    index: str = DEFAULT_INDEX,
    transport=None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Delivers one day's score documents in bulk under their IDs and returns
    the actions delivered."""
    actions = index_actions(score_documents(ip_scores(spark, root, day)), index, "_doc", "id")
    return _deliver_and_read(spark, actions, transport, batch_size, "ip_score_index_load")


def sendable_documents(docs: DataFrame) -> DataFrame:
    """Queued rows whose ``doc`` is one JSON object."""
    return docs.where(is_json_object("doc"))


def unsendable_documents(docs: DataFrame) -> DataFrame:
    """Queued rows whose ``doc`` is not one JSON object (kept with their id)."""
    return docs.where(~is_json_object("doc"))


def _deliver_and_read(
    spark: SparkSession, actions: DataFrame, transport, batch_size: int, job: str, rejected: DataFrame | None = None, quarantine: str | None = None
) -> DataFrame:
    """Delivers ``actions``; rows in ``rejected`` go to ``quarantine`` first.

    Without a transport, delivery goes to a file transport in a new run
    folder under the shared folder, the rejected rows to ``quarantine``
    beside it, and the delivered actions are read back."""
    folder = run_folder(spark, job) if transport is None else None
    if rejected is not None:
        target = quarantine or (f"{folder}/quarantine" if folder else None)
        if target:
            replace_table(rejected, target)
    if transport is None:
        deliver(actions, FileBulkTransport(f"{folder}/actions"), batch_size)
        return read_delivered(spark, f"{folder}/actions")
    deliver(actions, transport, batch_size)
    return actions


def index_bulk_load(
    spark: SparkSession,
    root: str,
    index: str = DEFAULT_INDEX,
    doc_type: str = "_doc",
    batch_size: int = DEFAULT_BATCH_SIZE,
    transport=None,
    quarantine: str | None = None,
) -> DataFrame:
    """Bulk-writes queued documents, under their ID when present.  Rows
    whose text is not a JSON object are set aside (written to
    ``quarantine`` with their id when given) and not sent."""
    docs = index_documents(spark, root)
    actions = index_actions(sendable_documents(docs), index, doc_type, "id")
    return _deliver_and_read(spark, actions, transport, batch_size, "index_bulk_load", unsendable_documents(docs), quarantine)


def index_append_load(
    spark: SparkSession,
    root: str,
    index: str = DEFAULT_INDEX,
    batch_size: int = DEFAULT_BATCH_SIZE,
    transport=None,
    quarantine: str | None = None,
) -> DataFrame:
    """Adds each queued document under a generated ID with type ``repo``.
    Not idempotent: a rerun adds the documents again."""
    docs = index_documents(spark, root)
    actions = index_actions(sendable_documents(docs), index, "repo", None)
    return _deliver_and_read(spark, actions, transport, batch_size, "index_append_load", unsendable_documents(docs), quarantine)


def upsert_state(docs: DataFrame) -> DataFrame:
    """Final index content per ID after upserting in emission order: the
    latest version (ties to the greater text) and the number of versions."""
    latest = F.max(F.struct("emitted_at", "doc"))
    return (
        sendable_documents(docs.where(F.col("id").isNotNull()))
        .groupBy("id")
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select("id", F.col("_l.doc").alias("doc"), F.col("_l.emitted_at").alias("emitted_at"), "versions")
    )


def index_upsert_state(spark: SparkSession, root: str) -> DataFrame:
    """The index content per document ID after all queued upserts."""
    return upsert_state(index_documents(spark, root))


def audit_index(indexed: DataFrame, expected: DataFrame) -> DataFrame:
    """``id, problem, indexed_doc`` where the index (``id, doc``) and the
    expected documents (``id, doc``) disagree: ``missing`` from the index,
    ``orphan`` without an expected document, or ``outdated``, the two
    differing in some field.  Texts are parsed only where both sides have the
    ID and the texts differ."""
    both = indexed.select("id", F.col("doc").alias("indexed_doc")).join(expected.select("id", "doc"), "id", "full")
    there, wanted = F.col("indexed_doc"), F.col("doc")
    problem = (
        F.when(there.isNull(), "missing")
        .when(wanted.isNull(), "orphan")
        .when((there != wanted) & ~document_fields(there).eqNullSafe(document_fields(wanted)), "outdated")
    )
    return both.select("id", problem.alias("problem"), "indexed_doc").where(F.col("problem").isNotNull())


def index_score_audit(spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END) -> DataFrame:
    """Where the search index and the scores of all days from ``start`` to
    ``end`` disagree."""
    scores = score_days(observations(spark, root), points(spark, root), start, end)
    return audit_index(index_upsert_state(spark, root), score_documents(scores))


def document_problems(docs: DataFrame) -> DataFrame:
    """Rows with problems: null_doc, not_json, missing_field, id_mismatch."""
    doc = F.col("doc")
    empty = doc.isNull() | (doc == "")
    obj = is_json_object(doc)
    keys = F.json_object_keys(doc)
    missing = None
    for k in REQUIRED_FIELDS:
        t = ~F.array_contains(keys, F.lit(k))
        missing = t if missing is None else (missing | t)
    v = F.try_parse_json(doc)
    expected = F.concat(F.try_variant_get(v, "$.tag_time", "string"), F.lit("_"), F.try_variant_get(v, "$.ip", "string"))
    problem = F.concat_ws(
        ",",
        F.when(empty, F.lit("null_doc")),
        F.when(~empty & ~obj, F.lit("not_json")),
        F.when(obj & missing, F.lit("missing_field")),
        F.when(obj & F.col("id").isNotNull() & (F.col("id") != expected), F.lit("id_mismatch")),
    )
    return docs.withColumn("problem", problem).where(F.col("problem") != "").select("id", "emitted_at", "doc", "problem")


def index_document_validation(spark: SparkSession, root: str) -> DataFrame:
    """Queued documents the index would reject or mis-file."""
    return document_problems(index_documents(spark, root))


def index_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Document IDs queued more than once and whether their versions differ."""
    docs = index_documents(spark, root).where(F.col("id").isNotNull())
    return (
        docs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("doc")).alias("n_distinct_docs"),
            F.min("emitted_at").alias("first_emitted"),
            F.max("emitted_at").alias("last_emitted"),
        )
        .where(F.col("n_rows") > 1)
    )
