"""Bulk delivery of documents to a search index.

Spark builds the actions as columns; each partition then streams its rows
to a caller-supplied transport in batches of at most ``batch_size``.  An
empty partition sends nothing.  A transport reports a status per item and
any rejected item fails the task, so the job fails rather than silently
dropping documents.  Spark may retry a task, so delivery is at least once:
actions with an ID are idempotent upserts, actions without one are not.

Two transports are provided: ``FileBulkTransport`` writes JSON-lines files
through Spark's own commit protocol, and ``HttpBulkTransport`` posts the
standard newline-delimited bulk body.  Transports that send from the workers
must be picklable and importable there.
"""

from __future__ import annotations

import json
import urllib.request
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.functions.documents import is_json_object
from tagscope.session import ship_package

ACTION_SCHEMA = "index STRING, doc_type STRING, id STRING, doc STRING"
DEFAULT_BATCH_SIZE = 1000


class RejectedItemError(RuntimeError):
    """The index refused at least one item of a batch."""


class FileBulkTransport:
    """Collects the actions as JSON lines, for a loader to pick up:
    ``<folder>/batch=<label>/part-*.json``, one file per request, one action
    ``{"index", "doc_type", "id", "doc"}`` per line.

    Spark writes the files, on any file system that the executors share, and
    they appear together when the job commits.  A retried task leaves no
    second copy, and a delivery repeated under one ``label`` replaces the
    earlier one.  An item whose ``doc`` is not a JSON object is rejected, as
    an index would."""

    def __init__(self, folder: str, label: str = ""):
        self.folder = folder
        self.label = label

    def labelled(self, label: str) -> "FileBulkTransport":
        """The same folder with a batch named ``label``, for callers (such as
        one micro-batch of a stream) that may have to repeat a delivery."""
        return FileBulkTransport(self.folder, label)

    def write(self, actions: DataFrame, batch_size: int) -> int:
        """Writes every action, at most ``batch_size`` to a file, and returns
        their number."""
        label = self.label or uuid.uuid4().hex
        rejected = F.raise_error(F.concat(F.lit("RejectedItemError: not a JSON object, id "), F.coalesce("id", F.lit("none"))))
        checked = actions.withColumn("doc", F.when(is_json_object("doc"), F.col("doc")).otherwise(rejected.cast("string")))
        (
            checked.withColumn("batch", F.lit(label))
            .write.partitionBy("batch")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", batch_size)
            .json(self.folder)
        )
        return _read_batches(actions.sparkSession, self.folder).where(F.col("batch") == F.lit(label)).count()


class HttpBulkTransport:
    """Posts newline-delimited bulk bodies to ``<url>/_bulk``."""

    def __init__(self, url: str, timeout_s: float = 10.0):
        self.url = url.rstrip("/")
        self.timeout_s = timeout_s

    def send(self, partition: int, batch_no: int, actions: list[dict]) -> list[dict]:
        lines = []
        for a in actions:
            meta = {"_index": a["index"], "_type": a["doc_type"]}
            if a.get("id") is not None:
                meta["_id"] = a["id"]
            lines.append(json.dumps({"index": meta}))
            lines.append(a["doc"])
        body = ("\n".join(lines) + "\n").encode("utf-8")
        req = urllib.request.Request(
            f"{self.url}/_bulk", data=body, headers={"Content-Type": "application/x-ndjson"}, method="POST"
        )
        with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        items = reply.get("items", [])
        return [{"id": it.get("index", {}).get("_id"), "ok": 200 <= it.get("index", {}).get("status", 500) < 300} for it in items]


def index_actions(docs: DataFrame, index: str, doc_type: str = "_doc", id_col: str | None = "id", doc_col: str = "doc") -> DataFrame:
    """``index, doc_type, id, doc`` actions; ``id`` is NULL where the index
    should generate one."""
    id_expr = F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")
    return docs.select(F.lit(index).alias("index"), F.lit(doc_type).alias("doc_type"), id_expr.alias("id"), F.col(doc_col).alias("doc"))


def _batches(records: Iterable[dict], size: int) -> Iterator[list[dict]]:
    batch: list[dict] = []
    for r in records:
        batch.append({"index": r["index"], "doc_type": r["doc_type"], "id": r["id"], "doc": r["doc"]})
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def deliver(actions: DataFrame, transport, batch_size: int = DEFAULT_BATCH_SIZE) -> int:
    """Sends every action through ``transport`` from the executors and returns
    how many were accepted.

    A transport with a ``write`` method takes the actions as a DataFrame.  For
    one with ``send``, delivery runs as ``mapInPandas`` over Arrow batches: each task streams its
    partition, cuts it into requests of at most ``batch_size`` actions and
    reports one status row per request; only the total reaches the driver."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    if hasattr(transport, "write"):
        return transport.write(actions.select("index", "doc_type", "id", "doc"), batch_size)
    ship_package(actions.sparkSession)

    def send_partition(frames):
        import pandas as pd
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()

        def records():
            for pdf in frames:
                pdf = pdf.astype(object).where(pdf.notna(), None)
                yield from pdf.to_dict("records")

        sent = []
        for n, batch in enumerate(_batches(records(), batch_size)):
            statuses = transport.send(part, n, batch)
            rejected = [s for s in statuses if not s.get("ok")]
            if rejected or len(statuses) != len(batch):
                raise RejectedItemError(f"index rejected {len(rejected)} of {len(batch)} items in partition {part}")
            sent.append(len(batch))
        yield pd.DataFrame({"sent": pd.Series(sent, dtype="int64")})

    out = actions.select("index", "doc_type", "id", "doc").mapInPandas(send_partition, "sent BIGINT")
    total = out.agg(F.sum("sent")).first()[0]
    return int(total or 0)


def _read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{ACTION_SCHEMA}, batch STRING").json(folder)


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """The actions a ``FileBulkTransport`` received."""
    return _read_batches(spark, folder).drop("batch")


def with_repeatable_ids(docs: DataFrame, batch: str) -> DataFrame:
    """``docs`` (``doc`` and others) with a generated ``id`` each.

    The same rows delivered again as the same ``batch`` get the same IDs, so
    a repeated delivery overwrites instead of adding documents.  Equal texts
    are numbered, so each row is a document of its own."""
    text = F.md5("doc")
    number = F.row_number().over(Window.partitionBy("_text").orderBy("_text"))
    return docs.withColumn("_text", text).withColumn("id", F.concat_ws("-", F.lit(batch), "_text", number)).drop("_text")
