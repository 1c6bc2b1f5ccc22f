"""Exact duplicates by a tree of merges over sorted digest runs.

Every input partition is a run of text digests.  Each round merges up to
``fan_in`` neighbouring runs into one and keeps, per digest, the best
document and the number of rows, until one run is left; the runs of a round
are spread over all tasks by digest.  Spark executes these aggregates as
merges of sorted rows, and combines within a partition before anything is
sent, so a text with millions of copies travels as one row per partition.
Only digests move, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.words import SPACE, packed, whole
from tagscope.session import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text, SPACE + "+", ""), 256))


def duplicate_groups(docs: DataFrame, fan_in: int = 16, first_runs: int = 256) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Texts are equal when they agree after all white space is deleted; a NULL
    text counts as empty.  Of equal texts the one with the most code points
    stays, on a tie the one with the smallest id; a NULL id loses ties.  Rows
    repeated under one id all carry that id's verdict.  Digests are compared
    together with the length of the deleted-space text, so equal digests of
    texts of different length would not be merged."""
    text = whole("text")
    rows = stored(
        docs.select(
            "doc_id",
            F.char_length(text).alias("points"),
            text_digest(text).alias("digest"),
            F.char_length(F.regexp_replace(text, SPACE + "+", "")).alias("length"),
            (F.spark_partition_id() % first_runs).alias("run"),
        ),
        "exact_dedup",
    )
    runs = rows.select("digest", "length", "run", F.struct("points", (-F.col("doc_id")).alias("rank")).alias("best"), F.lit(1).cast("long").alias("n"))
    for _ in range(max(1, math.ceil(math.log(first_runs, fan_in)))):
        runs = (
            runs.groupBy("digest", "length", F.floor(F.col("run") / fan_in).cast("int").alias("run"))
            .agg(F.max("best").alias("best"), F.sum("n").alias("n"))
        )
    groups = runs.where("n > 1").select("digest", "length", (-F.col("best.rank")).alias("_keep"), F.col("n").alias("_n"))
    joined = rows.join(stored(groups, "exact_dedup"), ["digest", "length"], "left")
    keep = F.when(F.col("_n").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged.

    Ids of which no row stays are all that is joined to the texts; where they
    are few, Spark broadcasts them and no text is shuffled.  Only for ids that
    several rows share, of which some stay, are digests compared too."""
    texts = duplicate_groups(docs).groupBy("doc_id", F.unhex("text_sha256").alias("digest")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    texts = stored(texts, "exact_dedup")
    ids = texts.groupBy(F.col("doc_id").alias("_id")).agg(F.max("kept").alias("_any"), F.sum("n").alias("_n"))
    gone = stored(ids.where("not _any").select("_id").orderBy("_id"), "exact_dedup")
    left = packed(docs).join(gone, F.col("row.doc_id").eqNullSafe(F.col("_id")), "left_anti")
    shared = stored(ids.where("_any and _n > 1").select("_id"), "exact_dedup")
    if shared.isEmpty():
        return left.select("row.*")
    marks = texts.join(shared, F.col("doc_id").eqNullSafe(F.col("_id"))).select("_id", F.col("digest").alias("_digest"), F.col("kept").alias("_kept"), (F.col("n") > 1).alias("_again"))
    marks = stored(marks.where("_again or not _kept"), "exact_dedup")
    marked = left.join(marks, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (text_digest(whole("row.text")) == F.col("_digest")), "left")
    once = marked.where("_kept is null").select("row.*")
    again = marked.where("_kept and _again").dropDuplicates(["_id", "_digest"]).select("row.*")
    return once.unionByName(again)
