"""Rules for the quality of documents, in DataFrame expressions only.

Two kinds of rule decide:

- rules on one document: too few words, or too many words in five-word
  passages that the document repeats;
- the frequency of lines across documents: a line found on a given number of
  a site's documents is furniture of the site (menus, notices), however large
  the site is.  It is removed from all of them but the first, and a document
  of which too little is left is rejected.  Very short lines can be frequent
  by chance; they go only where they stand next to another such line.

The first document of a site that carries a line keeps it, so that of
a text copied many times over one site one copy always stays whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.words import SPACE, packed, whole, word_array
from tagscope.session import stored

#: Words in a passage whose repetition counts.
PASSAGE = 5
#: A line of fewer words is furniture only beside other furniture.
LONG_LINE = 4
#: Up to so many frequent lines are sent to the texts, rather than a list of lines for every document.
FEW_LINES = 10_000


def _line_hash(line: Column) -> Column:
    """Of the line in lower case with single spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE + "+", " "))))


def _repeated_words(passages: Column) -> Column:
    """Words that lie in passages found twice or more.  ``passages`` holds a
    hash per passage start.  Sorting brings equal passages side by side;
    their starts, in order, then tell how many words they cover."""
    ordered = F.sort_array(F.transform(passages, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # The one-element array binds the sorted passages to a name, so they are sorted once.
    starts = F.flatten(
        F.transform(
            F.array(ordered),
            lambda a: F.transform(
                F.filter(a, lambda x, k: (F.get(a, k - 1)["h"] == x["h"]) | (F.get(a, k + 1)["h"] == x["h"])),
                lambda x: x["i"],
            ),
        )
    )
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.sort_array(starts),
        zero,
        lambda s, i: F.struct((i + PASSAGE).alias("end"), (s["n"] + i + PASSAGE - F.greatest(i, s["end"])).alias("n")),
    )
    return covered["n"]


def _line(text: Column) -> Column:
    return F.struct(_line_hash(text).alias("hash"), F.size(word_array(text)).alias("n"))


def _furniture(lines: Column, frequent: Callable[[Column], Column]) -> Column:
    """Hashes of the ``lines`` (hash and words) that go, given which hashes
    are ``frequent`` on other documents."""
    marked = F.transform(lines, lambda x: F.struct(x["hash"].alias("hash"), x["n"].alias("n"), F.coalesce(frequent(x["hash"]), F.lit(False)).alias("often")))

    def near(a: Column, i: Column) -> Column:
        return F.coalesce(F.get(a, i)["often"], F.lit(False))

    # The one-element array binds the marked lines to a name, so they are looked up once.
    gone = F.transform(F.array(marked), lambda a: F.filter(a, lambda x, i: x["often"] & ((x["n"] >= LONG_LINE) | near(a, i - 1) | near(a, i + 1))))
    return F.array_distinct(F.transform(gone[0], lambda x: x["hash"]))


def _lines(text: Column) -> Column:
    """The lines of a text that have a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def text_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source``, the measures
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, and
    ``lines``: hash and number of words of every line that has a word."""
    d = docs.select("doc_id", "source", whole("text").alias("text"))
    d = d.withColumn("words", word_array(F.col("text")))
    d = d.withColumn("lines", _lines(F.col("text")))
    d = d.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", SPACE + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", _line).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w"),
    )
    passage = F.transform("w", lambda h, i: F.xxhash64(h, *(F.get(F.col("w"), i + k) for k in range(1, PASSAGE))))
    d = d.withColumn("p", F.slice(passage, 1, F.greatest(F.col("n_words") - (PASSAGE - 1), F.lit(0)).cast("int")))
    d = d.withColumn("repeats", F.size(F.array_distinct("p")) < F.size("p"))
    return d.withColumn("n_repeat_words", F.when(F.col("repeats"), _repeated_words(F.col("p"))).otherwise(0).cast("long")).drop("w", "p", "repeats")


def _judged(docs: DataFrame, min_line_documents: int, min_left_words: int, min_left_share: float) -> tuple[DataFrame, DataFrame]:
    """What ``judge_documents`` returns, and the frequent lines:
    ``_source, _hash, first_id``."""
    measured = stored(text_measures(docs), "quality_rules")
    lines = measured.select("doc_id", "source", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"]))).alias("hash"))
    # Rows bound the number of documents, so only lines on enough rows have their documents counted.
    often = lines.groupBy("source", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_line_documents)
    often = stored(often.select(F.col("source").alias("_source"), F.col("hash").alias("_hash")), "quality_rules")
    same_line = F.col("source").eqNullSafe(F.col("_source")) & (F.col("hash") == F.col("_hash"))
    common = lines.join(often, same_line).groupBy("_source", "_hash").agg(F.countDistinct("doc_id").alias("n"), F.min("doc_id").alias("first_id"))
    common = stored(common.where(F.col("n") >= min_line_documents).drop("n"), "quality_rules")
    frequent = (
        lines.join(common, same_line & (F.col("doc_id") != F.col("first_id")))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set("hash").alias("_often"))
    )
    judged = measured.join(frequent, F.col("doc_id") == F.col("_id"), "left")
    gone = _furniture(F.col("lines"), lambda h: F.array_contains("_often", h))
    judged = judged.withColumn("removed_lines", F.when(F.col("_often").isNotNull(), gone))
    judged = judged.withColumn("removed_lines", F.when(F.size("removed_lines") > 0, F.col("removed_lines")))
    removed = F.aggregate(
        F.filter("lines", lambda x: F.array_contains("removed_lines", x["hash"])), F.lit(0).cast("long"), lambda s, x: s + x["n"]
    )
    judged = judged.withColumn("removed_words", F.when(F.col("removed_lines").isNull(), 0).otherwise(removed).cast("long"))
    left = F.col("n_words") - F.col("removed_words")
    judged = judged.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    depleted = (F.col("removed_words") > 0) & ((left < min_left_words) | (left < min_left_share * F.col("n_words")))
    judged = judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"), "removed_words", "removed_lines",
    )
    return judged, common


def judge_documents(docs: DataFrame, min_line_documents: int = 20, min_left_words: int = 10, min_left_share: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures, ``base_failed``
    (the rules on one document), ``kept``, ``removed_words`` and
    ``removed_lines`` (hashes of the lines removed from the document).

    A line is removed when at least ``min_line_documents`` distinct documents
    of its source carry it; one of fewer than ``LONG_LINE`` words must also
    stand next to another such line.  A document is
    depleted when fewer than ``min_left_words`` words or less than
    ``min_left_share`` of them are left.  A NULL text has no words and fails;
    documents without a source form one source; rows repeated under one id
    count as one document and share its verdict."""
    return _judged(docs, min_line_documents, min_left_words, min_left_share)[0]


def keep_good_documents(
    docs: DataFrame, min_line_documents: int = 20, min_left_words: int = 10, min_left_share: float = 0.3, few_lines: int = FEW_LINES
) -> DataFrame:
    """``docs`` without rejected documents and without removed lines, columns
    unchanged; ``n_chars`` is counted anew where lines went.

    Only the ids of rejected documents are joined to the texts.  Up to
    ``few_lines`` frequent lines are joined by source and looked up in each
    text; when there are more, each document gets the list of its own."""
    judged, common = _judged(docs, min_line_documents, min_left_words, min_left_share)
    judged = stored(judged.select("doc_id", "kept", "removed_lines"), "quality_rules")
    rejected = stored(judged.where("not kept").select(F.col("doc_id").alias("_rejected")).distinct().orderBy("_rejected"), "quality_rules")
    left = packed(docs).join(rejected, F.col("row.doc_id").eqNullSafe(F.col("_rejected")), "left_anti")
    if common.count() <= few_lines:
        by_source = common.groupBy("_source").agg(F.map_from_entries(F.collect_list(F.struct("_hash", "first_id"))).alias("_first"))
        left = left.join(stored(by_source, "quality_rules"), F.col("row.source").eqNullSafe(F.col("_source")), "left")
        gone = _furniture(F.transform(_lines(F.col("row.text")), _line), lambda h: F.try_element_at("_first", h) != F.col("row.doc_id"))
        left = left.withColumn("_gone", F.when(F.col("_first").isNotNull(), gone))
    else:
        lines = judged.where("removed_lines is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.first("removed_lines").alias("_gone"))
        left = left.join(stored(lines, "quality_rules"), F.col("row.doc_id").eqNullSafe(F.col("_id")), "left")
    text = F.array_join(F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("_gone", _line_hash(x))), "\n")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return left.select(F.when(F.size("_gone") > 0, row).otherwise(F.col("row")).alias("row")).select("row.*")
