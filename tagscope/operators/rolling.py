"""Association rules over a moving window of days.

Mining every window afresh would read each day as often as windows hold it.
Here each sighting counts once: an address has a tag in all windows that end
on the day of the sighting or within the following days, so its sightings
turn into intervals of window ends.  A count then rises by one where an
interval begins and falls by one after it ends; running totals of these few
changes give the counts of every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.days import check_day_text
from tagscope.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within
from tagscope.operators.rules import filter_strong_rules, rule_metrics
from tagscope.session import stored


def presence(seen: DataFrame, keys: list[str], days: int, start: str, end: str) -> DataFrame:
    """``keys..., from, to``: the window ends from ``start`` to ``end`` for
    which the ``days`` up to them hold a row (``keys..., day``) of the keys."""
    own = Window.partitionBy(*keys).orderBy("day")
    rows = seen.select(*keys, "day").distinct().withColumn("_new", (F.datediff("day", F.lag("day").over(own)) > days).cast("int"))
    rows = rows.withColumn("_run", F.sum(F.coalesce("_new", F.lit(0))).over(own))
    first, last = (F.lit(check_day_text(d)).cast("date") for d in (start, end))
    spans = rows.groupBy(*keys, "_run").agg(F.greatest(F.min("day"), first).alias("from"), F.least(F.date_add(F.max("day"), days - 1), last).alias("to"))
    return spans.where(F.col("from") <= F.col("to")).drop("_run")


def overlaps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., from, to, n``: how many ``spans`` of the keys hold the days
    from ``from`` to ``to``, one row for as long as the number stays."""
    change = F.explode(F.array(F.struct(F.col("from").alias("day"), F.lit(1).alias("by")), F.struct(F.date_add("to", 1).alias("day"), F.lit(-1).alias("by"))))
    changes = spans.select(*keys, change.alias("_c")).groupBy(*keys, F.col("_c.day").alias("from")).agg(F.sum("_c.by").alias("by")).where("by != 0")
    own = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("from")  # a row per day at most
    steps = changes.select(*keys, "from", F.date_sub(F.lead("from").over(own), 1).alias("to"), F.sum("by").over(own).alias("n"))
    return steps.where("n > 0")


def _daily(steps: DataFrame, keys: list[str | Column]) -> DataFrame:
    """One row per day of each step."""
    return steps.select(*keys, F.explode(F.sequence("from", "to")).alias("window_end"), "n")


def rolling_rules(
    seen: DataFrame,
    start: str,
    end: str,
    days: int = 28,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """``window_end`` and the strong rules (see ``operators.rules``) of the
    ``days`` that end with it, for every day from ``start`` to ``end``.

    ``seen`` holds ``ipid, tagid, day``.  Tags that reach the support threshold
    in no window are dropped before pairing, then pairs that can't reach it."""
    spans = stored(presence(seen, ["ipid", "tagid"], days, start, end), "rolling_rules")
    totals = stored(_daily(overlaps(presence(seen, ["ipid"], days, start, end), []), []).withColumnRenamed("n", "_N"), "rolling_rules")
    counts = _daily(overlaps(spans, ["tagid"]), ["tagid"]).join(totals, "window_end")
    counts = stored(counts.where(F.col("n") / F.col("_N") > F.lit(min_support)), "rolling_rules")
    frequent = spans.join(counts.select("tagid").distinct(), "tagid", "left_semi")
    pairs = pairs_within(frequent, ["ipid"], "tagid", ["from", "to"], block_size)
    both = pairs.select("item_a", "item_b", F.greatest("from_a", "from_b").alias("from"), F.least("to_a", "to_b").alias("to")).where(F.col("from") <= F.col("to"))
    least = totals.select(F.min("_N")).scalar()
    steps = overlaps(both, ["item_a", "item_b"]).where(F.col("n") / least > F.lit(min_support))
    a = counts.select("window_end", F.col("tagid").alias("item_a"), F.col("n").alias("n_a"), "_N")
    b = counts.select("window_end", F.col("tagid").alias("item_b"), F.col("n").alias("n_b"))
    joined = _daily(steps, ["item_a", "item_b"]).withColumnRenamed("n", "n_ab").join(a, ["window_end", "item_a"]).join(b, ["window_end", "item_b"])
    return filter_strong_rules(rule_metrics(joined, "_N", ("window_end",)), min_support, min_confidence)
