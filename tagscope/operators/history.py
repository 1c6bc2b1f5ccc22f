"""Operators over a long history of daily observations: periods, successions
and changes of reach.

All of them start from the distinct ``(address, tag, day)`` sightings, so
repeated rows and different spellings of a day change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.days import check_day_text, normalize_day
from tagscope.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within
from tagscope.session import stored


def sightings(obs: DataFrame) -> DataFrame:
    """``ipid, tagid, day`` of every row with an address, a tag and a day that
    normalises; repeats kept."""
    rows = obs.select("ipid", "tagid", normalize_day("dt").alias("day"))
    return rows.where(F.col("ipid").isNotNull() & F.col("tagid").isNotNull() & F.col("day").isNotNull())


def tag_periods(seen: DataFrame) -> DataFrame:
    """``ipid, tagid, first_day, last_day``: the longest runs of consecutive
    days on which an address has a tag.

    A day minus its position among the days of its address and tag is the
    same throughout a run.  A window holds one row per day of one address
    and tag, and the final grouping needs no further shuffle."""
    own = Window.partitionBy("ipid", "tagid").orderBy("day")
    runs = seen.select("ipid", "tagid", "day").distinct().withColumn("_run", F.date_sub("day", F.row_number().over(own)))
    return runs.groupBy("ipid", "tagid", "_run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).drop("_run")


def tags_on(periods: DataFrame, day: str) -> DataFrame:
    """``ipid, tagid`` pairs observed on ``day``, looked up in their periods."""
    day = F.lit(check_day_text(day)).cast("date")
    return periods.where((F.col("first_day") <= day) & (F.col("last_day") >= day)).select("ipid", "tagid")


def tag_successions(seen: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Ordered pairs of tags where addresses that have the first tend to gain
    the second later.

    An address's start of a tag is its first day with it.  Of a pair,
    ``n_first`` counts the addresses that ever have ``first_tag`` and
    ``n_both`` those whose ``next_tag`` starts strictly later; support is
    ``n_both`` over all addresses, confidence ``n_both`` over ``n_first``,
    and both must exceed their thresholds.  ``mean_days`` is the mean gap.

    A pair is never on more addresses than either tag, so tags at or below
    the support threshold are dropped before any pairs are formed."""
    starts = stored(seen.groupBy("ipid", "tagid").agg(F.min("day").alias("start")), "tag_successions")
    n = starts.select(F.count_distinct("ipid")).scalar()
    counts = starts.groupBy("tagid").agg(F.count(F.lit(1)).alias("n_first")).where(F.col("n_first") / n > F.lit(min_support))
    counts = stored(counts, "tag_successions")
    pairs = pairs_within(starts.join(counts.select("tagid"), "tagid", "left_semi"), ["ipid"], "tagid", ["start"], block_size)
    gap = F.datediff("start_b", "start_a")  # above zero when item_a comes first
    ordered = pairs.where(gap != 0).select(
        F.when(gap > 0, F.col("item_a")).otherwise(F.col("item_b")).alias("first_tag"),
        F.when(gap > 0, F.col("item_b")).otherwise(F.col("item_a")).alias("next_tag"),
        F.abs(gap).cast("bigint").alias("days"),
    )
    both = ordered.groupBy("first_tag", "next_tag").agg(F.count(F.lit(1)).alias("n_both"), F.sum("days").alias("days"))
    found = both.join(counts.withColumnRenamed("tagid", "first_tag"), "first_tag").select(
        "first_tag", "next_tag", "n_first", "n_both",
        (F.col("n_both") / n).alias("support"),
        (F.col("n_both") / F.col("n_first")).alias("confidence"),
        (F.col("days") / F.col("n_both")).alias("mean_days"),
    )
    return found.where((F.col("support") > F.lit(min_support)) & (F.col("confidence") > F.lit(min_confidence)))


#: Weeks before a week that its reach is compared with.
WEEKS_BEFORE = 4


def weekly_reach(seen: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """``week, tagid, n_ips``: distinct addresses per tag and week, the week
    given as its Monday.  Theta sketches merge before the shuffle, so a row
    per tag and task travels, not the addresses; they are exact up to
    ``2**lg_nom_entries`` addresses and about 0.8 % off beyond."""
    monday = F.date_sub("day", F.weekday("day"))
    # The prefix makes an empty address count, which sketches would skip.
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("ipid")), lg_nom_entries)
    return seen.groupBy(monday.alias("week"), "tagid").agg(F.theta_sketch_estimate(sketch).cast("double").alias("n_ips"))


def reach_changes(weekly: DataFrame, start: str, end: str, factor: float = 2.0) -> DataFrame:
    """``week, tagid, n_ips, prev_mean, change``: weeks in which a tag reached
    at least ``factor`` times the mean of the four weeks before ("rise"), or
    at most that mean divided by ``factor`` ("fall").

    Weeks without a sighting count as zero, so tags that appear or vanish
    are reported.  ``start`` is a Monday; the first four weeks are history
    only.  A tag's weeks travel as one small map."""
    start, end = (F.lit(check_day_text(d)).cast("date") for d in (start, end))
    by_week = weekly.where(F.col("week").between(start, end)).groupBy("tagid").agg(F.map_from_entries(F.collect_list(F.struct("week", "n_ips"))).alias("_n"))
    weeks = by_week.select("tagid", "_n", F.explode(F.sequence(F.date_add(start, 7 * WEEKS_BEFORE), end, F.expr("interval 7 days"))).alias("week"))

    def reach(weeks_ago: int):
        return F.coalesce(F.try_element_at("_n", F.date_sub("week", 7 * weeks_ago)), F.lit(0.0))

    before = sum((reach(i) for i in range(2, WEEKS_BEFORE + 1)), reach(1)) / F.lit(WEEKS_BEFORE)
    now = weeks.select("week", "tagid", reach(0).alias("n_ips"), before.alias("prev_mean"))
    rise = (F.col("n_ips") > 0) & (F.col("n_ips") >= F.lit(factor) * F.col("prev_mean"))
    fall = (F.col("prev_mean") > 0) & (F.col("n_ips") <= F.col("prev_mean") / F.lit(factor))
    return now.withColumn("change", F.when(rise, "rise").when(fall, "fall")).where(F.col("change").isNotNull())
