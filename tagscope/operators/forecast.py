"""Forecast of the tags that addresses will carry in a coming week.

An address's past with a tag is one number whose bits are days.  Shifting it
by whole weeks shows what was known before an earlier week, and the bits
shifted out tell what then happened.  The forecast is how often addresses in
the same state went on to carry the tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.functions.days import check_day_text
from tagscope.session import stored

#: Days before a week that make up an address's state, and past weeks to learn from; together 63 bits.
STATE_DAYS = 42
WEEKS = 3
#: State of an address that did not carry the tag in that time.
ABSENT = 18
#: How many imagined cases at the rate of all tags are added to a tag's own.
PRIOR_CASES = 10.0


def _before(days: Column, week: Column) -> Column:
    """The days known before the week ``week`` weeks ago (0: the coming one)."""
    return F.call_function("shiftright", days, week * 7).bitwiseAND(F.lit((1 << STATE_DAYS) - 1))


def _days_since(days: Column) -> Column:
    """Days since the latest one in ``days``, NULL without any."""
    return F.when(days != 0, F.log2(days.bitwiseAND(-days)).cast("int"))


def _steps(value: Column, limits: list[int]) -> Column:
    """How many of ``limits`` lie below ``value``."""
    return sum(((value > F.lit(x)).cast("int") for x in limits), F.lit(0))


def _state(days: Column) -> Column:
    """From 0 to ``ABSENT``: how recently and how often the tag was carried."""
    often = _steps(F.bit_count(days.bitwiseAND(F.lit((1 << 14) - 1))), [1, 4])
    return F.coalesce(3 * _steps(_days_since(days), [0, 1, 3, 6, 13]) + often, F.lit(ABSENT))


def _activity(days: Column) -> Column:
    """From 0 to 3: how recently the address was seen with any tag."""
    return F.coalesce(_steps(_days_since(days), [1, 6]), F.lit(3))


def _profiles(seen: DataFrame, tags: DataFrame, week_start: Column) -> DataFrame:
    """``ipid, days, known_for, held``: one row per address, ``held`` with the
    days of each tag of ``tags``."""
    ago = F.datediff(week_start, "day") - 1
    bit = F.when(ago < STATE_DAYS + 7 * WEEKS, F.call_function("shiftleft", F.lit(1).cast("bigint"), ago)).otherwise(F.lit(0).cast("bigint"))
    past = seen.where(ago >= 0).select("ipid", F.trim("tagid").alias("tagid"), bit.alias("days"), ago.alias("known_for"))
    past = past.groupBy("ipid", "tagid").agg(F.bit_or("days").alias("days"), F.max("known_for").alias("known_for"))
    marked = past.join(tags.select("tagid", F.lit(True).alias("_wanted")), "tagid", "left")
    held = F.map_from_entries(F.collect_list(F.when(F.col("_wanted"), F.struct("tagid", "days"))))
    return marked.groupBy("ipid").agg(F.bit_or("days").alias("days"), F.max("known_for").alias("known_for"), held.alias("held"))


def _rates(profiles: DataFrame, tags: DataFrame) -> DataFrame:
    """``activity, tagid, rates``: the share of cases that went on to carry the
    tag, by state, learned from the last weeks.  A small table."""
    week = F.col("week")
    cases = profiles.select("*", F.explode(F.array(*map(F.lit, range(1, WEEKS + 1)))).alias("week")).where(F.col("known_for") >= 7 * week)
    cases = cases.withColumn("activity", _activity(_before(F.col("days"), week)))
    addresses = cases.groupBy("activity").agg(F.count("*").alias("addresses"))
    held = cases.select("activity", "week", F.explode("held").alias("tagid", "days"))
    carried = F.call_function("shiftright", F.col("days"), (week - 1) * 7).bitwiseAND(F.lit(127)) != 0
    counts = held.groupBy("activity", "tagid", _state(_before(F.col("days"), week)).alias("state")).agg(
        F.count("*").alias("n"), F.sum(carried.cast("int")).alias("carried")
    )
    grid = tags.select("tagid", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("activity")).withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(ABSENT))))
    full = grid.join(counts, ["activity", "tagid", "state"], "left").join(addresses, "activity", "left").fillna(0)
    # Addresses without the tag have no entry: they are all others.
    present = F.sum(F.when(F.col("state") != ABSENT, F.col("n")).otherwise(0)).over(Window.partitionBy("activity", "tagid"))
    full = full.withColumn("n", F.when(F.col("state") == ABSENT, F.col("addresses") - present).otherwise(F.col("n")))
    alike = Window.partitionBy("activity", "state")
    usual = (F.sum("carried").over(alike) + 0.5) / (F.sum("n").over(alike) + 1)
    rate = (F.col("carried") + PRIOR_CASES * usual) / (F.col("n") + PRIOR_CASES)
    by_state = F.transform(F.array_sort(F.collect_list(F.struct("state", "rate"))), lambda x: x["rate"])
    return full.withColumn("rate", rate).groupBy("activity", "tagid").agg(by_state.alias("rates"))


def forecast_tags(seen: DataFrame, tags: DataFrame, week_start: str) -> DataFrame:
    """``ipid, tagid, p``: for every address of ``seen`` (``ipid, tagid, day``)
    known before ``week_start``, and each tag of the small table ``tags``
    (``tagid``), the probability that the address carries the tag on any of
    the seven days from then on.  Later sightings have no influence."""
    tags = tags.select("tagid").distinct()
    profiles = stored(_profiles(seen, tags, F.lit(check_day_text(week_start)).cast("date")), "tag_forecast")
    rates = _rates(profiles, tags).groupBy("activity").agg(F.map_from_entries(F.collect_list(F.struct("tagid", "rates"))).alias("rates"))
    now = profiles.select("ipid", "held", _activity(_before(F.col("days"), F.lit(0))).alias("activity"))
    # Four rows, with a list of rates per tag.
    every = now.join(stored(rates, "tag_forecast"), "activity").select("ipid", "held", F.explode("rates").alias("tagid", "rates"))
    days = F.coalesce(F.try_element_at("held", F.col("tagid")), F.lit(0).cast("bigint"))
    return every.select("ipid", "tagid", F.element_at("rates", _state(_before(days, F.lit(0))) + 1).alias("p"))
