"""Address profiles: the distinct ``(tagid, tagweight)`` entries of an address.

An entry is the unit that the scoring gate and the score count, so a tag
stored with two weights is two entries.  Every collected array is sorted,
which makes results independent of partitioning and arrival order.
Collections run over rows already deduplicated by a hash aggregate that
combines map-side and shuffles on the whole entry, so a hot address is
spread over many tasks and reaches the collecting task as one row per
distinct entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.entries import encode_entry, render_tag_list


def usable_entries(obs: DataFrame) -> DataFrame:
    """Rows that carry an address and a tag; a NULL weight is kept."""
    return obs.where(F.col("ipid").isNotNull() & F.col("tagid").isNotNull())


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Distinct ``ipid, tagid, tagweight``; ``dt`` is not part of the key and
    two NULL weights are one value."""
    return usable_entries(obs).select("ipid", "tagid", "tagweight").distinct()


def encode_entries(entries: DataFrame) -> DataFrame:
    """Adds ``entry``, the ``tag:weight`` text of each entry."""
    return entries.withColumn("entry", encode_entry("tagid", "tagweight"))


def decode_entries(encoded: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Splits entry texts on ``:`` into ``tag`` (trimmed) and ``tagweight``
    (NULL when absent; a third field is dropped)."""
    parts = F.split(F.col(entry_col), ":")
    return encoded.withColumn("tag", F.trim(F.get(parts, 0))).withColumn("tagweight", F.get(parts, 1))


def profile_set(obs: DataFrame) -> DataFrame:
    """One row per address: ``entries`` (sorted by tag, then weight with NULL
    first) and ``n_entries``."""
    return (
        usable_entries(obs)
        .select("ipid", "tagid", "tagweight")
        .distinct()
        .groupBy("ipid")
        .agg(F.sort_array(F.collect_list(F.struct("tagid", "tagweight"))).alias("entries"))
        .withColumn("n_entries", F.size("entries"))
    )


def profile_lists(obs: DataFrame) -> DataFrame:
    """One row per address with two parallel lists, repeats kept, sorted by
    tag then weight (NULL first); a NULL weight keeps its position.  Repeats
    are counted before the rows of an address meet, and written out after."""
    counted = F.sort_array(F.collect_list(F.struct("tagid", "tagweight", "n")))
    rows = F.flatten(F.transform(counted, lambda e: F.array_repeat(e, e["n"].cast("int"))))
    return (
        usable_entries(obs)
        .groupBy("ipid", "tagid", "tagweight")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("ipid").alias("ip"))
        .agg(rows.alias("_rows"))
        .select(
            "ip",
            F.transform("_rows", lambda r: r["tagid"]).alias("tagid"),
            F.transform("_rows", lambda r: r["tagweight"]).alias("tagweight"),
        )
    )


def explode_profile(profiles: DataFrame) -> DataFrame:
    """Unnests profiles to one row per entry: ``tag, tagweight, ip``."""
    return profiles.select(F.col("ipid").alias("ip"), F.inline("entries")).select(
        F.col("tagid").alias("tag"), "tagweight", "ip"
    )


def preview_profiles(profiles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` profiles with the smallest address, in that order.  Planned
    as a top-k (TakeOrderedAndProject), not a full sort."""
    return profiles.orderBy("ipid").limit(n)


def tag_list_texts(obs: DataFrame) -> DataFrame:
    """One row per address: its profile as ``{t1:w1, t2:w2}`` brace text."""
    return (
        usable_entries(obs)
        .groupBy("ipid")
        .agg(F.collect_set(F.struct("tagid", "tagweight")).alias("_e"))
        .select("ipid", render_tag_list(F.transform("_e", lambda e: encode_entry(e["tagid"], e["tagweight"]))).alias("tag_list"))
    )


def weight_conflicts(obs: DataFrame) -> DataFrame:
    """Address/tag pairs stored with two or more distinct weights (NULL is one
    value): ``ipid, tagid, weights, n_weights``."""
    return (
        usable_entries(obs)
        .groupBy("ipid", "tagid")
        .agg(F.sort_array(F.collect_set(F.struct("tagweight"))).alias("_w"))
        .withColumn("n_weights", F.size("_w"))
        .where(F.col("n_weights") >= 2)
        .select("ipid", "tagid", F.transform("_w", lambda w: w["tagweight"]).alias("weights"), "n_weights")
    )


def tag_sets(obs: DataFrame, key: str = "ipid") -> DataFrame:
    """One row per address: its distinct non-NULL tags, sorted, and their count."""
    return (
        obs.where(F.col(key).isNotNull() & F.col("tagid").isNotNull())
        .select(key, "tagid")
        .distinct()
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("tagid")).alias("tags"))
        .withColumn("n_tags", F.size("tags"))
    )
