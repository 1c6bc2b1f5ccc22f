"""Scoring: look tags up in the points table and sum them per address.

The points table is a small dimension: it is validated, and Spark broadcasts
it when its size is below the broadcast threshold, so the lookup is then a
map-side hash join with no shuffle of the observations.  Tags are trimmed of surrounding spaces and
matched case-sensitively; unknown tags score 0 but still count as entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.entries import encode_entry, render_tag_list
from tagscope.functions.ipv4 import is_public
from tagscope.operators.profiles import usable_entries
from tagscope.sources.points import checked_points

# Keys of a score document that a tag of the same name may not overwrite.
FIXED_DOCUMENT_KEYS = ("ip", "sorce", "tag_time", "tagList")


def filter_public_ips(obs: DataFrame, ip_col: str = "ipid", ip_policy: str = "rfc1918") -> DataFrame:
    """Keeps rows whose address is a valid public IPv4 address under
    ``ip_policy`` ("rfc1918" or "legacy")."""
    return obs.where(is_public(F.col(ip_col), ip_policy))


def lookup_tag_points(obs: DataFrame, points: DataFrame, tag_col: str = "tagid") -> DataFrame:
    """Adds ``points``: the points of the trimmed tag, 0 when unknown."""
    dim = checked_points(points).select(F.col("tagid").alias("_tag_key"), F.col("points").alias("_points"))
    return (
        obs.withColumn("_tag_key", F.trim(F.col(tag_col)))
        .join(dim, "_tag_key", "left")
        .withColumn("points", F.coalesce(F.col("_points"), F.lit(0)))
        .drop("_tag_key", "_points")
    )


def _entry_points_map(entries: Column) -> Column:
    """``trimmed tag -> points`` map, keys ascending, one key per trimmed tag."""
    kv = F.array_distinct(F.transform(entries, lambda e: F.struct(F.trim(e["tagid"]).alias("k"), e["points"].alias("v"))))
    return F.map_from_entries(F.array_sort(kv))


def score_profiles(scored_rows: DataFrame, key: str = "ipid") -> DataFrame:
    """Per address: ``n_entries``, ``score``, ``tag_list`` and ``tag_points``.

    Input rows carry ``tagid, tagweight, points`` and may repeat; each
    distinct ``(tagid, tagweight)`` entry counts once.  One shuffle on the
    address, with the entry sets merged map-side first.
    """
    e = F.col("_e")
    return (
        scored_rows.groupBy(key)
        .agg(F.collect_set(F.struct("tagid", "tagweight", "points")).alias("_e"))
        .select(
            key,
            F.size(e).alias("n_entries"),
            F.aggregate(e, F.lit(0).cast("bigint"), lambda acc, x: acc + x["points"].cast("bigint")).alias("score"),
            render_tag_list(F.transform(e, lambda x: encode_entry(x["tagid"], x["tagweight"]))).alias("tag_list"),
            _entry_points_map(e).alias("tag_points"),
        )
    )


def score_sums(scored_rows: DataFrame, key: str = "ipid") -> DataFrame:
    """Per address: ``n_entries`` and ``score`` over distinct entries.  Two
    hash aggregates (dedupe, then sum), both combined map-side."""
    return (
        scored_rows.select(key, "tagid", "tagweight", "points")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sum(F.col("points").cast("bigint")).alias("score"))
    )


def score_totals(
    obs: DataFrame,
    points: DataFrame,
    *,
    min_entries: int = 5,
    ip_policy: str = "rfc1918",
    group_keys: tuple[str, ...] = (),
) -> DataFrame:
    """``group_keys..., ip, score`` as ``score_observations`` gives them, for
    reports that need no tags: two hash aggregates, no arrays."""
    rows = filter_public_ips(usable_entries(obs), "ipid", ip_policy)
    rows = lookup_tag_points(rows.select(*group_keys, "ipid", "tagid", "tagweight"), points).distinct()
    return (
        rows.groupBy(*group_keys, F.col("ipid").alias("ip"))
        .agg(F.sum(F.col("points").cast("bigint")).alias("score"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(min_entries))
        .drop("_n")
    )


def corrected_scores(rows: DataFrame, points: DataFrame, *, day_col: str, min_entries: int = 5, ip_policy: str = "rfc1918") -> DataFrame:
    """Scores that change when late rows are added: ``day_col, ip, old_score,
    score, tag_list, tag_points``.

    ``rows`` are observations with a flag ``early``: whether the row was
    there when the day was first scored.  ``old_score`` is the score of the
    early rows alone, NULL when they do not pass the gate.  Only address-days
    with a late row are looked at, so the work follows the late rows, not the
    table; of those, the ones whose late rows merely repeat entries drop out."""
    rows = filter_public_ips(usable_entries(rows), "ipid", ip_policy).select(day_col, "ipid", "tagid", "tagweight", "early")
    late = rows.where(~F.col("early")).select(day_col, "ipid").distinct()
    entries = rows.join(late, [day_col, "ipid"], "left_semi").groupBy(day_col, "ipid", "tagid", "tagweight").agg(F.max("early").alias("early"))
    e = F.col("_e")

    def score(entries: Column) -> Column:
        return F.aggregate(entries, F.lit(0).cast("bigint"), lambda acc, x: acc + x["points"].cast("bigint"))

    first = F.filter(e, lambda x: x["early"])
    return (
        lookup_tag_points(entries, points)
        .groupBy(day_col, "ipid")
        .agg(F.collect_list(F.struct("tagid", "tagweight", "points", "early")).alias("_e"))
        .where((F.size(e) >= F.lit(min_entries)) & F.exists(e, lambda x: ~x["early"]))
        .select(
            day_col,
            F.col("ipid").alias("ip"),
            F.when(F.size(first) >= F.lit(min_entries), score(first)).alias("old_score"),
            score(e).alias("score"),
            render_tag_list(F.transform(e, lambda x: encode_entry(x["tagid"], x["tagweight"]))).alias("tag_list"),
            _entry_points_map(e).alias("tag_points"),
        )
    )


def network_totals(scores: DataFrame, day_col: str = "tag_time") -> DataFrame:
    """Rolls ``day_col, ip, score`` up to the address blocks of 8, 16 and 24
    bits: ``day_col, network, n_ips, score_sum, mean_score, max_score``.

    Scores are summed per 24-bit block first; only these sums take part in
    the grouping sets of the wider blocks."""
    octets = F.split("ip", r"\.")
    o = [F.get(octets, i).cast("int").alias(f"_o{i}") for i in range(3)]
    sums = [F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.max("score").alias("m")]
    blocks = scores.groupBy(day_col, *o).agg(*sums)
    levels = [[day_col, *(f"_o{i}" for i in range(k))] for k in (1, 2, 3)]
    rolled = blocks.groupingSets(levels, day_col, "_o0", "_o1", "_o2").agg(
        F.sum("n").alias("n_ips"), F.sum("s").alias("score_sum"), F.max("m").alias("max_score")
    )
    parts = [F.coalesce(F.col(f"_o{i}"), F.lit(0)) for i in range(3)]
    bits = F.when(F.col("_o1").isNull(), "0/8").when(F.col("_o2").isNull(), "0/16").otherwise("0/24")
    return rolled.select(
        day_col,
        F.concat_ws(".", *parts, bits).alias("network"),
        "n_ips",
        "score_sum",
        (F.col("score_sum") / F.col("n_ips")).alias("mean_score"),
        "max_score",
    )


def tag_points_map(scored_rows: DataFrame, key: str = "ipid") -> DataFrame:
    """Per address: ``tag_points``, one key per distinct trimmed tag."""
    return (
        scored_rows.groupBy(key)
        .agg(F.collect_set(F.struct(F.trim("tagid").alias("k"), F.col("points").alias("v"))).alias("_kv"))
        .select(key, F.map_from_entries(F.array_sort("_kv")).alias("tag_points"))
    )


def score_observations(
    obs: DataFrame,
    points: DataFrame,
    *,
    min_entries: int = 5,
    ip_policy: str = "rfc1918",
    group_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Scores every public address with at least ``min_entries`` entries.

    ``group_keys`` adds leading grouping columns (for example the day), so
    many days are scored in one pass.  The address filter runs before any
    shuffle and the points lookup is a broadcast hash join.  Entries are
    first deduplicated by a code-generated hash aggregate (combined
    map-side, shuffled on the whole entry so a hot address spreads over many
    tasks); the second aggregate then sees one row per distinct entry."""
    rows = filter_public_ips(usable_entries(obs), "ipid", ip_policy)
    rows = lookup_tag_points(rows.select(*group_keys, "ipid", "tagid", "tagweight"), points).distinct()
    e = F.col("_e")
    return (
        rows.groupBy(*group_keys, "ipid")
        .agg(F.collect_list(F.struct("tagid", "tagweight", "points")).alias("_e"))
        .where(F.size(e) >= F.lit(min_entries))
        .select(
            *group_keys,
            F.col("ipid").alias("ip"),
            F.aggregate(e, F.lit(0).cast("bigint"), lambda acc, x: acc + x["points"].cast("bigint")).alias("score"),
            render_tag_list(F.transform(e, lambda x: encode_entry(x["tagid"], x["tagweight"]))).alias("tag_list"),
            _entry_points_map(e).alias("tag_points"),
        )
    )
