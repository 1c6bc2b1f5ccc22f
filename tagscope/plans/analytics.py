"""Pattern-mining, similarity, sketch and learning jobs over one or many days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.days import normalize_day
from tagscope.functions.ipv4 import is_public
from tagscope.operators import rules as R
from tagscope.operators.graph import connected_components
from tagscope.operators.itemsets import frequent_itemsets
from tagscope.operators.learning import cluster_profiles, cooccurrence_embeddings
from tagscope.operators.profiles import tag_sets
from tagscope.operators.similarity import similar_sets_exact, similar_sets_minhash
from tagscope.plans.rules import (
    DEFAULT_RANGE_END,
    DEFAULT_RANGE_START,
    DEFAULT_RULES_DAY,
    association_rules,
    association_rules_by_day,
    item_transactions,
    tag_transactions,
)
from tagscope.plans.scoring import DEFAULT_SCORING_DAY, ip_scores
from tagscope.sources.slices import slice_day
from tagscope.sources.tables import observations


def frequent_tag_itemsets(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, min_support: float = 0.01) -> DataFrame:
    """Tag sets of any size carried by more than ``min_support`` of a day's
    addresses."""
    return frequent_itemsets(tag_transactions(observations(spark, root), day), min_support)


def frequent_item_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Item sets of any size chosen by more than ``min_support`` of subjects."""
    return frequent_itemsets(item_transactions(spark, root), min_support)


def _public_tag_sets(spark: SparkSession, root: str, day: str) -> DataFrame:
    obs = slice_day(observations(spark, root), day).where(is_public("ipid"))
    return tag_sets(obs)


def similar_ip_profiles(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, min_tags: int = 10, min_jaccard: float = 0.8) -> DataFrame:
    """All pairs of public addresses whose tag sets have Jaccard >= ``min_jaccard``."""
    return similar_sets_exact(_public_tag_sets(spark, root, day), min_tags, min_jaccard)


def similar_ip_profiles_approx(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, min_tags: int = 10, min_jaccard: float = 0.8) -> DataFrame:
    """Near-duplicate address pairs found by MinHash banding, verified exactly."""
    return similar_sets_minhash(_public_tag_sets(spark, root, day), min_tags, min_jaccard)


def approx_distinct_ips_per_tag_daily(spark: SparkSession, root: str, lg_nom_entries: int = 14) -> DataFrame:
    """Per normalised day and tag: a mergeable Theta sketch estimate of the
    distinct addresses and the exact row count.

    A Theta sketch keeps exact hashes until it holds ``2**lg_nom_entries``
    of them, so counts up to 16,384 are exact at the default; beyond that
    the relative standard error is about 0.8%."""
    obs = observations(spark, root).withColumn("day", normalize_day("dt"))
    obs = obs.where(F.col("day").isNotNull() & F.col("ipid").isNotNull() & F.col("tagid").isNotNull())
    return obs.groupBy("day", "tagid").agg(
        # Sketch updates skip empty strings, so each address is fed with a
        # fixed one-character prefix: a one-to-one map that keeps '' counted.
        F.theta_sketch_agg(F.concat(F.lit("#"), F.col("ipid")), lg_nom_entries).alias("_s"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("day", "tagid", F.theta_sketch_estimate("_s").cast("double").alias("n_ips_est"), "n_rows")


def approx_item_counts(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Items with more than ``min_share`` of all rows, with their row counts.

    Counting is one map-side-combined aggregate keyed by item, so each task
    ships one partial count per item it saw; the threshold then needs only
    the total row count."""
    rows = item_transactions_raw(spark, root)
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    return counts.where(F.col("n_est") > F.lit(min_share) * total).select("item", "n_est", (F.col("n_est") / total).alias("share_est"))


def item_transactions_raw(spark: SparkSession, root: str) -> DataFrame:
    """Subject/item rows with a non-NULL item, repeats kept."""
    from tagscope.sources.tables import subject_items

    return subject_items(spark, root).where(F.col("item").isNotNull())


def tag_rule_components(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """Tags grouped into connected components of the strong-rule graph."""
    rules = association_rules(spark, root, day)
    comp = connected_components(rules, "item_a", "item_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    ends = rules.select(F.col("item_a").alias("tagid")).unionAll(rules.select(F.col("item_b").alias("tagid")))
    degree = ends.groupBy("tagid").agg(F.count(F.lit(1)).alias("degree"))
    return (
        comp.withColumnRenamed("vertex", "tagid")
        .join(sizes, "component")
        .join(degree, "tagid")
        .select("tagid", "component", "component_size", "degree")
    )


def rule_recommendations(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """Tags an address lacks that strong rules tie to tags it has."""
    tx = tag_transactions(observations(spark, root), day).select("subject", "item").distinct()
    rules = association_rules(spark, root, day)
    links = rules.select(F.col("item_a").alias("src"), F.col("item_b").alias("tagid"), F.col("conf_a_b").alias("conf")).unionByName(
        rules.select(F.col("item_b").alias("src"), F.col("item_a").alias("tagid"), F.col("conf_b_a").alias("conf"))
    )
    have = tx.select(F.col("subject").alias("ipid"), F.col("item").alias("src"))
    suggested = have.join(links, "src").select("ipid", "tagid", "src", "conf")
    owned = tx.select(F.col("subject").alias("ipid"), F.col("item").alias("tagid"))
    return (
        suggested.join(owned, ["ipid", "tagid"], "left_anti")
        .groupBy("ipid", "tagid")
        .agg(F.count_distinct("src").alias("n_rules"), F.max("conf").alias("best_conf"))
    )


def rule_stability(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, min_days: int = 3
) -> DataFrame:
    """Tag pairs strong on at least ``min_days`` days of the range."""
    daily = association_rules_by_day(spark, root, start, end)
    return (
        daily.groupBy("item_a", "item_b")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.avg("support").alias("mean_support"),
        )
        .where(F.col("n_days") >= F.lit(min_days))
    )


def sampled_association_rules(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_RULES_DAY,
    fraction: float = 0.25,
    seed: int = 42,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Strong tag rules estimated from a sample of whole addresses.

    Addresses are kept when a seeded hash of the address falls below
    ``fraction``, so every kept address keeps its whole basket and reruns
    draw the same sample.  Metrics are computed on the sample, with ``N`` the
    sampled address count; ``sample_n`` reports it."""
    tx = tag_transactions(observations(spark, root), day)
    bucket = F.pmod(F.xxhash64("subject", F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = tx.where(bucket < F.lit(fraction))
    rules = R.mine_rules(sample, min_support, min_confidence)
    n = sample.select(F.count_distinct("subject")).scalar()
    return rules.withColumn("sample_n", n).withColumn("sample_fraction", F.lit(fraction))


def ip_profile_clusters(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, k: int = 8) -> DataFrame:
    """Scored public addresses of ``day`` clustered by their tag sets, with
    each address's score."""
    scored = ip_scores(spark, root, day).select(F.col("ip").alias("ipid"), "score", F.sort_array(F.map_keys("tag_points")).alias("tags"))
    sets = scored.withColumn("n_tags", F.size("tags"))
    clusters = cluster_profiles(sets, k=k)
    return clusters.join(scored.select("ipid", "score"), "ipid").select(
        F.col("ipid").alias("ip"), "cluster", "cluster_size", "n_tags", "score"
    )


def tag_embeddings(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, rank: int = 16) -> DataFrame:
    """One learned vector per tag of ``day`` from its co-occurrence on
    addresses, with the tag's address count."""
    tx = tag_transactions(observations(spark, root), day)
    counts = R.item_counts(tx)
    pairs = R.pair_counts(R.subject_item_pairs(R.subject_item_counts(tx)))
    n = tx.select(F.count_distinct("subject")).scalar()
    emb = cooccurrence_embeddings(pairs, counts, n, rank=rank)
    return emb.join(counts, "item").select(F.col("item").alias("tagid"), F.col("n").alias("n_ips"), "embedding")


def daily_tag_sketches(obs: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """``day, tagid, sketch, n_rows``: one mergeable Theta sketch of the
    distinct addresses per normalised day and tag.  Stored once, the
    sketches answer distinct counts over any range of days by union, with no
    rescan of the observations."""
    rows = obs.withColumn("day", normalize_day("dt")).where(
        F.col("day").isNotNull() & F.col("ipid").isNotNull() & F.col("tagid").isNotNull()
    )
    return rows.groupBy("day", "tagid").agg(
        F.theta_sketch_agg(F.concat(F.lit("#"), F.col("ipid")), lg_nom_entries).alias("sketch"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def tag_reach_range(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, lg_nom_entries: int = 14
) -> DataFrame:
    """Per tag: distinct addresses over ``[start, end]`` from the union of the
    daily sketches, with the days it was seen on and its row count.  Exact up
    to 2**lg_nom_entries addresses per tag, about 0.8% error beyond."""
    daily = daily_tag_sketches(observations(spark, root), lg_nom_entries).where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return daily.groupBy("tagid").agg(
        F.theta_union_agg("sketch", lg_nom_entries).alias("_u"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_rows").alias("n_rows"),
    ).select("tagid", "n_days", F.theta_sketch_estimate("_u").cast("double").alias("n_ips_est"), "n_rows")


def tag_reach_weekly(spark: SparkSession, root: str, lg_nom_entries: int = 14) -> DataFrame:
    """Per ISO week (starting Monday) and tag: distinct addresses from the
    union of that week's daily sketches, with the days seen and the rows."""
    daily = daily_tag_sketches(observations(spark, root), lg_nom_entries)
    week_start = F.date_sub(F.col("day"), F.pmod(F.dayofweek("day") + 5, F.lit(7)))
    return daily.groupBy(week_start.alias("week_start"), "tagid").agg(
        F.theta_union_agg("sketch", lg_nom_entries).alias("_u"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_rows").alias("n_rows"),
    ).select("week_start", "tagid", "n_days", F.theta_sketch_estimate("_u").cast("double").alias("n_ips_est"), "n_rows")
