"""Observation slices, address checks and profile-building jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.days import normalize_day
from tagscope.functions.ipv4 import ipv4_to_long, is_private_number, is_public
from tagscope.operators import profiles as P
from tagscope.plans.scoring import DEFAULT_SCORING_DAY
from tagscope.sources.slices import slice_date_range as _slice_range
from tagscope.sources.slices import slice_day, slice_normalized_day as _slice_norm
from tagscope.sources.tables import observations, read_observations, table_path

DEFAULT_CHANGE_BEFORE = "2020-06-06"
DEFAULT_CHANGE_AFTER = "2020-06-07"
DEFAULT_PROFILE_RANGE = ("2020-06-01", "2020-06-07")


def scan_observations(spark: SparkSession, root: str) -> DataFrame:
    """The observation table with its fixed schema (weight and day as text)."""
    return read_observations(spark, table_path(root, "profile_tag_ip"))


def slice_normalized_day(spark: SparkSession, root: str, day: str = "2020-06-01") -> DataFrame:
    """Observations whose ``dt`` normalises to ``day``."""
    return _slice_norm(observations(spark, root), day)


def slice_date_range(spark: SparkSession, root: str, start: str = DEFAULT_PROFILE_RANGE[0], end: str = DEFAULT_PROFILE_RANGE[1]) -> DataFrame:
    """Observations whose ``dt`` text lies in ``[start, end]``."""
    return _slice_range(observations(spark, root), start, end)


def public_ips(spark: SparkSession, root: str, ip_policy: str = "rfc1918") -> DataFrame:
    """Observations from valid public IPv4 addresses."""
    return observations(spark, root).where(is_public("ipid", ip_policy))


def public_ips_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Observations kept by the legacy address test (only the interior of
    10/8 is excluded)."""
    return public_ips(spark, root, "legacy")


def ipv4_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct address text with its number and private flag."""
    ips = observations(spark, root).where(F.col("ipid").isNotNull()).select("ipid").distinct()
    n = ipv4_to_long("ipid")
    return ips.select("ipid", n.alias("ip_number"), is_private_number(n).alias("private"))


def dedupe_observations(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Distinct ``(ipid, tagid, tagweight)`` entries of ``day``."""
    return P.dedupe_observations(slice_day(observations(spark, root), day))


def encode_entries(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Distinct entries of ``day`` with their ``tag:weight`` text."""
    return P.encode_entries(dedupe_observations(spark, root, day))


def decode_entries(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Entry texts of ``day`` split back into tag and weight, one row per
    address and text (two entries can share a text, such as tag ``a:1`` with
    no weight and tag ``a`` with weight ``1``)."""
    enc = encode_entries(spark, root, day).select(F.col("ipid").alias("ip"), "entry").distinct()
    return P.decode_entries(enc).select("ip", "entry", "tag", "tagweight")


def ip_profiles(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Each address's sorted distinct entries on ``day``."""
    return P.profile_set(slice_day(observations(spark, root), day))


def ip_profile_lists(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Each address's tags and weights on ``day`` as two parallel lists."""
    return P.profile_lists(slice_day(observations(spark, root), day))


def explode_profiles(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Profiles of ``day`` unnested back to one row per entry."""
    return P.explode_profile(ip_profiles(spark, root, day))


def preview_profiles(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, n: int = 20) -> DataFrame:
    """The first ``n`` profiles of ``day`` in address order."""
    return P.preview_profiles(ip_profiles(spark, root, day), n)


def profile_date_range(spark: SparkSession, root: str, start: str = DEFAULT_PROFILE_RANGE[0], end: str = DEFAULT_PROFILE_RANGE[1]) -> DataFrame:
    """One profile per address over ``[start, end]`` (text comparison)."""
    return P.profile_set(_slice_range(observations(spark, root), start, end)).select("ipid", "entries")


def weight_conflicts(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Address/tag pairs stored with more than one weight on ``day``."""
    return P.weight_conflicts(slice_day(observations(spark, root), day))


def identical_profile_groups(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY, min_tags: int = 5) -> DataFrame:
    """Tag sets of at least ``min_tags`` tags shared by two or more public
    addresses on ``day``.  Grouping by the set itself is one aggregation, so
    no address pairs are formed."""
    obs = slice_day(observations(spark, root), day).where(is_public("ipid"))
    sets = P.tag_sets(obs).where(F.col("n_tags") >= F.lit(min_tags))
    return (
        sets.groupBy("tags")
        .agg(F.count(F.lit(1)).alias("n_ips"), F.min("ipid").alias("sample_ip"))
        .where(F.col("n_ips") >= 2)
    )


def ip_profile_changes(spark: SparkSession, root: str, before: str = DEFAULT_CHANGE_BEFORE, after: str = DEFAULT_CHANGE_AFTER) -> DataFrame:
    """Tags each address gained or lost between two days (exact ``dt``).

    One aggregation keyed by address collects the tags of each side."""
    obs = observations(spark, root).where(
        F.col("ipid").isNotNull() & F.col("tagid").isNotNull() & F.col("dt").isin(before, after)
    )
    sets = obs.groupBy("ipid").agg(
        F.sort_array(F.collect_set(F.when(F.col("dt") == F.lit(before), F.col("tagid")))).alias("_b"),
        F.sort_array(F.collect_set(F.when(F.col("dt") == F.lit(after), F.col("tagid")))).alias("_a"),
    )
    return sets.select(
        "ipid", F.array_except("_a", "_b").alias("added"), F.array_except("_b", "_a").alias("removed")
    ).where((F.size("added") > 0) | (F.size("removed") > 0))


def ip_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """When each address was first and last seen, on how many days, with
    how many rows and distinct tags.

    Days and tags are counted apart.  Counting both in one aggregation makes
    tasks hold an entry for each day and each tag of an address at once."""
    obs = observations(spark, root).withColumn("day", normalize_day("dt"))
    obs = obs.where(F.col("ipid").isNotNull() & F.col("day").isNotNull())
    days = obs.select("ipid", "day").distinct().groupBy("ipid").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("active_days"),
    )
    per_tag = obs.groupBy("ipid", "tagid").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")
    )
    tags = per_tag.groupBy("ipid").agg(
        F.sum("n").alias("n_rows"),
        F.count("tagid").alias("n_tags"),
        F.min("first").alias("first_ingest"),
        F.max("last").alias("last_ingest"),
    )
    return days.join(tags, "ipid")
