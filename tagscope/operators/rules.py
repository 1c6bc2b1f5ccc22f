"""Pairwise association rules between items chosen by the same subject.

For a pair of items a > b (by code point): ``n_a`` and ``n_b`` are their
counts, ``n_ab`` their co-occurrence count and ``N`` the number of distinct
subjects; ``support = n_ab/N``, ``conf_a_b = n_ab/n_a`` and
``conf_b_a = n_ab/n_b``.  A rule is strong when all three are strictly above
their thresholds.

``counting="distinct"`` counts subjects (repeated rows change nothing);
``counting="rows"`` reproduces literal row counting, where ``n_x`` counts
rows and ``n_ab`` sums the products of per-subject multiplicities.

Every operator accepts ``keys``: extra leading grouping columns (such as
the day) so one pass mines every day at once.  The plan pre-aggregates to
``(keys, subject, item, n)`` before any shuffle, pairs each subject's items
with the block-split generator of ``tagscope.operators.pairs`` (straight
from those rows, with no basket arrays), sums pair counts with
map-side combining, and divides by ``N`` from a scalar subquery (or a per-key
aggregate) rather than a driver-side value.  In distinct mode the strong-rule
job first drops items with ``n/N <= min_support``, which cannot be part of a
strong rule, so the quadratic step only sees frequent items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.operators.pairs import DEFAULT_BLOCK_SIZE, block_pairs, blocks_needed
from tagscope.session import materialize

COUNTING_MODES = ("distinct", "rows")
RULE_COLUMNS = ("item_a", "item_b", "n_a", "n_b", "n_ab", "support", "conf_a_b", "conf_b_a")


def _check_counting(counting: str) -> None:
    if counting not in COUNTING_MODES:
        raise ValueError(f"counting must be one of {COUNTING_MODES}, got {counting!r}")


def project_transactions(df: DataFrame, subject: str = "ipid", item: str = "tagid", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., subject, item`` rows, repeats kept, NULL subject or item dropped."""
    return df.select(*keys, F.col(subject).alias("subject"), F.col(item).alias("item")).where(
        F.col("subject").isNotNull() & F.col("item").isNotNull()
    )


def subject_item_counts(tx: DataFrame, counting: str = "distinct", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., subject, item, n``: one row per distinct (subject, item), with
    its multiplicity (1 in distinct mode).  A map-side-combined aggregate."""
    _check_counting(counting)
    grouped = tx.groupBy(*keys, "subject", "item")
    if counting == "distinct":
        return grouped.agg(F.lit(1).cast("bigint").alias("n"))
    return grouped.agg(F.count(F.lit(1)).alias("n"))


def counts_from_subject_items(sic: DataFrame, counting: str = "distinct", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., item, n`` from pre-aggregated ``(subject, item, n)`` rows:
    subjects per item (distinct) or summed multiplicities (rows)."""
    _check_counting(counting)
    agg = F.count(F.lit(1)) if counting == "distinct" else F.sum("n")
    return sic.groupBy(*keys, "item").agg(agg.cast("bigint").alias("n"))


def item_counts(tx: DataFrame, counting: str = "distinct", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., item, n``: subjects having the item (distinct) or its rows."""
    return counts_from_subject_items(subject_item_counts(tx, counting, keys), counting, keys)


def subject_count(tx: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., n_subjects``: distinct subjects, those with one item included."""
    return tx.groupBy(*keys).agg(F.count_distinct("subject").alias("n_subjects"))


def baskets_from_subject_items(sic: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., subject, items, n_items`` from ``(subject, item, n)`` rows."""
    return (
        sic.groupBy(*keys, "subject")
        .agg(F.sort_array(F.collect_list(F.struct("item", "n"))).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def baskets(tx: DataFrame, counting: str = "distinct", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., subject, items, n_items``: each subject's distinct items with
    their multiplicity, sorted by item.  Built from the pre-aggregated
    ``(subject, item, n)`` rows, so a heavy subject contributes one entry
    per distinct item, not one per row."""
    return baskets_from_subject_items(subject_item_counts(tx, counting, keys), keys)


def basket_pairs(basket_df: DataFrame, keys: tuple[str, ...] = (), block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``keys..., subject, item_a, item_b, n``: every unordered pair of a
    basket's distinct items, ``item_a`` greater, ``n`` the product of the two
    multiplicities.  A one-item basket yields nothing.  Large baskets are
    split into blocks so their pairs spread over many tasks."""
    rows = basket_df.select(
        *keys,
        "subject",
        blocks_needed(F.col("n_items"), block_size).alias("_nb"),
        F.posexplode("items").alias("_pos", "_e"),
    ).select(
        *keys,
        "subject",
        "_nb",
        F.floor(F.col("_pos") / F.lit(block_size)).cast("int").alias("_blk"),
        F.col("_e.item").alias("item"),
        F.col("_e.n").alias("n"),
    )
    pairs = block_pairs(rows, [*keys, "subject"], "item", ["n"], "_nb", "_blk")
    return pairs.select(*keys, "subject", "item_a", "item_b", (F.col("n_a") * F.col("n_b")).alias("n"))


def subject_item_pairs(sic: DataFrame, keys: tuple[str, ...] = (), block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``keys..., subject, item_a, item_b, n`` straight from pre-aggregated
    ``(subject, item, n)`` rows, without building basket arrays.

    Each subject's item count is joined back to its pre-aggregated rows, a
    join that adaptive execution splits for a heavy subject; its items are
    spread over ``ceil(k / block_size)`` blocks by item hash and
    paired cell by cell, so neither a heavy subject's items nor its pairs are
    ever gathered in one row or one task."""
    group = [*keys, "subject"]
    sizes = sic.groupBy(*group).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    rows = sic.join(sizes, group).withColumn("_nb", blocks_needed(F.col("_k"), block_size))
    rows = rows.withColumn("_blk", F.pmod(F.xxhash64("item"), F.col("_nb").cast("bigint")).cast("int"))
    pairs = block_pairs(rows, group, "item", ["n"], "_nb", "_blk")
    return pairs.select(*group, "item_a", "item_b", (F.col("n_a") * F.col("n_b")).alias("n"))


def pair_counts(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., item_a, item_b, n_ab``: summed pair counts over subjects."""
    return pairs.groupBy(*keys, "item_a", "item_b").agg(F.sum("n").alias("n_ab"))


def candidate_pairs(counts: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``item_a, item_b, n_a, n_b`` for every unordered pair of distinct items
    in ``counts``, co-occurring or not (k items give k(k-1)/2 rows).  Runs as
    a block-split equi-join, never a cross join."""
    k = counts.select(F.count(F.lit(1))).scalar()
    rows = counts.select(
        F.lit(0).alias("_g"),
        "item",
        "n",
        blocks_needed(k, block_size).alias("_nb"),
    ).withColumn("_blk", F.pmod(F.xxhash64("item"), F.col("_nb").cast("bigint")).cast("int"))
    return block_pairs(rows, ["_g"], "item", ["n"], "_nb", "_blk").select("item_a", "item_b", "n_a", "n_b")


def join_pair_counts(pairs: DataFrame, counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., item_a, item_b, n_a, n_b, n_ab``: co-occurring pairs with both
    item counts.  Pairs that never co-occur are absent."""
    ca = counts.select(*keys, F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    cb = counts.select(*keys, F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(ca, [*keys, "item_a"])
        .join(cb, [*keys, "item_b"])
        .select(*keys, "item_a", "item_b", "n_a", "n_b", "n_ab")
    )


def with_subject_total(df: DataFrame, subjects: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``_N``, the number of distinct subjects in ``subjects`` (per key)."""
    if not keys:
        return df.withColumn("_N", subjects.select(F.count_distinct("subject")).scalar())
    totals = subject_count(subjects, keys).withColumnRenamed("n_subjects", "_N")
    return df.join(totals, list(keys))


def rule_metrics(joined: DataFrame, total: Column | str = "_N", keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``support``, ``conf_a_b`` and ``conf_b_a`` as unrounded doubles."""
    total = F.col(total) if isinstance(total, str) else total
    n_ab = F.col("n_ab")
    return joined.select(
        *keys,
        "item_a",
        "item_b",
        "n_a",
        "n_b",
        "n_ab",
        (n_ab / total).alias("support"),
        (n_ab / F.col("n_a")).alias("conf_a_b"),
        (n_ab / F.col("n_b")).alias("conf_b_a"),
    )


def filter_strong_rules(rules: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Keeps rules whose support and both confidences are strictly above."""
    return rules.where(
        (F.col("support") > F.lit(min_support))
        & (F.col("conf_a_b") > F.lit(min_confidence))
        & (F.col("conf_b_a") > F.lit(min_confidence))
    )


def all_rule_metrics(
    tx: DataFrame,
    counting: str = "distinct",
    keys: tuple[str, ...] = (),
    prune_below_support: float | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Metrics for every co-occurring pair.  With ``prune_below_support`` (only
    valid in distinct mode), items at or below that support are dropped
    before pairing.

    Subject totals, item counts and baskets all derive from one
    pre-aggregated ``(subject, item, n)`` relation, checkpointed once, so
    the input is scanned and deduplicated a single time however many
    branches read it."""
    _check_counting(counting)
    sic = materialize(subject_item_counts(tx, counting, keys))
    counts = counts_from_subject_items(sic, counting, keys)
    if prune_below_support is not None:
        if counting != "distinct":
            raise ValueError("support pruning is only exact in distinct mode")
        counts = with_subject_total(counts, sic, keys)
        counts = counts.where(F.col("n") / F.col("_N") > F.lit(prune_below_support)).select(*keys, "item", "n")
        sic_used = sic.join(counts.select(*keys, "item"), [*keys, "item"], "left_semi")
    else:
        sic_used = sic
    pairs = pair_counts(subject_item_pairs(sic_used, keys, block_size), keys)
    joined = join_pair_counts(pairs, counts, keys)
    return rule_metrics(with_subject_total(joined, sic, keys), "_N", keys)


def mine_rules(
    tx: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    counting: str = "distinct",
    keys: tuple[str, ...] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Strong pairwise rules: support and both confidences strictly above."""
    prune = min_support if counting == "distinct" else None
    metrics = all_rule_metrics(tx, counting, keys, prune, block_size)
    return filter_strong_rules(metrics, min_support, min_confidence)
