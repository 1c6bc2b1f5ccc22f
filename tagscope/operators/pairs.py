"""Skew-safe generation of all unordered item pairs within groups.

Pairing the items of a group is quadratic in the group's size.  A plain
self-join on the group key sends a whole group to one task, so one heavy
account or one popular day would produce all of its pairs in a single task.
Here each group's items are split into blocks of at most ``block_size``
items.  Every pair then belongs to exactly one ``(block_lo, block_hi)`` cell,
and the self-join is an equi-join on ``(group, block_lo, block_hi)``: a cell
holds at most ``block_size`` items per side, so no task ever handles more
than ``block_size**2`` candidate pairs, however large the group.  Small
groups are a single cell, which is the ordinary self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items per block; a cell of the pair grid yields at most this squared.
DEFAULT_BLOCK_SIZE = 256


def blocks_needed(group_size: Column, block_size: int = DEFAULT_BLOCK_SIZE) -> Column:
    """How many blocks a group of ``group_size`` items is split into."""
    return F.greatest(F.lit(1), F.ceil(group_size / F.lit(block_size)).cast("int"))


def block_pairs(
    rows: DataFrame,
    group_cols: tuple[str, ...] | list[str],
    item_col: str,
    payload_cols: tuple[str, ...] | list[str],
    n_blocks_col: str,
    block_col: str,
    ordered: bool = True,
) -> DataFrame:
    """All unordered pairs of distinct items within each group.

    ``rows`` holds one row per (group, item) with the item's block number in
    ``block_col`` (0 <= block < ``n_blocks_col``, the group's block count).
    Returns ``group..., item_a, item_b, <payload>_a..., <payload>_b...`` with
    ``item_a`` the greater item by code point and each payload attached to
    its own item.  Without ``ordered``, either item of a pair can be
    ``item_a``, which makes conditions on the payload cheaper.
    """
    g = list(group_cols)
    blk, nb = F.col(block_col), F.col(n_blocks_col)
    base = rows.select(*g, F.col(item_col).alias("_item"), *[F.col(p) for p in payload_cols], blk.alias("_blk"), nb.alias("_nb"))
    # Left side: an item in block b serves the cells (b, h) for h >= b.
    left = base.select(
        *g,
        F.col("_blk").alias("_lo"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_hi"),
        F.col("_item").alias("_i1"),
        *[F.col(p).alias(f"_1{p}") for p in payload_cols],
    )
    # Right side: an item in block b serves the cells (l, b) for l <= b.
    right = base.select(
        *g,
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"),
        F.col("_blk").alias("_hi"),
        F.col("_item").alias("_i2"),
        *[F.col(p).alias(f"_2{p}") for p in payload_cols],
    )
    joined = left.join(right, [*g, "_lo", "_hi"]).where(
        (F.col("_lo") < F.col("_hi")) | (F.col("_i1") > F.col("_i2"))
    )
    if not ordered:
        sides = [F.col(f"_{i}{p}").alias(f"{p}_{side}") for i, side in ((1, "a"), (2, "b")) for p in payload_cols]
        return joined.select(*g, F.col("_i1").alias("item_a"), F.col("_i2").alias("item_b"), *sides)
    first = F.col("_i1") > F.col("_i2")
    out = [*g, F.greatest("_i1", "_i2").alias("item_a"), F.least("_i1", "_i2").alias("item_b")]
    for p in payload_cols:
        out.append(F.when(first, F.col(f"_1{p}")).otherwise(F.col(f"_2{p}")).alias(f"{p}_a"))
    for p in payload_cols:
        out.append(F.when(first, F.col(f"_2{p}")).otherwise(F.col(f"_1{p}")).alias(f"{p}_b"))
    return joined.select(*out)


def pairs_within(
    rows: DataFrame,
    group_cols: tuple[str, ...] | list[str],
    item_col: str,
    payload_cols: tuple[str, ...] | list[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    ordered: bool = True,
) -> DataFrame:
    """``block_pairs`` for rows that carry no blocks yet: one row per (group,
    item), with groups of any size.  Sizes are counted and joined back, a
    join that adaptive execution splits for a heavy group."""
    g = list(group_cols)
    sizes = rows.groupBy(*g).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    dealt = rows.join(sizes, g).withColumn("_nb", blocks_needed(F.col("_k"), block_size))
    dealt = dealt.withColumn("_blk", F.pmod(F.xxhash64(item_col), F.col("_nb").cast("bigint")).cast("int"))
    return block_pairs(dealt, g, item_col, payload_cols, "_nb", "_blk", ordered)
