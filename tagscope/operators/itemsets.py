"""Frequent itemsets of any size.

Uses Spark MLlib's parallel FP-growth, which partitions the conditional
pattern bases by item group, so no task sees the whole database.  FP-growth
keeps sets with ``count >= ceil(min_support * N)``; the result is then
filtered to the strict rule ``count / N > min_support`` used throughout.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(tx: DataFrame, min_support: float = 0.01, num_partitions: int | None = None) -> DataFrame:
    """``items, size, n, support`` for every non-empty set of distinct items
    carried together by more than ``min_support`` of the subjects.

    ``tx`` holds ``subject, item`` rows (repeats allowed, NULLs dropped)."""
    baskets = (
        tx.where(F.col("subject").isNotNull() & F.col("item").isNotNull())
        .groupBy("subject")
        .agg(F.collect_set("item").alias("items"))
    )
    total = tx.where(F.col("subject").isNotNull() & F.col("item").isNotNull()).select(F.count_distinct("subject")).scalar()
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    sets = fp.fit(baskets).freqItemsets
    return (
        sets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n"))
        .withColumn("support", F.col("n") / total)
        .where(F.col("support") > F.lit(min_support))
        .select("items", F.size("items").alias("size"), "n", "support")
    )
