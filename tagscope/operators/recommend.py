"""Recommendations of items that a subject doesn't have yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.pairs import pairs_within
from tagscope.session import stored

#: Chosen items in a task, which makes some thirty candidates of each.
ROWS_PER_TASK = 100_000


def associated_items(chosen: DataFrame, popularity: DataFrame, max_basket: int = 200, partners: int = 30, caution: float = 5.0) -> DataFrame:
    """``item, next_item, weight, share``: the items most often chosen together
    with each item, and the share of all subjects that have them.

    The weight is the share of the item's subjects that have the other one
    too, beyond what the other's own popularity explains; ``caution`` imagined
    subjects without it keep rare items from promising much.  Subjects with
    more than ``max_basket`` items have nearly everything, which says nothing
    about what belongs together, so pairs are learned from the others."""
    sizes = chosen.groupBy("subject").agg(F.count("*").alias("_size")).where(F.col("_size").between(2, max_basket))
    pairs = pairs_within(chosen.join(sizes.select("subject"), "subject", "left_semi"), ["subject"], "item", block_size=max_basket)
    both = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_both"))
    directions = [F.struct(F.col(x).alias("item"), F.col(y).alias("next_item"), "n_both") for x, y in (("item_a", "item_b"), ("item_b", "item_a"))]
    directed = both.select(F.explode(F.array(*directions)).alias("_pair")).select("_pair.*")
    counted = directed.join(popularity.select("item", "n"), "item").join(popularity.select(F.col("item").alias("next_item"), "share"), "next_item")
    weight = F.col("n_both") / (F.col("n") + F.lit(caution)) - F.col("share")
    best = Window.partitionBy("item").orderBy(F.desc("weight"), "next_item")
    found = counted.select("item", "next_item", weight.alias("weight"), "share").where("weight > 0")
    return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= partners).drop("_place")


def recommend_items(chosen: DataFrame, n: int = 10, **learning) -> DataFrame:
    """``subject, rank, item``: for every subject of ``chosen`` (``subject,
    item``) the ``n`` items it lacks that fit best with those it has, ranked
    from 1.

    An item's score is its popularity plus the weights of the subject's items
    that it goes with.  A subject with m items lacks ``n`` of the m + ``n``
    most popular ones, so that many are candidates besides the associated
    ones, and nobody gets fewer than ``n`` unless fewer are left.

    There are dozens of candidates per chosen item.  The chosen items are
    brought together by subject first, so candidates are made, summed and
    ranked where they are and never shuffled."""
    chosen = stored(chosen.where("subject is not null and item is not null").select("subject", "item").distinct(), "recommend")
    sizes = chosen.groupBy("subject").agg(F.count("*").alias("size"))
    subjects, largest, rows = sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    popularity = chosen.groupBy("item").agg(F.count("*").alias("n")).withColumn("share", F.col("n") / F.lit(max(subjects, 1)))
    popularity = stored(popularity, "recommend")

    def candidate(item: str, weight: Column, share: Column, owned: bool = False) -> Column:
        return F.struct(F.col(item).alias("item"), weight.alias("weight"), share.alias("share"), F.lit(owned).alias("owned"))

    none, share = F.lit(0.0), F.col("share")
    fitting = associated_items(chosen, popularity, **learning).groupBy("item")
    fitting = stored(fitting.agg(F.collect_list(candidate("next_item", F.col("weight"), share)).alias("fitting")), "recommend")

    # The list is never longer than the largest basket and n.  A subject's first item brings n + 1 of it, each other item one more.
    top = popularity.orderBy(F.desc("n"), "item").limit(largest + n).withColumn("place", F.row_number().over(Window.orderBy(F.desc("n"), "item")))
    top = top.groupBy(F.greatest(F.col("place") - n, F.lit(1)).alias("nth")).agg(F.collect_list(candidate("item", none, share)).alias("popular"))
    top = stored(top, "recommend")

    nth = F.row_number().over(Window.partitionBy("subject").orderBy("item"))
    dealt = chosen.repartition(rows // ROWS_PER_TASK + 1, "subject").withColumn("nth", nth)
    brought = dealt.join(fitting, "item", "left").join(top, "nth", "left")
    lists = F.array(F.array(candidate("item", none, none, owned=True)), "fitting", "popular")
    candidates = brought.select("subject", F.inline(F.flatten(F.array_compact(lists)))).groupBy("subject", "item")
    lacking = candidates.agg(F.sum("weight").alias("weight"), F.max("share").alias("share"), F.max("owned").alias("owned")).where("not owned")
    best = Window.partitionBy("subject").orderBy((F.col("weight") + share).desc(), "item")
    return lacking.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("subject", "rank", "item")
