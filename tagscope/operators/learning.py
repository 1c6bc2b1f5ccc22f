"""Learned representations of addresses and tags with Spark MLlib.

``cluster_profiles`` runs k-means on hashed binary tag vectors of address
profiles (no vocabulary is gathered on the driver).  ``cooccurrence_embeddings``
factorises the tag co-occurrence matrix (positive pointwise mutual
information of pair counts, both orientations) with alternating least
squares, giving one dense vector per tag whose dot products approximate how
strongly two tags co-occur.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.session import stored

HASHED_FEATURES = 1 << 14


def cluster_profiles(tag_sets: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20, features: int = HASHED_FEATURES) -> DataFrame:
    """``ipid, cluster, cluster_size`` from k-means on L2-normalised binary
    tag vectors, so clusters group addresses by cosine similarity.

    Tags are hashed to ``features`` places; choose several times as many as
    there are tags, or unrelated tags share a place."""
    tf = HashingTF(inputCol="tags", outputCol="_raw", numFeatures=features, binary=True)
    vec = Normalizer(inputCol="_raw", outputCol="features", p=2.0).transform(tf.transform(tag_sets))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("ipid", F.col("cluster").cast("int").alias("cluster"), "n_tags")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").select("ipid", "cluster", "cluster_size", "n_tags")


def dense_ids(items: DataFrame, col: str = "item") -> DataFrame:
    """``<col>, _ix``: a dense integer id per distinct value, assigned by a
    distributed zip-with-index (no single task sees every value).  Values
    and ids are stored, so that every later job sees the same ids."""
    distinct = stored(items.select(col).distinct(), "dense_ids")
    return stored(distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))).toDF(f"{col} string, _ix int"), "dense_ids")


def cooccurrence_embeddings(
    pair_counts: DataFrame, item_counts: DataFrame, n_subjects: Column, rank: int = 16, seed: int = 11, max_iter: int = 15
) -> DataFrame:
    """``item, embedding`` from ALS on the PPMI matrix of co-occurrences.

    ``pair_counts`` holds ``item_a, item_b, n_ab``; ``item_counts`` holds
    ``item, n``; ``n_subjects`` is a scalar Column."""
    ca = item_counts.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    cb = item_counts.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    pmi = F.log((F.col("n_ab") * n_subjects) / (F.col("n_a") * F.col("n_b")))
    cells = pair_counts.join(ca, "item_a").join(cb, "item_b").select("item_a", "item_b", pmi.alias("w")).where(F.col("w") > 0)
    sym = cells.unionByName(cells.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "w"))
    ids = dense_ids(item_counts)
    ia = ids.select(F.col("item").alias("item_a"), F.col("_ix").alias("u"))
    ib = ids.select(F.col("item").alias("item_b"), F.col("_ix").alias("v"))
    ratings = sym.join(ia, "item_a").join(ib, "item_b").select("u", "v", "w")
    als = ALS(rank=rank, maxIter=max_iter, regParam=0.05, userCol="u", itemCol="v", ratingCol="w", seed=seed)
    model = als.fit(ratings)
    return model.userFactors.join(ids, F.col("id") == F.col("_ix")).select("item", F.col("features").alias("embedding"))
