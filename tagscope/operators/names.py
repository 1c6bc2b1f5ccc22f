"""Different spellings of one name, merged.

Two spellings name the same thing when they are a canonical caseless match
as Unicode defines it, white space at both ends aside.  Spark has no full
case folding, so the distinct spellings alone pass through Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def name_key(name: str) -> str:
    """The same text for all spellings of one name."""
    folded = unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def merged_names(transactions: DataFrame) -> DataFrame:
    """One row per distinct ``item`` of ``subject, item`` rows: ``item, name,
    n_subjects``.

    ``n_subjects`` counts the subjects with exactly this spelling; ``name`` is
    the spelling of the same item that most subjects have, the least one on a
    tie."""

    def keys(names: pd.Series) -> pd.Series:
        return names.map(name_key)

    pairs = transactions.where(F.col("item").isNotNull()).select("subject", "item").distinct()
    items = pairs.groupBy("item").agg(F.count("subject").alias("n_subjects"))
    items = items.withColumn("_key", F.pandas_udf(keys, "string")("item"))
    names = items.groupBy("_key").agg(F.min_by("item", F.struct(-F.col("n_subjects"), "item")).alias("name"))
    return items.join(names, "_key").select("item", "name", "n_subjects")


def with_merged_names(transactions: DataFrame, names: DataFrame) -> DataFrame:
    """``transactions`` with each ``item`` replaced by its name; all rows stay."""
    known = names.select(F.col("item").alias("_item"), "name")
    named = transactions.join(known, F.col("item") == F.col("_item"), "left")
    return named.withColumn("item", F.col("name")).select(transactions.columns)
