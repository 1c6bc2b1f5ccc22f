"""Mixing text sources to target weights.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are) and normalised.  The exponent is
bisected until the weights reach a target entropy, or until no source is
repeated more than allowed.  A source's weight and the budget give the
number of passes over it; whole passes take every document, the last one
takes whole blocks of a random permutation until the budget is spent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.words import packed, whole
from tagscope.session import stored

#: Blocks that the documents of a source are dealt to; a source's last pass ends within half a block of its budget.
BLOCKS = 256


#: Bytes that a token of a byte-level vocabulary stands for, about.
TOKEN_BYTES = 4


def token_count(text: Column) -> Column:
    """The number of tokens of a text, estimated from its bytes: scripts
    without spaces count like others, and no vocabulary is needed."""
    return F.ceil(F.octet_length(text) / TOKEN_BYTES)


@dataclass(frozen=True)
class Weights:
    """The exponent found, the sum of shares raised to it, and the budget in tokens."""

    exponent: float
    total: float
    budget: float
    tokens: float


def _measures(sources: DataFrame, tokens: float, exponents: list[float]) -> list[tuple[float, float, float, float]]:
    """Per exponent, in one pass: the sum of powers, that sum weighted by the
    log share, and the greatest and least ratio of power to share."""
    share = F.col("tokens") / F.lit(tokens)
    columns = []
    for i, x in enumerate(exponents):
        power, ratio = F.pow(share, F.lit(x)), F.pow(share, F.lit(x - 1))
        columns += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log(share)).alias(f"m{i}"), F.max(ratio).alias(f"hi{i}"), F.min(ratio).alias(f"lo{i}")]
    r = sources.agg(*columns).first()
    return [(r[f"z{i}"], r[f"m{i}"], r[f"hi{i}"], r[f"lo{i}"]) for i in range(len(exponents))]


def find_weights(sources: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, budget: float | None = None, cuts: int = 15) -> Weights | None:
    """Bisects the exponent for ``sources`` (``source, tokens``).

    ``target_entropy`` (in nats) is met as closely as exponents from 0 to 1
    allow; otherwise the least exponent is taken at which no source is
    passed more than ``max_repeats`` times.  Without a ``budget``, it is the
    least that passes every source at least once.  Each step evaluates
    ``cuts`` exponents in one aggregation, which cuts the interval to a
    sixteenth.  None if there are no tokens."""
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    tokens = sources.agg(F.sum("tokens")).first()[0]
    if not tokens:
        return None

    def fits(x: float, z: float, m: float, hi: float, lo: float) -> bool:
        """Whether an exponent is large enough."""
        if target_entropy is not None:
            return math.log(z) - x * m / z <= target_entropy
        return (hi / lo if budget is None else hi / z * budget / tokens) <= max_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    ends = _measures(sources, tokens, [low, high])
    if fits(low, *ends[0]):
        high = low
    elif max_repeats is not None and not fits(high, *ends[1]):
        raise ValueError(f"a budget of {budget:.0f} tokens repeats some source more than {max_repeats} times at any weights")
    while high - low > 1e-9:
        tried = [low + (high - low) * (i + 1) / (cuts + 1) for i in range(cuts)]
        enough = [fits(x, *m) for x, m in zip(tried, _measures(sources, tokens, tried))]
        first = enough.index(True) if True in enough else cuts
        low, high = ([low] + tried)[first], (tried + [high])[first]
    z, _, _, lo = _measures(sources, tokens, [high])[0]
    return Weights(high, z, tokens * z / lo if budget is None else budget, tokens)


def _block(seed: int, doc_id: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def block_passes(docs: DataFrame, seed: int = 0, tokens: Column | None = None, **target) -> DataFrame:
    """``source, block, passes``: how often each block of each source is used.
    ``tokens`` gives the number of tokens of a row if it is known already."""
    tokens = token_count(whole("text")) if tokens is None else tokens
    blocks = stored(docs.groupBy("source", _block(seed).alias("block")).agg(F.sum(tokens).alias("tokens")), "mixing")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    found = find_weights(stored(sources, "mixing"), **target)
    if found is None:
        return blocks.select("source", "block", F.lit(1).alias("passes"))
    # A table of at most BLOCKS rows per source.
    own = Window.partitionBy("source")
    of_source = F.sum("tokens").over(own)
    rate = F.when(of_source > 0, F.lit(found.budget / found.total / found.tokens) * F.pow(of_source / F.lit(found.tokens), F.lit(found.exponent - 1))).otherwise(1.0)
    b = blocks.withColumn("all", of_source).withColumn("rate", F.round(rate, 9)).withColumn("whole", F.floor("rate").cast("int"))
    order = own.orderBy(F.xxhash64("block", F.lit(seed), "whole"), "block")
    before = F.sum("tokens").over(order) - F.col("tokens") / 2
    last = (before <= (F.col("rate") - F.col("whole")) * F.col("all")).cast("int")
    return b.withColumn("last", F.when(F.col("rate") > F.col("whole"), last).otherwise(0)).select("source", "block", (F.col("whole") + F.col("last")).alias("passes"))


def _uses(docs: DataFrame, seed: int, target: dict) -> DataFrame:
    """One row per use of a document: ``row`` with all its columns, and the
    three sort keys of the training order."""
    passes = stored(block_passes(docs, seed, **target), "mixing").select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("passes").alias("_passes"))
    used = packed(docs).join(passes, F.col("row.source").eqNullSafe(F.col("_source")) & (_block(seed, "row.doc_id") == F.col("_block"))).where("_passes > 0")
    used = used.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
    return used.select(
        "row", "_pass",
        F.xxhash64("_source", "_block", F.lit(seed), "_pass").alias("_block_order"),
        F.xxhash64("row.doc_id", F.lit(seed), "_pass").alias("_order"),
    )


def mix_sources(docs: DataFrame, seed: int = 0, **target) -> DataFrame:
    """``docs`` with one row per use of a document, and the columns ``pass``
    (from 0), ``block_order`` and ``order``: sorting by these three gives the
    training order, in which blocks of all sources alternate at random.

    ``target`` is ``max_repeats`` or ``target_entropy``, perhaps ``budget`` in
    tokens (see ``find_weights``), and perhaps ``tokens``, the column
    expression that counts them.  Documents without a source
    form a source of their own; a source without any token is used once.
    Columns of these names in ``docs`` are replaced."""
    used = _uses(docs.drop("pass", "block_order", "order"), seed, target)
    return used.select("row.*", *(F.col(f"_{c}").alias(c) for c in ("pass", "block_order", "order")))


def in_training_order(docs: DataFrame, seed: int = 0, **target) -> DataFrame:
    """The rows of ``mix_sources`` sorted into training order, with exactly
    the columns of ``docs``, whatever their names."""
    return _uses(docs, seed, target).orderBy("_pass", "_block_order", "_order").select("row.*")
