"""Rule-mining jobs over the observation table and the generic
subject/item table.

Tag transactions are the ``(ipid, tagid)`` pairs of rows whose ``dt``
normalises to the day; values are used as stored (addresses are not
validated, tags neither trimmed nor case-folded).  Multi-day jobs mine every
day in one pass with the day as a leading grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagscope.functions.days import check_day_text, may_normalize_between, normalize_day
from tagscope.operators import rules as R
from tagscope.operators.names import merged_names, with_merged_names
from tagscope.operators.recommend import recommend_items
from tagscope.session import stored
from tagscope.sinks.tables import read_days, replace_days, replace_table
from tagscope.sources.slices import slice_normalized_day
from tagscope.sources.tables import observations, subject_items

# Default day of the rule-mining jobs; every job takes its own ``day``.
DEFAULT_RULES_DAY = "2020-06-01"
DEFAULT_RANGE_START = "2020-05-25"
DEFAULT_RANGE_END = "2020-06-10"
# Rules of many days, one partition per day.
DAILY_RULE_SCHEMA = (
    "day DATE, item_a STRING, item_b STRING, n_a BIGINT, n_b BIGINT, n_ab BIGINT, support DOUBLE, conf_a_b DOUBLE, conf_b_a DOUBLE"
)


def tag_transactions(obs: DataFrame, day: str) -> DataFrame:
    """``subject, item`` = ``ipid, tagid`` of the rows of ``day`` (normalised)."""
    return R.project_transactions(slice_normalized_day(obs, day), "ipid", "tagid")


def tag_transactions_by_day(obs: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """``day, subject, item`` for every normalised day in ``[start, end]``."""
    if start and end:
        obs = obs.where(may_normalize_between("dt", check_day_text(start), check_day_text(end)))
    df = obs.withColumn("day", normalize_day("dt")).where(F.col("day").isNotNull())
    if start:
        df = df.where(F.col("day") >= F.lit(check_day_text(start)).cast("date"))
    if end:
        df = df.where(F.col("day") <= F.lit(check_day_text(end)).cast("date"))
    return R.project_transactions(df, "ipid", "tagid", keys=("day",))


def item_transactions(spark: SparkSession, root: str) -> DataFrame:
    """``subject, item`` from the subject/item table, text as stored."""
    return R.project_transactions(subject_items(spark, root), "subject", "item")


def association_rules(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_RULES_DAY,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    counting: str = "distinct",
    output: str | None = None,
) -> DataFrame:
    """Strong tag pairs of ``day``.  With ``output``, also writes the rules to
    a table partitioned by day, replacing that day only."""
    tx = tag_transactions(observations(spark, root), day)
    rules = R.mine_rules(tx, min_support, min_confidence, counting)
    if output:
        return replace_days(rules.withColumn("day", F.lit(check_day_text(day)).cast("date")), output, "day", [day]).drop("day")
    return rules


def association_rules_rows(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """Strong tag pairs with literal row counting."""
    return association_rules(spark, root, day, counting="rows")


def merged_item_names(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The spellings of each item and the name they are merged under.  With
    ``output``, also writes the subject/item table with the merged names,
    which rule mining can then read."""
    rows = subject_items(spark, root)
    if not output:
        return merged_names(rows)
    names = stored(merged_names(rows), "merged_names")
    replace_table(with_merged_names(rows, names), output)
    return names


def item_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` items to recommend to each subject, learned from what all
    subjects chose.  Spellings of one item count as that item."""
    rows = subject_items(spark, root)
    return recommend_items(with_merged_names(rows, stored(merged_names(rows), "merged_names")), n)


def association_rules_items(
    spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.5, counting: str = "distinct"
) -> DataFrame:
    """Strong item pairs of the subject/item table."""
    return R.mine_rules(item_transactions(spark, root), min_support, min_confidence, counting)


def association_rules_items_rows(spark: SparkSession, root: str) -> DataFrame:
    """Strong item pairs of the subject/item table with literal row counting."""
    return association_rules_items(spark, root, counting="rows")


def rule_metrics(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, counting: str = "distinct") -> DataFrame:
    """Support and both confidences of every co-occurring tag pair of ``day``."""
    return R.all_rule_metrics(tag_transactions(observations(spark, root), day), counting)


def rule_metrics_rows(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """Support and both confidences of every co-occurring tag pair of ``day``
    under literal row counting, to set beside ``rule_metrics`` and see which
    pairs repeated deliveries inflate."""
    return rule_metrics(spark, root, day, counting="rows")


def association_rules_lift(
    spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Strong tag pairs of ``day`` with their lift, ``n_ab * N / (n_a * n_b)``:
    above 1 the two tags co-occur more often than independent tags would."""
    tx = tag_transactions(observations(spark, root), day)
    rules = R.mine_rules(tx, min_support, min_confidence)
    n_total = F.col("n_ab") / F.col("support")
    lift = F.col("n_ab") * n_total / (F.col("n_a") * F.col("n_b"))
    return rules.select(*R.RULE_COLUMNS, lift.alias("lift"))


def association_rules_by_day(
    spark: SparkSession,
    root: str,
    start: str | None = DEFAULT_RANGE_START,
    end: str | None = DEFAULT_RANGE_END,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Strong tag pairs of every day in ``[start, end]``, counted within each
    day, in one pass.  With ``output``, writes one partition per day and
    resumes after a stop (see ``backfill_rules_by_day``)."""
    if output:
        backfill_rules_by_day(spark, root, output, start, end, min_support=min_support, min_confidence=min_confidence)
        return read_days(spark, output, StructType.fromDDL(DAILY_RULE_SCHEMA), "day", start, end)
    tx = tag_transactions_by_day(observations(spark, root), start, end)
    return R.mine_rules(tx, min_support, min_confidence, "distinct", keys=("day",))


def backfill_rules_by_day(
    spark: SparkSession,
    root: str,
    output: str,
    start: str,
    end: str,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    days_per_job: int = 7,
) -> list[str]:
    """Writes the strong rules of every day in ``[start, end]`` to ``output``,
    one partition per day, and returns the days written by this call.

    Days already recorded in ``<output>/_progress`` are kept; the rest are
    mined up to ``days_per_job`` at a time in one pass each, their partitions
    replaced and then recorded as done.  A day without strong pairs gets an
    empty partition."""
    from tagscope.functions.days import day_range
    from tagscope.sinks.progress import completed_keys, mark_completed

    progress = f"{output.rstrip('/')}/_progress"
    done = completed_keys(spark, progress)
    pending = [d for d in day_range(start, end) if d not in done]
    obs = observations(spark, root)
    written: list[str] = []
    for i in range(0, len(pending), max(1, days_per_job)):
        chunk = pending[i : i + days_per_job]
        tx = tag_transactions_by_day(obs, chunk[0], chunk[-1])
        tx = tx.where(F.col("day").isin([F.lit(d).cast("date") for d in chunk]))
        rules = R.mine_rules(tx, min_support, min_confidence, "distinct", keys=("day",))
        replace_days(rules, output, "day", chunk)
        mark_completed(spark, progress, chunk)
        written.extend(chunk)
    return written


def item_counts(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, counting: str = "distinct") -> DataFrame:
    """Subjects (or rows) carrying each tag on ``day``."""
    return R.item_counts(tag_transactions(observations(spark, root), day), counting)


def subject_count(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """One row: distinct addresses with a tag on ``day``."""
    return R.subject_count(tag_transactions(observations(spark, root), day))


def pair_counts(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, counting: str = "distinct") -> DataFrame:
    """Co-occurrence counts of every tag pair on ``day``."""
    tx = tag_transactions(observations(spark, root), day)
    return R.pair_counts(R.subject_item_pairs(R.subject_item_counts(tx, counting)))


def candidate_pairs(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY) -> DataFrame:
    """Every unordered pair of tags seen on ``day`` with both counts."""
    return R.candidate_pairs(R.item_counts(tag_transactions(observations(spark, root), day)))


def joined_pair_counts(spark: SparkSession, root: str, day: str = DEFAULT_RULES_DAY, counting: str = "distinct") -> DataFrame:
    """Co-occurring tag pairs of ``day`` with both tags' counts."""
    tx = tag_transactions(observations(spark, root), day)
    pairs = R.pair_counts(R.subject_item_pairs(R.subject_item_counts(tx, counting)))
    return R.join_pair_counts(pairs, R.item_counts(tx, counting))


def subject_baskets(spark: SparkSession, root: str, counting: str = "distinct") -> DataFrame:
    """Each subject's distinct items with their multiplicity."""
    return R.baskets(item_transactions(spark, root), counting)


def basket_pairs(spark: SparkSession, root: str, counting: str = "rows") -> DataFrame:
    """Every item pair of every subject's basket, with multiplicity products."""
    return R.subject_item_pairs(R.subject_item_counts(item_transactions(spark, root), counting))


# DuckDB SQL stating rule_metrics for the default day (distinct counting).
_TAG_TX_SQL = r"""
WITH src AS (
  SELECT ipid, tagid, regexp_extract(dt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$', ['y', 'm', 'd']) AS p
  FROM profile_tag_ip
), tx AS (
  SELECT DISTINCT ipid AS subject, tagid AS item FROM src
  WHERE p.y <> '' AND TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) = DATE '2020-06-01'
    AND ipid IS NOT NULL AND tagid IS NOT NULL
)"""

RULE_METRICS_SQL = _TAG_TX_SQL + r""", n AS (SELECT COUNT(DISTINCT subject) AS n FROM tx),
ic AS (SELECT item, COUNT(*) AS c FROM tx GROUP BY item),
pc AS (SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n_ab
       FROM tx a JOIN tx b ON a.subject = b.subject AND a.item > b.item GROUP BY 1, 2)
SELECT pc.item_a, pc.item_b, ia.c AS n_a, ib.c AS n_b, pc.n_ab,
       pc.n_ab / n.n AS support, pc.n_ab / ia.c AS conf_a_b, pc.n_ab / ib.c AS conf_b_a
FROM pc JOIN ic ia ON pc.item_a = ia.item JOIN ic ib ON pc.item_b = ib.item, n
"""

ASSOCIATION_RULES_SQL = (
    "SELECT * FROM (" + RULE_METRICS_SQL + ") r WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5"
)

# DuckDB SQL stating association_rules_lift for the default day.
ASSOCIATION_RULES_LIFT_SQL = (
    "SELECT *, n_ab * (n_ab / support) / (n_a * n_b) AS lift FROM (" + ASSOCIATION_RULES_SQL + ") s"
)

# DuckDB SQL stating association_rules_items_rows: literal row counting.
ASSOCIATION_RULES_ITEMS_ROWS_SQL = r"""
WITH tx AS (SELECT subject, item FROM subject_items WHERE subject IS NOT NULL AND item IS NOT NULL),
m AS (SELECT subject, item, COUNT(*) AS k FROM tx GROUP BY 1, 2),
n AS (SELECT COUNT(DISTINCT subject) AS n FROM tx),
ic AS (SELECT item, COUNT(*) AS c FROM tx GROUP BY item),
pc AS (SELECT a.item AS item_a, b.item AS item_b, SUM(a.k * b.k) AS n_ab
       FROM m a JOIN m b ON a.subject = b.subject AND a.item > b.item GROUP BY 1, 2)
SELECT * FROM (
  SELECT pc.item_a, pc.item_b, ia.c AS n_a, ib.c AS n_b, CAST(pc.n_ab AS BIGINT) AS n_ab,
         pc.n_ab / n.n AS support, pc.n_ab / ia.c AS conf_a_b, pc.n_ab / ib.c AS conf_b_a
  FROM pc JOIN ic ia ON pc.item_a = ia.item JOIN ic ib ON pc.item_b = ib.item, n
) r WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5
"""
