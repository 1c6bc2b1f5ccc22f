"""Scoring jobs: score public addresses per day and report on the scores.

The flagship ``ip_scores`` keeps one day by exact ``dt`` match (which prunes
a ``dt``-partitioned table), drops malformed and private addresses before any
shuffle, looks tags up in the broadcast points table and builds each
address's profile, score, brace tag list and tag->points map in a single
aggregation keyed by address.  Multi-day jobs score every day in one pass by
adding the day to the grouping key instead of looping over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.functions.days import arrived_before_cutoff, check_day_text, is_exact_day_text
from tagscope.operators.scoring import (
    corrected_scores,
    lookup_tag_points,
    network_totals,
    score_observations,
    score_sums,
    score_totals,
    tag_points_map,
)
from tagscope.operators.profiles import tag_list_texts, usable_entries
from tagscope.session import stored
from tagscope.sinks.tables import read_days, replace_days, upsert_rows
from tagscope.sources.slices import slice_day
from tagscope.sources.tables import observations, points

# Default day of the scoring jobs; every job takes its own ``day``.
DEFAULT_SCORING_DAY = "2020-06-07"
# The span of the daily backfill reports; ``None`` for either end is unbounded.
DEFAULT_RANGE_START = "2020-05-25"
DEFAULT_RANGE_END = "2020-06-10"


def score_day(obs: DataFrame, pts: DataFrame, day: str, *, min_entries: int = 5, ip_policy: str = "rfc1918") -> DataFrame:
    """``ip, score, tag_time, tag_list, tag_points`` for one day."""
    day = check_day_text(day)
    scored = score_observations(slice_day(obs, day), pts, min_entries=min_entries, ip_policy=ip_policy)
    return scored.select("ip", "score", F.lit(day).alias("tag_time"), "tag_list", "tag_points")


def ip_scores(
    spark: SparkSession,
    root: str,
    day: str = DEFAULT_SCORING_DAY,
    min_entries: int = 5,
    ip_policy: str = "rfc1918",
    output: str | None = None,
) -> DataFrame:
    """Scores every public address with at least ``min_entries`` entries on
    ``day``.  With ``output``, also writes the table partitioned by
    ``tag_time``, replacing only that day."""
    df = score_day(observations(spark, root), points(spark, root), day, min_entries=min_entries, ip_policy=ip_policy)
    if output:
        return replace_days(df, output, "tag_time", [day])
    return df


def ip_scores_legacy(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """``ip_scores`` under the legacy address test, which excludes
    only the interior of 10/8."""
    return ip_scores(spark, root, day, ip_policy="legacy")


def tag_points_lookup(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Every observation of ``day`` with a tag, with its tag's points (0 when
    unknown); repeats kept."""
    obs = slice_day(observations(spark, root), day).where(F.col("tagid").isNotNull())
    return lookup_tag_points(obs.select("ipid", "tagid", "tagweight", "dt"), points(spark, root))


def ip_score_sums(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Per address: entries and summed points on ``day``, with no address
    filter and no gate."""
    obs = usable_entries(slice_day(observations(spark, root), day))
    return score_sums(lookup_tag_points(obs.select("ipid", "tagid", "tagweight"), points(spark, root)))


def ip_tag_points_map(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Per address: a map from each trimmed tag it carries to its points."""
    obs = usable_entries(slice_day(observations(spark, root), day))
    return tag_points_map(lookup_tag_points(obs.select("ipid", "tagid"), points(spark, root)))


def tag_list_render(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """Per address: its day profile as ``{t1:w1, t2:w2}`` brace text."""
    return tag_list_texts(slice_day(observations(spark, root), day))


# DuckDB SQL that states what ip_scores returns for the default day.
IP_SCORES_SQL = r"""
WITH e AS (
  SELECT DISTINCT ipid, tagid, tagweight FROM profile_tag_ip
  WHERE dt = '2020-06-07' AND tagid IS NOT NULL
    AND regexp_full_match(ipid, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
), o AS (
  SELECT *, CAST(split_part(ipid, '.', 1) AS BIGINT) AS o1, CAST(split_part(ipid, '.', 2) AS BIGINT) AS o2,
         CAST(split_part(ipid, '.', 3) AS BIGINT) AS o3, CAST(split_part(ipid, '.', 4) AS BIGINT) AS o4
  FROM e
), n AS (
  SELECT *, o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS num FROM o
  WHERE o1 <= 255 AND o2 <= 255 AND o3 <= 255 AND o4 <= 255
), p AS (
  SELECT n.ipid, n.tagid, n.tagweight, COALESCE(t.points, 0) AS points
  FROM n LEFT JOIN tag_points t ON trim(n.tagid) = t.tagid
  WHERE NOT (num BETWEEN 167772160 AND 184549375 OR num BETWEEN 2886729728 AND 2887778303
             OR num BETWEEN 3232235520 AND 3232301055)
), tp AS (
  SELECT ipid, map_from_entries(list({'k': k, 'v': v} ORDER BY k)) AS tag_points
  FROM (SELECT DISTINCT ipid, trim(tagid) AS k, points AS v FROM p) GROUP BY ipid
)
SELECT p.ipid AS ip, CAST(SUM(points) AS BIGINT) AS score, '2020-06-07' AS tag_time,
       '{' || string_agg(CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END, ', '
                         ORDER BY CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END) || '}' AS tag_list,
       any_value(tp.tag_points) AS tag_points
FROM p JOIN tp ON p.ipid = tp.ipid
GROUP BY p.ipid HAVING COUNT(*) >= 5
"""


def _exact_days(obs: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ``dt`` is written exactly ``yyyy-MM-dd`` within ``[start, end]``."""
    rows = obs.where(is_exact_day_text("dt"))
    if start:
        rows = rows.where(F.col("dt") >= F.lit(check_day_text(start)))
    if end:
        rows = rows.where(F.col("dt") <= F.lit(check_day_text(end)))
    return rows


def score_days(
    obs: DataFrame,
    pts: DataFrame,
    start: str | None = DEFAULT_RANGE_START,
    end: str | None = DEFAULT_RANGE_END,
    days: list[str] | None = None,
    *,
    min_entries: int = 5,
    ip_policy: str = "rfc1918",
) -> DataFrame:
    """``tag_time, ip, score, tag_list, tag_points`` for every day whose ``dt``
    is written exactly ``yyyy-MM-dd`` within ``[start, end]`` (or in
    ``days``).  One aggregation keyed by ``(dt, ip)``; entries never carry
    over between days."""
    rows = _exact_days(obs, start, end)
    if days is not None:
        rows = rows.where(F.col("dt").isin([check_day_text(d) for d in days]))
    scored = score_observations(rows, pts, min_entries=min_entries, ip_policy=ip_policy, group_keys=("dt",))
    return scored.select(F.col("dt").alias("tag_time"), "ip", "score", "tag_list", "tag_points")


def daily_ip_scores_backfill(
    spark: SparkSession,
    root: str,
    start: str = DEFAULT_RANGE_START,
    end: str = DEFAULT_RANGE_END,
    output: str | None = None,
    days_per_job: int = 7,
) -> DataFrame:
    """Scores of every day in ``[start, end]``.  With ``output``, writes one
    partition per ``tag_time`` and resumes after a stop: see
    ``backfill_ip_scores``."""
    scores = score_days(observations(spark, root), points(spark, root), start, end)
    if output:
        backfill_ip_scores(spark, root, output, start, end, days_per_job=days_per_job)
        return read_days(spark, output, scores.schema, "tag_time", start, end)
    return scores


def backfill_ip_scores(
    spark: SparkSession,
    root: str,
    output: str,
    start: str,
    end: str,
    *,
    days_per_job: int = 7,
    min_entries: int = 5,
) -> list[str]:
    """Writes the scores of every day in ``[start, end]`` to ``output``, one
    partition per ``tag_time``, and returns the days written by this call.

    Completed days are recorded in ``<output>/_progress`` after their
    partitions commit, so a rerun skips them and redoes the rest.  Each job
    scores up to ``days_per_job`` days in one pass and replaces exactly those
    partitions, so a partially written day is replaced, never appended to.
    A day with no qualifying address gets an empty partition.
    """
    from tagscope.functions.days import day_range
    from tagscope.sinks.progress import completed_keys, mark_completed

    progress = f"{output.rstrip('/')}/_progress"
    done = completed_keys(spark, progress)
    pending = [d for d in day_range(start, end) if d not in done]
    obs, pts = observations(spark, root), points(spark, root)
    written: list[str] = []
    for i in range(0, len(pending), max(1, days_per_job)):
        chunk = pending[i : i + days_per_job]
        df = score_days(obs, pts, None, None, chunk, min_entries=min_entries)
        replace_days(df, output, "tag_time", chunk)
        mark_completed(spark, progress, chunk)
        written.extend(chunk)
    return written


def _daily_scores(spark: SparkSession, root: str, start: str | None, end: str | None) -> DataFrame:
    """``tag_time, ip, score`` of every day in ``[start, end]``."""
    rows = _exact_days(observations(spark, root), start, end)
    return score_totals(rows, points(spark, root), group_keys=("dt",)).withColumnRenamed("dt", "tag_time")


def network_scores(spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END) -> DataFrame:
    """Each day's scores rolled up to the networks of 8, 16 and 24 bits."""
    return network_totals(_daily_scores(spark, root, start, end))


def ip_score_corrections(
    spark: SparkSession,
    root: str,
    start: str = DEFAULT_RANGE_START,
    end: str = DEFAULT_RANGE_END,
    days_after: int = 2,
    table: str | None = None,
    transport=None,
    index: str = "ip_tag",
) -> DataFrame:
    """Scores that late arrivals change: ``tag_time, ip, old_score, score,
    tag_list``, where a day was first scored ``days_after`` days after it
    began.

    With ``table``, a score table as ``daily_ip_scores_backfill`` writes it,
    the rows that it does not hold yet are sent to ``index`` under their
    document IDs (when ``transport`` is given) and then put into the table.
    A rerun finds nothing left to send or to change; a run stopped between
    the two steps sends the same IDs again, which overwrites."""
    rows = _exact_days(observations(spark, root), start, end)
    early = F.coalesce(arrived_before_cutoff("ingest_ts", F.col("dt").cast("date"), days_after), F.lit(False))
    found = corrected_scores(rows.withColumn("early", early), points(spark, root), day_col="dt").withColumnRenamed("dt", "tag_time")
    if table:
        from tagscope.plans.documents import score_documents
        from tagscope.sinks.index import deliver, index_actions

        found = stored(found, "score_corrections")
        old = spark.read.parquet(table).select(F.col("tag_time").cast("string"), "ip", "score", "tag_list")
        new = stored(found.join(old, ["tag_time", "ip", "score", "tag_list"], "left_anti").drop("old_score"), "score_corrections")
        if transport is not None:
            deliver(index_actions(score_documents(new), index), transport)
        upsert_rows(new, table, "tag_time", ["ip"])
    return found.drop("tag_points")


def ip_score_daily_trend(spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END) -> DataFrame:
    """Each address's score per scored day next to its previous scored day.
    The window is keyed by address, so it holds one row per scored day."""
    w = Window.partitionBy("ip").orderBy("tag_time")
    s = _daily_scores(spark, root, start, end).select("ip", "tag_time", "score")
    return s.select(
        "ip",
        "tag_time",
        "score",
        F.lag("tag_time").over(w).alias("prev_time"),
        F.lag("score").over(w).alias("prev_score"),
        (F.col("score") - F.lag("score").over(w)).alias("delta"),
        F.row_number().over(w).alias("days_scored"),
    )


def score_distribution_daily(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, width: int = 10
) -> DataFrame:
    """Histogram of scores per day in buckets of ``width``, with the share of
    the day's scores at or below each bucket's upper end."""
    s = _daily_scores(spark, root, start, end)
    hist = s.groupBy("tag_time", (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_ips")
    )
    w = Window.partitionBy("tag_time").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = Window.partitionBy("tag_time")
    return hist.select(
        "tag_time", "bucket", "n_ips", (F.sum("n_ips").over(w) / F.sum("n_ips").over(day)).alias("cum_share")
    )


def top_ips_by_score_daily(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, k: int = 100
) -> DataFrame:
    """The ``k`` highest-scoring addresses of each day (ties by address).

    ``row_number() <= k`` is planned with a partial window group limit before
    the shuffle, so each task ships at most ``k`` rows per day."""
    w = Window.partitionBy("tag_time").orderBy(F.col("score").desc(), F.col("ip").asc())
    s = _daily_scores(spark, root, start, end).select("tag_time", "ip", "score")
    return (
        s.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("tag_time", "rank", "ip", "score")
    )


QUANTILES = (0.5, 0.9, 0.99)
# A reported score may miss its target rank by this share of the day's scores.
RANK_TOLERANCE = 0.01


def approx_score_quantiles_daily(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END
) -> DataFrame:
    """Median, p90 and p99 of each day's scores, with their count, minimum
    and maximum.

    The scores of a day are counted per value, and running totals of that
    small histogram give each value's exact rank.  The value whose rank is
    nearest the target is reported; if equal scores leave none within
    ``RANK_TOLERANCE``, the least value that reaches the target."""
    s = _daily_scores(spark, root, start, end)
    day = Window.partitionBy("tag_time")
    hist = s.groupBy("tag_time", "score").agg(F.count(F.lit(1)).alias("n"))
    hist = hist.withColumn("rank", F.sum("n").over(day.orderBy("score"))).withColumn("all", F.sum("n").over(day))

    def quantile(q: float) -> Column:
        off, room = F.col("rank") - F.col("all") * F.lit(q), F.col("all") * F.lit(RANK_TOLERANCE)
        near = (off >= -room) & (off <= room + 1)
        choice = F.when(near, 0).when(off >= 0, 1).otherwise(2)
        return F.min_by("score", F.struct(choice, F.when(near, F.abs(off)).otherwise(0.0), "score")).alias(f"p{round(q * 100)}")

    return hist.groupBy("tag_time").agg(
        F.sum("n").alias("n_ips"), *map(quantile, QUANTILES), F.min("score").alias("min_score"), F.max("score").alias("max_score")
    )


def score_anomalies(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END, min_other_days: int = 3, z: float = 3.0
) -> DataFrame:
    """Address-days whose score is more than ``z`` sample standard deviations
    from the mean of the same address's other scored days.

    Sums and sums of squares over the address's days are taken once; each
    row subtracts its own score, so no per-row list of other days is built.
    Integer sums keep the variance numerator exact."""
    s = _daily_scores(spark, root, start, end).select("ip", "tag_time", "score")
    w = Window.partitionBy("ip")
    x = F.col("score")
    n_o = F.count(F.lit(1)).over(w) - 1
    s_o = F.sum(x).over(w) - x
    q_o = F.sum(x * x).over(w) - x * x
    stats = s.select("ip", "tag_time", "score", n_o.alias("_n"), s_o.alias("_s"), q_o.alias("_q"))
    var_num = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    mean_o = F.col("_s") / F.col("_n")
    std_o = F.sqrt(var_num / (F.col("_n") * (F.col("_n") - 1)))
    return (
        stats.where((F.col("_n") >= F.lit(min_other_days)) & (var_num > 0))
        .select("ip", "tag_time", "score", mean_o.alias("mean_other"), std_o.alias("std_other"))
        .withColumn("z", (F.col("score") - F.col("mean_other")) / F.col("std_other"))
        .where(F.abs("z") > F.lit(z))
    )


def tag_points_coverage(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY) -> DataFrame:
    """For every points-table tag: how many scored addresses of ``day`` carry
    it, and their share of all scored addresses (0 when none are scored)."""
    scored = ip_scores(spark, root, day)
    carried = scored.select(F.explode(F.map_keys("tag_points")).alias("tagid")).groupBy("tagid").agg(
        F.count(F.lit(1)).alias("n_ips")
    )
    total = scored.select(F.count(F.lit(1))).scalar()
    return (
        points(spark, root)
        .join(carried, "tagid", "left")
        .select(
            "tagid",
            "points",
            F.coalesce(F.col("n_ips"), F.lit(0).cast("bigint")).alias("n_ips"),
        )
        .withColumn("share", F.when(total > 0, F.col("n_ips") / total).otherwise(F.lit(0.0)))
    )


def tag_points_validation(spark: SparkSession, root: str) -> DataFrame:
    """Defective points-table rows; an empty result means scoring may run."""
    from tagscope.sources.points import points_problems

    return points_problems(points(spark, root))
