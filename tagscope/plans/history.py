"""Jobs over the archive of past observations.

The SQL constants state in DuckDB's dialect what each job returns for its
defaults; ``normalised`` days are year-month-day with hyphens, zero padding
optional, perhaps followed by a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagscope.functions.days import day_range, may_normalize_between
from tagscope.operators import history as H
from tagscope.operators.forecast import forecast_tags
from tagscope.operators.rolling import rolling_rules
from tagscope.plans.rules import DAILY_RULE_SCHEMA
from tagscope.sinks.progress import completed_keys, mark_completed
from tagscope.sinks.tables import read_days, replace_days, replace_table
from tagscope.sources.tables import history, observations, points

# The archive holds 26 whole weeks, Monday to Sunday.
DEFAULT_HISTORY_START = "2019-11-25"
DEFAULT_HISTORY_END = "2020-05-24"


def ip_tag_periods(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The periods during which each address carried a tag, from which the
    profile of any past day can be looked up (``operators.history.tags_on``).
    With ``output``, also writes them to a table, replacing its contents."""
    periods = H.tag_periods(H.sightings(history(spark, root)))
    if output:
        replace_table(periods, output)
        return spark.read.schema(periods.schema).parquet(output)
    return periods


def tag_successions(spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Tags that addresses tend to gain after another one."""
    return H.tag_successions(H.sightings(history(spark, root)), min_support, min_confidence)


def tag_reach_changes(
    spark: SparkSession, root: str, start: str = DEFAULT_HISTORY_START, end: str = DEFAULT_HISTORY_END, factor: float = 2.0
) -> DataFrame:
    """Tags whose weekly number of addresses rises or falls sharply against
    the four weeks before."""
    return H.reach_changes(H.weekly_reach(H.sightings(history(spark, root))), start, end, factor)


def tag_forecast(spark: SparkSession, root: str, week_start: str = "2020-05-18") -> DataFrame:
    """The probability that each address carries each scoring tag in the seven
    days from ``week_start``, so that likely high scorers can be watched
    before they score."""
    return forecast_tags(H.sightings(history(spark, root)), points(spark, root), week_start)


def association_rules_rolling(
    spark: SparkSession,
    root: str,
    start: str = "2019-12-22",
    end: str = "2020-06-10",
    days: int = 28,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Strong tag rules of the ``days`` up to each day from ``start`` to
    ``end``, mined from the archive and the current observations together.

    With ``output``, writes one partition per ``window_end``.  Windows written
    by earlier runs stay as they are, so extending ``end`` by a day reads and
    mines that day's window only."""
    new = day_range(start, end)
    if output:
        done = completed_keys(spark, f"{output.rstrip('/')}/_progress")
        new = [d for d in new if d not in done]
    seen = history(spark, root).unionByName(observations(spark, root))
    if new:
        first = (dt.date.fromisoformat(new[0]) - dt.timedelta(days - 1)).isoformat()
        seen = H.sightings(seen.where(may_normalize_between("dt", first, new[-1]))).where(F.col("day").between(first, new[-1]))
        rules = rolling_rules(seen, new[0], new[-1], days, min_support, min_confidence)
    if not output:
        return rules
    if new:
        replace_days(rules.where(F.col("window_end").isin([dt.date.fromisoformat(d) for d in new])), output, "window_end", new)
        mark_completed(spark, f"{output.rstrip('/')}/_progress", new)
    return read_days(spark, output, StructType.fromDDL(DAILY_RULE_SCHEMA.replace("day DATE", "window_end DATE")), "window_end", start, end)


_SEEN_SQL = r"""
seen AS (
  SELECT DISTINCT ipid, tagid, TRY_CAST(regexp_extract(dt, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS DATE) AS day
  FROM profile_tag_history
  WHERE ipid IS NOT NULL AND tagid IS NOT NULL
    AND regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?')
    AND TRY_CAST(regexp_extract(dt, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS DATE) IS NOT NULL
)"""

IP_TAG_PERIODS_SQL = f"""
WITH {_SEEN_SQL}, firsts AS (
  SELECT * FROM seen s WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.ipid = s.ipid AND p.tagid = s.tagid AND p.day = s.day - 1)
), lasts AS (
  SELECT * FROM seen s WHERE NOT EXISTS (SELECT 1 FROM seen p WHERE p.ipid = s.ipid AND p.tagid = s.tagid AND p.day = s.day + 1)
)
SELECT f.ipid, f.tagid, f.day AS first_day, MIN(l.day) AS last_day
FROM firsts f JOIN lasts l ON l.ipid = f.ipid AND l.tagid = f.tagid AND l.day >= f.day
GROUP BY f.ipid, f.tagid, f.day
"""

TAG_SUCCESSIONS_SQL = f"""
WITH {_SEEN_SQL}, starts AS (
  SELECT ipid, tagid, MIN(day) AS day FROM seen GROUP BY ipid, tagid
), firsts AS (
  SELECT tagid AS first_tag, COUNT(*) AS n_first FROM starts GROUP BY tagid
), both_tags AS (
  SELECT a.tagid AS first_tag, b.tagid AS next_tag, COUNT(*) AS n_both, CAST(SUM(b.day - a.day) AS DOUBLE) AS days
  FROM starts a JOIN starts b ON a.ipid = b.ipid AND a.day < b.day GROUP BY a.tagid, b.tagid
), rated AS (
  SELECT first_tag, next_tag, n_first, n_both,
         CAST(n_both AS DOUBLE) / (SELECT COUNT(DISTINCT ipid) FROM seen) AS support,
         CAST(n_both AS DOUBLE) / n_first AS confidence, days / n_both AS mean_days
  FROM both_tags JOIN firsts USING (first_tag)
)
SELECT * FROM rated WHERE support > 0.01 AND confidence > 0.5
"""

TAG_REACH_CHANGES_SQL = f"""
WITH {_SEEN_SQL}, weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2019-11-25', DATE '2020-05-24', INTERVAL 7 DAY)) AS DATE) AS week
), counts AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, tagid, COUNT(DISTINCT ipid) AS n
  FROM seen WHERE day BETWEEN DATE '2019-11-25' AND DATE '2020-05-24' GROUP BY ALL
), grid AS (
  SELECT w.week, t.tagid, CAST(COALESCE(c.n, 0) AS DOUBLE) AS n_ips
  FROM weeks w CROSS JOIN (SELECT DISTINCT tagid FROM counts) t LEFT JOIN counts c ON c.week = w.week AND c.tagid = t.tagid
), compared AS (
  SELECT *, AVG(n_ips) OVER (PARTITION BY tagid ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prev_mean FROM grid
), judged AS (
  SELECT *, CASE WHEN n_ips > 0 AND n_ips >= 2 * prev_mean THEN 'rise' WHEN prev_mean > 0 AND n_ips <= prev_mean / 2 THEN 'fall' END AS change
  FROM compared WHERE week >= DATE '2019-12-23'
)
SELECT week, tagid, n_ips, prev_mean, change FROM judged WHERE change IS NOT NULL
"""

ASSOCIATION_RULES_ROLLING_SQL = f"""
WITH {_SEEN_SQL.replace("FROM profile_tag_history", "FROM (SELECT ipid, tagid, dt FROM profile_tag_history UNION ALL SELECT ipid, tagid, dt FROM profile_tag_ip) o")}, ends AS (
  SELECT CAST(unnest(generate_series(DATE '2019-12-22', DATE '2020-06-10', INTERVAL 1 DAY)) AS DATE) AS window_end
), tx AS (
  SELECT DISTINCT window_end, ipid, tagid FROM ends JOIN seen ON day BETWEEN window_end - 27 AND window_end
), totals AS (
  SELECT window_end, COUNT(DISTINCT ipid) AS total FROM tx GROUP BY window_end
), items AS (
  SELECT window_end, tagid, COUNT(*) AS n FROM tx GROUP BY window_end, tagid
), often AS (
  SELECT tx.* FROM tx JOIN items USING (window_end, tagid) JOIN totals USING (window_end) WHERE CAST(n AS DOUBLE) / total > 0.01
), pairs AS (
  SELECT a.window_end, a.tagid AS item_a, b.tagid AS item_b, COUNT(*) AS n_ab
  FROM often a JOIN often b ON a.window_end = b.window_end AND a.ipid = b.ipid AND a.tagid > b.tagid GROUP BY ALL
), rated AS (
  SELECT p.window_end, item_a, item_b, a.n AS n_a, b.n AS n_b, n_ab, CAST(n_ab AS DOUBLE) / total AS support,
         CAST(n_ab AS DOUBLE) / a.n AS conf_a_b, CAST(n_ab AS DOUBLE) / b.n AS conf_b_a
  FROM pairs p JOIN items a ON a.window_end = p.window_end AND a.tagid = item_a
  JOIN items b ON b.window_end = p.window_end AND b.tagid = item_b JOIN totals t ON t.window_end = p.window_end
)
SELECT * FROM rated WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5
"""
