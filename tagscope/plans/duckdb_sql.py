"""DuckDB SQL that states, independently of the Spark plans, what several
jobs return on their default parameters.  The tests run each statement over
the same parquet tables (registered as views under their table names) and
compare the rows with the job's output.

The address and day rules are restated here with numeric ranges and casts,
not with the regular expressions the Spark code uses, so the two are
independent checks of each other.
"""

# Valid dotted-quad address with its number; NULL number when malformed.
_IP_NUMBER = r"""CASE WHEN regexp_full_match(ipid, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND CAST(split_part(ipid, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ipid, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(ipid, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ipid, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part(ipid, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ipid, '.', 2) AS BIGINT) * 65536
     + CAST(split_part(ipid, '.', 3) AS BIGINT) * 256 + CAST(split_part(ipid, '.', 4) AS BIGINT) END"""

_PRIVATE = "(num BETWEEN 167772160 AND 184549375 OR num BETWEEN 2886729728 AND 2887778303 OR num BETWEEN 3232235520 AND 3232301055)"

# Normalised day of dt: year-month-day with hyphens, optional time part.
_DAY = r"""TRY_CAST(CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?')
  THEN split_part(split_part(dt, ' ', 1), '-', 1) || '-' || lpad(split_part(split_part(dt, ' ', 1), '-', 2), 2, '0')
       || '-' || lpad(split_part(split_part(dt, ' ', 1), '-', 3), 2, '0') END AS DATE)"""

OBS_WITH_NUMBER = f"(SELECT *, {_IP_NUMBER} AS num, {_DAY} AS nday FROM profile_tag_ip)"

PUBLIC_IPS_SQL = f"""
SELECT ipid, tagid, tagweight, dt, ingest_ts FROM {OBS_WITH_NUMBER} o
WHERE num IS NOT NULL AND NOT {_PRIVATE}
"""

PUBLIC_IPS_LEGACY_SQL = f"""
SELECT ipid, tagid, tagweight, dt, ingest_ts FROM {OBS_WITH_NUMBER} o
WHERE num IS NOT NULL AND NOT (num > 167772160 AND num < 184549375)
"""

IPV4_NUMBERS_SQL = f"""
SELECT ipid, num AS ip_number, CASE WHEN num IS NULL THEN NULL ELSE {_PRIVATE} END AS private
FROM (SELECT DISTINCT ipid FROM profile_tag_ip WHERE ipid IS NOT NULL) d, LATERAL (SELECT {_IP_NUMBER} AS num) x
"""

SLICE_NORMALIZED_DAY_SQL = f"""
SELECT ipid, tagid, tagweight, dt, ingest_ts FROM {OBS_WITH_NUMBER} o WHERE nday = DATE '2020-06-01'
"""

SLICE_DATE_RANGE_SQL = """
SELECT ipid, tagid, tagweight, dt, ingest_ts FROM profile_tag_ip WHERE dt >= '2020-06-01' AND dt <= '2020-06-07'
"""

DEDUPE_OBSERVATIONS_SQL = """
SELECT DISTINCT ipid, tagid, tagweight FROM profile_tag_ip
WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL
"""

ENCODE_ENTRIES_SQL = """
SELECT ipid, tagid, tagweight, CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END AS entry
FROM (""" + DEDUPE_OBSERVATIONS_SQL + ") d"

IP_SCORE_SUMS_SQL = """
SELECT d.ipid, COUNT(*) AS n_entries, CAST(SUM(COALESCE(t.points, 0)) AS BIGINT) AS score
FROM (""" + DEDUPE_OBSERVATIONS_SQL + """) d LEFT JOIN tag_points t ON trim(d.tagid) = t.tagid
GROUP BY d.ipid
"""

TAG_POINTS_LOOKUP_SQL = """
SELECT o.ipid, o.tagid, o.tagweight, o.dt, CAST(COALESCE(t.points, 0) AS INTEGER) AS points
FROM profile_tag_ip o LEFT JOIN tag_points t ON trim(o.tagid) = t.tagid
WHERE o.dt = '2020-06-07' AND o.tagid IS NOT NULL
"""

TAG_LIST_RENDER_SQL = """
SELECT ipid, '{' || string_agg(e, ', ' ORDER BY e) || '}' AS tag_list
FROM (SELECT ipid, CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END AS e
      FROM (""" + DEDUPE_OBSERVATIONS_SQL + """) d) x
GROUP BY ipid
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT ipid, tagid, tagweight, dt, ingest_ts, COUNT(*) AS copies FROM profile_tag_ip
GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_OBSERVATIONS_SQL = f"""
SELECT ipid, tagid, tagweight, dt, ingest_ts, nday AS day,
       (epoch_us(ingest_ts) - epoch_us(CAST(nday AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0 AS lateness_hours
FROM {OBS_WITH_NUMBER} o
WHERE nday IS NOT NULL AND epoch_us(ingest_ts) >= epoch_us(CAST(nday AS TIMESTAMP) + INTERVAL 2 DAY)
"""

OBSERVATION_QUALITY_DAILY_SQL = f"""
WITH o AS {OBS_WITH_NUMBER},
d AS (SELECT nday, COUNT(*) AS n_distinct FROM (SELECT DISTINCT ipid, tagid, tagweight, dt, ingest_ts, nday FROM o) x GROUP BY nday)
SELECT o.nday AS day, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE ipid IS NULL) AS null_ip,
       COUNT(*) FILTER (WHERE tagid IS NULL) AS null_tag,
       COUNT(*) FILTER (WHERE tagweight IS NULL) AS null_weight,
       COUNT(*) FILTER (WHERE ipid IS NOT NULL AND num IS NULL) AS bad_ip,
       COUNT(*) FILTER (WHERE num IS NOT NULL AND {_PRIVATE}) AS private_ip,
       COUNT(*) - any_value(d.n_distinct) AS repeated_rows,
       COUNT(*) FILTER (WHERE o.nday IS NOT NULL AND epoch_us(ingest_ts) >= epoch_us(CAST(o.nday AS TIMESTAMP) + INTERVAL 2 DAY)) AS late_rows,
       COUNT(DISTINCT ipid) AS distinct_ips
FROM o JOIN d ON o.nday IS NOT DISTINCT FROM d.nday
GROUP BY o.nday
"""

HEAVY_IPS_SQL = f"""
WITH o AS (SELECT * FROM {OBS_WITH_NUMBER} x WHERE nday IS NOT NULL AND ipid IS NOT NULL),
t AS (SELECT nday, COUNT(*) AS total FROM o GROUP BY nday),
i AS (SELECT nday, ipid, COUNT(*) AS n_rows,
             COUNT(DISTINCT CASE WHEN tagid IS NOT NULL THEN tagid || chr(1) || COALESCE(tagweight, chr(2)) END) AS n_entries
      FROM o GROUP BY nday, ipid)
SELECT i.nday AS day, ipid, n_rows, n_entries, n_rows / total AS day_share
FROM i JOIN t USING (nday) WHERE n_rows > 0.01 * total
"""

UNKNOWN_TAGS_SQL = f"""
SELECT tagid, COUNT(*) AS n_rows, COUNT(DISTINCT ipid) AS n_ips, MIN(nday) AS first_day, MAX(nday) AS last_day
FROM {OBS_WITH_NUMBER} o
WHERE tagid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tag_points t WHERE t.tagid = trim(o.tagid))
GROUP BY tagid
"""

WEIGHT_CONFLICTS_SQL = """
SELECT ipid, tagid, list_sort(list(DISTINCT tagweight), 'ASC', 'NULLS FIRST') AS weights, CAST(COUNT(DISTINCT COALESCE(tagweight, chr(1))) AS INTEGER) AS n_weights
FROM (SELECT DISTINCT ipid, tagid, tagweight FROM profile_tag_ip WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL) d
GROUP BY ipid, tagid HAVING COUNT(*) >= 2
"""

TAG_DAILY_PREVALENCE_SQL = f"""
WITH o AS (SELECT * FROM {OBS_WITH_NUMBER} x WHERE nday IS NOT NULL AND tagid IS NOT NULL AND num IS NOT NULL AND NOT {_PRIVATE}),
d AS (SELECT nday, COUNT(DISTINCT ipid) AS ips FROM o GROUP BY nday)
SELECT o.nday AS day, tagid, COUNT(DISTINCT ipid) AS n_ips, COUNT(*) AS n_rows, COUNT(DISTINCT ipid) / any_value(d.ips) AS share
FROM o JOIN d USING (nday) GROUP BY o.nday, tagid
"""

IP_ACTIVITY_SPAN_SQL = f"""
SELECT ipid, MIN(nday) AS first_day, MAX(nday) AS last_day, COUNT(DISTINCT nday) AS active_days, COUNT(*) AS n_rows,
       COUNT(DISTINCT tagid) AS n_tags, MIN(ingest_ts) AS first_ingest, MAX(ingest_ts) AS last_ingest
FROM {OBS_WITH_NUMBER} o WHERE ipid IS NOT NULL AND nday IS NOT NULL GROUP BY ipid
"""

SUBJECT_COUNT_SQL = f"""
SELECT COUNT(DISTINCT ipid) AS n_subjects FROM {OBS_WITH_NUMBER} o
WHERE nday = DATE '2020-06-01' AND ipid IS NOT NULL AND tagid IS NOT NULL
"""

ITEM_COUNTS_SQL = f"""
SELECT tagid AS item, COUNT(DISTINCT ipid) AS n FROM {OBS_WITH_NUMBER} o
WHERE nday = DATE '2020-06-01' AND ipid IS NOT NULL AND tagid IS NOT NULL GROUP BY tagid
"""

_TX = f"(SELECT DISTINCT ipid AS subject, tagid AS item FROM {OBS_WITH_NUMBER} o WHERE nday = DATE '2020-06-01' AND ipid IS NOT NULL AND tagid IS NOT NULL)"

PAIR_COUNTS_SQL = f"""
SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n_ab FROM {_TX} a JOIN {_TX} b ON a.subject = b.subject AND a.item > b.item
GROUP BY 1, 2
"""

CANDIDATE_PAIRS_SQL = f"""
WITH c AS ({ITEM_COUNTS_SQL})
SELECT a.item AS item_a, b.item AS item_b, a.n AS n_a, b.n AS n_b FROM c a JOIN c b ON a.item > b.item
"""

JOINED_PAIR_COUNTS_SQL = f"""
WITH c AS ({ITEM_COUNTS_SQL}), p AS ({PAIR_COUNTS_SQL})
SELECT p.item_a, p.item_b, a.n AS n_a, b.n AS n_b, p.n_ab FROM p JOIN c a ON p.item_a = a.item JOIN c b ON p.item_b = b.item
"""

ASSOCIATION_RULES_ROWS_SQL = f"""
WITH o AS (SELECT ipid AS subject, tagid AS item FROM {OBS_WITH_NUMBER} x WHERE nday = DATE '2020-06-01' AND ipid IS NOT NULL AND tagid IS NOT NULL),
m AS (SELECT subject, item, COUNT(*) AS k FROM o GROUP BY 1, 2),
n AS (SELECT COUNT(DISTINCT subject) AS n FROM o),
c AS (SELECT item, COUNT(*) AS c FROM o GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, SUM(a.k * b.k) AS n_ab FROM m a JOIN m b ON a.subject = b.subject AND a.item > b.item GROUP BY 1, 2)
SELECT * FROM (
  SELECT p.item_a, p.item_b, ca.c AS n_a, cb.c AS n_b, CAST(p.n_ab AS BIGINT) AS n_ab,
         p.n_ab / n.n AS support, p.n_ab / ca.c AS conf_a_b, p.n_ab / cb.c AS conf_b_a
  FROM p JOIN c ca ON p.item_a = ca.item JOIN c cb ON p.item_b = cb.item, n
) r WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5
"""

ASSOCIATION_RULES_ITEMS_SQL = """
WITH tx AS (SELECT DISTINCT subject, item FROM subject_items WHERE subject IS NOT NULL AND item IS NOT NULL),
n AS (SELECT COUNT(DISTINCT subject) AS n FROM tx),
c AS (SELECT item, COUNT(*) AS c FROM tx GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n_ab FROM tx a JOIN tx b ON a.subject = b.subject AND a.item > b.item GROUP BY 1, 2)
SELECT * FROM (
  SELECT p.item_a, p.item_b, ca.c AS n_a, cb.c AS n_b, p.n_ab,
         p.n_ab / n.n AS support, p.n_ab / ca.c AS conf_a_b, p.n_ab / cb.c AS conf_b_a
  FROM p JOIN c ca ON p.item_a = ca.item JOIN c cb ON p.item_b = cb.item, n
) r WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5
"""

INDEX_DUPLICATE_IDS_SQL = """
SELECT id, COUNT(*) AS n_rows, COUNT(DISTINCT COALESCE(doc, chr(1))) AS n_distinct_docs,
       MIN(emitted_at) AS first_emitted, MAX(emitted_at) AS last_emitted
FROM index_documents WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

IDENTICAL_PROFILE_GROUPS_SQL = f"""
WITH s AS (
  SELECT ipid, list_sort(list(DISTINCT tagid)) AS tags FROM {OBS_WITH_NUMBER} o
  WHERE dt = '2020-06-07' AND tagid IS NOT NULL AND num IS NOT NULL AND NOT {_PRIVATE}
  GROUP BY ipid
)
SELECT tags, COUNT(*) AS n_ips, MIN(ipid) AS sample_ip FROM s WHERE len(tags) >= 5 GROUP BY tags HAVING COUNT(*) >= 2
"""

# Scores of every day from 2020-05-25 to 2020-06-10 (dt written exactly
# yyyy-MM-dd and a valid date), one row per (tag_time, ip).
DAILY_IP_SCORES_BACKFILL_SQL = f"""
WITH e AS (
  SELECT DISTINCT dt, ipid, tagid, tagweight, {_IP_NUMBER} AS num FROM profile_tag_ip
  WHERE regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(dt AS DATE) IS NOT NULL
    AND dt BETWEEN '2020-05-25' AND '2020-06-10' AND tagid IS NOT NULL
), p AS (
  SELECT e.dt, e.ipid, e.tagid, e.tagweight, COALESCE(t.points, 0) AS points
  FROM e LEFT JOIN tag_points t ON trim(e.tagid) = t.tagid
  WHERE num IS NOT NULL AND NOT {_PRIVATE}
), tp AS (
  SELECT dt, ipid, map_from_entries(list({{'k': k, 'v': v}} ORDER BY k)) AS tag_points
  FROM (SELECT DISTINCT dt, ipid, trim(tagid) AS k, points AS v FROM p) x GROUP BY dt, ipid
)
SELECT p.dt AS tag_time, p.ipid AS ip, CAST(SUM(points) AS BIGINT) AS score,
       '{{' || string_agg(CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END, ', '
                         ORDER BY CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END) || '}}' AS tag_list,
       any_value(tp.tag_points) AS tag_points
FROM p JOIN tp ON p.dt = tp.dt AND p.ipid = tp.ipid
GROUP BY p.dt, p.ipid HAVING COUNT(*) >= 5
"""

# Scores that change once the rows arriving two days after their day began
# or later are added.
IP_SCORE_CORRECTIONS_SQL = f"""
WITH everything AS ({DAILY_IP_SCORES_BACKFILL_SQL}), first_run AS (
  {DAILY_IP_SCORES_BACKFILL_SQL.replace("AND tagid IS NOT NULL", "AND tagid IS NOT NULL AND epoch_us(ingest_ts) < epoch_us(CAST(TRY_CAST(dt AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY)")}
)
SELECT a.tag_time, a.ip, f.score AS old_score, a.score, a.tag_list
FROM everything a LEFT JOIN first_run f ON f.tag_time = a.tag_time AND f.ip = a.ip
WHERE f.tag_list IS DISTINCT FROM a.tag_list
"""

NETWORK_SCORES_SQL = f"""
WITH s AS (SELECT tag_time, score, string_split(ip, '.') AS o FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b), n AS (
  SELECT tag_time, score, CAST(o[1] AS INT) || '.0.0.0/8' AS network FROM s
  UNION ALL SELECT tag_time, score, CAST(o[1] AS INT) || '.' || CAST(o[2] AS INT) || '.0.0/16' FROM s
  UNION ALL SELECT tag_time, score, CAST(o[1] AS INT) || '.' || CAST(o[2] AS INT) || '.' || CAST(o[3] AS INT) || '.0/24' FROM s
)
SELECT tag_time, network, COUNT(*) AS n_ips, CAST(SUM(score) AS BIGINT) AS score_sum, AVG(score) AS mean_score, MAX(score) AS max_score
FROM n GROUP BY tag_time, network
"""

IP_SCORE_DAILY_TREND_SQL = f"""
WITH s AS (SELECT ip, tag_time, score FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b)
SELECT ip, tag_time, score,
       lag(tag_time) OVER w AS prev_time, lag(score) OVER w AS prev_score, score - lag(score) OVER w AS delta,
       CAST(row_number() OVER w AS INTEGER) AS days_scored
FROM s WINDOW w AS (PARTITION BY ip ORDER BY tag_time)
"""

SCORE_DISTRIBUTION_DAILY_SQL = f"""
WITH h AS (
  SELECT tag_time, CAST(floor(score / 10) * 10 AS BIGINT) AS bucket, COUNT(*) AS n_ips
  FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b GROUP BY 1, 2
)
SELECT tag_time, bucket, n_ips,
       SUM(n_ips) OVER (PARTITION BY tag_time ORDER BY bucket) / SUM(n_ips) OVER (PARTITION BY tag_time) AS cum_share
FROM h
"""

TOP_IPS_BY_SCORE_DAILY_SQL = f"""
SELECT tag_time, CAST(rk AS INTEGER) AS rank, ip, score FROM (
  SELECT tag_time, ip, score, row_number() OVER (PARTITION BY tag_time ORDER BY score DESC, ip ASC) AS rk
  FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b
) r WHERE rk <= 100
"""

SCORE_ANOMALIES_SQL = f"""
WITH s AS (SELECT ip, tag_time, score FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b),
o AS (
  SELECT a.ip, a.tag_time, a.score, COUNT(*) AS n, AVG(b.score) AS mean_other, STDDEV_SAMP(b.score) AS std_other
  FROM s a JOIN s b ON a.ip = b.ip AND a.tag_time <> b.tag_time GROUP BY 1, 2, 3
)
SELECT ip, tag_time, score, mean_other, std_other, (score - mean_other) / std_other AS z
FROM o WHERE n >= 3 AND std_other > 0 AND abs((score - mean_other) / std_other) > 3
"""

TAG_POINTS_COVERAGE_SQL = f"""
WITH s AS (SELECT ip, tag_points FROM ({DAILY_IP_SCORES_BACKFILL_SQL}) b WHERE tag_time = '2020-06-07'),
c AS (SELECT k AS tagid, COUNT(*) AS n FROM (SELECT unnest(map_keys(tag_points)) AS k FROM s) x GROUP BY k),
t AS (SELECT COUNT(*) AS total FROM s)
SELECT p.tagid, p.points, COALESCE(c.n, 0) AS n_ips, CASE WHEN t.total > 0 THEN COALESCE(c.n, 0) / t.total ELSE 0.0 END AS share
FROM tag_points p LEFT JOIN c ON p.tagid = c.tagid, t
"""

IP_PROFILE_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT ipid, tagid FROM profile_tag_ip WHERE dt = '2020-06-06' AND ipid IS NOT NULL AND tagid IS NOT NULL),
a AS (SELECT DISTINCT ipid, tagid FROM profile_tag_ip WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL),
ips AS (SELECT ipid FROM a UNION SELECT ipid FROM b),
added AS (SELECT ipid, list_sort(list(tagid)) AS l FROM (SELECT * FROM a EXCEPT SELECT * FROM b) x GROUP BY ipid),
removed AS (SELECT ipid, list_sort(list(tagid)) AS l FROM (SELECT * FROM b EXCEPT SELECT * FROM a) x GROUP BY ipid)
SELECT ips.ipid, COALESCE(added.l, []::VARCHAR[]) AS added, COALESCE(removed.l, []::VARCHAR[]) AS removed
FROM ips LEFT JOIN added USING (ipid) LEFT JOIN removed USING (ipid)
WHERE added.l IS NOT NULL OR removed.l IS NOT NULL
"""

OBSERVATION_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT ipid, tagid, tagweight, dt, ingest_ts,
         NULLIF(concat_ws(',',
           CASE WHEN ipid IS NULL THEN 'null_ip' END,
           CASE WHEN ipid IS NOT NULL AND num IS NULL THEN 'bad_ip' END,
           CASE WHEN tagid IS NULL THEN 'null_tag' END,
           CASE WHEN nday IS NULL THEN 'bad_day' END), '') AS reason
  FROM {OBS_WITH_NUMBER} o
) q WHERE reason IS NOT NULL
"""

OBSERVATIONS_PARTITIONED_SQL = f"""
SELECT ipid, tagid, tagweight, dt, ingest_ts, nday AS day FROM {OBS_WITH_NUMBER} o WHERE nday IS NOT NULL
"""

RULE_STABILITY_SQL = f"""
WITH tx AS (
  SELECT DISTINCT nday AS day, ipid AS subject, tagid AS item FROM {OBS_WITH_NUMBER} o
  WHERE nday BETWEEN DATE '2020-05-25' AND DATE '2020-06-10' AND ipid IS NOT NULL AND tagid IS NOT NULL
), n AS (SELECT day, COUNT(DISTINCT subject) AS n FROM tx GROUP BY day),
c AS (SELECT day, item, COUNT(*) AS c FROM tx GROUP BY day, item),
p AS (SELECT a.day, a.item AS item_a, b.item AS item_b, COUNT(*) AS n_ab FROM tx a JOIN tx b ON a.day = b.day AND a.subject = b.subject AND a.item > b.item GROUP BY 1, 2, 3),
r AS (
  SELECT p.day, p.item_a, p.item_b, p.n_ab / n.n AS support, p.n_ab / ca.c AS conf_a_b, p.n_ab / cb.c AS conf_b_a
  FROM p JOIN n USING (day) JOIN c ca ON ca.day = p.day AND ca.item = p.item_a JOIN c cb ON cb.day = p.day AND cb.item = p.item_b
)
SELECT item_a, item_b, COUNT(*) AS n_days, MIN(day) AS first_day, MAX(day) AS last_day, AVG(support) AS mean_support
FROM r WHERE support > 0.01 AND conf_a_b > 0.5 AND conf_b_a > 0.5
GROUP BY item_a, item_b HAVING COUNT(*) >= 3
"""

PROFILE_DATE_RANGE_SQL = """
SELECT ipid, list_sort(list(DISTINCT {'tagid': tagid, 'tagweight': tagweight}), 'ASC', 'NULLS FIRST') AS entries
FROM profile_tag_ip WHERE dt BETWEEN '2020-06-01' AND '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL
GROUP BY ipid
"""

IP_PROFILES_SQL = """
SELECT ipid, list_sort(list(DISTINCT {'tagid': tagid, 'tagweight': tagweight}), 'ASC', 'NULLS FIRST') AS entries,
       CAST(COUNT(DISTINCT (tagid, tagweight)) AS INTEGER) AS n_entries
FROM profile_tag_ip WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL
GROUP BY ipid
"""

INDEX_UPSERT_STATE_SQL = """
WITH ok AS (
  SELECT * FROM index_documents
  WHERE id IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT' AND rtrim(doc) LIKE '%}'
)
SELECT id, arg_max(doc, (emitted_at, doc)) AS doc, MAX(emitted_at) AS emitted_at, COUNT(*) AS versions FROM ok GROUP BY id
"""

IP_PROFILE_LISTS_SQL = """
SELECT ipid AS ip, list(tagid ORDER BY tagid, tagweight NULLS FIRST) AS tagid,
       list(tagweight ORDER BY tagid, tagweight NULLS FIRST) AS tagweight
FROM profile_tag_ip WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL
GROUP BY ipid
"""

EXPLODE_PROFILES_SQL = """
SELECT DISTINCT tagid AS tag, tagweight, ipid AS ip FROM profile_tag_ip
WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL
"""

DECODE_ENTRIES_SQL = """
SELECT ip, entry, trim(string_split(entry, ':')[1]) AS tag, string_split(entry, ':')[2] AS tagweight
FROM (SELECT DISTINCT ipid AS ip, CASE WHEN tagweight IS NULL THEN tagid ELSE tagid || ':' || tagweight END AS entry
      FROM profile_tag_ip WHERE dt = '2020-06-07' AND ipid IS NOT NULL AND tagid IS NOT NULL) e
"""

PREVIEW_PROFILES_SQL = f"""
SELECT * FROM ({IP_PROFILES_SQL}) p ORDER BY ipid LIMIT 20
"""

TAG_POINTS_VALIDATION_SQL = """
SELECT tagid, points,
       CASE WHEN tagid IS NULL THEN 'null_tag' WHEN points IS NULL THEN 'null_points'
            WHEN tagid <> trim(tagid) THEN 'padded'
            WHEN COUNT(*) OVER (PARTITION BY tagid) > 1 THEN 'repeated' END AS problem
FROM tag_points
QUALIFY problem IS NOT NULL
"""

APPROX_ITEM_COUNTS_SQL = """
WITH r AS (SELECT item FROM subject_items WHERE item IS NOT NULL),
m AS (SELECT COUNT(*) AS m FROM r)
SELECT item, CAST(COUNT(*) AS DOUBLE) AS n_est, COUNT(*) / any_value(m.m) AS share_est
FROM r, m GROUP BY item HAVING COUNT(*) > 0.005 * any_value(m.m)
"""

# The sketch-based jobs below equal these exact counts while every count is
# under the sketch's exact limit (16,384 distinct addresses).
APPROX_DISTINCT_IPS_PER_TAG_DAILY_SQL = f"""
SELECT nday AS day, tagid, CAST(COUNT(DISTINCT ipid) AS DOUBLE) AS n_ips_est, COUNT(*) AS n_rows
FROM {OBS_WITH_NUMBER} o WHERE nday IS NOT NULL AND ipid IS NOT NULL AND tagid IS NOT NULL GROUP BY nday, tagid
"""

TAG_REACH_RANGE_SQL = f"""
SELECT tagid, COUNT(DISTINCT nday) AS n_days, CAST(COUNT(DISTINCT ipid) AS DOUBLE) AS n_ips_est, COUNT(*) AS n_rows
FROM {OBS_WITH_NUMBER} o
WHERE nday BETWEEN DATE '2020-05-25' AND DATE '2020-06-10' AND ipid IS NOT NULL AND tagid IS NOT NULL
GROUP BY tagid
"""

# Final results of the streaming jobs.  A row of day d counts only when it
# arrived before d 00:00 UTC + 2 days.
_COUNTED = f"(SELECT * FROM {OBS_WITH_NUMBER} o WHERE nday IS NOT NULL AND epoch_us(ingest_ts) < epoch_us(CAST(nday AS TIMESTAMP) + INTERVAL 2 DAY))"

STREAM_TAG_DAY_COUNTS_SQL = f"""
SELECT nday AS day, tagid, COUNT(*) AS n_rows, COUNT(DISTINCT ipid) AS n_ips FROM {_COUNTED} c
WHERE tagid IS NOT NULL GROUP BY nday, tagid
"""

STREAM_PAIR_COUNTS_SQL = f"""
WITH tx AS (SELECT DISTINCT nday, ipid, tagid FROM {_COUNTED} c WHERE ipid IS NOT NULL AND tagid IS NOT NULL)
SELECT a.nday AS day, a.tagid AS item_a, b.tagid AS item_b, COUNT(*) AS n_ab
FROM tx a JOIN tx b ON a.nday = b.nday AND a.ipid = b.ipid AND a.tagid > b.tagid GROUP BY 1, 2, 3
"""

STREAM_IP_SCORES_SQL = DAILY_IP_SCORES_BACKFILL_SQL.replace(
    "AND dt BETWEEN '2020-05-25' AND '2020-06-10' AND tagid IS NOT NULL",
    "AND tagid IS NOT NULL AND epoch_us(ingest_ts) < epoch_us(CAST(TRY_CAST(dt AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY)",
)

STREAM_FIRST_SEEN_IPS_SQL = """
WITH o AS (SELECT * FROM profile_tag_ip WHERE ipid IS NOT NULL),
f AS (SELECT ipid, MIN(ingest_ts) AS first_seen FROM o GROUP BY ipid)
SELECT f.ipid, f.first_seen, MIN(o.tagid) AS first_tag
FROM f JOIN o ON o.ipid = f.ipid AND o.ingest_ts = f.first_seen GROUP BY f.ipid, f.first_seen
"""

STREAM_HEAVY_IP_ALERTS_SQL = """
WITH o AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ingest_ts::TIMESTAMP) AS h FROM profile_tag_ip),
t AS (SELECT h, COUNT(*) AS hour_rows FROM o GROUP BY h),
p AS (SELECT h, ipid, COUNT(*) AS n_rows FROM o WHERE ipid IS NOT NULL GROUP BY h, ipid)
SELECT p.h AS window_start, ipid, n_rows, hour_rows FROM p JOIN t USING (h)
WHERE hour_rows >= 100 AND n_rows > 0.05 * hour_rows
"""

SCAN_OBSERVATIONS_SQL = """
SELECT ipid, tagid, CAST(tagweight AS VARCHAR) AS tagweight, CAST(dt AS VARCHAR) AS dt, ingest_ts FROM profile_tag_ip
"""

TAG_REACH_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', nday) AS DATE) AS week_start, tagid, COUNT(DISTINCT nday) AS n_days,
       CAST(COUNT(DISTINCT ipid) AS DOUBLE) AS n_ips_est, COUNT(*) AS n_rows
FROM {OBS_WITH_NUMBER} o WHERE nday IS NOT NULL AND ipid IS NOT NULL AND tagid IS NOT NULL
GROUP BY 1, 2
"""
