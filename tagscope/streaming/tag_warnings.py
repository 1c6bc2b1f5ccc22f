"""Warnings of tags that an address is likely to gain next.

Successions learned from the archive (``operators.history.tag_successions``)
say which tag tends to follow which.  As soon as an address starts to carry
the first tag of one, it is warned of the next, and the warning records the
day on which that tag comes.

All that a warning needs is the first day of either tag on the address.  Both
are minima, so one streaming aggregation keeps them in Spark's checkpointed
state, and neither the order of arrival nor repeats matter.  The archive is a
second source of the same stream, which gives the tags that an address has
had for long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagscope.functions.days import check_day_text
from tagscope.operators.history import sightings
from tagscope.plans.history import TAG_SUCCESSIONS_SQL, tag_successions
from tagscope.session import run_folder
from tagscope.sinks.progress import completed_keys, mark_completed
from tagscope.sources.tables import table_path
from tagscope.streaming.sources import observation_stream

WARNING_KEY = ("ipid", "first_tag", "next_tag")
STARTS_SCHEMA = "ipid STRING, first_tag STRING, next_tag STRING, first_start DATE, next_start DATE, batch_id BIGINT"
#: The day after the archive's last one.
DEFAULT_SINCE = "2020-05-25"


def rule_starts(seen: DataFrame, rules: DataFrame) -> DataFrame:
    """``ipid, first_tag, next_tag, first_start, next_start``: the first day of
    both tags of every rule on every address that has either of them."""
    pair = rules.select("first_tag", "next_tag")
    roles = pair.select(F.col("first_tag").alias("tagid"), "*", F.lit(True).alias("leads")).unionByName(
        pair.select(F.col("next_tag").alias("tagid"), "*", F.lit(False).alias("leads"))
    )
    return seen.join(roles, "tagid").groupBy(*WARNING_KEY).agg(
        F.min(F.when(F.col("leads"), F.col("day"))).alias("first_start"),
        F.min(F.when(~F.col("leads"), F.col("day"))).alias("next_start"),
    )


def warnings_from(starts: DataFrame, since: str) -> DataFrame:
    """The warnings among ``rule_starts``: the first tag starts on ``since`` or
    later, and the address doesn't have the next tag by then."""
    first, gained = F.col("first_start"), F.col("next_start")
    due = (first >= F.lit(check_day_text(since)).cast("date")) & (gained.isNull() | (gained > first))
    return starts.where(due).select(*WARNING_KEY, first.alias("warned_day"), gained.alias("gained_day"))


def _fixed_rules(spark: SparkSession, rules: DataFrame, state: str) -> DataFrame:
    """The rules that the job in ``state`` started with; ``rules`` at its first
    start.  What the stream has counted holds for these only."""
    if "rules" not in completed_keys(spark, f"{state}/rules_progress"):
        rules.select("first_tag", "next_tag").write.mode("overwrite").parquet(f"{state}/rules")
        # Makes the table readable before the first batch ends.
        spark.createDataFrame([], STARTS_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(f"{state}/starts")
        mark_completed(spark, f"{state}/rules_progress", ["rules"])
    return spark.read.schema("first_tag STRING, next_tag STRING").parquet(f"{state}/rules")


def start_tag_warnings(
    spark: SparkSession,
    source: str,
    archive: str,
    rules: DataFrame,
    state_dir: str,
    since: str = DEFAULT_SINCE,
    *,
    until_end: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts warning of the tags that ``rules`` (``first_tag, next_tag``) lead
    to on the observations arriving in ``source``.

    The first batch takes the whole ``archive``, so that tags which an address
    has had for long cause no false warning.  Every batch writes the warnings
    that it touched to its own partition of ``state_dir``/starts; a batch
    repeated after a stop writes the same partition again."""
    state = state_dir.rstrip("/")
    live = observation_stream(spark, source, max_files_per_trigger)
    seen = sightings(live).unionByName(sightings(observation_stream(spark, archive)))
    first_day = F.lit(check_day_text(since)).cast("date")

    def record(batch: DataFrame, batch_id: int) -> None:
        # A start before ``since`` withdraws a warning of an earlier batch; before the first there are none.
        told = F.col("first_start") >= first_day if batch_id == 0 else F.col("first_start").isNotNull()
        rows = batch.where(told).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/starts")

    starts = rule_starts(seen, _fixed_rules(spark, rules, state))
    w = starts.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").foreachBatch(record)
    return (w.trigger(availableNow=True) if until_end else w.trigger(processingTime="30 seconds")).start()


def current_warnings(spark: SparkSession, state_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """``ipid, first_tag, next_tag, warned_day, gained_day``: every warning as
    all batches so far leave it.  Starts only ever move to earlier days, so
    the least one of all batches is the current one."""
    written = spark.read.schema(STARTS_SCHEMA).parquet(f"{state_dir.rstrip('/')}/starts")
    latest = written.groupBy(*WARNING_KEY).agg(F.min("first_start").alias("first_start"), F.min("next_start").alias("next_start"))
    return warnings_from(latest, since)


def stream_tag_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Every warning after streaming the whole observation table, by the
    successions of the archive."""
    state = run_folder(spark, "stream_tag_warnings")
    source, archive = (table_path(root, t) for t in ("profile_tag_ip", "profile_tag_history"))
    query = start_tag_warnings(spark, source, archive, tag_successions(spark, root), state, until_end=True)
    query.awaitTermination()
    return current_warnings(spark, state)


TAG_WARNINGS_SQL = rf"""
WITH rules AS ({TAG_SUCCESSIONS_SQL}), starts AS (
  SELECT ipid, tagid, MIN(TRY_CAST(regexp_extract(dt, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AS DATE)) AS day
  FROM (SELECT ipid, tagid, dt FROM profile_tag_history UNION ALL SELECT ipid, tagid, dt FROM profile_tag_ip) o
  WHERE ipid IS NOT NULL AND tagid IS NOT NULL
    AND regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?)?')
  GROUP BY ipid, tagid HAVING day IS NOT NULL
)
SELECT a.ipid, first_tag, next_tag, a.day AS warned_day, b.day AS gained_day
FROM rules JOIN starts a ON a.tagid = first_tag LEFT JOIN starts b ON b.ipid = a.ipid AND b.tagid = next_tag
WHERE a.day >= DATE '2020-05-25' AND (b.day IS NULL OR b.day > a.day)
"""
