"""Jobs over what machines report about themselves: recurring log messages, which of them
foretell an outage, and how firmware versions compare."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions.details import detail_text, log_messages
from rigwatch.functions.states import LOW, OFFLINE, OK
from rigwatch.functions.timeparts import MICROS_PER_HOUR, micros
from rigwatch.operators import readings as rd
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import STATES, with_ctes
from rigwatch.session import checkpoint_dir

# readings with the firmware and the log messages of their detail
DETAILS = (
    STATES
    + """,
parsed AS (
  SELECT *, CASE WHEN json_valid(detail) AND json_type(CASE WHEN json_valid(detail) THEN detail END) = 'OBJECT'
                 THEN detail END::JSON AS d
  FROM states
),
reported AS (
  SELECT *, CASE WHEN json_type(d->'fw') = 'VARCHAR' THEN d->>'fw' END AS fw,
         list_transform(list_filter(string_split(CASE WHEN json_type(d->'log') = 'VARCHAR' THEN d->>'log' END, chr(10)),
                                    lambda line: regexp_matches(line, '\\S')),
                        lambda line: regexp_replace(line, '[0-9]+', '#', 'g')) AS messages
  FROM parsed
)"""
)

MACHINE_LOG_FAULTS_SQL = with_ctes(
    DETAILS,
    """
, m AS (SELECT account, worker, poll_ts, unnest(messages) AS message FROM reported)
SELECT account, worker, message, count(*)::BIGINT AS lines, count(DISTINCT poll_ts)::BIGINT AS logs,
       min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
FROM m GROUP BY account, worker, message
""",
)


def machine_log_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recurring messages of each machine's logs: how often, in how many logs, since when.

    Lines that differ only in numbers are one message. A sample landed again counts once:
    the copy received first speaks for its reading, even if only a later one has a log.
    """
    s = Fleet(spark, data_dir).samples
    messages = log_messages(detail_text(F.col("detail"), "log"))
    logs = rd.readings(s.withColumn("messages", messages), ["account", "worker", "poll_ts", "messages"])
    lines = logs.select("account", "worker", "poll_ts", F.explode("messages").alias("message"))
    per_log = lines.groupBy("account", "worker", "message", "poll_ts").agg(F.count(F.lit(1)).alias("n"))
    return per_log.groupBy("account", "worker", "message").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("logs"),
        F.min("poll_ts").alias("first_ts"),
        F.max("poll_ts").alias("last_ts"),
    )


FIRMWARE_HEALTH_SQL = with_ctes(
    DETAILS,
    """
, held AS (
  SELECT * EXCLUDE (fw), last_value(fw IGNORE NULLS) OVER (PARTITION BY account, worker ORDER BY poll_ts
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fw
  FROM reported
)
SELECT coin, fw, count(DISTINCT (account, worker))::BIGINT AS machines, count(*)::BIGINT AS readings,
       count(*) FILTER (state = 'offline') / count(*) AS offline_share,
       count(*) FILTER (state = 'low') / count(*) AS low_share, avg(hashrate) FILTER (hashrate > 0) AS mean_hashrate
FROM held GROUP BY coin, fw
""",
)


def firmware_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often machines of each coin are offline or low under each firmware version.

    Few readings report a version; each counts for the one its machine reported last, and
    for the null version before the first report. Only the version leaves the scan, not the
    detail it is read from.
    """
    f = Fleet(spark, data_dir)
    s = f.samples.withColumn("fw", detail_text(F.col("detail"), "fw"))
    r = rd.with_state(rd.readings(s, ["account", "coin", "poll_ts", "worker", "hashrate", "fw"]), f.thresholds, f.params)
    so_far = Window.partitionBy("account", "worker").orderBy("poll_ts").rowsBetween(Window.unboundedPreceding, 0)
    held = r.withColumn("fw", F.last("fw", ignorenulls=True).over(so_far))
    hashing = F.when(F.col("hashrate") > 0, F.col("hashrate"))
    per_machine = held.groupBy("coin", "fw", "account", "worker").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("state") == OFFLINE).alias("offline"),
        F.count_if(F.col("state") == LOW).alias("low"),
        F.sum(hashing).alias("total"),
        F.count(hashing).alias("hashing"),
    )
    readings = F.sum("readings")
    return per_machine.groupBy("coin", "fw").agg(
        F.count(F.lit(1)).alias("machines"),
        readings.alias("readings"),
        (F.sum("offline") / readings).alias("offline_share"),
        (F.sum("low") / readings).alias("low_share"),
        F.try_divide(F.sum("total"), F.sum("hashing")).alias("mean_hashrate"),
    )


OUTAGE_PRECURSORS_SQL = with_ctes(
    DETAILS,
    """
, ahead AS (
  SELECT *, EXISTS (SELECT 1 FROM states o WHERE o.account = r.account AND o.worker = r.worker AND o.state = 'offline'
                      AND o.poll_ts > r.poll_ts AND o.poll_ts <= r.poll_ts + INTERVAL 6 HOUR) AS failed
  FROM reported r
  WHERE state IN ('ok', 'low') AND poll_ts <= (SELECT max(poll_ts) FROM readings) - INTERVAL 6 HOUR
),
total AS (SELECT count(*) AS n, count(*) FILTER (failed) AS n_failed FROM ahead),
m AS (
  SELECT message, count(*) AS logged, count(*) FILTER (failed) AS logged_failed
  FROM (SELECT failed, unnest(list_distinct(messages)) AS message FROM ahead) GROUP BY message
)
SELECT message, logged::BIGINT AS logged, logged_failed::BIGINT AS logged_failed, (n - logged)::BIGINT AS others,
       (n_failed - logged_failed)::BIGINT AS others_failed,
       CASE WHEN n > logged AND n_failed > logged_failed
            THEN (logged_failed / logged) / ((n_failed - logged_failed) / (n - logged)) END AS lift
FROM m CROSS JOIN total
""",
)

#: how far ahead an outage counts as foretold
HOURS_AHEAD = 6


def outage_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log messages after which machines go offline within six hours, against all readings
    without the message (``lift`` above 1: more often than otherwise).

    Counts readings of hashing machines; those of the last six hours are left out, as their
    outcome is not known yet. A machine that vanishes from the pool's list has not failed.
    """
    f = Fleet(spark, data_dir)
    last = f.samples.where(F.col("worker").isNotNull()).agg(F.max("poll_ts")).first()[0]
    s = f.samples.withColumn("messages", F.array_distinct(log_messages(detail_text(F.col("detail"), "log"))))
    r = rd.with_state(rd.readings(s, ["account", "coin", "poll_ts", "worker", "hashrate", "messages"]), f.thresholds, f.params)
    later = Window.partitionBy("account", "worker").orderBy("poll_ts").rowsBetween(1, Window.unboundedFollowing)
    next_outage = F.min(F.when(F.col("state") == OFFLINE, F.col("poll_ts"))).over(later)
    soon = micros("_outage") - micros("poll_ts") <= F.lit(HOURS_AHEAD * MICROS_PER_HOUR)
    known = F.lit(last and last - dt.timedelta(hours=HOURS_AHEAD)).cast("timestamp")
    counted = r.withColumn("_outage", next_outage).where(F.col("state").isin(OK, LOW) & (F.col("poll_ts") <= known))
    # every reading counts once under no message, which gives the totals in the same pass
    under = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("messages", F.array().cast("array<string>")))
    checkpoint_dir(spark)
    counts = (
        counted.select(F.explode(under).alias("message"), F.coalesce(soon, F.lit(False)).alias("failed"))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("logged"), F.count_if("failed").alias("logged_failed"))
        .checkpoint()
    )
    total = counts.where(F.col("message").isNull()).first() or {"logged": 0, "logged_failed": 0}
    others = F.lit(total["logged"]).cast("long") - F.col("logged")
    others_failed = F.lit(total["logged_failed"]).cast("long") - F.col("logged_failed")
    return counts.where(F.col("message").isNotNull()).select(
        "message",
        "logged",
        "logged_failed",
        others.alias("others"),
        others_failed.alias("others_failed"),
        F.try_divide(F.col("logged_failed") / F.col("logged"), F.try_divide(others_failed, others)).alias("lift"),
    )
