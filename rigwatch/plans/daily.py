"""Daily status of every machine, run-based fault reports, and their export.

The daily report tells operations which machines were offline for long,
went offline often, or hashed low for a sustained stretch. Runs are computed
once over the whole history (partitioned by machine) so that a run crossing
midnight counts whole; a run belongs to the day it starts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.states import LOW, OFFLINE, OK
from rigwatch.functions.timeparts import hour_start, utc_day
from rigwatch.operators import cycles as cyc
from rigwatch.operators import runs as rn
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import CYCLES, READINGS, RUNS, STATES, with_ctes
from rigwatch.session import table_path
from rigwatch.sinks.tables import read_table, replace_partitions

DAILY_WORKER_STATUS_SQL = with_ctes(
    STATES,
    """
SELECT day, account, worker, count(*)::BIGINT AS observed,
       count(*) FILTER (WHERE state = 'offline')::BIGINT AS offline_polls,
       count(*) FILTER (WHERE state = 'low')::BIGINT AS low_polls,
       sum(hashrate) AS total_hashrate
FROM states GROUP BY day, account, worker
""",
)


def worker_day_counts(states: DataFrame) -> DataFrame:
    return states.groupBy(utc_day("poll_ts").alias("day"), "account", "worker").agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(F.col("state") == OFFLINE).alias("offline_polls"),
        F.count_if(F.col("state") == LOW).alias("low_polls"),
        F.count_if(F.col("state") == "unknown").alias("unknown_polls"),
        F.sum("hashrate").alias("total_hashrate"),
    )


def daily_worker_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and day: observed, offline and low polls and summed hashrate."""
    d = worker_day_counts(Fleet(spark, data_dir).states)
    return d.select("day", "account", "worker", "observed", "offline_polls", "low_polls", "total_hashrate")


FREQUENT_LOW_HASHRATE_SQL = with_ctes(
    STATES,
    """
SELECT day, account, worker, count(*) FILTER (WHERE state = 'low')::BIGINT AS low_polls
FROM states GROUP BY day, account, worker HAVING count(*) FILTER (WHERE state = 'low') >= 3
""",
)


def frequent_low_hashrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose hashrate is low on many polls of one day."""
    f = Fleet(spark, data_dir)
    d = worker_day_counts(f.states)
    return d.where(F.col("low_polls") >= f.params.frequent_low_polls).select("day", "account", "worker", "low_polls")


WORKER_RUNS_SQL = with_ctes(RUNS, "SELECT account, worker, state, start_ts, end_ts, readings, minutes FROM runs")


def worker_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's readings split into runs of one state over consecutive cycles."""
    f = Fleet(spark, data_dir)
    return rn.runs(f.states, f.params)


LONG_OFFLINE_SQL = with_ctes(
    RUNS, "SELECT account, worker, start_ts, end_ts, minutes FROM runs WHERE state = 'offline' AND minutes >= 60"
)


def long_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that stayed offline for a long unbroken stretch."""
    f = Fleet(spark, data_dir)
    return rn.runs_in_state(f.states, OFFLINE, f.params.long_run_minutes, f.params)


SUSTAINED_LOW_HASHRATE_SQL = with_ctes(
    RUNS, "SELECT account, worker, start_ts, end_ts, minutes FROM runs WHERE state = 'low' AND minutes >= 60"
)


def sustained_low_hashrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose hashrate stays below threshold for a long unbroken stretch."""
    f = Fleet(spark, data_dir)
    return rn.runs_in_state(f.states, LOW, f.params.long_run_minutes, f.params)


FREQUENT_OFFLINE_SQL = with_ctes(
    RUNS,
    """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, account, worker, count(*)::BIGINT AS offline_runs
FROM runs WHERE state = 'offline' GROUP BY 1, 2, 3 HAVING count(*) >= 3
""",
)


def frequent_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that go offline repeatedly within one day."""
    f = Fleet(spark, data_dir)
    per_day = rn.runs_per_day(f.states, OFFLINE, f.params)
    return per_day.where(F.col("runs") >= f.params.frequent_offline_runs).select(
        "day", "account", "worker", F.col("runs").alias("offline_runs")
    )


DAILY_REPORT_SQL = with_ctes(
    RUNS,
    """
, counts AS (
  SELECT day, account, worker, count(*)::BIGINT AS observed,
         count(*) FILTER (WHERE state = 'offline')::BIGINT AS offline_polls,
         count(*) FILTER (WHERE state = 'low')::BIGINT AS low_polls,
         count(*) FILTER (WHERE state = 'unknown')::BIGINT AS unknown_polls
  FROM states GROUP BY day, account, worker
),
flags AS (
  SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, account, worker,
         bool_or(state = 'offline' AND minutes >= 60) AS long_offline,
         count(*) FILTER (WHERE state = 'offline') >= 3 AS frequent_offline,
         bool_or(state = 'low' AND minutes >= 60) AS sustained_low
  FROM runs GROUP BY 1, 2, 3
)
SELECT c.day, c.account, c.worker, observed, offline_polls, low_polls, unknown_polls,
       (15 * offline_polls)::BIGINT AS offline_minutes,
       coalesce(long_offline, false) AS long_offline, coalesce(frequent_offline, false) AS frequent_offline,
       coalesce(sustained_low, false) AS sustained_low, low_polls >= 3 AS frequent_low
FROM counts c LEFT JOIN flags f ON c.day = f.day AND c.account = f.account AND c.worker = f.worker
""",
)

DAILY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("worker", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("offline_polls", T.LongType()),
        T.StructField("low_polls", T.LongType()),
        T.StructField("unknown_polls", T.LongType()),
        T.StructField("offline_minutes", T.LongType()),
        T.StructField("long_offline", T.BooleanType()),
        T.StructField("frequent_offline", T.BooleanType()),
        T.StructField("sustained_low", T.BooleanType()),
        T.StructField("frequent_low", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)



def build_daily_report(states: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The daily report rows from labelled readings (whole history).

    One pass: each reading is marked with whether it opens a run and whether
    that run is long (windows over the machine's readings), then a single
    aggregate per (day, account, worker) yields the counts and the flags of
    the runs that start that day.
    """
    marked = rn.with_long_run(rn.with_run_id(states.select("account", "worker", "poll_ts", "state"), params), params)
    long_run = F.col("long_run")
    opens = F.col("run_start")
    offline = F.col("state") == OFFLINE
    low = F.col("state") == LOW
    agg = marked.groupBy(utc_day("poll_ts").alias("day"), "account", "worker").agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(offline).alias("offline_polls"),
        F.count_if(low).alias("low_polls"),
        F.count_if(F.col("state") == "unknown").alias("unknown_polls"),
        F.bool_or(opens & offline & long_run).alias("long_offline"),
        (F.count_if(opens & offline) >= params.frequent_offline_runs).alias("frequent_offline"),
        F.bool_or(opens & low & long_run).alias("sustained_low"),
    )
    return agg.select(
        "day",
        "account",
        "worker",
        "observed",
        "offline_polls",
        "low_polls",
        "unknown_polls",
        (F.col("offline_polls") * F.lit(params.poll_minutes)).alias("offline_minutes"),
        "long_offline",
        "frequent_offline",
        "sustained_low",
        (F.col("low_polls") >= params.frequent_low_polls).alias("frequent_low"),
    )


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily status of each machine with its long / frequent / sustained fault flags."""
    f = Fleet(spark, data_dir)
    return build_daily_report(f.states, f.params)


def report_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "daily_report")


def day_partition_path(base: str, day) -> str:
    return os.path.join(base, f"day={day}")


def export_summary(report: DataFrame) -> DataFrame:
    flagged = F.col("long_offline") | F.col("frequent_offline") | F.col("sustained_low") | F.col("frequent_low")
    return report.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flagged).alias("flagged"),
        F.count_distinct("account").alias("accounts"),
    )


def daily_messages(spark: SparkSession, base: str, summary: DataFrame) -> DataFrame:
    """One daily status message per day, its report partition attached."""
    path_col = F.concat(F.lit(base.rstrip("/") + "/day="), F.col("day").cast("string"))
    return summary.select(
        "day",
        F.format_string("Daily machine status %s", F.col("day").cast("string")).alias("subject"),
        F.format_string(
            "%d machine-days reported for %d accounts, %d flagged (long or frequent offline, sustained or frequent low).",
            F.col("rows"),
            F.col("accounts"),
            F.col("flagged"),
        ).alias("contents"),
        F.array(path_col).alias("attachments"),
    )


def daily_report_export(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Publish the daily report as a table partitioned by day.

    ``days`` names the days to publish (default: the whole history); only what they
    depend on is read. Only the days present in the recomputed rows are replaced
    (dynamic partition overwrite), so rerunning is idempotent and other days are
    left untouched. A daily message per day, carrying its partition path as the
    attachment, is written next to it. Returns per-day row, flag and account counts.
    """
    f = Fleet(spark, data_dir)
    base = report_path(spark, data_dir)
    whole = days is None
    report = build_daily_report(f.states, f.params) if whole else report_for_days(f.states, days, f.params)
    replace_partitions(report, base, ["day"])
    stored = read_table(spark, base, DAILY_REPORT_SCHEMA)
    if not whole:
        stored = stored.where(F.col("day").isin(days))
    summary = export_summary(stored)
    replace_partitions(daily_messages(spark, base, summary), table_path(spark, data_dir, "daily_messages"), ["day"])
    return summary.select("day", "rows", "flagged", "accounts")


def near_days(states: DataFrame, days: list, params: Params = DEFAULT) -> DataFrame:
    """The readings that the daily report rows of the given days depend on.

    A day's rows need its own readings, the reading one poll interval before
    it (does its first reading continue a run?) and ``long_run_minutes`` after
    it (is a run starting late that day long?). The filter on poll_ts is
    pushed to the scan, so restating a few days reads a few days.
    """
    before = dt.timedelta(minutes=params.poll_minutes)
    after = dt.timedelta(days=1, minutes=params.long_run_minutes)
    near = F.lit(False)
    for d in days:
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        near = near | ((F.col("poll_ts") >= F.lit(start - before)) & (F.col("poll_ts") < F.lit(start + after)))
    return states.where(near)


def report_for_days(states: DataFrame, days: list, params: Params = DEFAULT) -> DataFrame:
    """The daily report rows of the given days, reading only what they depend on."""
    return build_daily_report(near_days(states, days, params), params).where(F.col("day").isin(days))


def restate_days(spark: SparkSession, data_dir: str, listing: DataFrame) -> None:
    """Recompute the stored daily report for the listed days and replace only
    those day partitions (other days are left as they are)."""
    base = report_path(spark, data_dir)
    f = Fleet(spark, data_dir)
    # the distinct listed days: bounded by the calendar of the history
    days = sorted(r["day"] for r in listing.select("day").distinct().collect())
    if not days:
        return
    replace_partitions(report_for_days(f.states, days, f.params), base, ["day"])


MEAN_TIME_BETWEEN_FAILURES_SQL = with_ctes(
    RUNS,
    """
, o AS (SELECT account, worker, count(*) FILTER (WHERE state = 'offline') AS offline_runs FROM runs GROUP BY 1, 2),
h AS (SELECT account, worker, (15 * count(*) FILTER (WHERE state IN ('ok', 'low')))::BIGINT AS hashing_minutes
      FROM states GROUP BY 1, 2)
SELECT o.account, o.worker, offline_runs::BIGINT AS offline_runs, hashing_minutes,
       CASE WHEN offline_runs > 0 THEN hashing_minutes / offline_runs END AS mtbf_minutes
FROM o JOIN h ON o.account = h.account AND o.worker = h.worker
""",
)


def mean_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hashing time between offline episodes of each machine, over the whole history."""
    f = Fleet(spark, data_dir)
    marked = rn.with_run_id(f.states.select("account", "worker", "poll_ts", "state"), f.params)
    agg = marked.groupBy("account", "worker").agg(
        F.count_if(F.col("run_start") & (F.col("state") == OFFLINE)).alias("offline_runs"),
        (F.count_if(F.col("state").isin(OK, LOW)) * F.lit(f.params.poll_minutes)).alias("hashing_minutes"),
    )
    return agg.select(
        "account",
        "worker",
        "offline_runs",
        "hashing_minutes",
        F.when(F.col("offline_runs") > 0, F.col("hashing_minutes") / F.col("offline_runs")).alias("mtbf_minutes"),
    )


RECOVERED_WORKERS_SQL = with_ctes(
    RUNS,
    """
, nxt AS (
  SELECT *, lead(state) OVER (PARTITION BY account, worker ORDER BY start_ts) AS next_state,
            lead(start_ts) OVER (PARTITION BY account, worker ORDER BY start_ts) AS next_ts
  FROM runs
)
SELECT account, worker, start_ts AS offline_start, end_ts AS offline_end, next_ts AS recovered_ts
FROM nxt WHERE state = 'offline' AND next_state IN ('ok', 'low')
""",
)


def recovered_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that came back to hashing after being offline, with when the outage began."""
    f = Fleet(spark, data_dir)
    r = rn.runs(f.states, f.params)
    w = Window.partitionBy("account", "worker").orderBy("start_ts")
    nxt = r.withColumn("_next_state", F.lead("state").over(w)).withColumn("_next_ts", F.lead("start_ts").over(w))
    return nxt.where((F.col("state") == OFFLINE) & F.col("_next_state").isin(OK, LOW)).select(
        "account",
        "worker",
        F.col("start_ts").alias("offline_start"),
        F.col("end_ts").alias("offline_end"),
        F.col("_next_ts").alias("recovered_ts"),
    )


OFFLINE_DURATION_HISTOGRAM_SQL = with_ctes(
    RUNS,
    """
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day,
       (CASE WHEN minutes >= 360 THEN 360 WHEN minutes >= 120 THEN 120 WHEN minutes >= 60 THEN 60
             WHEN minutes >= 30 THEN 30 ELSE 15 END)::BIGINT AS bucket_min,
       count(*)::BIGINT AS runs, count(DISTINCT (account, worker))::BIGINT AS workers
FROM runs WHERE state = 'offline' GROUP BY 1, 2
""",
)

# lower bounds (minutes) of the offline-run length buckets
DURATION_BUCKETS = [15, 30, 60, 120, 360]


def offline_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily histogram of offline-run lengths across the fleet."""
    f = Fleet(spark, data_dir)
    r = rn.runs(f.states, f.params).where(F.col("state") == OFFLINE)
    bucket = F.lit(DURATION_BUCKETS[0])
    for b in DURATION_BUCKETS[1:]:
        bucket = F.when(F.col("minutes") >= b, F.lit(b)).otherwise(bucket)
    return r.groupBy(utc_day("start_ts").alias("day"), bucket.cast("long").alias("bucket_min")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("account", "worker").alias("workers")
    )


WORKER_FLAPPING_SQL = with_ctes(
    STATES,
    """
, ch AS (SELECT *, lag(state) OVER (PARTITION BY account, worker ORDER BY poll_ts) AS prev FROM states)
SELECT day, account, worker, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE state = 'offline')::BIGINT AS to_offline
FROM ch WHERE prev IS NOT NULL AND prev <> state GROUP BY 1, 2, 3
""",
)


def worker_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each machine changes state per day."""
    f = Fleet(spark, data_dir)
    s = f.states.select("account", "worker", "poll_ts", "state")
    prev = F.lag("state").over(Window.partitionBy("account", "worker").orderBy("poll_ts"))
    ch = s.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("state")))
    return ch.groupBy(utc_day("poll_ts").alias("day"), "account", "worker").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(F.col("state") == OFFLINE).alias("to_offline")
    )


WORST_WORKERS_DAILY_SQL = with_ctes(
    STATES,
    """
, d AS (SELECT day, account, worker, count(*) FILTER (WHERE state = 'offline') AS offline_polls
        FROM states GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, account ORDER BY offline_polls DESC, worker) AS rank
      FROM d WHERE offline_polls > 0)
SELECT day, account, rank::INT AS rank, worker, offline_polls::BIGINT AS offline_polls FROM r WHERE rank <= 5
""",
)


def worst_workers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machines of each account with the most offline polls per day (top five).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so even an account with a huge fleet ships at most k rows per
    map task and day.
    """
    f = Fleet(spark, data_dir)
    d = worker_day_counts(f.states).where(F.col("offline_polls") > 0)
    w = Window.partitionBy("day", "account").orderBy(F.col("offline_polls").desc(), F.col("worker").asc())
    ranked = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= f.params.worst_k)
    return ranked.select("day", "account", F.col("rank").cast("int").alias("rank"), "worker", "offline_polls")


STATUS_CHART_SERIES_SQL = with_ctes(
    STATES, "SELECT account, hour_start, state, count(*)::BIGINT AS readings FROM states GROUP BY 1, 2, 3"
)


def hourly_states(states: DataFrame) -> DataFrame:
    """account, hour_start, state, readings: readings per state and clock hour."""
    return states.groupBy("account", hour_start("poll_ts").alias("hour_start"), "state").agg(
        F.count(F.lit(1)).alias("readings")
    )


def status_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of readings per state for each account (data behind the status charts)."""
    return hourly_states(Fleet(spark, data_dir).states)


WORKER_UPTIME_DAILY_SQL = with_ctes(
    READINGS + "," + CYCLES,
    """
, okc AS (SELECT account, CAST(timezone('UTC', poll_ts) AS DATE) AS day, count(*) AS ok_cycles
          FROM cycles WHERE status = 'ok' GROUP BY 1, 2),
h AS (SELECT day, account, worker, count(*) FILTER (WHERE hashrate > 0) AS hashing FROM site_readings GROUP BY 1, 2, 3)
SELECT h.day, h.account, h.worker, coalesce(ok_cycles, 0)::BIGINT AS ok_cycles, hashing::BIGINT AS hashing,
       CASE WHEN coalesce(ok_cycles, 0) > 0 THEN hashing / ok_cycles END AS uptime
FROM h LEFT JOIN okc ON h.account = okc.account AND h.day = okc.day
""",
)


def worker_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of its account's ok fetches in which each machine was hashing."""
    f = Fleet(spark, data_dir)
    r = f.readings(["account", "poll_ts", "worker", "hashrate"])
    h = r.groupBy(utc_day("poll_ts").alias("day"), "account", "worker").agg(
        F.count_if(F.col("hashrate") > 0).alias("hashing")
    )
    okc = (
        f.cycles.where(F.col("status") == cyc.OK)
        .groupBy("account", utc_day("poll_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("ok_cycles"))
    )
    out = h.join(okc, on=["account", "day"], how="left").withColumn("ok_cycles", F.coalesce("ok_cycles", F.lit(0)).cast("long"))
    return out.select(
        "day", "account", "worker", "ok_cycles", "hashing", F.try_divide(F.col("hashing"), F.col("ok_cycles")).alias("uptime")
    )
