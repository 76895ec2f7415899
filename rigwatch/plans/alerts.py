"""Alert jobs: missing machines, the stock rule set, quiet hours, offline reports,
status boards, alert transitions and digests.

Alerts are small per cycle (a few rows per account, site and kind), so after
the first aggregate over readings everything here moves little data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import Params, session_params
from rigwatch.functions.states import LOW, OFFLINE, OK, UNKNOWN
from rigwatch.functions.timeparts import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    hour_start,
    in_hours,
    micros,
    utc_day,
    utc_hour,
    utc_minute_text,
)
from rigwatch.operators import alerts as al
from rigwatch.operators import cycles as cyc
from rigwatch.operators import readings as rd
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import ALERTS, READINGS, STATES, with_ctes

# Reference SQL of the registry-based jobs reads the landed tables plus the
# registry table as a view named ``registry`` (account, site, registered_count).
MISSING_MACHINES_SQL = with_ctes(
    ALERTS, "SELECT account, poll_ts, site, 'missing' AS kind, missing AS machines FROM missing_counts WHERE missing > 0"
)
MISSING_REPORT_SQL = with_ctes(
    ALERTS, "SELECT account, poll_ts, site, registered_count, listed, missing FROM missing_counts WHERE missing > 0"
)
RULE_SET_SQL = with_ctes(ALERTS, "SELECT account, poll_ts, site, kind, machines FROM alerts_all")
QUIET_HOURS_GATE_SQL = with_ctes(ALERTS, "SELECT account, poll_ts, site, kind, machines FROM gated")
ALERT_DIGEST_COUNTS_SQL = with_ctes(
    ALERTS,
    """
SELECT account, poll_ts, count(*)::BIGINT AS alerts,
       coalesce(sum(machines) FILTER (WHERE kind = 'offline'), 0)::BIGINT AS offline_machines,
       coalesce(sum(machines) FILTER (WHERE kind = 'low'), 0)::BIGINT AS low_machines,
       coalesce(sum(machines) FILTER (WHERE kind = 'missing'), 0)::BIGINT AS missing_machines
FROM gated GROUP BY account, poll_ts
""",
)
MISSING_MACHINE_MINUTES_SQL = with_ctes(
    ALERTS,
    """
SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, account, site, count(*)::BIGINT AS cycles,
       (15 * sum(missing))::BIGINT AS missing_minutes
FROM missing_counts WHERE missing > 0 GROUP BY 1, 2, 3
""",
)
ACCOUNT_AVAILABILITY_DAILY_SQL = with_ctes(
    ALERTS,
    """
, r AS (SELECT day, account, count(*) AS readings, count(*) FILTER (WHERE hashrate > 0) AS hashing
        FROM site_readings GROUP BY 1, 2),
m AS (SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, account, sum(missing) AS missing
      FROM missing_counts WHERE missing > 0 GROUP BY 1, 2)
SELECT coalesce(r.day, m.day) AS day, coalesce(r.account, m.account) AS account,
       coalesce(readings, 0)::BIGINT AS readings, coalesce(hashing, 0)::BIGINT AS hashing,
       coalesce(missing, 0)::BIGINT AS missing,
       coalesce(hashing, 0) / (coalesce(readings, 0) + coalesce(missing, 0)) AS availability
FROM r FULL OUTER JOIN m ON r.day = m.day AND r.account = m.account
""",
)
ACCOUNT_STATUS_BOARD_SQL = with_ctes(
    ALERTS,
    """
, latest AS (SELECT account, max(poll_ts) AS poll_ts FROM cycles GROUP BY account),
lc AS (SELECT l.account, l.poll_ts, c.status FROM latest l JOIN cycles c USING (account, poll_ts)),
cnt AS (SELECT account, poll_ts, count(*) AS listed, count(*) FILTER (WHERE state = 'offline') AS offline,
               count(*) FILTER (WHERE state = 'low') AS low, count(*) FILTER (WHERE state = 'unknown') AS unknown,
               sum(hashrate) AS total_hashrate
        FROM states GROUP BY 1, 2),
mis AS (SELECT account, poll_ts, sum(missing) AS missing FROM missing_counts WHERE missing > 0 GROUP BY 1, 2)
SELECT lc.account, lc.poll_ts, lc.status, coalesce(listed, 0)::BIGINT AS listed,
       coalesce(offline, 0)::BIGINT AS offline, coalesce(low, 0)::BIGINT AS low,
       coalesce(unknown, 0)::BIGINT AS unknown,
       CASE WHEN lc.status = 'error' THEN NULL ELSE coalesce(mis.missing, 0) END::BIGINT AS missing,
       total_hashrate
FROM lc LEFT JOIN cnt USING (account, poll_ts) LEFT JOIN mis USING (account, poll_ts)
""",
)
SITE_STATUS_BOARD_SQL = with_ctes(
    ALERTS,
    """
, latest AS (SELECT account, max(poll_ts) AS poll_ts FROM cycles WHERE status IN ('ok', 'empty') GROUP BY account),
lv AS (SELECT s.account, s.poll_ts, s.site, count(*) AS live, count(*) FILTER (WHERE state = 'offline') AS offline,
              count(*) FILTER (WHERE state = 'low') AS low
       FROM states s JOIN latest l ON s.account = l.account AND s.poll_ts = l.poll_ts GROUP BY 1, 2, 3),
rg AS (SELECT l.account, l.poll_ts, g.site, g.registered_count FROM latest l JOIN registry g ON g.account = l.account)
SELECT coalesce(rg.account, lv.account) AS account, coalesce(rg.site, lv.site) AS site,
       coalesce(rg.poll_ts, lv.poll_ts) AS poll_ts, rg.registered_count,
       coalesce(live, 0)::BIGINT AS live, coalesce(offline, 0)::BIGINT AS offline, coalesce(low, 0)::BIGINT AS low,
       CASE WHEN rg.registered_count IS NOT NULL
            THEN greatest(rg.registered_count - coalesce(live, 0), 0) END::BIGINT AS missing
FROM rg FULL OUTER JOIN lv ON rg.account = lv.account AND rg.poll_ts = lv.poll_ts AND rg.site IS NOT DISTINCT FROM lv.site
""",
)
ALERT_TRANSITIONS_SQL = with_ctes(
    ALERTS,
    """
, chain AS (
  SELECT account, poll_ts, lag(poll_ts) OVER w AS prev_ts, lead(poll_ts) OVER w AS next_ts
  FROM cycles WHERE status IN ('ok', 'empty') WINDOW w AS (PARTITION BY account ORDER BY poll_ts)
),
a AS (SELECT x.*, c.prev_ts, c.next_ts FROM alerts_all x JOIN chain c USING (account, poll_ts))
SELECT account, site, kind, poll_ts, 'opened' AS change, machines FROM a
WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.account = a.account AND b.site IS NOT DISTINCT FROM a.site
                  AND b.kind = a.kind AND b.poll_ts = a.prev_ts)
UNION ALL
SELECT account, site, kind, next_ts AS poll_ts, 'cleared' AS change, NULL::BIGINT AS machines FROM a
WHERE next_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a b WHERE b.account = a.account AND b.site IS NOT DISTINCT FROM a.site
                  AND b.kind = a.kind AND b.poll_ts = a.next_ts)
""",
)
REGISTRY_COVERAGE_SQL = with_ctes(
    ALERTS,
    """
, g AS (SELECT account, sum(registered_count) AS registered_machines FROM registry GROUP BY account),
p AS (SELECT account, bool_or(status = 'ok') AS ever_ok FROM cycles GROUP BY account)
SELECT coalesce(g.account, p.account) AS account, g.account IS NOT NULL AS registered,
       p.account IS NOT NULL AS fetched, coalesce(p.ever_ok, false) AS ever_ok,
       registered_machines::BIGINT AS registered_machines
FROM g FULL OUTER JOIN p ON g.account = p.account
""",
)


ALERT_WAIT_TIMES_SQL = with_ctes(
    ALERTS,
    """
, waits AS (SELECT unnest([1, 5, 15, 60]) AS wait),
kinds AS (SELECT unnest(['offline', 'low', 'missing']) AS kind),
early_states AS (SELECT * FROM states JOIN waits ON received_ts <= poll_ts + wait * INTERVAL 1 MINUTE),
early_cycles AS (
  SELECT DISTINCT wait, account, poll_ts FROM pool_polls JOIN waits ON fetched_ts <= poll_ts + wait * INTERVAL 1 MINUTE
  WHERE status IN ('ok', 'empty')
),
early AS (
  SELECT wait, account, poll_ts, site, state AS kind, count(*) AS machines FROM early_states
  WHERE state IN ('offline', 'low') GROUP BY ALL
  UNION ALL
  SELECT c.wait, c.account, c.poll_ts, g.site, 'missing', g.registered_count - count(s.worker)
  FROM early_cycles c JOIN registry g ON g.account = c.account LEFT JOIN early_states s
    ON s.wait = c.wait AND s.account = c.account AND s.poll_ts = c.poll_ts AND s.site = g.site
  GROUP BY c.wait, c.account, c.poll_ts, g.site, g.registered_count HAVING g.registered_count > count(s.worker)
),
pairs AS (
  SELECT coalesce(e.wait, f.wait) AS wait, coalesce(e.kind, f.kind) AS kind, e.machines AS early, f.machines AS final
  FROM early e FULL OUTER JOIN (SELECT * FROM alerts_all CROSS JOIN waits) f
    ON e.wait = f.wait AND e.account = f.account AND e.poll_ts = f.poll_ts AND e.kind = f.kind
   AND e.site IS NOT DISTINCT FROM f.site
)
SELECT w.wait::BIGINT AS wait_minutes, k.kind, count(final)::BIGINT AS final_alerts,
       count(*) FILTER (early = final)::BIGINT AS same, count(*) FILTER (early <> final)::BIGINT AS changed,
       count(*) FILTER (final IS NOT NULL AND early IS NULL)::BIGINT AS late,
       count(*) FILTER (final IS NULL AND early IS NOT NULL)::BIGINT AS false_alerts
FROM waits w CROSS JOIN kinds k LEFT JOIN pairs p ON p.wait = w.wait AND p.kind = k.kind GROUP BY 1, 2
""",
)


def missing_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered machines not listed, per account, site and ok or empty cycle."""
    f = Fleet(spark, data_dir)
    return al.missing_alerts(f.registry, f.polls, f.site_readings(["account", "poll_ts", "worker"]), f.params)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, listed and missing machines per account, site and cycle,
    whole-account outages (empty cycles) included; never gated."""
    f = Fleet(spark, data_dir)
    m = al.missing_counts(f.registry, f.polls, f.site_readings(["account", "poll_ts", "worker"]), f.params)
    return m.where(F.col("missing") > 0)


def rules(f: Fleet) -> DataFrame:
    return al.rule_set(f.states, f.registry, f.polls, f.params)


def rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline, low-hashrate and missing rules over all cycles, combined."""
    return rules(Fleet(spark, data_dir))


def quiet_hours_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-set alerts with offline alerts withheld during quiet hours."""
    f = Fleet(spark, data_dir)
    return al.quiet_hours_gate(rules(f), f.params)


#: hourly alerts for sites that are staffed by day, with minimum hashrates of their own
DAY_SHIFT = Params(
    alert_minutes=60,
    quiet_start_hour=22,
    quiet_end_hour=8,
    gated_kinds=(OFFLINE, LOW),
    min_hashrates=("btc=100", "dash=1.5"),
)


def on_alert_period(params: Params) -> Column:
    """Whether poll_ts is a whole number of alert periods after midnight UTC."""
    of_day = F.pmod(micros("poll_ts"), F.lit(MICROS_PER_DAY))
    return of_day % F.lit(params.alert_minutes * MICROS_PER_MINUTE) == 0


def alerts_with_settings(spark: SparkSession, data_dir: str, settings: Params = DAY_SHIFT) -> DataFrame:
    """Alerts under the caller's own period, minimum hashrates, quiet hours and gated kinds.

    What is set on the session or the command line comes before ``settings``. With
    ``settings=Params()`` and nothing set, the alerts are those of ``quiet_hours_gate``.
    """
    f = Fleet(spark, data_dir, session_params(spark, settings))
    due = on_alert_period(f.params)
    alerts = al.rule_set(f.states.where(due), f.registry, f.polls.where(due), f.params)
    return al.quiet_hours_gate(alerts, f.params)


#: minutes that a cycle might wait for its data before it raises alerts
WAITS = (1, 5, 15, 60)


def alert_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts would be false, changed or late if cycles alerted after each wait.

    A reading counts for a wait if its first copy had arrived by then, and so does a fetch
    attempt; both are compared with the alerts over all data. Each reading is counted for
    all waits at once, so the samples are read and shuffled once.
    """
    f = Fleet(spark, data_dir)
    waits = [*WAITS, None]

    def by(wait: int | None, arrived: str) -> Column:
        delay = micros(arrived) - micros("poll_ts")
        return F.lit(True) if wait is None else delay <= F.lit(wait * MICROS_PER_MINUTE)

    columns = ["account", "coin", "poll_ts", "worker", "hashrate", "received_ts"]
    states = rd.with_state(f.site_readings(columns), f.thresholds, f.params)
    counts = states.groupBy("account", "poll_ts", "site").agg(
        *[F.count_if(by(w, "received_ts")).alias(f"live_{w}") for w in waits],
        *[F.count_if(by(w, "received_ts") & (F.col("state") == k)).alias(f"{k}_{w}") for w in waits for k in (OFFLINE, LOW)],
    )
    answered = F.col("status").isin(cyc.OK, cyc.EMPTY)
    cycles = f.polls.groupBy("account", "poll_ts").agg(
        *[F.bool_or(answered & by(w, "fetched_ts")).alias(f"answered_{w}") for w in waits]
    )
    expected = cycles.where("answered_None").join(f.registry.select("account", "site", "registered_count"), "account")
    both = counts.join(expected, ["account", "poll_ts", "site"], "full_outer")

    def machines(kind: str, wait: int | None) -> Column:
        if kind != al.MISSING:
            return F.coalesce(f"{kind}_{wait}", F.lit(0))
        short = F.col("registered_count") - F.coalesce(f"live_{wait}", F.lit(0))
        return F.when(F.col(f"answered_{wait}") & (short > 0), short).otherwise(0)

    pairs = [
        F.struct(
            F.lit(w).cast("long").alias("wait_minutes"),
            F.lit(kind).alias("kind"),
            machines(kind, w).cast("long").alias("early"),
            machines(kind, None).cast("long").alias("final"),
        )
        for w in WAITS
        for kind in (OFFLINE, LOW, al.MISSING)
    ]
    early, final = F.col("early"), F.col("final")
    found = (
        both.select(F.inline(F.array(*pairs)))
        .groupBy("wait_minutes", "kind")
        .agg(
            F.count_if(final > 0).alias("final_alerts"),
            F.count_if((final > 0) & (early == final)).alias("same"),
            F.count_if((final > 0) & (early > 0) & (early != final)).alias("changed"),
            F.count_if((final > 0) & (early == 0)).alias("late"),
            F.count_if((final == 0) & (early > 0)).alias("false_alerts"),
        )
    )
    rows = [(w, kind) for w in WAITS for kind in (OFFLINE, LOW, al.MISSING)]
    every = spark.createDataFrame(rows, "wait_minutes long, kind string")
    return every.join(found, ["wait_minutes", "kind"], "left").na.fill(0)


OFFLINE_REPORT_SQL = with_ctes(
    READINGS,
    """
SELECT hour_start, account, site, count(DISTINCT worker)::BIGINT AS offline_workers,
       string_agg(DISTINCT worker, ',' ORDER BY worker) AS workers
FROM site_readings WHERE hashrate <= 0 GROUP BY hour_start, account, site
""",
)

HOURLY_OFFLINE_REPORT_SQL = with_ctes(
    READINGS,
    """
SELECT hour_start, account, site, count(DISTINCT worker)::BIGINT AS offline_workers,
       string_agg(DISTINCT worker, ',' ORDER BY worker) AS workers
FROM site_readings WHERE hashrate <= 0 AND hour(timezone('UTC', poll_ts)) BETWEEN 7 AND 22
GROUP BY hour_start, account, site
""",
)


HOURLY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("offline_workers", T.LongType()),
        T.StructField("workers", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.LongType()),
    ]
)


def offline_hours(site_readings: DataFrame) -> DataFrame:
    """hour_start, account, site, offline_workers, workers (names sorted, comma-joined).

    Names are made distinct per hour with a partial aggregate first, so the
    list built per (hour, account, site) holds each offline machine once.
    """
    off = site_readings.where(F.col("hashrate") <= 0).select(
        hour_start("poll_ts").alias("hour_start"), "account", "site", "worker"
    )
    names = off.distinct()
    return names.groupBy("hour_start", "account", "site").agg(
        F.count(F.lit(1)).alias("offline_workers"),
        F.array_join(F.array_sort(F.collect_list("worker")), ",").alias("workers"),
    )


def offline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly offline machines per account and site, all hours included."""
    return offline_hours(Fleet(spark, data_dir).site_readings(["account", "poll_ts", "worker", "hashrate"]))


def gate_hours(df: DataFrame, f: Fleet) -> DataFrame:
    quiet = in_hours(utc_hour(F.col("hour_start")), f.params.quiet_start_hour, f.params.quiet_end_hour)
    return df.where(~quiet)


def in_hour(start: dt.datetime) -> Column:
    """Whether poll_ts lies in the hour from ``start``; reaches the scan as a range."""
    return (F.col("poll_ts") >= F.lit(start)) & (F.col("poll_ts") < F.lit(start + dt.timedelta(hours=1)))


def hourly_messages(base: str, report: DataFrame) -> DataFrame:
    """One hourly offline message per reported hour, its report partition attached."""
    per_hour = report.groupBy("hour_start").agg(
        F.countDistinct("account").alias("accounts"), F.sum("offline_workers").alias("machines")
    )
    path = F.concat(
        F.lit(base.rstrip("/") + "/day="),
        utc_day("hour_start").cast("string"),
        F.lit("/hour="),
        micros("hour_start").cast("string"),
    )
    return per_hour.select(
        "hour_start",
        F.format_string("Offline machines, hour of %s UTC", utc_minute_text("hour_start")).alias(
            "subject"
        ),
        F.format_string("%d offline machine(s) in %d account(s).", F.col("machines"), F.col("accounts")).alias(
            "contents"
        ),
        F.array(path).alias("attachments"),
        utc_day("hour_start").alias("day"),
        micros("hour_start").alias("hour"),
    )


def hourly_offline_report(spark: SparkSession, data_dir: str, hours: list[dt.datetime] | None = None) -> DataFrame:
    """Hourly offline machines per account and site, withheld during quiet hours.

    The report is stored partitioned by day and hour; each hour's message row
    carries the path of its partition as the attachment. By default every hour is
    recomputed and the report rewritten whole. With ``hours`` (a time within each,
    UTC unless it has a zone) only their samples are read and only their partitions
    replaced, also where nothing is offline any more; their rows are returned.
    """
    from rigwatch.session import table_path
    from rigwatch.sinks.tables import read_table, replace_table

    f = Fleet(spark, data_dir)
    readings = f.site_readings(["account", "poll_ts", "worker", "hashrate"])
    base = table_path(spark, data_dir, "hourly_offline_report")
    outbox = table_path(spark, data_dir, "hourly_messages")
    if hours is None:
        report = gate_hours(offline_hours(readings), f)
        parts = report.withColumn("day", utc_day("hour_start")).withColumn("hour", micros("hour_start"))
        replace_table(parts, base, ["day", "hour"])
        stored = read_table(spark, base, HOURLY_REPORT_SCHEMA).drop("day", "hour")
        replace_table(hourly_messages(base, stored), outbox, ["day", "hour"])
        return stored
    keys = []
    for time in hours:
        start = time.replace(minute=0, second=0, microsecond=0, tzinfo=time.tzinfo or dt.timezone.utc)
        keys.append(int(start.timestamp()) * 1_000_000)
        part = f"day={start.astimezone(dt.timezone.utc):%Y-%m-%d}/hour={keys[-1]}"
        report = gate_hours(offline_hours(readings.where(in_hour(start))), f)
        replace_table(report, f"{base}/{part}")
        stored = read_table(spark, f"{base}/{part}", report.schema)
        replace_table(hourly_messages(base, stored).drop("day", "hour"), f"{outbox}/{part}")
    return read_table(spark, base, HOURLY_REPORT_SCHEMA).where(F.col("hour").isin(keys)).drop("day", "hour")


ACCOUNT_SUMMARY_SQL = with_ctes(
    STATES,
    """
SELECT account, any_value(coin) AS coin, poll_ts, count(*)::BIGINT AS listed,
       count(*) FILTER (WHERE state = 'offline')::BIGINT AS offline,
       count(*) FILTER (WHERE state = 'low')::BIGINT AS low,
       count(*) FILTER (WHERE state = 'unknown')::BIGINT AS unknown,
       sum(hashrate) AS total_hashrate
FROM states GROUP BY account, poll_ts
""",
)


def cycle_counts(states: DataFrame) -> DataFrame:
    return states.groupBy("account", "poll_ts").agg(
        F.first("coin", ignorenulls=True).alias("coin"),
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("state") == OFFLINE).alias("offline"),
        F.count_if(F.col("state") == LOW).alias("low"),
        F.count_if(F.col("state") == UNKNOWN).alias("unknown"),
        F.sum("hashrate").alias("total_hashrate"),
    )


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and cycle: machines listed, offline, low, unknown and total hashrate."""
    c = cycle_counts(Fleet(spark, data_dir).states)
    return c.select("account", "coin", "poll_ts", "listed", "offline", "low", "unknown", "total_hashrate")


def with_expected(site_level: DataFrame, f: Fleet, cycles: DataFrame | None = None) -> DataFrame:
    """Per-site counts joined (full outer, null sites kept apart) with the
    registered sites expected at each ok or empty cycle; ``missing`` is the
    shortfall of a registered site, 0 elsewhere."""
    expected = al.expected_sites(f.registry, f.polls, f.params)
    if cycles is not None:
        expected = expected.join(cycles, on=["account", "poll_ts"], how="left_semi")
    both = site_level.join(expected, on=["account", "poll_ts", "site"], how="full_outer")
    live = F.coalesce(F.col("live"), F.lit(0)).cast("long")
    return both.withColumn(
        "missing", F.greatest(F.coalesce(F.col("registered_count") - live, F.lit(0)), F.lit(0)).cast("long")
    )


def account_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every account: its latest cycle and the machines listed,
    offline, low, unknown and missing in it.

    The readings of each account's latest cycle are counted once per site; the
    same rows give the per-account totals and, joined with the registry, the
    missing machines.
    """
    f = Fleet(spark, data_dir)
    latest = f.cycles.groupBy("account").agg(F.max(F.struct("poll_ts", "status")).alias("_l")).select(
        "account", F.col("_l.poll_ts").alias("poll_ts"), F.col("_l.status").alias("status")
    )
    at_latest = latest.select("account", "poll_ts")
    site_level = (
        f.states.join(at_latest, on=["account", "poll_ts"], how="left_semi")
        .groupBy("account", "poll_ts", "site")
        .agg(
            F.count(F.lit(1)).alias("live"),
            F.count_if(F.col("state") == OFFLINE).alias("offline"),
            F.count_if(F.col("state") == LOW).alias("low"),
            F.count_if(F.col("state") == UNKNOWN).alias("unknown"),
            F.sum("hashrate").alias("hashrate"),
        )
    )
    per_account = (
        with_expected(site_level, f, at_latest)
        .groupBy("account", "poll_ts")
        .agg(
            F.sum("live").alias("listed"),
            F.sum("offline").alias("offline"),
            F.sum("low").alias("low"),
            F.sum("unknown").alias("unknown"),
            F.sum("missing").alias("_missing"),
            F.sum("hashrate").alias("total_hashrate"),
        )
    )
    out = latest.join(per_account, on=["account", "poll_ts"], how="left")
    zero = F.lit(0).cast("long")
    return out.select(
        "account",
        "poll_ts",
        "status",
        F.coalesce(F.col("listed").cast("long"), zero).alias("listed"),
        F.coalesce(F.col("offline").cast("long"), zero).alias("offline"),
        F.coalesce(F.col("low").cast("long"), zero).alias("low"),
        F.coalesce(F.col("unknown").cast("long"), zero).alias("unknown"),
        F.when(F.col("status") == cyc.ERROR, F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("_missing").cast("long"), zero))
        .alias("missing"),
        "total_hashrate",
    )


def site_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site view of each account at its latest ok or empty cycle: registered,
    listed, offline, low and missing machines."""
    f = Fleet(spark, data_dir)
    latest = cyc.live_cycles(f.polls).groupBy("account").agg(F.max("poll_ts").alias("poll_ts"))
    live = (
        f.states.join(latest, on=["account", "poll_ts"], how="left_semi")
        .groupBy("account", "poll_ts", "site")
        .agg(
            F.count(F.lit(1)).alias("live"),
            F.count_if(F.col("state") == OFFLINE).alias("offline"),
            F.count_if(F.col("state") == LOW).alias("low"),
        )
    )
    reg = latest.join(f.registry.select("account", "site", "registered_count"), on="account", how="inner")
    keys = ["account", "poll_ts", "site"]
    both = reg.join(live, on=[reg[k].eqNullSafe(live[k]) for k in keys], how="full_outer").select(
        *[F.coalesce(reg[k], live[k]).alias(k) for k in keys],
        reg["registered_count"],
        live["live"],
        live["offline"],
        live["low"],
    )
    zero = F.lit(0).cast("long")
    live_n = F.coalesce("live", zero)
    return both.select(
        "account",
        "site",
        "poll_ts",
        "registered_count",
        live_n.alias("live"),
        F.coalesce("offline", zero).alias("offline"),
        F.coalesce("low", zero).alias("low"),
        F.when(F.col("registered_count").isNotNull(), F.greatest(F.col("registered_count") - live_n, zero)).alias(
            "missing"
        ),
    )


def alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each alert opens and clears, instead of repeating it every cycle.

    Each alert is placed on its account's chain of ok or empty cycles
    (previous and next cycle, from a per-account window over the cycle table).
    A window over the alerts of one (account, site, kind) then gives the
    previous and next cycle that had the same alert: the alert opens where the
    previous such alert is not on the previous cycle, and clears at the next
    cycle when the next such alert is not there. One pass, no self-joins.
    """
    f = Fleet(spark, data_dir)
    live = cyc.live_cycles(f.polls).select("account", "poll_ts")
    chain_w = Window.partitionBy("account").orderBy("poll_ts")
    chain = live.withColumn("prev_ts", F.lag("poll_ts").over(chain_w)).withColumn(
        "next_ts", F.lead("poll_ts").over(chain_w)
    )
    a = rules(f).join(chain, on=["account", "poll_ts"], how="inner")
    same = Window.partitionBy("account", "site", "kind").orderBy("poll_ts")
    a = a.withColumn("_prev_alert", F.lag("poll_ts").over(same)).withColumn(
        "_next_alert", F.lead("poll_ts").over(same)
    )
    opened = F.col("prev_ts").isNull() | F.col("_prev_alert").isNull() | (F.col("_prev_alert") != F.col("prev_ts"))
    cleared = F.col("next_ts").isNotNull() & (
        F.col("_next_alert").isNull() | (F.col("_next_alert") != F.col("next_ts"))
    )
    events = F.array(
        F.when(opened, F.struct(F.col("poll_ts").alias("poll_ts"), F.lit("opened").alias("change"),
                                F.col("machines").alias("machines"))),
        F.when(cleared, F.struct(F.col("next_ts").alias("poll_ts"), F.lit("cleared").alias("change"),
                                 F.lit(None).cast("long").alias("machines"))),
    )
    out = a.select("account", "site", "kind", F.explode(F.array_compact(events)).alias("e"))
    return out.select("account", "site", "kind", "e.poll_ts", "e.change", "e.machines")


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All gated alerts of an account and cycle folded into one summary row."""
    f = Fleet(spark, data_dir)
    g = al.quiet_hours_gate(rules(f), f.params)
    item = F.format_string("%s %s: %d", F.col("kind"), F.coalesce(F.col("site"), F.lit("unknown")), F.col("machines"))
    agg = g.groupBy("account", "poll_ts").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum(F.when(F.col("kind") == OFFLINE, F.col("machines")).otherwise(0)).alias("offline_machines"),
        F.sum(F.when(F.col("kind") == LOW, F.col("machines")).otherwise(0)).alias("low_machines"),
        F.sum(F.when(F.col("kind") == al.MISSING, F.col("machines")).otherwise(0)).alias("missing_machines"),
        F.array_join(F.array_sort(F.collect_list(item)), "; ").alias("_items"),
    )
    return agg.select(
        "account",
        "poll_ts",
        "alerts",
        F.col("offline_machines").cast("long").alias("offline_machines"),
        F.col("low_machines").cast("long").alias("low_machines"),
        F.col("missing_machines").cast("long").alias("missing_machines"),
        F.format_string("%s at %s UTC: %s", F.col("account"), utc_minute_text("poll_ts"), F.col("_items")).alias(
            "summary"
        ),
    )


def missing_machine_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily machine-minutes lost to missing machines per account and site."""
    f = Fleet(spark, data_dir)
    m = al.missing_alerts(f.registry, f.polls, f.site_readings(["account", "poll_ts", "worker"]), f.params)
    return m.groupBy(utc_day("poll_ts").alias("day"), "account", "site").agg(
        F.count(F.lit(1)).alias("cycles"),
        (F.sum("machines") * F.lit(f.params.poll_minutes)).cast("long").alias("missing_minutes"),
    )


def account_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of expected machine-polls in which an account's machines were
    hashing, with missing machines counted as unavailable.

    One per-(account, cycle, site) count of readings and hashing machines is
    joined with the expected registered sites; the per-day sums follow.
    """
    f = Fleet(spark, data_dir)
    sr = f.site_readings(["account", "poll_ts", "worker", "hashrate"])
    site_level = sr.groupBy("account", "poll_ts", "site").agg(
        F.count(F.lit(1)).alias("live"), F.count_if(F.col("hashrate") > 0).alias("hashing")
    )
    per_day = (
        with_expected(site_level, f)
        .groupBy(utc_day("poll_ts").alias("day"), "account")
        .agg(F.sum("live").alias("readings"), F.sum("hashing").alias("hashing"), F.sum("missing").alias("missing"))
    )
    zero = F.lit(0).cast("long")
    readings = F.coalesce(F.col("readings").cast("long"), zero)
    hashing = F.coalesce(F.col("hashing").cast("long"), zero)
    missing = F.coalesce(F.col("missing").cast("long"), zero)
    return per_day.where((readings > 0) | (missing > 0)).select(
        "day",
        "account",
        readings.alias("readings"),
        hashing.alias("hashing"),
        missing.alias("missing"),
        F.try_divide(hashing, readings + missing).alias("availability"),
    )


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered accounts against accounts seen at the pool: never fetched,
    never successful, or not registered."""
    f = Fleet(spark, data_dir)
    reg = f.registry.groupBy("account").agg(F.sum("registered_count").alias("registered_machines"))
    seen = f.cycles.groupBy("account").agg(F.bool_or(F.col("status") == cyc.OK).alias("ever_ok"))
    out = reg.join(seen, on="account", how="full_outer")
    return out.select(
        "account",
        F.col("registered_machines").isNotNull().alias("registered"),
        F.col("ever_ok").isNotNull().alias("fetched"),
        F.coalesce("ever_ok", F.lit(False)).alias("ever_ok"),
        F.col("registered_machines").cast("long").alias("registered_machines"),
    )


OFFLINE_HOUR_PROFILE_SQL = with_ctes(
    READINGS,
    """
SELECT account, site, hour(timezone('UTC', poll_ts))::INT AS hour_of_day,
       count(*)::BIGINT AS offline_readings, count(DISTINCT worker)::BIGINT AS machines,
       count(DISTINCT day)::BIGINT AS days
FROM site_readings WHERE hashrate <= 0 GROUP BY 1, 2, 3
""",
)


def offline_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline readings per account, site and UTC hour of day over the whole
    history, to spot outages that recur at the same hours (power rationing,
    scheduled maintenance). ``machines`` and ``days`` count distinct machines and
    days with an offline reading at that hour.

    Distinct machines and days come from one pre-aggregate per (account, site,
    hour, worker, day), so no per-group sets are built.
    """
    r = Fleet(spark, data_dir).site_readings(["account", "poll_ts", "worker", "hashrate"])
    off = r.where(F.col("hashrate") <= 0).select(
        "account", "site", utc_hour("poll_ts").alias("hour_of_day"), "worker", utc_day("poll_ts").alias("day")
    )
    per_machine_day = off.groupBy("account", "site", "hour_of_day", "worker", "day").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_machine_day.groupBy("account", "site", "hour_of_day").agg(
        F.sum("n").alias("offline_readings"),
        F.count_distinct("worker").alias("machines"),
        F.count_distinct("day").alias("days"),
    )


ALERT_VOLUME_DAILY_SQL = with_ctes(
    ALERTS,
    """
SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, account, kind, count(*)::BIGINT AS alerts,
       sum(machines)::BIGINT AS machines, count(DISTINCT poll_ts)::BIGINT AS cycles
FROM gated GROUP BY 1, 2, 3
""",
)


def alert_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many gated alerts each account raises per day and kind (rows, machines,
    cycles with one), to tune thresholds and quiet hours against alert noise."""
    f = Fleet(spark, data_dir)
    g = al.quiet_hours_gate(rules(f), f.params)
    per_cycle = g.groupBy(utc_day("poll_ts").alias("day"), "account", "kind", "poll_ts").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("machines").alias("machines")
    )
    return per_cycle.groupBy("day", "account", "kind").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("machines").cast("long").alias("machines"),
        F.count(F.lit(1)).alias("cycles"),
    )


SITE_OUTAGES_SQL = with_ctes(
    STATES,
    """
SELECT account, poll_ts, site, count(*) FILTER (WHERE state = 'offline')::BIGINT AS offline,
       count(*)::BIGINT AS listed, count(*) FILTER (WHERE state = 'offline') / count(*) AS offline_share
FROM states WHERE site IS NOT NULL GROUP BY account, poll_ts, site
HAVING count(*) FILTER (WHERE state = 'offline') >= 2
   AND count(*) FILTER (WHERE state = 'offline') * 2 >= count(*)
""",
)

# a site outage: at least this many machines, and at least this share of the listed ones, offline at once
OUTAGE_MIN_MACHINES = 2
OUTAGE_MIN_SHARE = 0.5


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles in which a large share of a site's listed machines went offline
    together - a site-wide power or network problem rather than single machines."""
    f = Fleet(spark, data_dir)
    counts = al.site_counts(f.states.where(F.col("site").isNotNull()))
    return counts.where(
        (F.col("offline") >= OUTAGE_MIN_MACHINES) & (F.col("offline") >= F.lit(OUTAGE_MIN_SHARE) * F.col("live"))
    ).select(
        "account",
        "poll_ts",
        "site",
        "offline",
        F.col("live").alias("listed"),
        (F.col("offline") / F.col("live")).alias("offline_share"),
    )
