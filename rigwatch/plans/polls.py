"""Jobs over the fetch-attempt log: cycle status, coverage, errors, latency, gaps.

The log holds a few attempts per account and cycle, so every per-account
computation here is bounded by the 15-minute schedule, not by fleet size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions.timeparts import MICROS_PER_DAY, MICROS_PER_MINUTE, day_start, micros, utc_day, whole_units
from rigwatch.operators import cycles as cyc
from rigwatch.operators import readings as rd
from rigwatch.operators.quantiles import relative_quantiles
from rigwatch.plans.context import Fleet
from rigwatch.plans.daily import build_daily_report, restate_days
from rigwatch.plans.oracle_parts import CYCLES, STATES, with_ctes
from rigwatch.session import checkpoint_dir, table_path
from rigwatch.sinks.tables import read_table, replace_table

CYCLE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("first_fetched_ts", T.TimestampType()),
        T.StructField("last_fetched_ts", T.TimestampType()),
    ]
)


def poll_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the attempt log to one status per account and cycle and store it.

    The table is rewritten whole from the log, so a rerun gives the same table.
    """
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "cycle_status")
    replace_table(cyc.cycle_log(f.polls), path)
    return read_table(spark, path, CYCLE_LOG_SCHEMA)


SKIP_EMPTY_POLLS_SQL = """
SELECT account, arg_max(coin, CASE status WHEN 'ok' THEN 3 WHEN 'empty' THEN 2 ELSE 1 END) AS coin, poll_ts
FROM pool_polls GROUP BY account, poll_ts HAVING bool_or(status = 'ok')
"""


def skip_empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles whose fetch listed workers; empty and failed cycles are left out."""
    log = cyc.cycle_log(Fleet(spark, data_dir).polls)
    return log.where(F.col("status") == cyc.OK).select("account", "coin", "poll_ts")


FETCH_ERROR_RATE_SQL = """
SELECT account, CAST(timezone('UTC', poll_ts) AS DATE) AS day, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate
FROM pool_polls GROUP BY 1, 2
"""


def fetch_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of failed fetch attempts per account, retries counted."""
    p = Fleet(spark, data_dir).polls
    agg = p.groupBy("account", utc_day("poll_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == cyc.ERROR).alias("errors")
    )
    return agg.withColumn("error_rate", F.col("errors") / F.col("attempts"))


def _bounds(polls: DataFrame) -> tuple:
    """Least and greatest poll_ts of the log (two scalars)."""
    row = polls.agg(F.min("poll_ts").alias("lo"), F.max("poll_ts").alias("hi")).first()
    return row["lo"], row["hi"]


POLL_COVERAGE_DAILY_SQL = with_ctes(
    CYCLES,
    """
, days AS (
  SELECT unnest(generate_series(min(CAST(timezone('UTC', poll_ts) AS DATE)),
                                max(CAST(timezone('UTC', poll_ts) AS DATE)), INTERVAL 1 DAY))::DATE AS day
  FROM pool_polls
),
accounts AS (SELECT DISTINCT account FROM pool_polls),
per_day AS (
  SELECT account, CAST(timezone('UTC', poll_ts) AS DATE) AS day,
         count(*) FILTER (WHERE status = 'ok') AS ok_c, count(*) FILTER (WHERE status = 'empty') AS empty_c,
         count(*) FILTER (WHERE status = 'error') AS error_c
  FROM cycles GROUP BY 1, 2
)
SELECT a.account, d.day, coalesce(ok_c, 0)::BIGINT AS ok_cycles, coalesce(empty_c, 0)::BIGINT AS empty_cycles,
       coalesce(error_c, 0)::BIGINT AS error_cycles,
       (96 - coalesce(ok_c, 0) - coalesce(empty_c, 0) - coalesce(error_c, 0))::BIGINT AS absent_cycles
FROM accounts a CROSS JOIN days d LEFT JOIN per_day p ON p.account = a.account AND p.day = d.day
""",
)


def poll_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of ok, empty, failed and absent cycles per account.

    Every account gets every day of the log's span: the days are generated
    per account from the two bounds, then the per-day cycle counts join in.
    """
    f = Fleet(spark, data_dir)
    per_cycle_day = 24 * 60 // f.params.poll_minutes
    lo, hi = _bounds(f.polls)
    c = f.cycles.withColumn("day", utc_day("poll_ts"))
    per_day = c.groupBy("account", "day").agg(
        F.count_if(F.col("status") == cyc.OK).alias("ok_cycles"),
        F.count_if(F.col("status") == cyc.EMPTY).alias("empty_cycles"),
        F.count_if(F.col("status") == cyc.ERROR).alias("error_cycles"),
    )
    if lo is None:
        return per_day.withColumn("absent_cycles", F.lit(0).cast("long")).limit(0)
    days = F.sequence(utc_day(F.lit(lo)), utc_day(F.lit(hi)))
    grid = f.polls.select("account").distinct().select("account", F.explode(days).alias("day"))
    out = grid.join(per_day, on=["account", "day"], how="left").na.fill(
        0, ["ok_cycles", "empty_cycles", "error_cycles"]
    )
    absent = F.lit(per_cycle_day) - F.col("ok_cycles") - F.col("empty_cycles") - F.col("error_cycles")
    return out.select(
        "account", "day", "ok_cycles", "empty_cycles", "error_cycles", absent.cast("long").alias("absent_cycles")
    )


POLL_GAPS_SQL = """
WITH b AS (SELECT min(poll_ts) AS lo, max(poll_ts) AS hi FROM pool_polls),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS poll_ts FROM b),
accounts AS (SELECT DISTINCT account FROM pool_polls)
SELECT a.account, g.poll_ts FROM accounts a CROSS JOIN grid g
WHERE NOT EXISTS (SELECT 1 FROM pool_polls p WHERE p.account = a.account AND p.poll_ts = g.poll_ts)
"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled cycles in which an account was never fetched at all.

    Instead of pairing every account with every scheduled time, the gaps are
    read off each account's own sorted attempt times: between two attempted
    slots, every slot in between is a gap (and so are the slots before an
    account's first and after its last attempt).
    """
    f = Fleet(spark, data_dir)
    step = f.params.poll_micros
    lo, hi = _bounds(f.polls)
    if lo is None:
        return f.polls.select("account", "poll_ts").limit(0)
    lo_us = micros(F.lit(lo))
    slot = whole_units(micros("poll_ts") - lo_us, step)
    attempted = (
        f.polls.select("account", "poll_ts")
        .where(((micros("poll_ts") - lo_us) % F.lit(step)) == 0)
        .select("account", slot.alias("slot"))
        .distinct()
    )
    n_slots = whole_units(micros(F.lit(hi)) - lo_us, step)
    accounts = f.polls.select("account").distinct()
    edges = accounts.select("account", F.lit(-1).cast("long").alias("slot")).unionByName(
        accounts.select("account", (n_slots + 1).alias("slot"))
    )
    w = Window.partitionBy("account").orderBy("slot")
    pairs = attempted.unionByName(edges).withColumn("_next", F.lead("slot").over(w))
    gaps = pairs.where(F.col("_next") - F.col("slot") > 1).select(
        "account", F.explode(F.sequence(F.col("slot") + 1, F.col("_next") - 1)).alias("slot")
    )
    return gaps.select("account", F.timestamp_micros(lo_us + F.col("slot") * F.lit(step)).alias("poll_ts"))


MONITORING_OUTAGES_SQL = with_ctes(
    CYCLES,
    """
, b AS (SELECT min(poll_ts) AS lo, max(poll_ts) AS hi FROM pool_polls),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS poll_ts FROM b),
placed AS (
  SELECT a.account, g.poll_ts, c.status,
         count(*) FILTER (c.status IN ('ok', 'empty')) OVER (PARTITION BY a.account ORDER BY g.poll_ts) AS part
  FROM (SELECT DISTINCT account FROM pool_polls) a CROSS JOIN grid g
  LEFT JOIN cycles c ON c.account = a.account AND c.poll_ts = g.poll_ts
),
blind AS (
  SELECT account, min(poll_ts) AS start_ts, max(poll_ts) AS end_ts, count(status) AS errors, count(*) AS n
  FROM placed WHERE status IS NULL OR status = 'error' GROUP BY account, part
)
SELECT account, start_ts, end_ts, errors::BIGINT AS error_cycles, (n - errors)::BIGINT AS absent_cycles,
       (15 * n)::BIGINT AS minutes,
       (SELECT error_text FROM pool_polls p JOIN grid g ON g.poll_ts = p.poll_ts
        WHERE p.account = blind.account AND p.poll_ts BETWEEN start_ts AND end_ts
        ORDER BY fetched_ts DESC, poll_id DESC LIMIT 1) AS last_error
FROM blind
""",
)


def monitoring_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which an account went unwatched, as its fetches failed or never ran.

    A stretch lies between two scheduled cycles that got an answer (``ok`` or ``empty``), or
    reaches to the end of the schedule. Those cycles bound it, so cycles without any row
    need none made up for them. Attempts off the schedule are ignored.
    """
    f = Fleet(spark, data_dir)
    step = f.params.poll_micros
    lo, hi = _bounds(f.polls)
    start, end = (micros(F.lit(t).cast("timestamp")) for t in (lo, hi))
    slots = whole_units(end - start, step)
    since = micros("poll_ts") - start
    last_attempt = F.max_by(F.struct("error_text"), F.struct("fetched_ts", "poll_id"))
    cycles = (
        f.polls.where(since % F.lit(step) == 0)
        .groupBy("account", whole_units(since, step).alias("slot"))
        .agg(
            F.bool_or(F.col("status").isin(cyc.OK, cyc.EMPTY)).alias("seen"),
            F.max(F.struct("fetched_ts", "poll_id")).alias("logged"),
            last_attempt.alias("attempt"),
        )
    )
    nothing = [F.lit(None).cast(cycles.schema[c].dataType).alias(c) for c in ("logged", "attempt")]
    edges = f.polls.select("account").distinct()
    before = edges.select("account", F.lit(-1).cast("long").alias("slot"), F.lit(True).alias("seen"), *nothing)
    after = edges.select("account", (slots + 1).alias("slot"), F.lit(True).alias("seen"), *nothing)
    by_time = Window.partitionBy("account").orderBy("slot")
    seen_slot = F.when(F.col("seen"), F.col("slot"))
    placed = (
        cycles.unionByName(before)
        .unionByName(after)
        .withColumn("_from", F.last(seen_slot, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_to", F.first(seen_slot, ignorenulls=True).over(by_time.rowsBetween(1, Window.unboundedFollowing)))
    )
    failed = ~F.col("seen")
    stretches = placed.groupBy("account", "_from", "_to").agg(
        F.count_if(failed).alias("error_cycles"),
        F.max_by(F.when(failed, F.col("attempt")), F.when(failed, F.col("logged"))).alias("_last"),
    )
    cycles_blind = F.col("_to") - F.col("_from") - 1
    return stretches.where(cycles_blind > 0).select(
        "account",
        F.timestamp_micros(start + (F.col("_from") + 1) * F.lit(step)).alias("start_ts"),
        F.timestamp_micros(start + (F.col("_to") - 1) * F.lit(step)).alias("end_ts"),
        "error_cycles",
        (cycles_blind - F.col("error_cycles")).alias("absent_cycles"),
        (cycles_blind * F.lit(f.params.poll_minutes)).alias("minutes"),
        F.col("_last.error_text").alias("last_error"),
    )


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50 / p90 / p99 of fetch latency (scheduled cycle to logged attempt),
    each within the sketch's relative error of the exact percentile."""
    f = Fleet(spark, data_dir)
    lat = f.polls.select(
        utc_day("poll_ts").alias("day"),
        ((micros("fetched_ts") - micros("poll_ts")) / F.lit(1_000_000.0)).alias("latency"),
    )
    return relative_quantiles(
        lat, ["day"], "latency", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, f.params.quantile_relative_error, "attempts"
    )


LATE_DAY_RESTATEMENT_SQL = with_ctes(
    STATES,
    """
, days AS (SELECT DISTINCT day AS report, timezone('UTC', CAST(day AS TIMESTAMP) + INTERVAL 25 HOUR) AS reported FROM states),
versions AS (
  SELECT report, early, s.* FROM states s CROSS JOIN days CROSS JOIN (SELECT unnest([true, false]) AS early)
  WHERE NOT early OR received_ts <= reported
),
marked AS (
  SELECT *, CASE WHEN lag(state) OVER w = state AND poll_ts - lag(poll_ts) OVER w = INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS st
  FROM versions WINDOW w AS (PARTITION BY report, early, account, worker ORDER BY poll_ts)
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY report, early, account, worker ORDER BY poll_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
),
runs AS (
  SELECT *, count(*) OVER (PARTITION BY report, early, account, worker, run) >= 4 AS long FROM numbered
),
reports AS (
  SELECT report, early, account, worker, count(*) AS observed, count(*) FILTER (state = 'offline') AS offline,
         count(*) FILTER (state = 'low') AS low, count(*) FILTER (state = 'unknown') AS unknown,
         bool_or(st = 1 AND long AND state = 'offline') AS long_offline, bool_or(st = 1 AND long AND state = 'low') AS long_low,
         count(*) FILTER (st = 1 AND state = 'offline') >= 3 AS frequent
  FROM runs WHERE day = report GROUP BY 1, 2, 3, 4
),
changed AS (
  SELECT DISTINCT report AS day, account
  FROM (SELECT * EXCLUDE (early), count(*) AS n FROM reports GROUP BY ALL) WHERE n = 1
),
ls AS (SELECT day, account, count(*) AS n FROM states JOIN days ON day = report WHERE received_ts > reported GROUP BY 1, 2),
lp AS (
  SELECT day, account, count(*) AS n
  FROM (SELECT account, poll_ts, CAST(timezone('UTC', poll_ts) AS DATE) AS day, min(fetched_ts) AS first
        FROM pool_polls GROUP BY 1, 2, 3)
  WHERE first > timezone('UTC', CAST(day AS TIMESTAMP) + INTERVAL 25 HOUR) GROUP BY 1, 2
),
listed AS (SELECT day, account FROM changed UNION SELECT day, account FROM ls UNION SELECT day, account FROM lp)
SELECT l.day, l.account, coalesce(ls.n, 0)::BIGINT AS late_samples, coalesce(lp.n, 0)::BIGINT AS late_attempts
FROM listed l LEFT JOIN ls USING (day, account) LEFT JOIN lp USING (day, account)
""",
)


LATE_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("account", T.StringType()),
        T.StructField("late_samples", T.LongType()),
        T.StructField("late_attempts", T.LongType()),
    ]
)


#: a day is first reported this long after its end
REPORT_DELAY_MICROS = 60 * MICROS_PER_MINUTE


def reported_at(day: str) -> Column:
    """When a day's report is first made, in microseconds."""
    return micros(day_start(day)) + F.lit(MICROS_PER_DAY + REPORT_DELAY_MICROS)


def late_readings(f: Fleet) -> DataFrame:
    """day, account, worker, poll_ts of readings that arrived after a day was first reported
    and can still change that day's report.

    Besides its own day, a reading just after midnight can lengthen a run of the day before,
    and one just before midnight can be the start of a run that goes on the day after.
    """
    first = f.samples.where(F.col("worker").isNotNull()).groupBy("account", "poll_ts", "worker").agg(
        F.min("received_ts").alias("received_ts")
    )
    own, of_day = utc_day("poll_ts"), F.pmod(micros("poll_ts"), F.lit(MICROS_PER_DAY))
    days = F.array(
        own,
        F.when(of_day < F.lit(f.params.long_run_minutes * MICROS_PER_MINUTE), F.date_sub(own, 1)),
        F.when(of_day >= F.lit(MICROS_PER_DAY - f.params.poll_micros), F.date_add(own, 1)),
    )
    rows = first.withColumn("day", F.explode(F.array_compact(days)))
    return rows.where(micros("received_ts") > reported_at("day")).select("day", "account", "worker", "poll_ts")


def changed_reports(f: Fleet, machines: DataFrame) -> DataFrame:
    """day, account of daily report rows that differ between the readings received by the
    time of the first report and all readings, for the given (day, account, worker).

    Both versions come from the code that builds the report, under an account name that
    carries day and version, out of those machines' readings around the day.
    """
    day = micros(day_start("day"))
    after = F.lit(MICROS_PER_DAY + f.params.long_run_minutes * MICROS_PER_MINUTE)
    near = (micros("poll_ts") >= day - F.lit(f.params.poll_micros)) & (micros("poll_ts") < day + after)
    samples = f.samples.select("account", "worker", "coin", "poll_ts", "hashrate", "received_ts", "sample_id")
    around = samples.join(machines, ["account", "worker"]).where(near)
    states = rd.with_state(rd.first_received(around, ["day", *rd.READING_KEY]), f.thresholds, f.params)
    in_time = micros("received_ts") <= reported_at("day")
    versions = states.withColumn("early", F.explode(F.when(in_time, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    report = build_daily_report(versions.withColumn("account", F.struct("day", "early", "account")), f.params)
    values = F.struct(*[c for c in report.columns if c not in ("day", "account", "worker")])
    return (
        report.where(F.col("day") == F.col("account.day"))
        .groupBy("day", F.col("account.account").alias("account"), "worker")
        .agg(F.count(F.lit(1)).alias("_versions"), F.min(values).alias("_one"), F.max(values).alias("_other"))
        .where((F.col("_versions") < 2) | (F.col("_one") != F.col("_other")))
        .select("day", "account")
        .distinct()
    )


def late_day_listing(f: Fleet) -> DataFrame:
    """day, account, late_samples, late_attempts: reports that late data change.

    Counted are readings whose first copy, and cycles whose first attempt, came after the
    day was first reported. A day also counts, if need be with neither, when late readings
    of a neighbouring day change its rows.
    """
    checkpoint_dir(f.spark)
    late = late_readings(f).checkpoint()  # few rows, used twice
    own = F.col("day") == utc_day("poll_ts")
    of_others = late.where(~own).select("day", "account", "worker").distinct()
    first = f.polls.groupBy("account", "poll_ts").agg(F.min("fetched_ts").alias("fetched_ts")).withColumn("day", utc_day("poll_ts"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = (
        late.where(own).select("day", "account", one.alias("late_samples"), zero.alias("late_attempts"))
        .unionAll(first.where(micros("fetched_ts") > reported_at("day")).select("day", "account", zero, one))
        .unionAll(changed_reports(f, of_others).select("day", "account", zero, zero))
    )
    return rows.groupBy("day", "account").agg(
        F.sum("late_samples").alias("late_samples"), F.sum("late_attempts").alias("late_attempts")
    )


def late_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days (per account) whose results change because data arrived late.

    The listing is stored (the restatement work queue), then the daily report
    is recomputed for the listed days and only those day partitions are
    replaced (see ``plans.daily.restate_days``).
    """
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "late_days")
    replace_table(late_day_listing(f), path)
    listing = read_table(spark, path, LATE_DAYS_SCHEMA)
    restate_days(spark, data_dir, listing)
    return listing
