"""Jobs over the landed worker samples: snapshots, machine state and machine lists.

Every job starts from the deduplicated readings (one per account, cycle and
machine, first-received copy kept) and stays in built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.details import is_detail
from rigwatch.functions.sites import site_of
from rigwatch.functions.timeparts import micros, shift_minutes
from rigwatch.operators import cycles as cyc
from rigwatch.operators import readings as rd
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import CYCLES, READINGS, STATES, with_ctes

SNAPSHOT_COLUMNS = ["account", "coin", "poll_ts", "worker", "hashrate", "hashrate_1h", "hashrate_24h", "last_share_ts"]

SNAPSHOT_INGEST_SQL = with_ctes(READINGS, f"SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM readings")


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot row per account, cycle and listed machine; repeated deliveries appear once."""
    return Fleet(spark, data_dir).readings(SNAPSHOT_COLUMNS)


SNAPSHOT_UNION_SQL = with_ctes(
    READINGS,
    """
SELECT account, coin, poll_ts, worker, hashrate, NULL::DOUBLE AS hashrate_24h FROM readings WHERE coin = 'btc'
UNION ALL
SELECT account, coin, poll_ts, worker, hashrate, hashrate_24h FROM readings WHERE coin <> 'btc'
""",
)


def stack_sources(sources: list[DataFrame]) -> DataFrame:
    """Stack snapshot sources whose columns differ, aligned by name, keeping duplicates."""
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def snapshot_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of two sources with different columns (btc rows without 24h
    hashrate, other coins with it) stacked into one frame."""
    snaps = Fleet(spark, data_dir).readings(["account", "coin", "poll_ts", "worker", "hashrate", "hashrate_24h"])
    # both come from one landed table, so one pass yields the stacked rows
    return snaps.where(F.col("coin").isNotNull()).withColumn(
        "hashrate_24h", F.when(F.col("coin") != "btc", F.col("hashrate_24h"))
    )


SITE_CLASSIFY_SQL = """
SELECT account, worker,
       CASE WHEN starts_with(worker, 'tq') THEN 'M'
            WHEN length(worker) = 5 THEN 'D'
            WHEN length(worker) = 6 OR starts_with(worker, 'rig') THEN 'H' END AS site
FROM (SELECT DISTINCT account, worker FROM worker_samples WHERE worker IS NOT NULL) t
"""


def site_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct machine name of an account with the site its naming habit points to."""
    s = Fleet(spark, data_dir).samples
    return (
        s.where(F.col("worker").isNotNull())
        .select("account", "worker")
        .distinct()
        .select("account", "worker", site_of(F.col("worker")).alias("site"))
    )


WORKER_STATE_SQL = with_ctes(STATES, "SELECT account, coin, poll_ts, worker, hashrate, site, state FROM states")


def worker_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its machine's site and state (ok, low, offline, unknown)."""
    return Fleet(spark, data_dir).states


OFFLINE_WORKERS_SQL = with_ctes(
    READINGS, "SELECT account, poll_ts, worker, site FROM site_readings WHERE hashrate <= 0"
)


def offline_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines the pool lists with a zero hashrate, per cycle."""
    r = Fleet(spark, data_dir).site_readings(["account", "poll_ts", "worker", "hashrate"])
    return r.where(F.col("hashrate") <= 0).select("account", "poll_ts", "worker", "site")


LOW_HASHRATE_SQL = with_ctes(
    STATES,
    "SELECT account, poll_ts, worker, hashrate, min_hashrate FROM states WHERE state = 'low'",
)


def low_hashrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines hashing below their coin's threshold, per cycle."""
    f = Fleet(spark, data_dir)
    r = f.readings(["account", "coin", "poll_ts", "worker", "hashrate"])
    th = f.thresholds.groupBy("coin").agg(F.max("min_hashrate").alias("min_hashrate"))
    low = r.join(th, on="coin", how="inner").where(
        (F.col("hashrate") > 0) & F.col("min_hashrate").isNotNull() & (F.col("hashrate") < F.col("min_hashrate"))
    )
    return low.select("account", "poll_ts", "worker", "hashrate", "min_hashrate")


LATEST_SNAPSHOT_SQL = with_ctes(
    READINGS + "," + CYCLES,
    """
, latest AS (
  SELECT account, max(poll_ts) AS poll_ts FROM cycles WHERE status IN ('ok', 'empty') GROUP BY account
)
SELECT r.account, r.poll_ts, r.worker, r.hashrate
FROM readings r JOIN latest l ON r.account = l.account AND r.poll_ts = l.poll_ts
JOIN cycles c ON c.account = l.account AND c.poll_ts = l.poll_ts
WHERE c.status = 'ok'
""",
)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's fleet as of its most recent ok or empty fetch.

    The latest cycle is a per-account max over the (small) cycle table, then a
    semi join picks the readings of that cycle: no window over an account's
    readings, which would put a whole large account into one task.
    """
    f = Fleet(spark, data_dir)
    latest = (
        cyc.live_cycles(f.polls)
        .groupBy("account")
        .agg(F.max(F.struct("poll_ts", "status")).alias("_l"))
        .where(F.col("_l.status") == cyc.OK)
        .select("account", F.col("_l.poll_ts").alias("poll_ts"))
    )
    r = f.readings(["account", "poll_ts", "worker", "hashrate"])
    return r.join(latest, on=["account", "poll_ts"], how="left_semi")


UNCLASSIFIED_WORKERS_SQL = with_ctes(
    READINGS,
    """
SELECT account, worker, count(*)::BIGINT AS readings, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen
FROM site_readings WHERE site IS NULL GROUP BY account, worker
""",
)


def unclassified_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose name fits no site naming habit, with how often they were listed."""
    r = Fleet(spark, data_dir).site_readings(["account", "poll_ts", "worker"])
    return (
        r.where(F.col("site").isNull())
        .groupBy("account", "worker")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("poll_ts").alias("first_seen"),
            F.max("poll_ts").alias("last_seen"),
        )
    )


WORKER_LAST_SEEN_SQL = with_ctes(
    READINGS,
    """
SELECT account, worker, max(poll_ts) AS last_seen,
       max(poll_ts) FILTER (WHERE hashrate > 0) AS last_hashing,
       arg_max_null(hashrate, poll_ts) AS last_hashrate
FROM readings GROUP BY account, worker
""",
)


def worker_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each machine was last listed, last hashing, and its last hashrate."""
    r = Fleet(spark, data_dir).readings(["account", "poll_ts", "worker", "hashrate"])
    return r.groupBy("account", "worker").agg(
        F.max("poll_ts").alias("last_seen"),
        F.max(F.when(F.col("hashrate") > 0, F.col("poll_ts"))).alias("last_hashing"),
        F.max_by("hashrate", "poll_ts").alias("last_hashrate"),
    )


NEW_WORKERS_SQL = with_ctes(
    READINGS + "," + CYCLES,
    """
, first_ok AS (SELECT account, min(poll_ts) AS first_ok FROM cycles WHERE status = 'ok' GROUP BY account),
first_seen AS (SELECT account, worker, min(poll_ts) AS first_seen FROM readings GROUP BY account, worker)
SELECT s.account, s.worker, s.first_seen FROM first_seen s JOIN first_ok o ON s.account = o.account
WHERE s.first_seen > o.first_ok
""",
)


def new_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that first appeared after their account was already monitored."""
    f = Fleet(spark, data_dir)
    first_ok = f.cycles.where(F.col("status") == cyc.OK).groupBy("account").agg(F.min("poll_ts").alias("first_ok"))
    first_seen = f.readings(["account", "poll_ts", "worker"]).groupBy("account", "worker").agg(
        F.min("poll_ts").alias("first_seen")
    )
    return (
        first_seen.join(first_ok, on="account", how="inner")
        .where(F.col("first_seen") > F.col("first_ok"))
        .select("account", "worker", "first_seen")
    )


VANISHED_WORKERS_SQL = with_ctes(
    READINGS + "," + CYCLES,
    """
, last_ok AS (SELECT account, max(poll_ts) AS account_last_ok FROM cycles WHERE status = 'ok' GROUP BY account),
last_seen AS (SELECT account, worker, max(poll_ts) AS last_seen FROM readings GROUP BY account, worker)
SELECT s.account, s.worker, s.last_seen, o.account_last_ok FROM last_seen s JOIN last_ok o ON s.account = o.account
WHERE s.last_seen < o.account_last_ok - INTERVAL 24 HOUR
""",
)


def vanished_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines not listed for over a day while their account is still fetched ok."""
    f = Fleet(spark, data_dir)
    last_ok = f.cycles.where(F.col("status") == cyc.OK).groupBy("account").agg(
        F.max("poll_ts").alias("account_last_ok")
    )
    last_seen = f.readings(["account", "poll_ts", "worker"]).groupBy("account", "worker").agg(
        F.max("poll_ts").alias("last_seen")
    )
    limit = shift_minutes(F.col("account_last_ok"), -60 * f.params.vanished_hours)
    return (
        last_seen.join(last_ok, on="account", how="inner")
        .where(F.col("last_seen") < limit)
        .select("account", "worker", "last_seen", "account_last_ok")
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT account, poll_ts, worker, count(*)::BIGINT AS copies,
       count(DISTINCT (coin, hashrate, hashrate_1h, hashrate_24h, last_share_ts, detail)) > 1 AS conflicting,
       min(received_ts) AS first_received, max(received_ts) AS last_received
FROM worker_samples WHERE worker IS NOT NULL
GROUP BY account, poll_ts, worker HAVING count(*) > 1
"""

COMPARED = ["coin", "hashrate", "hashrate_1h", "hashrate_24h", "last_share_ts", "detail"]


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples landed more than once, and whether the copies disagree.

    Copies are compared by a 64-bit hash of their values and of which are null, so
    one aggregate does it and the wide ``detail`` text never crosses the network.
    """
    s = Fleet(spark, data_dir).samples.where(F.col("worker").isNotNull())
    key = ["account", "poll_ts", "worker"]
    content = F.xxhash64(*COMPARED, *[F.isnull(c) for c in COMPARED])
    return (
        s.select(*key, "received_ts", content.alias("content"))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
        .where(F.col("copies") > 1)
    )


LATE_SAMPLES_SQL = """
SELECT account, CAST(timezone('UTC', poll_ts) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE received_ts > poll_ts + INTERVAL 15 MINUTE)::BIGINT AS late_rows,
       max(floor((epoch_us(received_ts) - epoch_us(poll_ts)) / 1000000))::BIGINT AS max_delay_seconds
FROM worker_samples GROUP BY 1, 2
"""


def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed rows arrived after their cycle was over, per account and day."""
    from rigwatch.functions.timeparts import utc_day, whole_units

    f = Fleet(spark, data_dir)
    delay = micros("received_ts") - micros("poll_ts")
    return f.samples.groupBy("account", utc_day("poll_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(f.params.poll_micros)).alias("late_rows"),
        F.max(whole_units(delay, 1_000_000)).alias("max_delay_seconds"),
    )


DETAIL_PARSE_SQL = """
WITH v AS (
  SELECT sample_id, detail,
         CASE WHEN json_valid(detail) THEN json_type(detail) = 'OBJECT' ELSE false END AS valid
  FROM worker_samples WHERE detail IS NOT NULL
),
j AS (SELECT sample_id, valid, CASE WHEN valid THEN detail END::JSON AS d FROM v)
SELECT sample_id, valid,
       d->>'fw' AS fw,
       CAST(d->'temp_c' AS INT[]) AS temp_c,
       CAST(d->'fan_rpm' AS INT[]) AS fan_rpm,
       CASE WHEN valid THEN coalesce(len(string_split(d->>'log', chr(10))), 0)::INT END AS log_lines
FROM j
"""

DETAIL_SCHEMA = "fw STRING, temp_c ARRAY<INT>, fan_rpm ARRAY<INT>, log STRING"


def detail_columns(detail) -> tuple:
    """(valid, parsed struct) of a sample's optional JSON detail."""
    parsed = F.from_json(detail, DETAIL_SCHEMA, {"mode": "PERMISSIVE"})
    return is_detail(detail), parsed


def detail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware, temperatures, fan speeds and log size out of each sample's JSON detail."""
    s = Fleet(spark, data_dir).samples.where(F.col("detail").isNotNull())
    valid, parsed = detail_columns(F.col("detail"))
    p = s.select("sample_id", valid.alias("valid"), parsed.alias("d"))
    lines = F.when(F.col("d.log").isNull(), F.lit(0)).otherwise(F.size(F.split(F.col("d.log"), "\n", -1)))
    return p.select(
        "sample_id",
        "valid",
        F.when(F.col("valid"), F.col("d.fw")).alias("fw"),
        F.when(F.col("valid"), F.col("d.temp_c")).alias("temp_c"),
        F.when(F.col("valid"), F.col("d.fan_rpm")).alias("fan_rpm"),
        F.when(F.col("valid"), lines.cast("int")).alias("log_lines"),
    )


COIN_THRESHOLD_GAPS_SQL = with_ctes(
    READINGS,
    """
, t AS (SELECT coin FROM coin_thresholds GROUP BY coin HAVING max(min_hashrate) IS NOT NULL)
SELECT coin, count(DISTINCT account)::BIGINT AS accounts, count(DISTINCT (account, worker))::BIGINT AS machines,
       count(*)::BIGINT AS readings
FROM readings WHERE coin NOT IN (SELECT coin FROM t) GROUP BY coin
""",
)


def coin_threshold_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins listed at the pool without a (non-null) hashrate threshold: their
    machines can never raise a low-hashrate alert. Counts accounts, machines
    and readings per such coin."""
    f = Fleet(spark, data_dir)
    with_threshold = (
        f.thresholds.groupBy("coin").agg(F.max("min_hashrate").alias("m")).where(F.col("m").isNotNull()).select("coin")
    )
    r = f.readings(["account", "coin", "poll_ts", "worker"]).join(with_threshold, on="coin", how="left_anti")
    per_machine = r.groupBy("coin", "account", "worker").agg(F.count(F.lit(1)).alias("n"))
    return per_machine.groupBy("coin").agg(
        F.count_distinct("account").alias("accounts"),
        F.count(F.lit(1)).alias("machines"),
        F.sum("n").alias("readings"),
    )
