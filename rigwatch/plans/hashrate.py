"""Hashrate analytics: rolling averages, fleet totals, per-site statistics,
percentiles, distinct-machine sketches, anomalies and slow drifts.

Time windows over one machine use a range frame on epoch microseconds,
partitioned by (account, worker): a machine has at most one reading per cycle,
so each window partition stays small however big the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, hour_start, micros, utc_day
from rigwatch.operators.quantiles import relative_quantiles
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import READINGS, with_ctes

HASHRATE_ROLLING_HOUR_SQL = with_ctes(
    READINGS,
    """
SELECT account, poll_ts, worker,
       count(*) OVER w AS readings_in_window, avg(hashrate) OVER w AS rolling_avg
FROM readings
WINDOW w AS (PARTITION BY account, worker ORDER BY poll_ts
             RANGE BETWEEN INTERVAL 59 MINUTE + INTERVAL 59 SECOND + INTERVAL 999999 MICROSECOND PRECEDING
             AND CURRENT ROW)
""",
)


def rolling_hour(readings: DataFrame) -> DataFrame:
    w = (
        Window.partitionBy("account", "worker")
        .orderBy(micros("poll_ts"))
        .rangeBetween(-(MICROS_PER_HOUR - 1), 0)
    )
    return readings.select(
        "account",
        "poll_ts",
        "worker",
        "hashrate_1h",
        F.count(F.lit(1)).over(w).alias("readings_in_window"),
        F.avg("hashrate").over(w).alias("rolling_avg"),
    )


def hashrate_rolling_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour rolling average hashrate of each machine at each reading."""
    r = Fleet(spark, data_dir).readings(["account", "poll_ts", "worker", "hashrate", "hashrate_1h"])
    return rolling_hour(r).select("account", "poll_ts", "worker", "readings_in_window", "rolling_avg")


REPORTED_VS_OBSERVED_HOURLY_SQL = with_ctes(
    READINGS,
    """
, rolled AS (
  SELECT account, poll_ts, worker, hashrate_1h, avg(hashrate) OVER w AS rolling_avg
  FROM readings
  WINDOW w AS (PARTITION BY account, worker ORDER BY poll_ts
               RANGE BETWEEN INTERVAL 59 MINUTE + INTERVAL 59 SECOND + INTERVAL 999999 MICROSECOND PRECEDING
               AND CURRENT ROW)
)
SELECT account, poll_ts, worker, hashrate_1h, rolling_avg, hashrate_1h / rolling_avg - 1 AS deviation
FROM rolled WHERE hashrate_1h IS NOT NULL AND rolling_avg > 0
""",
)


def reported_vs_observed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pool's reported one-hour hashrate against the average of the polls observed in that hour."""
    r = Fleet(spark, data_dir).readings(["account", "poll_ts", "worker", "hashrate", "hashrate_1h"])
    rolled = rolling_hour(r).where(F.col("hashrate_1h").isNotNull() & (F.col("rolling_avg") > 0))
    return rolled.select(
        "account",
        "poll_ts",
        "worker",
        "hashrate_1h",
        "rolling_avg",
        (F.col("hashrate_1h") / F.col("rolling_avg") - F.lit(1.0)).alias("deviation"),
    )


FLEET_HASHRATE_HOURLY_SQL = with_ctes(
    READINGS,
    """
SELECT account, hour_start, any_value(coin) AS coin, count(DISTINCT poll_ts)::BIGINT AS cycles,
       sum(hashrate) / count(DISTINCT poll_ts) AS avg_total_hashrate
FROM site_readings GROUP BY account, hour_start
""",
)


def fleet_hashrate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly average total hashrate of each account's fleet.

    Totals are first summed per cycle (a partial aggregate), then averaged over
    the hour's cycles, so no per-hour distinct set is kept.
    """
    r = Fleet(spark, data_dir).readings(["account", "coin", "poll_ts", "worker", "hashrate"])
    per_cycle = r.groupBy("account", "poll_ts").agg(
        F.first("coin", ignorenulls=True).alias("coin"), F.sum("hashrate").alias("total")
    )
    hourly = per_cycle.groupBy("account", hour_start("poll_ts").alias("hour_start")).agg(
        F.first("coin", ignorenulls=True).alias("coin"),
        F.count(F.lit(1)).alias("cycles"),
        F.sum("total").alias("total"),
    )
    return hourly.select(
        "account", "hour_start", "coin", "cycles", (F.col("total") / F.col("cycles")).alias("avg_total_hashrate")
    )


SITE_HASHRATE_DAILY_SQL = with_ctes(
    READINGS,
    """
SELECT day, account, site, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE hashrate > 0)::BIGINT AS hashing,
       sum(hashrate) AS sum_hashrate, avg(hashrate) AS avg_hashrate
FROM site_readings GROUP BY day, account, site
""",
)


def site_hashrate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hashrate statistics per account and site (unclassified machines under a null site)."""
    r = Fleet(spark, data_dir).site_readings(["account", "poll_ts", "worker", "hashrate"])
    return r.groupBy(utc_day("poll_ts").alias("day"), "account", "site").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("hashrate") > 0).alias("hashing"),
        F.sum("hashrate").alias("sum_hashrate"),
        F.avg("hashrate").alias("avg_hashrate"),
    )


COIN_FLEET_SUMMARY_SQL = with_ctes(
    READINGS,
    """
SELECT coin, poll_ts, count(DISTINCT account)::BIGINT AS accounts, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE hashrate > 0)::BIGINT AS hashing, sum(hashrate) AS total_hashrate
FROM readings GROUP BY coin, poll_ts
""",
)


def coin_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide totals per coin and cycle: accounts, machines listed and hashing, total hashrate.

    Totals are summed per (coin, cycle, account) first, so the distinct account
    count becomes a plain count of pre-aggregated rows.
    """
    r = Fleet(spark, data_dir).readings(["account", "coin", "poll_ts", "worker", "hashrate"])
    per_account = r.groupBy("coin", "poll_ts", "account").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("hashrate") > 0).alias("hashing"),
        F.sum("hashrate").alias("total"),
    )
    return per_account.groupBy("coin", "poll_ts").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("readings").alias("readings"),
        F.sum("hashing").alias("hashing"),
        F.sum("total").alias("total_hashrate"),
    )


def hashrate_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p10 / p50 / p90 of machine hashrate per coin among hashing
    machines, each within the sketch's relative error of the exact percentile."""
    f = Fleet(spark, data_dir)
    r = f.readings(["coin", "account", "poll_ts", "worker", "hashrate"]).where(F.col("hashrate") > 0)
    r = r.select(utc_day("poll_ts").alias("day"), "coin", "hashrate")
    return relative_quantiles(
        r, ["day", "coin"], "hashrate", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, f.params.quantile_relative_error, "readings"
    )


DISTINCT_WORKERS_SQL = """
SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, coin, count(DISTINCT (account, worker))::DOUBLE AS workers
FROM worker_samples WHERE worker IS NOT NULL GROUP BY 1, 2
"""


def distinct_workers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct machines listed per coin and day.

    A machine is listed up to 96 times a day, so the distinct (day, coin,
    account, worker) tuples are about 1/96 of the rows: a two-level aggregate
    (partial distinct per task, then a count) ships less than per-task
    HyperLogLog buffers would (16-64 KB per group and task) and is exact, well
    inside the 2% the report allows.
    """
    s = Fleet(spark, data_dir).samples.where(F.col("worker").isNotNull())
    machines = s.select(utc_day("poll_ts").alias("day"), "coin", "account", "worker").distinct()
    return machines.groupBy("day", "coin").agg(F.count(F.lit(1)).cast("double").alias("workers"))


HASHRATE_ANOMALY_SQL = with_ctes(
    READINGS,
    """
, b AS (
  SELECT account, poll_ts, worker, hashrate,
         count(CASE WHEN hashrate > 0 THEN 1 END) OVER w AS n,
         avg(CASE WHEN hashrate > 0 THEN hashrate END) OVER w AS baseline_mean,
         stddev_samp(CASE WHEN hashrate > 0 THEN hashrate END) OVER w AS baseline_sd
  FROM readings
  WINDOW w AS (PARTITION BY account, worker ORDER BY poll_ts
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT account, poll_ts, worker, hashrate, baseline_mean, baseline_sd,
       (hashrate - baseline_mean) / baseline_sd AS z
FROM b WHERE hashrate > 0 AND n >= 8 AND baseline_sd > 0
  AND abs((hashrate - baseline_mean) / baseline_sd) >= 3
""",
)


def hashrate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose hashrate departs sharply (|z| >= 3) from the machine's own
    previous 24 hours of hashing readings."""
    f = Fleet(spark, data_dir)
    r = f.readings(["account", "poll_ts", "worker", "hashrate"])
    w = Window.partitionBy("account", "worker").orderBy(micros("poll_ts")).rangeBetween(-MICROS_PER_DAY, -1)
    pos = F.when(F.col("hashrate") > 0, F.col("hashrate"))
    b = r.select(
        "account",
        "poll_ts",
        "worker",
        "hashrate",
        F.count(pos).over(w).alias("_n"),
        F.avg(pos).over(w).alias("baseline_mean"),
        F.stddev_samp(pos).over(w).alias("baseline_sd"),
    )
    scored = b.where(
        (F.col("hashrate") > 0) & (F.col("_n") >= f.params.anomaly_min_baseline) & (F.col("baseline_sd") > 0)
    ).withColumn("z", (F.col("hashrate") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return scored.where(F.abs("z") >= f.params.anomaly_z).select(
        "account", "poll_ts", "worker", "hashrate", "baseline_mean", "baseline_sd", "z"
    )


HASHRATE_TREND_SQL = with_ctes(
    READINGS,
    """
, p AS (SELECT account, worker, epoch_us(poll_ts) / 86400000000.0 AS x, hashrate_24h AS y
        FROM readings WHERE hashrate_24h IS NOT NULL)
SELECT account, worker, count(*)::BIGINT AS points, regr_slope(y, x) AS slope_per_day,
       CASE WHEN avg(y) <> 0 THEN regr_slope(y, x) / avg(y) END AS relative_slope
FROM p GROUP BY account, worker HAVING count(DISTINCT x) >= 2
""",
)


def hashrate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares daily drift of each machine's 24-hour hashrate, absolute and
    relative to its mean, to catch slowly degrading machines."""
    r = Fleet(spark, data_dir).readings(["account", "poll_ts", "worker", "hashrate_24h"])
    p = r.where(F.col("hashrate_24h").isNotNull()).select(
        "account", "worker", (micros("poll_ts") / F.lit(float(MICROS_PER_DAY))).alias("x"), F.col("hashrate_24h").alias("y")
    )
    agg = p.groupBy("account", "worker").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.avg("y").alias("_mean"),
    )
    return agg.where(F.col("points") >= 2).select(
        "account",
        "worker",
        "points",
        "slope_per_day",
        F.when(F.col("_mean") != 0, F.col("slope_per_day") / F.col("_mean")).alias("relative_slope"),
    )
