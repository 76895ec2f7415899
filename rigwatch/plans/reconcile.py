"""Reconciliation: registered machine counts against the machines the pool lists.

For every account, site and cycle the pool listed, ``diff = registered - live``:
positive is a shortfall (machines to bring back), negative a surplus. The
inner join keeps only sites that are both registered and listed; sites that
vanish completely are reported by the missing-machine jobs instead.

Plan: the deduplicated readings are counted per (account, poll_ts, site) with
a partial aggregate before the shuffle, and the registry (one row per account
and site, size-checked) is broadcast into that result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators import alerts as al
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import READINGS, with_ctes

LIVE_SITE_COUNTS_SQL = with_ctes(
    READINGS,
    """
SELECT account, poll_ts, site, count(*)::BIGINT AS live_count
FROM site_readings GROUP BY account, poll_ts, site
""",
)

# over the landed tables plus the registry table (view ``registry``)
RECONCILIATION_REPORT_SQL = with_ctes(
    READINGS,
    """
, live AS (SELECT account, poll_ts, site, count(*)::BIGINT AS live_count
           FROM site_readings WHERE site IS NOT NULL GROUP BY ALL)
SELECT l.account, l.poll_ts, l.site, g.registered_count, l.live_count,
       g.registered_count - l.live_count AS diff
FROM live l JOIN registry g ON g.account = l.account AND g.site = l.site
""",
)
RECONCILE_INNER_SQL = (
    "SELECT account, poll_ts, site, registered_count, live_count FROM (" + RECONCILIATION_REPORT_SQL + ") t"
)
COUNT_DIFF_SQL = "SELECT account, poll_ts, site, diff FROM (" + RECONCILIATION_REPORT_SQL + ") t"


def live_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines the pool lists per account, site and cycle (null site included)."""
    f = Fleet(spark, data_dir)
    return al.live_site_counts(f.site_readings(["account", "poll_ts", "worker"]))


def reconcile_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered and live counts joined on account and site, per cycle."""
    f = Fleet(spark, data_dir)
    live = al.live_site_counts(f.site_readings(["account", "poll_ts", "worker"]))
    return al.reconcile(f.registry, live, f.params)


def count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """registered - live per reconciled account, cycle and site."""
    r = reconcile_inner(spark, data_dir)
    return r.select("account", "poll_ts", "site", (F.col("registered_count") - F.col("live_count")).alias("diff"))


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, live and their difference per account, site and listed cycle."""
    r = reconcile_inner(spark, data_dir)
    return r.select(
        "account",
        "poll_ts",
        "site",
        "registered_count",
        "live_count",
        (F.col("registered_count") - F.col("live_count")).alias("diff"),
    )


SITE_SHORTFALL_DAILY_SQL = with_ctes(
    READINGS,
    """
, live AS (SELECT account, poll_ts, site, count(*)::BIGINT AS live_count
           FROM site_readings WHERE site IS NOT NULL GROUP BY ALL),
rec AS (SELECT l.account, l.poll_ts, l.site, g.registered_count, l.live_count,
               g.registered_count - l.live_count AS diff
        FROM live l JOIN registry g ON g.account = l.account AND g.site = l.site)
SELECT CAST(timezone('UTC', poll_ts) AS DATE) AS day, account, site, count(*)::BIGINT AS cycles,
       max(registered_count)::BIGINT AS registered_count, avg(live_count) AS avg_live,
       avg(diff) AS avg_diff, max(diff)::BIGINT AS max_shortfall,
       count(*) FILTER (WHERE diff > 0)::BIGINT AS short_cycles
FROM rec GROUP BY 1, 2, 3
""",
)


def site_shortfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reconciliation per account and site: over the cycles that listed the
    site, the average listed machines, the average and largest shortfall against
    the registry, and how many cycles fell short."""
    from rigwatch.functions.timeparts import utc_day

    r = reconciliation_report(spark, data_dir)
    return r.groupBy(utc_day("poll_ts").alias("day"), "account", "site").agg(
        F.count(F.lit(1)).alias("cycles"),
        F.max("registered_count").alias("registered_count"),
        F.avg("live_count").alias("avg_live"),
        F.avg("diff").alias("avg_diff"),
        F.max("diff").alias("max_shortfall"),
        F.count_if(F.col("diff") > 0).alias("short_cycles"),
    )
