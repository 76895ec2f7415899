"""Routing jobs: resolved recipients, alert fan-out, route audit and one monitoring cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions.timeparts import micros
from rigwatch.operators import alerts as al
from rigwatch.operators import routing as rt
from rigwatch.plans.alerts import rules
from rigwatch.plans.context import Fleet
from rigwatch.plans.oracle_parts import ALERTS, ROUTES, with_ctes
from rigwatch.session import table_path
from rigwatch.sinks.tables import read_table

RECIPIENT_FALLBACK_SQL = """
WITH r AS (
  SELECT DISTINCT account, lower(trim(channel)) AS channel, trim(address) AS address
  FROM alert_routes WHERE enabled
),
accounts AS (SELECT account FROM pool_polls UNION SELECT account FROM worker_samples),
own AS (SELECT r.* FROM r JOIN accounts a ON r.account = a.account),
defaults AS (SELECT channel, address FROM r WHERE account IS NULL)
SELECT account, channel, address FROM own
UNION ALL
SELECT a.account, d.channel, d.address FROM accounts a CROSS JOIN defaults d
WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.account = a.account AND o.channel = d.channel)
"""


def accounts_seen(f: Fleet) -> DataFrame:
    return f.polls.select("account").unionByName(f.samples.select("account")).distinct()


def recipients(f: Fleet) -> DataFrame:
    return rt.resolve(accounts_seen(f), f.routes)


def recipient_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients of every account: its own routes per channel, else that channel's defaults."""
    return recipients(Fleet(spark, data_dir))


ROUTE_AUDIT_SQL = """
WITH k AS (
  SELECT *, lower(trim(channel)) AS ch, trim(address) AS ad,
         count(*) OVER (PARTITION BY account, lower(trim(channel)), trim(address)) AS copies
  FROM alert_routes
),
i AS (
  SELECT route_id, account, list_sort(list_distinct([
           CASE WHEN NOT enabled THEN 'disabled' END,
           CASE WHEN copies > 1 THEN 'duplicate' END,
           CASE WHEN channel <> ch THEN 'channel_spelling' END,
           CASE WHEN address <> ad THEN 'address_spaces' END,
           CASE WHEN ch NOT IN ('email', 'dingtalk', 'wecom', 'telegram') THEN 'unknown_channel' END])) AS issues
  FROM k
)
SELECT * FROM i WHERE len(issues) > 0
"""


def route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that are disabled, duplicated, or whose channel or address needs cleaning."""
    f = Fleet(spark, data_dir)
    return rt.audit(f.routes, f.params)


CHANNEL_FANOUT_SQL = with_ctes(
    ALERTS + "," + ROUTES,
    """
SELECT g.account, g.poll_ts, g.site, g.kind, g.machines, r.channel, r.address
FROM gated g JOIN routes r ON r.account = g.account
""",
)


def channel_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gated alert addressed to every resolved route of its account."""
    f = Fleet(spark, data_dir)
    gated = al.quiet_hours_gate(rules(f), f.params)
    return rt.fanout(gated, f.routes).select(
        "account", "poll_ts", "site", "kind", "machines", "channel", "address"
    )


OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("machines", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("contents", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("cycle", T.LongType()),
    ]
)


def cycle_alerts(f: Fleet, cycle_ts) -> DataFrame:
    """Alerts of one cycle, gated in quiet hours: offline and low from its
    readings, missing only when the account's fetch at that cycle was ok or empty."""
    at = F.col("poll_ts") == F.lit(cycle_ts).cast("timestamp")
    states = f.states.where(at)
    polls_at = f.polls.where(at)
    missing = al.missing_alerts(f.registry, polls_at, f.site_readings(["account", "poll_ts", "worker"]).where(at), f.params)
    return al.quiet_hours_gate(al.combine([al.state_alerts(states), missing]), f.params)


MONITORING_CYCLE_SQL = with_ctes(
    ALERTS + "," + ROUTES,
    """
, p AS (SELECT max(poll_ts) AS p FROM pool_polls),
cycle_alerts AS (
  SELECT account, poll_ts, site, state AS kind, count(*)::BIGINT AS machines
  FROM states WHERE poll_ts = (SELECT p FROM p) AND state IN ('offline', 'low')
    AND NOT (state = 'offline' AND (hour(timezone('UTC', poll_ts)) >= 23 OR hour(timezone('UTC', poll_ts)) < 7))
  GROUP BY ALL
  UNION ALL
  SELECT account, poll_ts, site, 'missing', missing FROM missing_counts
  WHERE poll_ts = (SELECT p FROM p) AND missing > 0
)
SELECT a.account, a.poll_ts, a.site, a.kind, a.machines, r.channel, r.address
FROM cycle_alerts a JOIN routes r ON r.account = a.account
""",
)


def latest_cycle(f: Fleet):
    return f.polls.agg(F.max("poll_ts").alias("p")).first()["p"]


def monitoring_cycle(spark: SparkSession, data_dir: str, cycle_ts=None) -> DataFrame:
    """Run one monitoring cycle (default: the latest scheduled cycle in the log).

    The routed messages of the cycle are written to the outbox, partitioned by
    cycle; rerunning the cycle replaces its partition, so no message is
    stored twice.
    """
    f = Fleet(spark, data_dir)
    p = cycle_ts if cycle_ts is not None else latest_cycle(f)
    if p is None:
        return spark.createDataFrame([], OUTBOX_SCHEMA).select(
            "account", "poll_ts", "site", "kind", "machines", "channel", "address"
        )
    routed = rt.fanout(cycle_alerts(f, p), f.routes)
    messages = rt.message_columns(routed).select(*[c.name for c in OUTBOX_SCHEMA.fields if c.name != "cycle"])
    path = table_path(spark, data_dir, "cycle_outbox")
    cycle = spark.range(1).select(micros(F.lit(p).cast("timestamp"))).first()[0]
    # the cycle's own folder is replaced, so a rerun without alerts leaves none behind
    messages.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/cycle={cycle}")
    stored = read_table(spark, path, OUTBOX_SCHEMA).where(F.col("cycle") == cycle)
    return stored.select("account", "poll_ts", "site", "kind", "machines", "channel", "address")
