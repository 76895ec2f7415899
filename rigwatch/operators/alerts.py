"""Live counts, reconciliation and the stock alert rules.

An alert row is ``account, poll_ts, site, kind, machines``:

* ``offline`` - machines listed with a zero hashrate, per site;
* ``low``     - machines hashing below their coin's threshold, per site;
* ``missing`` - registered machines of a site that the pool did not list in an
  ok or empty cycle (an empty cycle misses the whole fleet; a failed fetch says
  nothing, so it raises no missing alert).

Unclassified machines alert under a null site, which never matches the
registry. Offline alerts are withheld during quiet hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.states import LOW, OFFLINE
from rigwatch.functions.timeparts import in_hours, utc_hour
from rigwatch.operators.cycles import live_cycles

ALERT_COLUMNS = ["account", "poll_ts", "site", "kind", "machines"]
MISSING = "missing"


def live_site_counts(site_readings: DataFrame) -> DataFrame:
    """account, poll_ts, site, live_count: machines listed per site, any state."""
    return site_readings.groupBy("account", "poll_ts", "site").agg(F.count(F.lit(1)).alias("live_count"))


def reconcile(registry: DataFrame, live: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Inner join of registered and live counts on account and site, per cycle."""
    reg = registry.select("account", "site", "registered_count")
    return live.where(F.col("site").isNotNull()).join(reg, on=["account", "site"], how="inner").select(
        "account", "poll_ts", "site", "registered_count", "live_count"
    )


def site_counts(states: DataFrame) -> DataFrame:
    """account, poll_ts, site, live, offline, low: one aggregate that feeds
    every stock rule, so the readings are deduplicated and shuffled once."""
    return states.groupBy("account", "poll_ts", "site").agg(
        F.count(F.lit(1)).alias("live"),
        F.count_if(F.col("state") == OFFLINE).alias("offline"),
        F.count_if(F.col("state") == LOW).alias("low"),
    )


def state_alerts_from_counts(counts: DataFrame) -> DataFrame:
    """Offline and low alerts out of the per-site counts."""
    rows = counts.select(
        "account",
        "poll_ts",
        "site",
        F.explode(
            F.array(
                F.struct(F.lit(OFFLINE).alias("kind"), F.col("offline").alias("machines")),
                F.struct(F.lit(LOW).alias("kind"), F.col("low").alias("machines")),
            )
        ).alias("a"),
    )
    return rows.select("account", "poll_ts", "site", "a.kind", "a.machines").where(F.col("machines") > 0)


def state_alerts(states: DataFrame) -> DataFrame:
    """Offline and low alerts: number of machines in that state per account, cycle and site."""
    return state_alerts_from_counts(site_counts(states))


def missing_from_live(
    registry: DataFrame, polls: DataFrame, live: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """account, poll_ts, site, registered_count, listed, missing for every
    registered site and every ok or empty cycle of its account, given live
    counts (account, poll_ts, site, live_count)."""
    reg = registry.select("account", "site", "registered_count")
    expected = live_cycles(polls).select("account", "poll_ts").join(reg, on="account", how="inner")
    joined = expected.join(live.where(F.col("site").isNotNull()), on=["account", "poll_ts", "site"], how="left")
    listed = F.coalesce(F.col("live_count"), F.lit(0)).cast("long")
    return joined.select(
        "account",
        "poll_ts",
        "site",
        "registered_count",
        listed.alias("listed"),
        (F.col("registered_count") - listed).alias("missing"),
    )


def missing_counts(
    registry: DataFrame, polls: DataFrame, site_readings: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Missing machines from site-labelled readings (see ``missing_from_live``)."""
    live = live_site_counts(site_readings.where(F.col("site").isNotNull()))
    return missing_from_live(registry, polls, live, params)


def as_missing_alerts(m: DataFrame) -> DataFrame:
    m = m.where(F.col("missing") > 0)
    return m.select("account", "poll_ts", "site", F.lit(MISSING).alias("kind"), F.col("missing").alias("machines"))


def missing_alerts(
    registry: DataFrame, polls: DataFrame, site_readings: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    return as_missing_alerts(missing_counts(registry, polls, site_readings, params))


def combine(rules: list[DataFrame]) -> DataFrame:
    """Union the alert rows of several rules (columns aligned by name)."""
    out = rules[0].select(*ALERT_COLUMNS)
    for r in rules[1:]:
        out = out.unionByName(r.select(*ALERT_COLUMNS))
    return out


def expected_sites(registry: DataFrame, polls: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, poll_ts, site, registered_count for every registered site and
    every ok or empty cycle of its account: where machines are expected."""
    reg = registry.select("account", "site", "registered_count")
    return live_cycles(polls).select("account", "poll_ts").join(reg, on="account", how="inner")


def rule_set(
    states: DataFrame, registry: DataFrame, polls: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """The stock rules (offline, low, missing) over all cycles, ungated.

    The readings are deduplicated and counted once per (account, cycle, site);
    a full outer join with the expected registered sites then yields all three
    alert kinds from each row. Null sites never match the registry, and
    cycles that failed still raise offline and low alerts from their readings.
    """
    counts = site_counts(states)
    both = counts.join(expected_sites(registry, polls, params), on=["account", "poll_ts", "site"], how="full_outer")
    live = F.coalesce(F.col("live"), F.lit(0)).cast("long")
    missing = F.when(F.col("registered_count").isNotNull(), F.col("registered_count") - live)
    kinds = F.array(
        F.struct(F.lit(OFFLINE).alias("kind"), F.col("offline").cast("long").alias("machines")),
        F.struct(F.lit(LOW).alias("kind"), F.col("low").cast("long").alias("machines")),
        F.struct(F.lit(MISSING).alias("kind"), missing.alias("machines")),
    )
    rows = both.select("account", "poll_ts", "site", F.explode(kinds).alias("a"))
    return rows.select("account", "poll_ts", "site", "a.kind", "a.machines").where(F.col("machines") > 0)


def quiet_hours_gate(alerts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Drop alerts of the gated kinds raised during quiet hours (UTC hour of poll_ts)."""
    quiet = in_hours(utc_hour(F.col("poll_ts")), params.quiet_start_hour, params.quiet_end_hour)
    return alerts.where(~(F.col("kind").isin(*params.gated_kinds) & quiet))
