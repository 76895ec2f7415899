"""Readings: one row per (account, poll_ts, worker) out of the landed samples.

The pool lists a machine once per cycle, but the landing path may deliver the
same row again later (a new ``sample_id`` and ``received_ts``). A reading keeps
the copy received first, then the one with the smaller ``sample_id``. Rows
without a worker name cannot be attributed to a machine and are left out.
Worker names are kept exactly as given (case, spaces, Unicode).

The choice is a ``row_number() = 1`` filter over the key; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so even a key delivered a
huge number of times sends at most one row per map task across the network.
Where only key columns are wanted, all copies are alike and no choice is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.sites import site_of
from rigwatch.functions.states import state_of

READING_KEY = ["account", "poll_ts", "worker"]

HISTORY_COLUMNS = [
    "account",
    "coin",
    "poll_ts",
    "worker",
    "hashrate",
    "hashrate_1h",
    "hashrate_24h",
    "last_share_ts",
    "received_ts",
    "sample_id",
]


def first_received(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per ``key``, the row received first (then the smaller sample_id)."""
    w = Window.partitionBy(*key).orderBy(F.col("received_ts").asc(), F.col("sample_id").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def readings(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated readings with the given columns (default: the history columns).

    Only these columns are read from the scan, with the key and, where copies can
    differ, the columns that order them.
    """
    cols = list(columns or HISTORY_COLUMNS)
    named = samples.where(F.col("worker").isNotNull())
    if set(cols) <= set(READING_KEY):
        return named.select(*READING_KEY).distinct().select(*cols)
    needed = list(dict.fromkeys(READING_KEY + ["received_ts", "sample_id"] + cols))
    kept = first_received(named.select(*needed), READING_KEY)
    return kept.select(*cols)


def with_site(df: DataFrame) -> DataFrame:
    return df.withColumn("site", site_of(F.col("worker")))


def with_minimums(thresholds: DataFrame, minimums: tuple[str, ...]) -> DataFrame:
    """The thresholds with minimum hashrates of the caller's own, given as ``coin=value``."""
    own = [(coin, float(value), None) for coin, _, value in (text.rpartition("=") for text in minimums)]
    if not own:
        return thresholds
    others = thresholds.where(~F.col("coin").isin([coin for coin, _, _ in own]))
    return others.unionByName(thresholds.sparkSession.createDataFrame(own, thresholds.schema))


def with_state(df: DataFrame, thresholds: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add ``state`` (ok / low / offline / unknown) from the coin's threshold.

    Coins match exactly (case-sensitive); a coin without a row is never low.
    If a coin had several rows, the highest threshold would be used - the
    thresholds table holds one row per coin.
    """
    th = thresholds.groupBy("coin").agg(F.max("min_hashrate").alias("min_hashrate"))
    joined = df.join(th, on="coin", how="left")
    return joined.withColumn("state", state_of(F.col("hashrate"), F.col("min_hashrate")))


def worker_states(samples: DataFrame, thresholds: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Every reading labelled with its site and state."""
    r = readings(samples, ["account", "coin", "poll_ts", "worker", "hashrate"])
    return with_state(with_site(r), thresholds, params).select(
        "account", "coin", "poll_ts", "worker", "hashrate", "site", "state"
    )
