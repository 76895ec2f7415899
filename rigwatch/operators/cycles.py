"""Cycles: one status per (account, poll_ts) out of the fetch-attempt log.

A cycle is ``ok`` if any attempt listed workers, else ``empty`` if any attempt
came back with no worker, else ``error``. A cycle without any attempt does not
exist (it is a gap in the schedule). Status text is compared exactly as
stored. The log holds at most a few attempts per account and cycle, so the
aggregation is bounded per key whatever the size of an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK, EMPTY, ERROR = "ok", "empty", "error"


def status_rank(status: Column) -> Column:
    return F.when(status == OK, F.lit(3)).when(status == EMPTY, F.lit(2)).otherwise(F.lit(1))


def rank_status(rank: Column) -> Column:
    return F.when(rank == 3, F.lit(OK)).when(rank == 2, F.lit(EMPTY)).otherwise(F.lit(ERROR))


def cycle_log(polls: DataFrame) -> DataFrame:
    """account, coin, poll_ts, status, attempts, first_fetched_ts, last_fetched_ts.

    ``coin`` comes from an attempt with the deciding status.
    """
    ranked = polls.select(
        "account", "poll_ts", "coin", "fetched_ts", status_rank(F.col("status")).alias("_rank")
    )
    agg = ranked.groupBy("account", "poll_ts").agg(
        F.max("_rank").alias("_rank"),
        F.max_by("coin", "_rank").alias("coin"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_ts").alias("first_fetched_ts"),
        F.max("fetched_ts").alias("last_fetched_ts"),
    )
    return agg.select(
        "account",
        "coin",
        "poll_ts",
        rank_status(F.col("_rank")).alias("status"),
        "attempts",
        "first_fetched_ts",
        "last_fetched_ts",
    )


def cycles(polls: DataFrame) -> DataFrame:
    """account, poll_ts, status - the light form most rules need."""
    agg = polls.select("account", "poll_ts", status_rank(F.col("status")).alias("_rank")).groupBy(
        "account", "poll_ts"
    ).agg(F.max("_rank").alias("_rank"))
    return agg.select("account", "poll_ts", rank_status(F.col("_rank")).alias("status"))


def live_cycles(polls: DataFrame) -> DataFrame:
    """Cycles that listed the fleet (ok) or listed nobody (empty): the cycles in
    which a registered machine that is not listed counts as missing."""
    return cycles(polls).where(F.col("status").isin(OK, EMPTY))
