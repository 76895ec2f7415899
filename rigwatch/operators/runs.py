"""Runs: maximal chains of a machine's readings in one state over consecutive cycles.

A reading continues the previous run when the machine's previous reading has
the same state and lies exactly one poll interval earlier; a gap (a missing
cycle, a failed fetch, a machine not listed) ends the run. Runs are computed
over the whole history, so a run that crosses midnight is not cut; a run
belongs to the UTC day it starts.

The window is partitioned by (account, worker). After deduplication a machine
has at most one reading per cycle, so a partition is bounded by the number
of cycles in the history (96 a day) however large the account is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.timeparts import micros, utc_day

MACHINE = ["account", "worker"]


def with_run_id(states: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add ``run_start`` (the reading opens a run) and ``run_id`` (a per-machine
    run number 1, 2, ... in poll_ts order)."""
    w = Window.partitionBy(*MACHINE).orderBy("poll_ts")
    prev_state = F.lag("state").over(w)
    prev_ts = F.lag("poll_ts").over(w)
    continues = (
        prev_state.isNotNull()
        & (prev_state == F.col("state"))
        & ((micros("poll_ts") - micros(prev_ts)) == F.lit(params.poll_micros))
    )
    marked = states.withColumn("run_start", ~continues)
    running = Window.partitionBy(*MACHINE).orderBy("poll_ts").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("run_id", F.sum(F.col("run_start").cast("int")).over(running))


def with_long_run(numbered: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Add ``long_run``: whether the run goes on from this reading for ``long_run_minutes`` at least.

    At the reading that opens a run this tells whether the whole run is long. It looks
    ahead in the order that ``with_run_id`` has sorted, so nothing is sorted again.
    """
    ahead = max(math.ceil(params.long_run_minutes / params.poll_minutes) - 1, 0)
    w = Window.partitionBy(*MACHINE).orderBy("poll_ts")
    same_run = F.lead("run_id", ahead).over(w) == F.col("run_id")
    return numbered.withColumn("long_run", F.coalesce(same_run, F.lit(False)))


def runs(states: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """account, worker, state, start_ts, end_ts, readings, minutes - one row per run."""
    numbered = with_run_id(states.select("account", "worker", "poll_ts", "state"), params)
    # every reading of a run has the run's state, so it is a grouping key: the
    # aggregate stays hash-based and reuses the (account, worker) partitioning
    grouped = numbered.drop("run_start").groupBy("account", "worker", "run_id", "state").agg(
        F.min("poll_ts").alias("start_ts"),
        F.max("poll_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
    )
    return grouped.select(
        "account",
        "worker",
        "state",
        "start_ts",
        "end_ts",
        "readings",
        (F.col("readings") * F.lit(params.poll_minutes)).alias("minutes"),
    )


def runs_in_state(states: DataFrame, state: str, min_minutes: int, params: Params = DEFAULT) -> DataFrame:
    """account, worker, start_ts, end_ts, minutes of runs in ``state`` lasting at least min_minutes."""
    r = runs(states, params)
    return r.where((F.col("state") == state) & (F.col("minutes") >= min_minutes)).select(
        "account", "worker", "start_ts", "end_ts", "minutes"
    )


def runs_per_day(states: DataFrame, state: str, params: Params = DEFAULT) -> DataFrame:
    """day, account, worker, runs, long_runs: runs in ``state`` starting each UTC day."""
    r = runs(states, params).where(F.col("state") == state)
    return r.groupBy(utc_day("start_ts").alias("day"), "account", "worker").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("minutes") >= params.long_run_minutes).alias("long_runs"),
    )
