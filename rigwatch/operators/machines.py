"""Physical machines, known by their serial number whatever name they run under.

A round through the racks notes for each machine the account and worker name set on it,
its site and its rated hashrate. What a scan says holds until the machine's next scan.
Scans without a readable serial belong to no machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.functions.timeparts import utc_day


def stints(scans: DataFrame) -> DataFrame:
    """serial, account, worker, site, rated_hashrate, rating, valid_from, valid_to.

    One row per scan, valid from its time until the machine's next scan (null for the
    latest). Of scans at the same time the greatest scan_id holds; the others are valid
    for no time at all. ``rating`` is the latest rated hashrate known by then, where
    ``rated_hashrate`` is the scan's own.
    """
    by_time = Window.partitionBy("serial").orderBy("scanned_ts", "scan_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    return scans.where(F.col("serial").isNotNull()).select(
        "serial",
        "account",
        "worker",
        "site",
        "rated_hashrate",
        F.last("rated_hashrate", ignorenulls=True).over(so_far).alias("rating"),
        F.col("scanned_ts").alias("valid_from"),
        F.lead("scanned_ts").over(by_time).alias("valid_to"),
    )


def current_machines(scans: DataFrame) -> DataFrame:
    """serial, account, worker, site out of each machine's latest scan."""
    latest = F.max_by(F.struct("account", "worker", "site"), F.struct("scanned_ts", "scan_id"))
    found = scans.where(F.col("serial").isNotNull()).groupBy("serial").agg(latest.alias("_m"))
    return found.select("serial", "_m.account", "_m.worker", "_m.site")


def at_cycles(machines: DataFrame, cycles: DataFrame) -> DataFrame:
    """Every row of ``machines`` (see ``stints``) at every cycle of its account within its
    validity, with the cycle's ``poll_ts``.

    Cycles come as one short list per account and day, and stints are laid out by day, so
    both meet on equal keys; no account is paired with all of its history.
    """
    days = cycles.groupBy("account", utc_day("poll_ts").alias("_day")).agg(F.collect_list("poll_ts").alias("_times"))
    span = days.groupBy("account").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    start = F.greatest(utc_day("valid_from"), F.col("_first"))
    end = F.least(F.coalesce(utc_day("valid_to"), F.col("_last")), F.col("_last"))
    by_day = (
        machines.where("valid_to IS NULL OR valid_to > valid_from")
        .join(span, "account")
        .withColumn("_day", F.explode(F.when(start <= end, F.sequence(start, end))))
        .drop("_first", "_last")
    )
    holds = F.filter(
        "_times",
        lambda t: (t >= F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))),
    )
    return by_day.join(days, ["account", "_day"]).withColumn("poll_ts", F.explode(holds)).drop("_day", "_times")
