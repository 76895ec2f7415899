"""Streaming landing of worker samples into the deduplicated reading history.

Samples arrive in the order they were received. Each micro-batch keeps, per
(account, poll_ts, worker), its first-received copy, drops those of which the
history already holds the same or an earlier copy, and writes the rest into the history partitioned by UTC day
(and batch id, so that a replayed batch rewrites only its own files).

Copies of a reading arrive at most five days after the first one, so the
lookup of known keys reads only history rows received within five days before
the batch's first row, in the days the batch touches: the state consulted is
bounded by that horizon, not by the size of the history. A copy that arrives
out of order is stored as well, and readers of the history get the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions.timeparts import MICROS_PER_DAY, micros, utc_day
from rigwatch.operators import readings as rd
from rigwatch.plans.loads import history_rows
from rigwatch.session import table_path
from rigwatch.sources.tables import load_stream, stream_location
from rigwatch.streaming.versioned import STATE_LAYOUT, VersionedStore, run_stream

KEY = ["account", "poll_ts", "worker"]
HORIZON_DAYS = 5

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("worker", T.StringType()),
        T.StructField("hashrate", T.DoubleType()),
        T.StructField("hashrate_1h", T.DoubleType()),
        T.StructField("hashrate_24h", T.DoubleType()),
        T.StructField("last_share_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class SampleLandingJob:
    def __init__(self, spark: SparkSession, base: str, horizon_days: int = HORIZON_DAYS):
        self.store = VersionedStore(spark, base)
        self.horizon_us = horizon_days * MICROS_PER_DAY

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # the distinct days of one micro-batch: a bounded list used for partition pruning
        named = batch.where(F.col("worker").isNotNull())
        found = named.groupBy(utc_day("poll_ts").alias("day")).agg(F.min(micros("received_ts")).alias("first")).collect()
        if not found:
            return
        days = [r["day"] for r in found]
        first_us = min((r["first"] for r in found if r["first"] is not None), default=None)
        fresh = history_rows(batch)
        known = self.store.landed("history", HISTORY_SCHEMA, days) if batch_id > 0 else None
        if known is not None:
            horizon = F.lit(first_us).cast("long") - F.lit(self.horizon_us)
            known = known.where(
                (F.col("batch_id") < batch_id) & (micros("received_ts") >= horizon)
            ).select(*[F.col(k).alias(f"_{k}") for k in KEY], F.struct("received_ts", "sample_id").alias("_copy"))
            same = [F.col(k) == F.col(f"_{k}") for k in KEY]
            fresh = fresh.join(known, [*same, F.col("_copy") <= F.struct("received_ts", "sample_id")], "left_anti")
        self.store.land("history", fresh, batch_id)

    def history(self) -> DataFrame:
        h = self.store.landed("history", HISTORY_SCHEMA)
        if h is None:
            return self.store.spark.createDataFrame([], HISTORY_SCHEMA).drop("batch_id")
        return rd.first_received(h.drop("batch_id"), KEY)


def stream_sample_dedupe(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                         samples_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land samples as a stream into the day-partitioned history, repeated deliveries dropped."""
    job = SampleLandingJob(spark, table_path(spark, data_dir, f"stream_history_v{STATE_LAYOUT}"))
    stream = load_stream(
        spark, samples_path or stream_location(data_dir, "worker_samples"), "worker_samples", max_files_per_trigger
    )
    run_stream(stream, job.handle, job.store.checkpoint, trigger or {"availableNow": True})
    return job.history()
