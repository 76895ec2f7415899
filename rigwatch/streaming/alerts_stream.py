"""Streaming alerts: offline, low and missing alerts per cycle as polls and samples land.

Both landed tables are read as one stream (their rows tagged by source). Each
micro-batch:

1. lands its poll attempts and samples as one events table, partitioned by
   UTC day and batch id and sorted by cycle inside each file (a
   replayed batch overwrites its own partitions);
2. lists the cycles (account, poll_ts) it touched;
3. recomputes the alerts of exactly those cycles from everything landed for
   them so far (only their days are listed, and row groups skipped by cycle),
   with the registry and thresholds as they are now;
4. appends the gated alerts and their routed outbox messages as a new
   version of those cycles, with one marker row per recomputed cycle.

A cycle whose samples arrive late (or in pieces) is recomputed when they
arrive and ends with the same alerts as if they had come on time. Because a
cycle's result depends only on its own rows, micro-batch boundaries, arrival
order, repeated deliveries and restarts from the checkpoint do not change the
final alerts. The alert path needs no streaming state: history lives in the
landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import Params, session_params
from rigwatch.functions.timeparts import micros, utc_day
from rigwatch.operators import alerts as al
from rigwatch.operators import readings as rd
from rigwatch.operators import routing as rt
from rigwatch.plans.context import Fleet
from rigwatch.session import table_path
from rigwatch.sources.tables import POOL_POLLS, WORKER_SAMPLES, load_stream, stream_location
from rigwatch.streaming.versioned import STATE_LAYOUT, VersionedStore, run_stream, spread

POLL_COLUMNS = ["poll_id", "account", "coin", "poll_ts", "fetched_ts", "status"]
SAMPLE_COLUMNS = ["sample_id", "account", "coin", "poll_ts", "received_ts", "worker", "hashrate"]
CYCLE_KEY = ["account", "poll_ts"]

EVENT_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType())]
    + [f for f in POOL_POLLS.fields if f.name in POLL_COLUMNS]
    + [f for f in WORKER_SAMPLES.fields if f.name in SAMPLE_COLUMNS and f.name not in POLL_COLUMNS]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("machines", T.LongType()),
    ]
)
CYCLE_SCHEMA = T.StructType([f for f in ALERT_SCHEMA.fields if f.name in CYCLE_KEY])
LANDED_EVENTS = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("cycle", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
OUTBOX_SCHEMA = T.StructType(
    ALERT_SCHEMA.fields
    + [
        T.StructField("channel", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("contents", T.StringType()),
    ]
)


def event_stream(spark: SparkSession, polls_path: str, samples_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll attempts and samples as one stream with a common schema."""
    polls = load_stream(spark, polls_path, "pool_polls", max_files_per_trigger).select(
        F.lit("poll").alias("src"), *POLL_COLUMNS
    )
    samples = load_stream(spark, samples_path, "worker_samples", max_files_per_trigger).select(
        F.lit("sample").alias("src"), *SAMPLE_COLUMNS
    )
    return polls.unionByName(samples, allowMissingColumns=True).select(*EVENT_SCHEMA.fieldNames())


class AlertJob:
    """State of one streaming alert job under ``base``.

    Registry, thresholds and routes are read from ``data_dir`` for every
    micro-batch, so changes to them take effect without a restart.
    """

    def __init__(self, spark: SparkSession, base: str, data_dir: str, params: Params | None = None):
        self.spark = spark
        self.store = VersionedStore(spark, base, CYCLE_SCHEMA, {"alerts": ALERT_SCHEMA, "outbox": OUTBOX_SCHEMA})
        self.data_dir = data_dir
        self.params = params or session_params(spark)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            self._handle(batch, batch_id)
        finally:
            batch.unpersist()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.withColumn("cycle", micros("poll_ts")).withColumn("day", utc_day("poll_ts"))
        self.store.land("landed_events", events, batch_id, ["cycle", "account"])
        touched = events.select(*CYCLE_KEY, "cycle", "day").distinct()
        # the distinct cycle times of one micro-batch: a few per trigger, a few
        # hundred when days-late rows arrive - a bounded list used for pruning
        spans = touched.select("cycle", "day").distinct().collect()
        keys = touched.select(*CYCLE_KEY)
        cycle_events = self.with_earlier(events.drop("day"), spans, keys, batch_id)
        hist_polls = cycle_events.where(F.col("src") == "poll").select(*POLL_COLUMNS)
        hist_samples = cycle_events.where(F.col("src") == "sample").select(*SAMPLE_COLUMNS)
        now = Fleet(self.spark, self.data_dir, self.params)
        states = rd.worker_states(hist_samples, now.thresholds, self.params)
        alerts = al.quiet_hours_gate(al.rule_set(states, now.registry, hist_polls, self.params), self.params)
        written = self.store.write("alerts", alerts, batch_id)
        self.store.write("outbox", rt.message_columns(rt.fanout(written, now.routes)), batch_id)
        self.store.publish(keys, batch_id)

    def with_earlier(self, current: DataFrame, spans, keys: DataFrame, batch_id: int) -> DataFrame:
        """This batch's events of the touched cycles plus those landed by earlier
        batches (only the touched days are listed, row groups skipped by cycle). The first
        batch has no earlier batch to read."""
        stored = self.store.landed("landed_events", LANDED_EVENTS, [r["day"] for r in spans]) if batch_id > 0 else None
        if stored is None:
            return current
        cycles = sorted({r["cycle"] for r in spans if r["cycle"] is not None})
        earlier = stored.where(
            F.col("cycle").isin(cycles) & (F.col("batch_id") < batch_id)
        ).join(keys, on=CYCLE_KEY, how="left_semi")
        return current.unionByName(earlier.select(*current.columns))

    def alerts(self) -> DataFrame:
        return self.store.current("alerts")

    def outbox(self) -> DataFrame:
        return self.store.current("outbox")


STREAM_NAME = f"stream_alerts_v{STATE_LAYOUT}"


def start(spark: SparkSession, data_dir: str, trigger: dict | None = None, polls_path: str | None = None,
          samples_path: str | None = None, max_files_per_trigger: int | None = None,
          params: Params | None = None) -> AlertJob:
    """Start (or resume) the alert stream of ``data_dir``: one streaming job per
    landed folder, writing both the alert versions and the routed outbox
    messages, with one checkpoint."""
    job = AlertJob(spark, table_path(spark, data_dir, STREAM_NAME), data_dir, params)
    stream = event_stream(
        spark,
        polls_path or stream_location(data_dir, "pool_polls"),
        samples_path or stream_location(data_dir, "worker_samples"),
        max_files_per_trigger,
    )
    run_stream(stream, job.handle, job.store.checkpoint, trigger or {"availableNow": True})
    return job


def periodic_alerts(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming offline / low / missing alerts per cycle, restartable from its checkpoint.

    In production pass ``trigger={"processingTime": "15 minutes"}``; by default
    the job processes everything that has landed and stops.
    """
    job = start(spark, data_dir, trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    return job.alerts()


def alert_outbox(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Every gated alert addressed to each resolved route, as outbox message rows.

    The alert stream writes the messages of each recomputed cycle under its
    micro-batch id; a replay or restart rewrites the same partitions, and
    readers keep the newest version per cycle, so the outbox holds one row per
    (alert, channel, address).
    """
    job = start(spark, data_dir, trigger=trigger, max_files_per_trigger=max_files_per_trigger)
    return job.outbox().select(
        "account", "poll_ts", "site", "kind", "machines", "channel", "address", "subject", "contents"
    )
