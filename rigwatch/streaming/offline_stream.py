"""Streaming hourly offline report per account and site.

Samples are read as a stream and landed per micro-batch, partitioned by the
UTC day of their cycle and the batch id, sorted by hour inside each file. Each micro-batch recomputes the
report of the (hour, account) pairs it touched from everything landed for
those hours, and appends it as a new version; the report is the newest
version of every (hour, account). A late or repeated sample therefore
updates its hour when it lands, and micro-batch boundaries or a restart from
the checkpoint do not change the final rows. Quiet hours are withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import Params, session_params
from rigwatch.functions.timeparts import MICROS_PER_HOUR, floor_to, in_hours, micros, utc_day, utc_hour
from rigwatch.operators import readings as rd
from rigwatch.plans.alerts import offline_hours
from rigwatch.session import table_path
from rigwatch.sources.tables import WORKER_SAMPLES, load_stream, stream_location
from rigwatch.streaming.versioned import STATE_LAYOUT, VersionedStore, run_stream, spread

SAMPLE_COLUMNS = ["sample_id", "account", "poll_ts", "received_ts", "worker", "hashrate"]
HOUR_KEY = ["hour_start", "account"]

LANDED = T.StructType(
    [f for f in WORKER_SAMPLES.fields if f.name in SAMPLE_COLUMNS]
    + [
        T.StructField("hour", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("account", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("offline_workers", T.LongType()),
        T.StructField("workers", T.StringType()),
    ]
)
KEY_SCHEMA = T.StructType([f for f in REPORT_SCHEMA.fields if f.name in HOUR_KEY])


def hour_of(ts: str) -> F.Column:
    return floor_to(micros(ts), MICROS_PER_HOUR)


class OfflineReportJob:
    def __init__(self, spark: SparkSession, base: str, params: Params | None = None):
        self.store = VersionedStore(spark, base, KEY_SCHEMA, {"report": REPORT_SCHEMA})
        self.params = params or session_params(spark)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            self._handle(batch, batch_id)
        finally:
            batch.unpersist()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SAMPLE_COLUMNS).withColumn("hour", hour_of("poll_ts")).withColumn("day", utc_day("poll_ts"))
        self.store.land("landed_samples", rows, batch_id, ["hour", "account"])
        # distinct hours of one micro-batch: a bounded list used for pruning
        spans = rows.select("hour", "day").distinct().collect()
        touched = rows.select(F.timestamp_micros("hour").alias("hour_start"), "account").distinct()
        hist = rows.drop("day")
        stored = self.store.landed("landed_samples", LANDED, [r["day"] for r in spans]) if batch_id > 0 else None
        if stored is not None:
            hours = sorted({r["hour"] for r in spans if r["hour"] is not None})
            earlier = stored.where(F.col("hour").isin(hours) & (F.col("batch_id") < batch_id))
            hist = hist.unionByName(earlier.select(*hist.columns))
        hist = hist.withColumn("hour_start", F.timestamp_micros("hour")).join(touched, on=HOUR_KEY, how="left_semi")
        readings = rd.with_site(rd.readings(hist, ["account", "poll_ts", "worker", "hashrate"]))
        report = offline_hours(readings)
        quiet = in_hours(utc_hour(F.col("hour_start")), self.params.quiet_start_hour, self.params.quiet_end_hour)
        report = report.where(~quiet)
        self.store.write("report", report, batch_id)
        self.store.publish(touched, batch_id)

    def report(self) -> DataFrame:
        return self.store.current("report")


def hourly_offline_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                          samples_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly offline machines per account and site, kept up to date as samples land."""
    job = OfflineReportJob(spark, table_path(spark, data_dir, f"stream_offline_report_v{STATE_LAYOUT}"))
    stream = load_stream(
        spark, samples_path or stream_location(data_dir, "worker_samples"), "worker_samples", max_files_per_trigger
    )
    run_stream(stream, job.handle, job.store.checkpoint, trigger or {"availableNow": True})
    return job.report()
