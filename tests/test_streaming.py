"""Streaming jobs equal their batch counterparts however the input is split.

Each test lays the landed tables out as folders of part files in arrival
order, so one cycle's samples span several micro-batches; some rows are
delivered twice, and the stream is stopped and restarted from its checkpoint
half-way.
"""

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.plans import alerts as al
from rigwatch.plans import loads as ld
from rigwatch.plans import routing as rt
from rigwatch.sources.tables import SCHEMAS, load
from rigwatch.streaming import alerts_stream, offline_stream, sample_stream
from rigwatch.streaming.alerts_stream import EVENT_SCHEMA, POLL_COLUMNS, SAMPLE_COLUMNS, AlertJob
from rigwatch.streaming.versioned import VersionedStore
from tests.frames import assert_same

STATIC = ["registry_docs", "coin_thresholds", "alert_routes"]


def write_parts(frame: pd.DataFrame, folder: str, parts: int, first: int = 0, count: int | None = None):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(frame) // parts)
    chunks = [frame.iloc[i * size:(i + 1) * size] for i in range(parts)]
    last = parts if count is None else first + count
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunks[i].to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def landed_copy(src: str) -> tuple[str, pd.DataFrame, pd.DataFrame]:
    """A landed folder with the static tables copied and the two streamed tables
    returned in arrival order, with a repeated delivery of some samples."""
    dst = tempfile.mkdtemp(prefix="rigwatch-stream-in-")
    for t in STATIC:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    polls = pd.read_parquet(os.path.join(src, "pool_polls.parquet")).sort_values(["fetched_ts", "poll_id"])
    samples = pd.read_parquet(os.path.join(src, "worker_samples.parquet"))
    again = samples.iloc[::50].copy()
    again["sample_id"] = again["sample_id"] + 10_000_000
    again["received_ts"] = again["received_ts"] + pd.Timedelta(days=2)
    samples = pd.concat([samples, again]).sort_values(["received_ts", "sample_id"])
    return dst, polls, samples


@pytest.fixture(scope="module")
def split_folder(sf_small):
    dst, polls, samples = landed_copy(sf_small)
    write_parts(polls, os.path.join(dst, "pool_polls.parquet"), 4, 0, 2)
    write_parts(samples, os.path.join(dst, "worker_samples.parquet"), 4, 0, 2)
    return dst, polls, samples


def finish(folder, polls, samples):
    write_parts(polls, os.path.join(folder, "pool_polls.parquet"), 4, 2, 2)
    write_parts(samples, os.path.join(folder, "worker_samples.parquet"), 4, 2, 2)


def test_stream_jobs_survive_split_input_and_restart(spark, split_folder):
    folder, polls, samples = split_folder
    # first run sees half of the files, in several micro-batches
    alerts_stream.periodic_alerts(spark, folder, max_files_per_trigger=1)
    offline_stream.hourly_offline_stream(spark, folder, max_files_per_trigger=1)
    sample_stream.stream_sample_dedupe(spark, folder, max_files_per_trigger=1)
    alerts_stream.alert_outbox(spark, folder, max_files_per_trigger=1)
    # the rest lands; the same jobs restart from their checkpoints
    finish(folder, polls, samples)
    got_alerts = alerts_stream.periodic_alerts(spark, folder, max_files_per_trigger=1).toPandas()
    got_report = offline_stream.hourly_offline_stream(spark, folder, max_files_per_trigger=1).toPandas()
    got_history = sample_stream.stream_sample_dedupe(spark, folder, max_files_per_trigger=1).toPandas()
    got_outbox = alerts_stream.alert_outbox(spark, folder, max_files_per_trigger=1).toPandas()

    assert_same(got_alerts, al.quiet_hours_gate(spark, folder).toPandas(), key=["account", "poll_ts", "site", "kind"])
    assert_same(got_report, al.offline_report(spark, folder).toPandas().pipe(
        lambda d: d[~d["hour_start"].dt.hour.isin([23, 0, 1, 2, 3, 4, 5, 6])]
    ), key=["hour_start", "account", "site"])
    assert_same(got_history, ld.sample_load(spark, folder).toPandas(), key=["account", "poll_ts", "worker"])
    key = ["account", "poll_ts", "site", "kind", "channel", "address"]
    assert not got_outbox.duplicated(key).any()
    assert (got_outbox["subject"].str.len() > 0).all() and (got_outbox["contents"].str.len() > 0).all()
    assert_same(got_outbox.drop(columns=["subject", "contents"]), rt.channel_fanout(spark, folder).toPandas(), key=key)


def events(spark, folder):
    polls = load(spark, folder, "pool_polls").select(F.lit("poll").alias("src"), *POLL_COLUMNS)
    samples = load(spark, folder, "worker_samples").select(F.lit("sample").alias("src"), *SAMPLE_COLUMNS)
    return polls.unionByName(samples, allowMissingColumns=True).select(*EVENT_SCHEMA.fieldNames())


def test_replayed_batch_writes_nothing_twice(spark, sf_small):
    job = AlertJob(spark, tempfile.mkdtemp(prefix="rigwatch-replay-"), sf_small)
    job.handle(events(spark, sf_small), 0)
    first = job.alerts().toPandas()
    job.handle(events(spark, sf_small), 0)  # the same micro-batch delivered again after a failure
    again = job.alerts().toPandas()
    assert_same(again, first, key=["account", "poll_ts", "site", "kind"])
    assert_same(first, al.quiet_hours_gate(spark, sf_small).toPandas(), key=["account", "poll_ts", "site", "kind"])


def test_running_stream_follows_new_accounts_registry_and_routes(spark, tmp_path):
    """Accounts, registry files and routes here are made up for the test."""
    folder = str(tmp_path / "landed")

    def put(name, rows):
        frame = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
        frame.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    def cycle(account, hour):
        at = dt.datetime(2024, 5, 1, hour)
        poll = spark.createDataFrame([("poll", account, "btc", at, "ok")], "src string, account string, coin string, poll_ts timestamp, status string")
        sample = spark.createDataFrame([("sample", account, "btc", at, "M1x1", 0.0)], "src string, account string, coin string, poll_ts timestamp, worker string, hashrate double")
        both = poll.unionByName(sample, allowMissingColumns=True)
        known = [F.col(f.name) if f.name in both.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA]
        return both.select(known)

    put("registry_docs", [])
    put("coin_thresholds", [("btc", 1.0, "T")])
    put("alert_routes", [(1, None, "email", "ops@example.com", True)])
    job = AlertJob(spark, str(tmp_path / "state"), folder)
    job.handle(cycle("first", 10), 0)
    job.handle(cycle("later", 11), 1)
    assert {(r.account, r.kind, r.address) for r in job.outbox().collect()} == {
        ("first", "offline", "ops@example.com"), ("later", "offline", "ops@example.com")
    }
    put("alert_routes", [(1, None, "email", "desk@example.com", True)])
    put("coin_thresholds", [("btc", 1.0, "T")])
    job.handle(cycle("later", 12), 2)
    assert {r.address for r in job.outbox().where(F.hour("poll_ts") == 12).collect()} == {"desk@example.com"}
    # the batch is delivered again when its machine is no longer offline: its messages go
    job.handle(cycle("later", 12).withColumn("hashrate", F.when(F.col("src") == "sample", 5.0)), 2)
    assert job.outbox().where(F.hour("poll_ts") == 12).count() == 0
    assert job.alerts().count() == 2


def test_copies_received_together_keep_the_smaller_id_across_batches(spark, tmp_path):
    """The samples here are made up for the test."""
    at = dt.datetime(2024, 5, 1, 10)

    def sample(sample_id):
        row = {"sample_id": sample_id, "account": "a", "poll_ts": at, "received_ts": at, "worker": "rig1"}
        schema = SCHEMAS["worker_samples"]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)

    job = sample_stream.SampleLandingJob(spark, str(tmp_path / "state"))
    for batch_id, sample_id in enumerate([9, 3, 5]):
        job.handle(sample(sample_id), batch_id)
    assert [r.sample_id for r in job.history().collect()] == [3]


def test_first_batch_is_shuffled_once(spark, sf_small, tmp_path, monkeypatch):
    job, landed = sample_stream.SampleLandingJob(spark, str(tmp_path / "state")), []
    monkeypatch.setattr(job.store, "land", lambda name, rows, batch_id: landed.append(rows._jdf.queryExecution().toString()))
    job.handle(load(spark, sf_small, "worker_samples"), 0)
    plan = landed[0].split("== Physical Plan ==")[1]
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(day" in plan


def test_merged_runs_keep_the_newest_version_of_every_key(spark, tmp_path):
    """The versions here are made up for the test: batch n gives keys n % 3 and 9 new values."""
    key, value = T.StructType().add("k", "long"), T.StructType().add("k", "long").add("v", "long")
    store = VersionedStore(spark, str(tmp_path / "state"), key, {"values": value}, runs=2)
    expected = {}
    for batch_id in range(7):
        rows = [(batch_id % 3, batch_id), (batch_id % 3, -batch_id), (9, batch_id)]
        if batch_id == 5:
            rows = rows[:2]  # key 9 is recomputed, and has no rows any more
        for _ in range(1 + (batch_id == 3)):  # batch 3 is delivered again after its runs were merged
            store.write("values", spark.createDataFrame(rows, value), batch_id)
            store.publish(spark.createDataFrame([(batch_id % 3,), (9,)], key), batch_id)
        expected |= {batch_id % 3: [], 9: []}
        for k, v in rows:
            expected[k].append(v)
        got = sorted((r.k, r.v) for r in store.current("values").collect())
        assert got == sorted((k, v) for k, found in expected.items() for v in found)
    assert [p.split("/values/")[1] for p in store.run_paths("values")] == ["level-2/run-0", "level-1/run-2", "level-0/run-6"]
    merged = spark.read.parquet(store.run_paths("values")[0])
    assert {(r.k, r.batch_id) for r in merged.collect()} == {(0, 3), (1, 1), (2, 2), (9, 3)}


def test_micro_batches_list_only_the_days_they_touch(spark, tmp_path):
    """The rows here are made up for the test."""
    store = VersionedStore(spark, str(tmp_path / "state"))
    schema = T.StructType().add("v", "long").add("day", "date").add("batch_id", "long")
    days = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    assert store.landed("rows", schema, days) is None
    for batch_id, day in enumerate(days):
        store.land("rows", spark.createDataFrame([(batch_id, day), (batch_id + 10, days[0])], "v long, day date"), batch_id)
    some = store.landed("rows", schema, [days[1], None, dt.date(2024, 6, 1)])
    assert len(some.inputFiles()) == 1 and [tuple(r) for r in some.collect()] == [(1, days[1], 1)]
    assert store.landed("rows", schema).count() == 6
