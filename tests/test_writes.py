"""Jobs that write tables: idempotent reruns, partition-only rewrites, and
results equal to their one-shot counterparts."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rigwatch.plans import alerts as al
from rigwatch.plans import daily as dl
from rigwatch.plans import hashrate as hr
from rigwatch.plans import loads as ld
from rigwatch.plans import polls as pl
from rigwatch.plans import risk
from rigwatch.plans import routing as rt
from rigwatch.plans.context import Fleet
from rigwatch.session import table_path
from tests import registry_reference as ref
from tests.frames import assert_same, run_sql


def test_history_upsert_equals_full_load(spark, sf_small):
    upserted = ld.history_upsert(spark, sf_small).toPandas()
    full = ld.sample_load(spark, sf_small).toPandas()
    assert_same(upserted, full, key=["account", "poll_ts", "worker"])
    # rerunning the job (build + two merges) leaves the same table
    assert_same(ld.history_upsert(spark, sf_small).toPandas(), full, key=["account", "poll_ts", "worker"])


def test_merge_rewrites_only_touched_days(spark, sf_small):
    import tempfile

    samples = spark.read.parquet(os.path.join(sf_small, "worker_samples.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="rigwatch-merge-"), "history")
    first_day = samples.where(F.to_date("poll_ts") == "2026-03-02")
    ld.merge_batch(spark, path, samples.where(F.to_date("poll_ts") != "2026-03-02"))
    before = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("day=")}
    ld.merge_batch(spark, path, first_day)
    after = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("day=")}
    for d, files in before.items():
        assert after[d] == files, f"{d} was rewritten"
    assert "day=2026-03-02" in after
    ld.merge_batch(spark, path, first_day)  # replay: nothing changes
    again = {d: os.listdir(os.path.join(path, d)) for d in os.listdir(path) if d.startswith("day=")}
    assert again == after


def test_history_rows_reach_their_day_in_one_shuffle(spark, sf_small):
    rows = ld.history_rows(Fleet(spark, sf_small).samples)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(day" in plan


def test_merge_keeps_the_first_copy_even_without_account_or_time(spark, tmp_path):
    # readings made up for this test
    columns = "account string, coin string, poll_ts timestamp, worker string, hashrate double, hashrate_1h double, " \
        "hashrate_24h double, last_share_ts timestamp, received_ts timestamp, sample_id long"
    t = lambda minute: dt.datetime(2026, 3, 2, 0, minute, tzinfo=dt.timezone.utc)
    row = lambda account, poll, worker, received, n: (account, "btc", poll, worker, 1.0, 1.0, 1.0, None, received, n)
    first = [row("a", t(0), "w1", t(5), 1), row(None, t(0), "w1", t(5), 2), row("a", None, "w1", t(5), 3), row("a", t(0), "w2", t(5), 4)]
    second = [row("a", t(0), "w1", t(3), 5), row(None, t(0), "w1", t(6), 6), row("a", None, "w2", t(6), 7), row("a", t(0), None, t(1), 8)]
    path = str(tmp_path / "history")
    for rows in (first, second, second, first):
        ld.merge_batch(spark, path, spark.createDataFrame(rows, columns))
        stored = sorted(r.sample_id for r in spark.read.parquet(path).collect())
    assert stored == [2, 3, 4, 5, 7]


def test_daily_report_export_is_idempotent(spark, sf_small):
    first = dl.daily_report_export(spark, sf_small).toPandas()
    base = dl.report_path(spark, sf_small)
    days = sorted(d for d in os.listdir(base) if d.startswith("day="))
    second = dl.daily_report_export(spark, sf_small).toPandas()
    assert_same(second, first, key=["day"])
    assert sorted(d for d in os.listdir(base) if d.startswith("day=")) == days
    stored = spark.read.parquet(base)
    assert stored.count() == dl.daily_report(spark, sf_small).count()
    messages = spark.read.parquet(table_path(spark, sf_small, "daily_messages")).collect()
    assert {m["attachments"][0] for m in messages} == {os.path.join(base, d) for d in days}


def exact_quantile(values, q):
    srt = np.sort(np.asarray(values, dtype=float))
    return srt[int(np.ceil(q * len(srt))) - 1]


def test_quantile_jobs_within_one_percent(spark, sf_mid):
    got = pl.fetch_latency_quantiles(spark, sf_mid).toPandas()
    polls = pd.read_parquet(os.path.join(sf_mid, "pool_polls.parquet"))
    polls["latency"] = (polls["fetched_ts"] - polls["poll_ts"]).dt.total_seconds()
    polls["day"] = polls["poll_ts"].dt.tz_convert("UTC").dt.date
    for _, row in got.iterrows():
        vals = polls.loc[polls["day"] == row["day"], "latency"].to_numpy()
        assert row["attempts"] == len(vals)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            exact = exact_quantile(vals, q)
            assert abs(row[name] - exact) <= 0.01 * abs(exact) + 1e-9
    got = hr.hashrate_quantiles_daily(spark, sf_mid).toPandas()
    readings = ld.sample_load(spark, sf_mid).where("hashrate > 0").select("day", "coin", "hashrate").toPandas()
    assert len(got) == readings.groupby(["day", "coin"]).ngroups
    for _, row in got.iterrows():
        vals = readings.loc[(readings["day"] == row["day"]) & (readings["coin"] == row["coin"]), "hashrate"].to_numpy()
        assert row["readings"] == len(vals)
        for name, q in [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
            exact = exact_quantile(vals, q)
            assert abs(row[name] - exact) <= 0.01 * abs(exact) + 1e-9


def test_fault_risk_beats_chance_on_held_out_days(spark, sf_mid):
    got = risk.worker_fault_risk(spark, sf_mid).toPandas()
    assert len(got) == spark.read.parquet(os.path.join(sf_mid, "worker_samples.parquet")).where(
        "worker is not null").select("account", "worker").distinct().count()
    assert got["risk"].between(0, 1).all()
    assert got["holdout_auc"].iloc[0] > 0.6


def test_monitoring_cycle_matches_reference_sql(spark, sf_small):
    got = rt.monitoring_cycle(spark, sf_small).toPandas()
    registry = ref.registry(pd.read_parquet(os.path.join(sf_small, "registry_docs.parquet")))
    want = run_sql(sf_small, rt.MONITORING_CYCLE_SQL, {"registry": registry})
    assert_same(got, want, key=["account", "poll_ts", "site", "kind", "channel", "address"])
    again = rt.monitoring_cycle(spark, sf_small).toPandas()
    assert len(again) == len(got)


def test_hourly_report_attaches_each_hour(spark, sf_small):
    report = al.hourly_offline_report(spark, sf_small).toPandas()
    messages = spark.read.parquet(table_path(spark, sf_small, "hourly_messages")).toPandas()
    assert len(messages) == report["hour_start"].nunique()
    for _, m in messages.iterrows():
        attached = spark.read.parquet(m["attachments"][0]).count()
        assert attached == (report["hour_start"] == m["hour_start"]).sum()
    assert not report["hour_start"].dt.hour.isin([23, 0, 1, 2, 3, 4, 5, 6]).any()


def test_sample_load_counts_what_it_drops(spark, odd):
    history = ld.sample_load(spark, odd)
    stats = spark.read.parquet(table_path(spark, odd, "sample_load_stats")).toPandas()
    samples = pd.read_parquet(os.path.join(odd, "worker_samples.parquet"))
    assert stats["landed"].sum() == len(samples)
    assert stats["quarantined"].sum() == samples["worker"].isna().sum()
    assert stats["kept"].sum() == history.count()
    assert (stats["copies_dropped"] >= 0).all()
    assert stats["copies_dropped"].sum() == len(samples) - samples["worker"].isna().sum() - history.count()


def test_report_for_some_days_equals_full_report(spark, sf_mid):
    f = Fleet(spark, sf_mid)
    days = [dt.date(2026, 3, 3), dt.date(2026, 3, 6)]
    part = dl.report_for_days(f.states, days, f.params).toPandas()
    full = dl.daily_report(spark, sf_mid).toPandas()
    want = full[full["day"].isin(days)]
    assert len(part) > 0
    assert_same(part, want, key=["day", "account", "worker"])


def test_fault_risk_is_null_while_the_history_is_short(spark, sf_small, tmp_path):
    for name in ["pool_polls", "worker_samples", "coin_thresholds"]:
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        if "poll_ts" in table.columns:
            table = table.where("poll_ts < timestamp'2026-03-02 03:00:00'")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = risk.worker_fault_risk(spark, str(tmp_path)).toPandas()
    assert len(got) > 0 and got["risk"].isna().all() and got["holdout_auc"].isna().all()


def files_by_partition(base: str) -> dict[str, list[str]]:
    """Data files under each partition folder of a written table."""
    return {
        os.path.relpath(folder, base): sorted(n for n in names if n.endswith(".parquet"))
        for folder, _, names in os.walk(base)
        if any(n.endswith(".parquet") for n in names)
    }


def changed_partitions(before: dict, after: dict) -> set[str]:
    return {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}


def test_daily_export_of_one_day_leaves_other_days(spark, sf_small):
    whole = dl.daily_report_export(spark, sf_small).toPandas()
    base = dl.report_path(spark, sf_small)
    before = files_by_partition(base)
    day = dt.date(2026, 3, 4)
    one = dl.daily_report_export(spark, sf_small, days=[day]).toPandas()
    assert_same(one, whole[whole["day"] == day], key=["day"])
    assert changed_partitions(before, files_by_partition(base)) == {"day=2026-03-04"}


def test_hourly_report_of_given_hours_leaves_other_hours(spark, sf_small):
    whole = al.hourly_offline_report(spark, sf_small).toPandas()
    base = table_path(spark, sf_small, "hourly_offline_report")
    messages = table_path(spark, sf_small, "hourly_messages")
    before, sent = files_by_partition(base), files_by_partition(messages)
    hour = whole["hour_start"].min()
    start = dt.datetime(hour.year, hour.month, hour.day, hour.hour, 20)
    night = dt.datetime(2026, 3, 3, 2)
    one = al.hourly_offline_report(spark, sf_small, hours=[start, night]).toPandas()
    assert_same(one, whole[whole["hour_start"] == hour], key=["hour_start", "account", "site"])
    changed = changed_partitions(before, files_by_partition(base))
    assert changed == changed_partitions(sent, files_by_partition(messages))
    assert {part.split("/")[0] for part in changed} == {f"day={start:%Y-%m-%d}", "day=2026-03-03"} and len(changed) == 2


def test_hourly_report_empties_an_hour_without_offline_machines(spark, sf_small):
    hour = al.hourly_offline_report(spark, sf_small).agg(F.min("hour_start").alias("h")).first()["h"]
    start = hour.astimezone(dt.timezone.utc)
    spark.conf.set("rigwatch.params.quiet_end_hour", str(start.hour + 1))
    try:
        assert al.hourly_offline_report(spark, sf_small, hours=[start]).count() == 0
    finally:
        spark.conf.unset("rigwatch.params.quiet_end_hour")
    stored = spark.read.schema(al.HOURLY_REPORT_SCHEMA).parquet(table_path(spark, sf_small, "hourly_offline_report"))
    assert stored.where(F.col("hour_start") == F.lit(start)).count() == 0 and stored.count() > 0


def test_late_restatement_replaces_only_the_listed_days(spark, sf_small, tmp_path):
    """Made-up delays: every sample comes in time but those of one account and day."""
    for name in ["pool_polls", "worker_samples", "coin_thresholds"]:
        table = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        came = {"pool_polls": "fetched_ts", "worker_samples": "received_ts"}.get(name)
        if came:
            table = table.withColumn(came, F.col("poll_ts") + F.expr("interval 1 minute"))
        if name == "worker_samples":
            account = table.where("to_date(poll_ts) = '2026-03-04'").agg(F.min("account")).first()[0]
            late = (F.col("account") == account) & (F.to_date("poll_ts") == "2026-03-04")
            table = table.withColumn(came, F.when(late, F.col("poll_ts") + F.expr("interval 3 days")).otherwise(F.col(came)))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    data = str(tmp_path)
    dl.daily_report_export(spark, data)
    base = dl.report_path(spark, data)
    before, report = files_by_partition(base), spark.read.parquet(base).toPandas()
    listing = pl.late_day_restatement(spark, data).collect()
    assert [(r["day"], r["account"]) for r in listing] == [(dt.date(2026, 3, 4), account)]
    assert changed_partitions(before, files_by_partition(base)) == {"day=2026-03-04"}
    assert_same(spark.read.parquet(base).toPandas(), report, key=["day", "account", "worker"])


CYCLE_STATUS_SQL = """
WITH a AS (SELECT *, CASE status WHEN 'ok' THEN 3 WHEN 'empty' THEN 2 ELSE 1 END AS rank FROM pool_polls)
SELECT account, poll_ts, CASE max(rank) WHEN 3 THEN 'ok' WHEN 2 THEN 'empty' ELSE 'error' END AS status,
       count(*)::BIGINT AS attempts, min(fetched_ts) AS first_fetched_ts, max(fetched_ts) AS last_fetched_ts
FROM a GROUP BY account, poll_ts
"""


def test_poll_log_load_keeps_one_status_per_cycle(spark, sf_small):
    got = pl.poll_log_load(spark, sf_small)
    assert got.columns == ["account", "coin", "poll_ts", "status", "attempts", "first_fetched_ts", "last_fetched_ts"]
    assert_same(got.drop("coin").toPandas(), run_sql(sf_small, CYCLE_STATUS_SQL), key=["account", "poll_ts"])
    coins = spark.read.parquet(os.path.join(sf_small, "pool_polls.parquet")).select("account", "poll_ts", "coin").distinct()
    assert got.join(coins, ["account", "poll_ts", "coin"], "left_anti").count() == 0
