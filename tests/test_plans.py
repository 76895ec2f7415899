"""The physical plans keep their scale properties.

These checks read ``explain`` output: deduplication limits rows per key
before the shuffle, or combines them where copies are alike; reports over the
samples scan them once and read only the columns and the period they need; the
daily report needs no more than two shuffles of the readings.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rigwatch.plans import alerts as al
from rigwatch.plans import daily as dl
from rigwatch.plans import reconcile as rc
from rigwatch.plans import snapshots as sn
from rigwatch.plans.context import Fleet
from rigwatch.sinks.tables import clustered


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dedup_limits_rows_per_key_before_the_shuffle(spark, sf_small):
    text = formatted(sn.offline_workers(spark, sf_small))
    partial = text.index("row_number(), 1, Partial")
    shuffle = text.index("Arguments: hashpartitioning(account")
    assert partial < shuffle


def test_key_only_readings_need_no_sort(spark, sf_small):
    text = formatted(Fleet(spark, sf_small).readings(["account", "poll_ts", "worker"]))
    assert "HashAggregate" in text and "Sort" not in text and "received_ts" not in text


def test_scans_read_only_needed_columns_with_pushed_filters(spark, sf_small):
    text = formatted(rc.live_site_counts(spark, sf_small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas and all("detail" not in s and "hashrate_1h" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(worker)" in text


@pytest.mark.parametrize("job", [al.rule_set, sn.snapshot_union, sn.duplicate_deliveries])
def test_samples_are_scanned_once(spark, sf_small, job):
    text = formatted(job(spark, sf_small))
    assert text.count("worker_samples.parquet]") == 1


def test_daily_report_shuffles_readings_twice(spark, sf_small):
    text = formatted(dl.daily_report(spark, sf_small))
    assert text.count("worker_samples.parquet]") == 1
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    sample_shuffles = [s for s in shuffles if "account" in s]
    assert len(sample_shuffles) == 2, sample_shuffles


def test_small_registry_is_broadcast(spark, sf_small):
    text = formatted(rc.reconciliation_report(spark, sf_small))
    assert "BroadcastHashJoin" in text


def test_an_hour_reaches_the_scan_as_a_range(spark, sf_small):
    start = dt.datetime(2026, 3, 3, 7, tzinfo=dt.timezone.utc)
    readings = Fleet(spark, sf_small).site_readings(["account", "poll_ts", "worker", "hashrate"])
    pushed = re.findall(r"PushedFilters: ([^\n]*)", formatted(al.offline_hours(readings.where(al.in_hour(start)))))
    assert len(pushed) == 1
    assert "GreaterThanOrEqual(poll_ts,2026-03-03 07:00" in pushed[0] and "LessThan(poll_ts,2026-03-03 08:00" in pushed[0]


def test_partitioned_writes_do_not_sample_their_input(spark):
    text = formatted(clustered(spark.range(4).withColumn("day", F.col("id") % 2), ["day"]))
    assert "REBALANCE_PARTITIONS_BY_COL" in text and "rangepartitioning" not in text
