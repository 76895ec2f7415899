"""Every job that SQL can state is compared with its DuckDB reference query.

Each job module carries the reference SQL next to the job; here both run over
the same landed folder and must return the same rows (floats to 1e-9
relative, since sums may add in another order).
"""

import pytest

from rigwatch.plans import alerts as al
from rigwatch.plans import daily as dl
from rigwatch.plans import faults as fa
from rigwatch.plans import hashrate as hr
from rigwatch.plans import loads as ld
from rigwatch.plans import machines as ma
from rigwatch.plans import polls as pl
from rigwatch.plans import reconcile as rc
from rigwatch.plans import routing as rt
from rigwatch.plans import snapshots as sn
from tests.frames import assert_same, run_sql

CASES = [
    ("sample_load", ld.sample_load, ld.SAMPLE_LOAD_SQL, ["account", "poll_ts", "worker"]),
    ("sample_validation", ld.sample_validation, ld.SAMPLE_VALIDATION_SQL, ["sample_id", "reason"]),
    ("snapshot_ingest", sn.snapshot_ingest, sn.SNAPSHOT_INGEST_SQL, ["account", "poll_ts", "worker"]),
    ("snapshot_union", sn.snapshot_union, sn.SNAPSHOT_UNION_SQL, ["account", "poll_ts", "worker"]),
    ("site_classify", sn.site_classify, sn.SITE_CLASSIFY_SQL, ["account", "worker"]),
    ("worker_state", sn.worker_state, sn.WORKER_STATE_SQL, ["account", "poll_ts", "worker"]),
    ("offline_workers", sn.offline_workers, sn.OFFLINE_WORKERS_SQL, ["account", "poll_ts", "worker"]),
    ("low_hashrate", sn.low_hashrate, sn.LOW_HASHRATE_SQL, ["account", "poll_ts", "worker"]),
    ("latest_snapshot", sn.latest_snapshot, sn.LATEST_SNAPSHOT_SQL, ["account", "poll_ts", "worker"]),
    ("unclassified_workers", sn.unclassified_workers, sn.UNCLASSIFIED_WORKERS_SQL, ["account", "worker"]),
    ("worker_last_seen", sn.worker_last_seen, sn.WORKER_LAST_SEEN_SQL, ["account", "worker"]),
    ("new_workers", sn.new_workers, sn.NEW_WORKERS_SQL, ["account", "worker"]),
    ("vanished_workers", sn.vanished_workers, sn.VANISHED_WORKERS_SQL, ["account", "worker"]),
    ("duplicate_deliveries", sn.duplicate_deliveries, sn.DUPLICATE_DELIVERIES_SQL, ["account", "poll_ts", "worker"]),
    ("late_samples", sn.late_samples, sn.LATE_SAMPLES_SQL, ["account", "day"]),
    ("detail_parse", sn.detail_parse, sn.DETAIL_PARSE_SQL, ["sample_id"]),
    ("skip_empty_polls", pl.skip_empty_polls, pl.SKIP_EMPTY_POLLS_SQL, ["account", "poll_ts"]),
    ("fetch_error_rate", pl.fetch_error_rate, pl.FETCH_ERROR_RATE_SQL, ["account", "day"]),
    ("poll_coverage_daily", pl.poll_coverage_daily, pl.POLL_COVERAGE_DAILY_SQL, ["account", "day"]),
    ("poll_gaps", pl.poll_gaps, pl.POLL_GAPS_SQL, ["account", "poll_ts"]),
    ("late_day_restatement", pl.late_day_restatement, pl.LATE_DAY_RESTATEMENT_SQL, ["day", "account"]),
    ("live_site_counts", rc.live_site_counts, rc.LIVE_SITE_COUNTS_SQL, ["account", "poll_ts", "site"]),
    ("offline_report", al.offline_report, al.OFFLINE_REPORT_SQL, ["hour_start", "account", "site"]),
    ("hourly_offline_report", al.hourly_offline_report, al.HOURLY_OFFLINE_REPORT_SQL, ["hour_start", "account", "site"]),
    ("account_summary", al.account_summary, al.ACCOUNT_SUMMARY_SQL, ["account", "poll_ts"]),
    ("recipient_fallback", rt.recipient_fallback, rt.RECIPIENT_FALLBACK_SQL, ["account", "channel", "address"]),
    ("route_audit", rt.route_audit, rt.ROUTE_AUDIT_SQL, ["route_id"]),
    ("daily_worker_status", dl.daily_worker_status, dl.DAILY_WORKER_STATUS_SQL, ["day", "account", "worker"]),
    ("frequent_low_hashrate", dl.frequent_low_hashrate, dl.FREQUENT_LOW_HASHRATE_SQL, ["day", "account", "worker"]),
    ("worker_runs", dl.worker_runs, dl.WORKER_RUNS_SQL, ["account", "worker", "start_ts"]),
    ("long_offline", dl.long_offline, dl.LONG_OFFLINE_SQL, ["account", "worker", "start_ts"]),
    ("frequent_offline", dl.frequent_offline, dl.FREQUENT_OFFLINE_SQL, ["day", "account", "worker"]),
    ("sustained_low_hashrate", dl.sustained_low_hashrate, dl.SUSTAINED_LOW_HASHRATE_SQL, ["account", "worker", "start_ts"]),
    ("daily_report", dl.daily_report, dl.DAILY_REPORT_SQL, ["day", "account", "worker"]),
    ("mean_time_between_failures", dl.mean_time_between_failures, dl.MEAN_TIME_BETWEEN_FAILURES_SQL, ["account", "worker"]),
    ("recovered_workers", dl.recovered_workers, dl.RECOVERED_WORKERS_SQL, ["account", "worker", "offline_start"]),
    ("offline_duration_histogram", dl.offline_duration_histogram, dl.OFFLINE_DURATION_HISTOGRAM_SQL, ["day", "bucket_min"]),
    ("worker_flapping", dl.worker_flapping, dl.WORKER_FLAPPING_SQL, ["day", "account", "worker"]),
    ("worst_workers_daily", dl.worst_workers_daily, dl.WORST_WORKERS_DAILY_SQL, ["day", "account", "rank"]),
    ("status_chart_series", dl.status_chart_series, dl.STATUS_CHART_SERIES_SQL, ["account", "hour_start", "state"]),
    ("worker_uptime_daily", dl.worker_uptime_daily, dl.WORKER_UPTIME_DAILY_SQL, ["day", "account", "worker"]),
    ("hashrate_rolling_hour", hr.hashrate_rolling_hour, hr.HASHRATE_ROLLING_HOUR_SQL, ["account", "poll_ts", "worker"]),
    ("reported_vs_observed_hourly", hr.reported_vs_observed_hourly, hr.REPORTED_VS_OBSERVED_HOURLY_SQL, ["account", "poll_ts", "worker"]),
    ("fleet_hashrate_hourly", hr.fleet_hashrate_hourly, hr.FLEET_HASHRATE_HOURLY_SQL, ["account", "hour_start"]),
    ("site_hashrate_daily", hr.site_hashrate_daily, hr.SITE_HASHRATE_DAILY_SQL, ["day", "account", "site"]),
    ("coin_fleet_summary", hr.coin_fleet_summary, hr.COIN_FLEET_SUMMARY_SQL, ["coin", "poll_ts"]),
    ("hashrate_anomaly", hr.hashrate_anomaly, hr.HASHRATE_ANOMALY_SQL, ["account", "poll_ts", "worker"]),
    ("hashrate_trend", hr.hashrate_trend, hr.HASHRATE_TREND_SQL, ["account", "worker"]),
    ("distinct_workers_approx", hr.distinct_workers_approx, hr.DISTINCT_WORKERS_SQL, ["day", "coin"]),
    ("offline_hour_profile", al.offline_hour_profile, al.OFFLINE_HOUR_PROFILE_SQL, ["account", "site", "hour_of_day"]),
    ("site_outages", al.site_outages, al.SITE_OUTAGES_SQL, ["account", "poll_ts", "site"]),
    ("hashrate_loss_daily", ma.hashrate_loss_daily, ma.HASHRATE_LOSS_DAILY_SQL, ["day", "account"]),
    ("machine_record", ma.machine_record, ma.MACHINE_RECORD_SQL, ["serial"]),
    ("missing_machine_names", ma.missing_machine_names, ma.MISSING_MACHINE_NAMES_SQL, ["serial"]),
    ("repair_worklist", ma.repair_worklist, ma.REPAIR_WORKLIST_SQL, ["account", "worker", "serial"]),
    ("worker_moves", ma.worker_moves, ma.WORKER_MOVES_SQL, ["serial", "moved_ts"]),
    ("monitoring_outages", pl.monitoring_outages, pl.MONITORING_OUTAGES_SQL, ["account", "start_ts"]),
    ("machine_log_faults", fa.machine_log_faults, fa.MACHINE_LOG_FAULTS_SQL, ["account", "worker", "message"]),
    ("firmware_health", fa.firmware_health, fa.FIRMWARE_HEALTH_SQL, ["coin", "fw"]),
    ("outage_precursors", fa.outage_precursors, fa.OUTAGE_PRECURSORS_SQL, ["message"]),
    ("coin_threshold_gaps", sn.coin_threshold_gaps, sn.COIN_THRESHOLD_GAPS_SQL, ["coin"]),
]

# columns whose oracle value may carry rounding noise beyond 1e-9
LOOSE = {"hashrate_trend": 1e-6, "hashrate_anomaly": 1e-6}
# columns that hold "any" value of a group in both engines
ANY_VALUE = {"account_summary": ["coin"], "fleet_hashrate_hourly": ["coin"], "skip_empty_polls": ["coin"]}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).toPandas()
    want = run_sql(data_dir, sql)
    for c in ANY_VALUE.get(name, []):
        got = got.drop(columns=[c])
        want = want.drop(columns=[c])
    assert_same(got, want, key=key, rel=LOOSE.get(name, 1e-9))
