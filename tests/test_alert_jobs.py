"""Registry-based alert and reconciliation jobs against their reference SQL.

The reference SQL reads the registry as a view; the tests provide it from
the brute-force Python builder, so each check is independent of the Spark
registry job.
"""

import pandas as pd
import pytest

from rigwatch.plans import alerts as al
from rigwatch.plans import machines as ma
from rigwatch.plans import reconcile as rc
from rigwatch.plans import routing as rt
from tests import registry_reference as ref
from tests.frames import assert_same, run_sql

CASES = [
    ("reconcile_inner", rc.reconcile_inner, rc.RECONCILE_INNER_SQL, ["account", "poll_ts", "site"]),
    ("count_diff", rc.count_diff, rc.COUNT_DIFF_SQL, ["account", "poll_ts", "site"]),
    ("reconciliation_report", rc.reconciliation_report, rc.RECONCILIATION_REPORT_SQL, ["account", "poll_ts", "site"]),
    ("missing_machines", al.missing_machines, al.MISSING_MACHINES_SQL, ["account", "poll_ts", "site", "kind"]),
    ("missing_report", al.missing_report, al.MISSING_REPORT_SQL, ["account", "poll_ts", "site"]),
    ("rule_set", al.rule_set, al.RULE_SET_SQL, ["account", "poll_ts", "site", "kind"]),
    ("quiet_hours_gate", al.quiet_hours_gate, al.QUIET_HOURS_GATE_SQL, ["account", "poll_ts", "site", "kind"]),
    ("missing_machine_minutes", al.missing_machine_minutes, al.MISSING_MACHINE_MINUTES_SQL, ["day", "account", "site"]),
    ("account_availability_daily", al.account_availability_daily, al.ACCOUNT_AVAILABILITY_DAILY_SQL, ["day", "account"]),
    ("account_status_board", al.account_status_board, al.ACCOUNT_STATUS_BOARD_SQL, ["account"]),
    ("site_status_board", al.site_status_board, al.SITE_STATUS_BOARD_SQL, ["account", "site"]),
    ("alert_transitions", al.alert_transitions, al.ALERT_TRANSITIONS_SQL, ["account", "site", "kind", "poll_ts"]),
    ("alert_wait_times", al.alert_wait_times, al.ALERT_WAIT_TIMES_SQL, ["wait_minutes", "kind"]),
    ("registry_audit", ma.registry_audit, ma.REGISTRY_AUDIT_SQL, ["account", "site"]),
    ("registry_coverage", al.registry_coverage, al.REGISTRY_COVERAGE_SQL, ["account"]),
    ("channel_fanout", rt.channel_fanout, rt.CHANNEL_FANOUT_SQL, ["account", "poll_ts", "site", "kind", "channel", "address"]),
    ("alert_volume_daily", al.alert_volume_daily, al.ALERT_VOLUME_DAILY_SQL, ["day", "account", "kind"]),
    ("site_shortfall_daily", rc.site_shortfall_daily, rc.SITE_SHORTFALL_DAILY_SQL, ["day", "account", "site"]),
]


def registry_view(data_dir):
    return ref.registry(pd.read_parquet(f"{data_dir}/registry_docs.parquet"))


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql, key):
    d = request.getfixturevalue(folder)
    got = job(spark, d).toPandas()
    want = run_sql(d, sql, {"registry": registry_view(d)})
    assert_same(got, want, key=key)


def test_alert_digest_counts(spark, sf_small):
    got = al.alert_digest(spark, sf_small).toPandas()
    assert (got["summary"].str.len() > 0).all()
    want = run_sql(sf_small, al.ALERT_DIGEST_COUNTS_SQL, {"registry": registry_view(sf_small)})
    assert_same(got.drop(columns=["summary"]), want, key=["account", "poll_ts"])
