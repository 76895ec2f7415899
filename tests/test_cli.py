"""The command line finds every job by name."""

import argparse

import pytest

from rigwatch.__main__ import find_job, is_job, list_jobs, setting
from rigwatch.config import DEFAULT, session_params
from rigwatch.plans import daily as dl


def test_jobs_are_listed_and_found():
    names = list_jobs()
    assert {"reconciliation_report", "daily_report_export", "periodic_alerts", "registry_load"} <= set(names)
    for name in names:
        assert is_job(find_job(name))


def test_unknown_job_is_reported():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_rule_parameters_are_set_by_name():
    assert setting("quiet_start_hour=22") == ("quiet_start_hour", "22")
    with pytest.raises(argparse.ArgumentTypeError):
        setting("quiet_hour=22")


def test_jobs_follow_the_parameters_of_their_session(spark, sf_small):
    assert session_params(spark) == DEFAULT
    usual = dl.long_offline(spark, sf_small).count()
    wanted = {"quiet_start_hour": "22", "gated_kinds": "offline, low", "long_run_minutes": "30"}
    for name, value in wanted.items():
        spark.conf.set(f"rigwatch.params.{name}", value)
    try:
        got = session_params(spark)
        assert (got.quiet_start_hour, got.gated_kinds, got.long_run_minutes) == (22, ("offline", "low"), 30)
        assert got.poll_minutes == DEFAULT.poll_minutes
        runs = dl.long_offline(spark, sf_small)
        assert runs.count() > usual and runs.agg({"minutes": "min"}).first()[0] == 30
    finally:
        for name in wanted:
            spark.conf.unset(f"rigwatch.params.{name}")
