"""Tunable parameters of the monitoring rules.

Every threshold the reports use lives here. A team changes the policy by setting
``rigwatch.params.<name>`` on its session (lists joined by commas); every job of
that session follows it. Defaults describe a pool that is polled every 15
minutes, quiet hours from 23:00 to 07:00 UTC and the M / H / D site layout.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

PARAMS_CONF = "rigwatch.params."


@dataclass(frozen=True)
class Params:
    # minutes between two scheduled fetch cycles
    poll_minutes: int = 15
    # quiet hours [start, end) in UTC clock hours; equal bounds disable the gate
    quiet_start_hour: int = 23
    quiet_end_hour: int = 7
    # alert kinds withheld during quiet hours
    gated_kinds: tuple[str, ...] = ("offline",)
    # a run of at least this many minutes is "long" (offline) or "sustained" (low)
    long_run_minutes: int = 60
    # this many offline runs starting on one day make a machine "frequently offline"
    frequent_offline_runs: int = 3
    # this many low polls on one day make a machine "frequently low"
    frequent_low_polls: int = 3
    # registry site codes, in their packed M-H-D order
    sites: tuple[str, ...] = ("M", "H", "D")
    # channels an alert route may use
    channels: tuple[str, ...] = ("email", "dingtalk", "wecom", "telegram")
    # a machine not listed for this long while its account is fetched has vanished
    vanished_hours: int = 24
    # how many worst machines per account and day the daily report shows
    worst_k: int = 5
    # relative error of the quantile sketch (bucket width in log space)
    quantile_relative_error: float = 0.005
    # readings in the trailing window needed before a z-score is trusted
    anomaly_min_baseline: int = 8
    anomaly_z: float = 3.0
    # minutes between cycles that raise alerts, counted from midnight UTC
    alert_minutes: int = 15
    # minimum hashrates as coin=value, replacing or adding to the thresholds table
    min_hashrates: tuple[str, ...] = ()

    @property
    def poll_micros(self) -> int:
        return self.poll_minutes * 60 * 1_000_000


DEFAULT = Params()


def session_params(spark: SparkSession, base: Params = DEFAULT) -> Params:
    """The parameters set on the session, with those of ``base`` for the rest."""
    found = {}
    for f in fields(Params):
        text = spark.conf.get(PARAMS_CONF + f.name, None)
        if text is None:
            continue
        if isinstance(f.default, tuple):
            found[f.name] = tuple(part.strip() for part in text.split(",") if part.strip())
        else:
            found[f.name] = type(f.default)(text)
    return replace(base, **found)
