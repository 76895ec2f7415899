"""Hand-built cases for the core rules: sites, states, runs, quiet hours,
missing machines, routing fallback, stacking and the quantile sketch."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.functions.sites import site_of
from rigwatch.functions.timeparts import hour_start, in_hours, utc_day, utc_hour
from rigwatch.operators import alerts as al
from rigwatch.operators import readings as rd
from rigwatch.operators import routing as rt
from rigwatch.operators import runs as rn
from rigwatch.operators.quantiles import relative_quantiles
from rigwatch.plans.daily import build_daily_report
from rigwatch.plans.snapshots import stack_sources
from rigwatch.sources.tables import ALERT_ROUTES, POOL_POLLS, WORKER_SAMPLES

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_site_naming_habits(spark):
    cases = {
        "tq": "M", "tq001": "M", "tq0001": "M", "a0001": "D", "rig01": "D", "TQ001": "D", "矿机001": "D",
        "ab0001": "H", "rig": "H", "rig0001": "H", "": None, "abcd": None, "node-0001": None, " hh0001": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "w string")
    got = {r["w"]: r["s"] for r in df.select("w", site_of(F.col("w")).alias("s")).collect()}
    assert got == {**cases, None: None}


def test_utc_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        r = df.select(utc_day("t").alias("d"), utc_hour("t").alias("h"), F.unix_micros(hour_start("t")).alias("hs")).first()
        assert r["d"] == dt.date(2026, 3, 2) and r["h"] == 23
        assert r["hs"] == int(dt.datetime(2026, 3, 2, 23, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def sample_rows(rows):
    """(account, coin, minute, worker, hashrate[, received minute, sample_id]) -> worker_samples rows."""
    out = []
    for i, r in enumerate(rows):
        account, coin, minute, worker, hashrate = r[:5]
        received = r[5] if len(r) > 5 else minute + 1
        sid = r[6] if len(r) > 6 else i
        out.append((sid, account, coin, at(minute), at(received), worker, hashrate, None, None, None, None))
    return out


def test_first_received_copy_wins(spark):
    rows = sample_rows([
        ("a", "btc", 0, "tq1", 10.0, 5, 7),
        ("a", "btc", 0, "tq1", 99.0, 3, 9),   # received first
        ("a", "btc", 0, "tq1", 55.0, 3, 8),   # same instant, smaller id: kept
        ("a", "btc", 0, None, 1.0, 1, 1),     # no worker: dropped
        ("a", "btc", 0, "TQ1", 2.0, 1, 2),    # names are case-sensitive
    ])
    got = rd.readings(spark.createDataFrame(rows, WORKER_SAMPLES), ["worker", "hashrate", "sample_id"]).collect()
    assert sorted((r["worker"], r["hashrate"], r["sample_id"]) for r in got) == [("TQ1", 2.0, 2), ("tq1", 55.0, 8)]


def test_runs_follow_the_worked_example(spark):
    # one worker, 15-minute polls, threshold 30; 00:30 has no row, 01:45 a null hashrate
    values = {0: 0.0, 15: 0.0, 45: 0.0, 60: 10.0, 75: 29.9, 90: 30.0, 105: None, 120: 10.0}
    rows = sample_rows([("a", "btc", m, "tq1", v) for m, v in values.items()])
    th = spark.createDataFrame([("btc", 30.0, "TH/s")], "coin string, min_hashrate double, unit string")
    states = rd.worker_states(spark.createDataFrame(rows, WORKER_SAMPLES), th)
    got = sorted(
        (r["state"], int(r["start_ts"].timestamp() - T0.timestamp()) // 60, r["minutes"])
        for r in rn.runs(states).collect()
    )
    assert got == sorted([
        ("offline", 0, 30), ("offline", 45, 15), ("low", 60, 30), ("ok", 90, 15), ("unknown", 105, 15), ("low", 120, 15)
    ])


def test_daily_report_finds_long_runs_in_one_sort(spark):
    # offline for 60 minutes (long), for 45 (not long), and across a gap (two short runs)
    polls = {"a": [0, 15, 30, 45], "b": [0, 15, 30], "c": [0, 15, 45, 60]}
    rows = [("acc", w, at(m), "offline") for w, minutes in polls.items() for m in minutes]
    states = spark.createDataFrame(rows, "account string, worker string, poll_ts timestamp, state string")
    report = build_daily_report(states)
    assert {r.worker: r.long_offline for r in report.collect()} == {"a": True, "b": False, "c": False}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Sort [") == 1


def test_quiet_hours_bounds(spark):
    hours = spark.createDataFrame([(h,) for h in range(24)], "h int")
    quiet = [r["h"] for r in hours.where(in_hours(F.col("h"), 23, 7)).orderBy("h").collect()]
    assert quiet == [0, 1, 2, 3, 4, 5, 6, 23]
    assert hours.where(in_hours(F.col("h"), 5, 5)).count() == 0
    times = [at(22 * 60 + 59), at(7 * 60), at(23 * 60), at(6 * 60 + 59)]
    alerts = spark.createDataFrame(
        [("a", t, "M", k, 1) for t in times for k in ("offline", "missing")],
        "account string, poll_ts timestamp, site string, kind string, machines long",
    )
    kept = {(r["kind"], r["poll_ts"].astimezone(dt.timezone.utc).strftime("%H:%M")) for r in al.quiet_hours_gate(alerts).collect()}
    assert kept == {("offline", "22:59"), ("offline", "07:00"), ("missing", "22:59"), ("missing", "07:00"),
                    ("missing", "23:00"), ("missing", "06:59")}


def test_missing_and_reconcile_cases(spark):
    registry = spark.createDataFrame(
        [("a", "M", 30), ("a", "H", 2), ("a", "D", 1), ("b", "M", 4), ("b", "D", 0), ("c", "M", 5), ("d", "M", 6)],
        "account string, site string, registered_count long",
    )
    polls = spark.createDataFrame(
        [(i, acc, "btc", at(0), at(1), st, 200, None) for i, (acc, st) in enumerate(
            [("a", "ok"), ("b", "ok"), ("c", "empty"), ("d", "error")])],
        POOL_POLLS,
    )
    live = (
        [("a", "btc", 0, f"tq{i:03d}", 50.0) for i in range(27)]
        + [("a", "btc", 0, f"ab000{i}", 50.0) for i in range(2)]
        + [("a", "btc", 0, f"d000{i}", 0.0) for i in range(2)]
        + [("b", "btc", 0, "ab0001", 50.0), ("b", "btc", 0, "d0001", 50.0)]
    )
    samples = rd.with_site(rd.readings(spark.createDataFrame(sample_rows(live), WORKER_SAMPLES),
                                       ["account", "poll_ts", "worker"]))
    missing = {(r["account"], r["site"]): r["machines"] for r in al.missing_alerts(registry, polls, samples).collect()}
    assert missing == {("a", "M"): 3, ("b", "M"): 4, ("c", "M"): 5}
    rec = {(r["account"], r["site"]): r["registered_count"] - r["live_count"]
           for r in al.reconcile(registry, al.live_site_counts(samples)).collect()}
    assert rec == {("a", "M"): 3, ("a", "H"): 0, ("a", "D"): -1, ("b", "D"): -1}


def test_recipient_fallback(spark):
    routes = spark.createDataFrame(
        [
            (1, None, "email", "ops@example.com", True),
            (2, None, "email", "desk@example.com", True),
            (3, None, "telegram", "tg-1", True),
            (4, "own", " EMAIL ", " own@example.com ", True),
            (5, "own", "email", "own@example.com", True),       # same route entered twice
            (6, "off", "email", "off@example.com", False),       # disabled: does not suppress defaults
            (7, "stranger", "email", "x@example.com", True),     # never polled: not an account here
        ],
        ALERT_ROUTES,
    )
    accounts = spark.createDataFrame([("own",), ("off",), ("plain",)], "account string")
    got = sorted(tuple(r) for r in rt.resolve(accounts, routes).collect())
    assert got == sorted([
        ("own", "email", "own@example.com"), ("own", "telegram", "tg-1"),
        ("off", "email", "ops@example.com"), ("off", "email", "desk@example.com"), ("off", "telegram", "tg-1"),
        ("plain", "email", "ops@example.com"), ("plain", "email", "desk@example.com"), ("plain", "telegram", "tg-1"),
    ])


def test_stacking_laws(spark):
    a = spark.createDataFrame([("a", 1.0)], "account string, hashrate double")
    b = spark.createDataFrame([("b", 2.0, 3.0)], "account string, hashrate double, hashrate_24h double")
    assert stack_sources([a, b]).count() == 2
    assert stack_sources([b, b]).count() == 2 * b.count()
    assert stack_sources([b, a.limit(0)]).count() == b.count()
    assert stack_sources([a, b]).where(F.col("account") == "a").first()["hashrate_24h"] is None


@pytest.mark.parametrize("dist", ["lognormal", "sparse_tail"])
def test_quantile_sketch_is_within_relative_error(spark, dist):
    rng = np.random.default_rng(7)
    if dist == "lognormal":
        values = rng.lognormal(3, 1.5, 20_000)
    else:
        values = np.concatenate([rng.uniform(1, 2, 9_950), rng.uniform(1e4, 1e6, 50), [0.0] * 10])
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    got = relative_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005, "n").first()
    srt = np.sort(values)
    assert got["n"] == len(values)
    for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        exact = srt[math.ceil(q * len(srt)) - 1]
        assert abs(got[name] - exact) <= 0.01 * abs(exact) + 1e-12, (name, got[name], exact)


def test_message_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        alerts = spark.sql(
            "SELECT 'a' account, 'M' site, 'low' kind, 2L machines, timestamp'2026-03-02 12:05:00Z' poll_ts"
        )
        assert "2026-03-02 12:05 UTC" in rt.message_columns(alerts).first()["contents"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_json_detail_must_be_one_strict_object(spark):
    from rigwatch.plans.snapshots import detail_columns

    # made-up details, some deliberately broken
    cases = {'{"fw":"a"}': True, '{"fw":"a"} junk': False, "{'fw':'a'}": False, '{"log":"a\tb"}': False, "[1]": False}
    rows = spark.createDataFrame([(k,) for k in cases], "detail string")
    got = {r["detail"]: r["valid"] for r in rows.select("detail", detail_columns(rows["detail"])[0].alias("valid")).collect()}
    assert got == cases


def test_impossible_dates_in_a_registry_file_stay_text():
    from rigwatch.sources.registry_yaml import parse_body

    # made-up registry file with values that look like dates but are none
    error, accounts = parse_body("account-record:\n  2026-99-99: {M: 2026-02-30}\n")
    assert error is None
    assert accounts == [("2026-99-99", True, [("M", "2026-02-30")])]
