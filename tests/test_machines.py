"""Machine, fault, outage and restatement jobs on hand-written rows. All of them are made up."""

import datetime as dt

from pyspark.sql import functions as F

from rigwatch.config import Params
from rigwatch.plans import alerts, faults, machines, polls, snapshots
from tests.landed import at, land, poll, sample, scan


def rows(frame, *columns) -> set:
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    found = [tuple(utc(v) for v in r) for r in frame.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_losses_follow_machines_to_their_name_at_the_time(spark, tmp_path):
    data = land(
        spark, tmp_path,
        machine_scans=[
            scan(1, -500, "s1", "tq0001", rated=100.0),
            scan(9, -500, "s1", "tq0002", rated=None),  # same time, greater id: holds, with the older rating
            scan(2, 20, "s1", "tq0003"),
            scan(3, 40, "s1", None),  # reset: counts nowhere from here on
            scan(4, -10, None, "tq0002"), scan(5, -10, "s2", "tq0002", rated=None),
            scan(6, -10, "s3", "tq0004", rated=8.0), scan(7, -10, "s4", "tq0005", account="never polled"),
        ],
        pool_polls=[poll(0), poll(15, "error"), poll(15, "ok"), poll(30), poll(45, "empty"), poll(60, "error")],
        worker_samples=[
            sample(0, "tq0002", 0.0), sample(15, "tq0002", 70.0), sample(30, "tq0003", 4.0), sample(30, "tq0004", 9.0),
            sample(0, "tq0004", 3.0),
        ],
        coin_thresholds=[{"coin": "btc", "min_hashrate": 5.0, "unit": "TH"}],
    )
    # s1: offline 100, ok, low 10 - 4; s3: low 8 - 3, missing, ok, missing
    (day,) = machines.hashrate_loss_daily(spark, data).collect()
    assert (day.account, day.expected, day.offline_loss) == ("a", (100 + 100 + 10 + 4 * 8) / 4, 25.0)
    assert (day.missing_loss, day.low_loss) == ((8 + 8) / 4, (6 + 5) / 4)
    record = {r.serial: r for r in machines.machine_record(spark, data).collect()}
    assert set(record) == {"s1", "s2", "s3"}
    s1, s3 = record["s1"], record["s3"]
    assert (s1.names, s1.cycles, s1.offline, s1.ok, s1.low, s1.missing, s1.drops) == (2, 3, 1, 1, 1, 0, 0)
    assert (s3.cycles, s3.missing, s3.drops, s3.delivered) == (4, 2, 2, (3 / 8 + 9 / 8) / 2)


def test_moves_back_are_moves_and_renames_within_a_habit_are_not(spark, tmp_path):
    data = land(
        spark, tmp_path,
        machine_scans=[
            scan(1, 0, "s", "tq0001"), scan(2, 10, "s", "tq0002"), scan(4, 20, "s", "d0001"), scan(3, 20, "s", "x" * 9),
            scan(5, 30, "s", None), scan(6, 40, "s", "tq0001"), scan(7, 50, "s", "tq0001", account="b"),
            scan(8, 60, None, "other"),
        ],
        worker_samples=[sample(30, "tq0001"), sample(45, "tq0001"), sample(60, "tq0001"), sample(15, "x" * 9)],
    )
    got = rows(machines.worker_moves(spark, data), "moved_ts", "from_worker", "to_account", "to_habit", "listed_ts")
    assert got == {
        (at(20), "tq0002", "a", None, None),  # of two scans at once, the smaller id
        (at(40), "x" * 9, "a", "M", at(45)),
        (at(50), "tq0001", "b", "M", None),
    }


def test_missing_machines_are_named_and_an_empty_cycle_names_all(spark, tmp_path):
    tables = dict(
        machine_scans=[
            scan(1, -90, "s1", "tq0001"), scan(2, -90, "s2", "tq0002", site=None), scan(3, -90, "s3", "tq0003"),
            scan(4, -80, "s3", "tq0003", account=None), scan(5, -90, "s4", "tq0004"), scan(6, -90, "s5", "t", account="b"),
        ],
        worker_samples=[sample(0, "tq0001"), sample(15, "tq0001", None), sample(0, "tq0002"), sample(15, "stray", 0.0)],
    )
    data = land(spark, tmp_path / "ok", pool_polls=[poll(0), poll(15), poll(30, "error")], **tables)
    got = rows(machines.missing_machine_names(spark, data), "serial", "site", "poll_ts", "last_seen")
    assert got == {("s2", None, at(15), at(0)), ("s4", "M", at(15), None)}
    work = rows(machines.repair_worklist(spark, data), "worker", "serial", "site", "fault", "since")
    assert work == {
        ("tq0002", "s2", None, "missing", at(15)), ("tq0004", "s4", "M", "missing", at(0)),
        ("stray", None, "D", "offline", at(0)),
    }
    data = land(spark, tmp_path / "empty", pool_polls=[poll(0), poll(15), poll(30, "empty")], **tables)
    assert rows(machines.missing_machine_names(spark, data), "serial") == {("s1",), ("s2",), ("s4",)}


def test_outages_include_cycles_without_any_attempt(spark, tmp_path):
    data = land(
        spark, tmp_path,
        pool_polls=[
            poll(0), poll(30, "error", 40, 1, error="first"), poll(45, "error", 50, 3, error="last"),
            poll(45, "error", 50, 2, error="same time"), poll(75), poll(90, "error"), poll(90, "ok"), poll(97, "ok"),
            poll(105, "error"), poll(120, account="b"),
        ],
    )
    got = rows(
        polls.monitoring_outages(spark, data), "account", "start_ts", "end_ts", "error_cycles", "absent_cycles", "minutes", "last_error"
    )
    assert got == {
        ("a", at(15), at(60), 2, 2, 60, "last"), ("a", at(105), at(120), 1, 1, 30, None), ("b", at(0), at(105), 0, 8, 120, None),
    }
    assert polls.monitoring_outages(spark, land(spark, tmp_path / "none")).count() == 0


def test_logs_and_firmware_come_from_first_received_copies(spark, tmp_path):
    log = '{"fw": "v1", "log": "fan 2 at 10 rpm\\n\\n \\t\\nfan 31 at 7 rpm\\nok"}'
    samples = [
        sample(0, "w"), sample(15, "w", detail=log), sample(30, "w", 0.0, detail='{"fw": 5, "log": 3}'), sample(45, "w", detail="{"),
        sample(0, "w", detail='{"fw": "late copy", "log": "late"}', received=900, sample_id=9), sample(15, "w", detail=log, received=901),
    ]
    data = land(spark, tmp_path, worker_samples=samples)
    got = rows(faults.machine_log_faults(spark, data), "message", "lines", "logs", "first_ts", "last_ts")
    assert got == {("fan # at # rpm", 2, 1, at(15), at(15)), ("ok", 1, 1, at(15), at(15))}
    health = rows(faults.firmware_health(spark, data), "fw", "machines", "readings", "offline_share", "mean_hashrate")
    assert health == {(None, 1, 1, 0.0, 5.0), ("v1", 1, 3, 1 / 3, 5.0)}


def test_readings_of_all_firmware_versions_add_up(spark, odd):
    total = faults.firmware_health(spark, odd).agg(F.sum("readings")).first()[0]
    assert total == snapshots.worker_state(spark, odd).count() > 0


def test_precursors_compare_with_all_other_readings(spark, tmp_path):
    log = '{"log": "hot 1\\nhot 2"}'
    data = land(
        spark, tmp_path,
        worker_samples=[
            sample(0, "w1", detail=log), sample(360, "w1", 0.0), sample(0, "w2"), sample(375, "w2", 0.0), sample(0, "w3", detail=log),
            sample(15, "w4"), sample(30, "w4", 0.0), sample(735, "w5", detail='{"log": "too late to tell"}'),
        ],
    )
    (row,) = faults.outage_precursors(spark, data).collect()
    assert tuple(row) == ("hot #", 2, 1, 2, 1, 1.0)
    assert faults.outage_precursors(spark, land(spark, tmp_path / "none")).count() == 0


def test_late_days_by_every_rule(spark, tmp_path):
    day, late = 1440, 1440 + 61
    data = land(
        spark, tmp_path,
        worker_samples=[
            sample(60, "copies", received=late, sample_id=1), sample(60, "copies", received=late, sample_id=2),
            sample(60, None, received=late), sample(75, "in time", received=90), sample(75, "in time", received=late),
            # an offline run over midnight becomes long by a reading that the first report could not know
            *[sample(day - 45 + 15 * i, "b-run", 0.0, account="b") for i in range(3)],
            sample(day, "b-run", 0.0, account="b", received=day + 65),
            # the same without effect: the run is long already
            *[sample(day - 60 + 15 * i, "c-run", 0.0, account="c") for i in range(4)],
            sample(day, "c-run", 0.0, account="c", received=day + 65),
        ],
        pool_polls=[poll(60, "error", late), poll(60, "ok", late + 5), poll(75, "error", 80), poll(75, "ok", late)],
    )
    got = rows(polls.late_day_restatement(spark, data), "day", "account", "late_samples", "late_attempts")
    first = dt.date(2026, 3, 2)
    assert got == {(first, "a", 1, 1), (first, "b", 0, 0)}


def test_alert_settings(spark, sf_small):
    keys = ["account", "poll_ts", "site", "kind", "machines"]
    plain = rows(alerts.quiet_hours_gate(spark, sf_small), *keys)
    assert rows(alerts.alerts_with_settings(spark, sf_small, Params()), *keys) == plain
    own = rows(alerts.alerts_with_settings(spark, sf_small), *keys)
    assert own and all(t.minute == 0 for _, t, *_ in own)
    assert not [1 for _, t, _, kind, _ in own if kind != "missing" and (t.hour >= 22 or t.hour < 8)]
    spark.conf.set("rigwatch.params.alert_minutes", "120")
    spark.conf.set("rigwatch.params.min_hashrates", "btc=0,dash=0,new=1")
    try:
        changed = rows(alerts.alerts_with_settings(spark, sf_small), *keys)
        coins = {r.coin: r.min_hashrate for r in alerts.Fleet(spark, sf_small).thresholds.collect()}
    finally:
        spark.conf.unset("rigwatch.params.alert_minutes")
        spark.conf.unset("rigwatch.params.min_hashrates")
    assert changed and all(t.hour % 2 == 0 for _, t, *_ in changed)
    assert (coins["btc"], coins["dash"], coins["new"]) == (0, 0, 1)
