"""Features of the offline risk, against plain loops. The readings are made up for the test."""

import datetime as dt
import random

import pytest

from rigwatch.plans import risk
from tests.test_plans import formatted

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
SCHEMA = "account string, worker string, poll_ts timestamp, hashrate double, hashrate_1h double, hashrate_24h double, state string"


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(5)
    rows = []
    for machine in ("M1", "矿机 2", ""):
        at = START
        for _ in range(150):
            at += dt.timedelta(minutes=rng.choice([15, 15, 15, 45, 360]))
            hashrate = rng.choice([None, 0.0, 20.0, 90.0, 100.0, 110.0])
            state = "unknown" if hashrate is None else "offline" if hashrate <= 0 else "low" if hashrate < 50 else "ok"
            rows.append(("a", machine, at, hashrate, rng.choice([None, 90.0]), rng.choice([0.0, 100.0]), state))
    rng.shuffle(rows)
    return rows


def test_features_look_back_and_ahead_by_the_clock(spark, readings):
    got = risk.features(spark.createDataFrame(readings, SCHEMA)).collect()
    assert len(got) == len(readings)
    by_key = {(r.worker, r.poll_ts.timestamp()): r for r in got}
    for _, worker, at, hashrate, last_hour, last_day, state in readings:
        own = [r for r in readings if r[1] == worker]
        past6 = [r[6] for r in own if at - 6 * HOUR < r[2] <= at]
        past24 = [r for r in own if at - 24 * HOUR < r[2] <= at]
        hashing = [r[3] for r in past24 if r[3]]
        row = by_key[worker, at.timestamp()]
        assert [row.offline_6h, row.low_6h, row.unknown_6h] == [past6.count(s) for s in ("offline", "low", "unknown")]
        assert row.listed_6h == len(past6) and row.offline_24h == sum(r[6] == "offline" for r in past24)
        mean = sum(hashing) / len(hashing) if hashing else None
        assert row.rel_hashrate == pytest.approx(hashrate / mean if hashrate is not None and mean else 0.0)
        assert row.pool_ratio == pytest.approx(last_hour / last_day if last_hour and last_day else 0.0)
        assert (row.offline_now, row.low_now) == (state == "offline", state == "low")
        assert row.future_off == any(r[6] == "offline" for r in own if at < r[2] <= at + 6 * HOUR)
        assert row.latest == (at == max(r[2] for r in own))


def test_features_do_not_go_over_a_day_again_for_each_reading(spark, readings):
    assert "Window" not in formatted(risk.features(spark.createDataFrame(readings, SCHEMA)))
