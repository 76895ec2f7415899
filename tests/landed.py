"""Small landed folders out of hand-written rows. All rows of tests that use it are made up."""

from __future__ import annotations

import datetime as dt

from rigwatch.sources.tables import SCHEMAS, table_location

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    """A time so many minutes after the first midnight."""
    return START + dt.timedelta(minutes=minutes)


def land(spark, folder, **tables: list[dict]) -> str:
    """Write the tables, each row given by the columns that matter; all others are null or empty."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_location(str(folder), name))
    return str(folder)


def sample(minute, worker, hashrate=5.0, received=None, sample_id=0, account="a", detail=None) -> dict:
    return {
        "sample_id": sample_id, "account": account, "coin": "btc", "poll_ts": at(minute), "worker": worker,
        "received_ts": at(minute + 1 if received is None else received), "hashrate": hashrate, "detail": detail,
    }


def poll(minute, status="ok", fetched=None, poll_id=0, account="a", error=None) -> dict:
    return {
        "poll_id": poll_id, "account": account, "coin": "btc", "poll_ts": at(minute), "status": status,
        "fetched_ts": at(minute + 1 if fetched is None else fetched), "error_text": error,
    }


def scan(scan_id, minute, serial, worker, site="M", rated=10.0, account="a") -> dict:
    return {
        "scan_id": scan_id, "scanned_ts": at(minute), "serial": serial, "account": account, "worker": worker,
        "site": site, "rated_hashrate": rated,
    }
