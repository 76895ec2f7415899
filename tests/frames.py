"""Helpers to compare a Spark result with the expected result from DuckDB or pandas."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["registry_docs", "pool_polls", "worker_samples", "coin_thresholds", "alert_routes", "machine_scans"]


def duck(data_dir: str, extra: dict[str, pd.DataFrame] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con


def run_sql(data_dir: str, sql: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    return duck(data_dir, extra).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value // 1000)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, repr(type(x)), repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9,
                exact: list[str] | None = None):
    """Same columns (by name and order) and the same multiset of rows.

    Rows are matched on ``key`` when given (so float noise cannot reorder
    them), else on all non-float columns.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    expected = expected.copy()
    for c in cols:
        sample = actual[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], dt.date) and not isinstance(sample.iloc[0], dt.datetime):
            expected[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[c]]
    a = rows(actual, cols)
    e = rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    idx = [cols.index(k) for k in key] if key else [
        i for i, c in enumerate(cols) if not pd.api.types.is_float_dtype(expected[c])
    ]
    a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for ra, re_ in zip(a, e):
        assert _close(ra, re_, rel), f"\nspark:  {ra}\noracle: {re_}"
