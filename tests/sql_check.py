"""Compare a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "fleet_assets",
    "device_alarms",
    "service_tickets",
    "device_daily_metrics",
    "live_alarm_feed",
    "live_metric_feed",
    "external_risk_scores",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and isinstance(v, float):
        return v
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_matches(df, con, sql: str, ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert list(df.columns) == list(res.columns), (df.columns, res.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), f"row differs:\n got  {g}\n want {w}"
