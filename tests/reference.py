"""Helpers to compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

TABLES = [
    "flow_records",
    "flow_scores",
    "packets",
    "gateway_requests",
    "security_events",
    "export_ledger",
    "latency_samples",
    "model_versions",
    "gate_rules",
]


def reference_sql(name: str) -> str:
    return (resources.files("flowscope.plans") / f"{name}.sql").read_text(encoding="utf-8")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_rows, duck_rows):
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == w, (x, y)
