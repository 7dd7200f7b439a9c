"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("ais_feed", "landing_files", "sensor_feed")


def duckdb_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000 if hasattr(v, "hour") else str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, row)) for row in res.fetchall()], columns)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(left: list[tuple], right: list[tuple], key_idx: list[int] | None = None,
         limit: int = 5) -> list[str]:
    """Multiset comparison with float tolerance; returns a few human-readable differences."""
    def key(r):
        if key_idx is None:
            return tuple(str(x) if isinstance(x, float) else x for x in r)
        return tuple(r[i] for i in key_idx)

    out = []
    if len(left) != len(right):
        out.append(f"row counts differ: {len(left)} vs {len(right)}")
    lk = sorted(left, key=lambda r: repr(key(r)))
    rk = sorted(right, key=lambda r: repr(key(r)))
    for a, b in zip(lk, rk):
        if not _close(a, b):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out
