"""Order-insensitive comparison of a Spark result with DuckDB SQL over the
same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["app_listings", "source_files", "analysis_runs", "fit_timings"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", float(f"{v:.6g}"))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("s", str(v)) if v is not None else ("n", "")
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-6):
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, exp = duck_rows(tables_dir, sql)
    exp = [tuple(_norm(v) for v in r) for r in exp]
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got_s = sorted(got, key=_key)
    exp_s = sorted(exp, key=_key)
    for g, e in zip(got_s, exp_s):
        assert _close(g, e, rel), f"row mismatch:\n got {g}\n exp {e}"
