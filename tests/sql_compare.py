"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("trade_messages", "push_requests", "stored_events", "pipeline_metrics", "worker_logs", "load_runs",
          "batch_lines", "event_embeddings")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    # Floats sort coarsely so tiny differences do not reorder rows.
    return repr(tuple(f"{v:.3g}" if isinstance(v, float) else v for v in row))


def normalized(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=_sort_key)


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, (float, int, Decimal)):
            if not math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9) and not (math.isnan(a) and math.isnan(float(b))):
                return False
        elif isinstance(b, float) and isinstance(a, (int, Decimal)):
            if not math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def assert_same(spark_df, tables_dir: str, sql: str, ignore=()):
    cols, want = duckdb_rows(tables_dir, sql)
    keep = [c for c in cols if c not in ignore]
    got = [r.asDict() for r in spark_df.select(*keep).collect()]
    want_dicts = [dict(zip(cols, r)) for r in want]
    a = normalized(got, keep)
    b = normalized(want_dicts, keep)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diffs, diffs[:5]
