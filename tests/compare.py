"""Helpers comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["sessions", "users", "flights", "hotels", "session_feed"]


def duck(sql: str, data_dir: str, extra: dict[str, str] | None = None):
    """Runs ``sql`` over the source tables of ``data_dir`` and ``extra`` views (name -> Parquet glob)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    for t, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{v:.6e}" if v != 0 else "0")
    if isinstance(v, int):
        return (3, f"{float(v):.6e}" if v != 0 else "0")
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def rows_equal(spark_rows, duck_rows):
    a = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    b = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    if a == b:
        return True, ""
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark={x} duck={y}; counts {len(a)} vs {len(b)}"
    return False, f"row counts {len(a)} vs {len(b)}"
