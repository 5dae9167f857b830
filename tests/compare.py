"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("movies", "users", "ratings", "zip_codes", "feed_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, data_dir: str, sql: str, ordered: bool = False) -> str:
    """Empty string when equal; otherwise a short description."""
    s_cols = spark_df.columns
    s_rows = spark_df.collect()
    d_cols, d_rows = sql_rows(data_dir, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
        if a != b:
            first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            return f"order/rows differ at {first}: {a[first:first + 2]} vs {b[first:first + 2]} (n={len(a)},{len(b)})"
        return ""
    a, b = normalized(s_rows), normalized(d_rows)
    if a != b:
        only_s = list((a - b).items())[:3]
        only_d = list((b - a).items())[:3]
        return f"rows differ (n={len(s_rows)},{len(d_rows)}): only spark {only_s}; only sql {only_d}"
    return ""
