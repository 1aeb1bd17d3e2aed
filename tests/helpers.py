"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from talentlake.sources.tables import RAW_TABLES, STAGE_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    """Order-insensitive multiset of a Spark DataFrame's rows."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(root: str, sql: str, tables=RAW_TABLES + STAGE_TABLES + ("employee_next", "employee_snapshots")) -> Counter:
    """Rows of ``sql`` run by DuckDB over the Parquet tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only left: {only_a}\nonly right: {only_b}"
