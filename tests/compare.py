"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["log_tracking", "tracking_messages", "job", "master_publisher", "hourly_facts"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC session zone: the reference SQL must not depend on it.
    con.execute("SET TimeZone = 'America/Sao_Paulo'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def rows_of(records, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def spark_rows(df, digits: int = 9) -> tuple[list[str], Counter]:
    return list(df.columns), rows_of(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall(), digits)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert s_rows == d_rows, diff(s_rows, d_rows)
