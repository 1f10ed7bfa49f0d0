"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("invoice_feed", "order_feed", "dealer_outlets", "geo_regions", "geo_states",
          "geo_tehsils", "geo_villages", "designations", "dealer_staff", "payroll_locations",
          "payroll_staff")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_bag(df) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> list[tuple]:
    return bag(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} sql={len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
