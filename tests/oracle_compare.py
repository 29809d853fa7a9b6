"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("account_sheets", "alloc_actions", "alloc_amounts", "alloc_people", "alloc_requests", "alloc_resources",
          "cloud_funds", "cloud_spend", "id_maps", "json_logs", "log_lines", "lookup_codes")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)
