"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = ("export_members", "exports", "project_listing", "store_entities", "firms",
               "products")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (Decimal, float)):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in cur.fetchall())


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
