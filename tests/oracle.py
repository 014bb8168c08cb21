"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["song_records", "log_events", "log_lines", "listen_csv", "json_paths"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="milliseconds")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    names = ", ".join(f'"{c}"' for c in cols)
    return [tuple(_norm(x) for x in r) for r in con.sql(f"SELECT {names} FROM ({sql})").fetchall()]


def assert_same_rows(df, con, sql, drop=(), ordered=False):
    got = rows_of_spark(df, drop)
    exp = rows_of_sql(con, sql, drop)
    if ordered:
        assert got == exp
        return
    cg, ce = Counter(got), Counter(exp)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}"
