"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, root: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\n spark {a}\n duckdb {b}"
    return len(got)
