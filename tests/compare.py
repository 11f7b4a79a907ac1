"""Comparing a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in (r.asDict(recursive=True).values())) for r in df.collect())


def duck_rows(root: str, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(root, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")


def parsed(text: str):
    """JSON text parsed with key order kept, numbers as floats for comparison."""
    return json.loads(text, parse_int=float, parse_float=float, object_pairs_hook=list)
