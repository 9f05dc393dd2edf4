"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((canon(k), canon(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(canon(x) for x in r))
    return Counter(out)


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(canon(x) for x in r) for r in rows)


def assert_same(df, base_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(base_dir, sql)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
            f"missing sample: {list(missing.items())[:5]}\nextra sample: {list(extra.items())[:5]}")
