"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from openitems.sources.schema import TABLES


def duck_rows(location: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("n", decimal.Decimal(round(v, places)).quantize(decimal.Decimal(10) ** -places))
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (dt.date, dt.datetime, str)):
        return v
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, expected: list[tuple], places: int = 6):
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
