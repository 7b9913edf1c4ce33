"""Comparison helpers for tests: multiset equality of result rows across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(con, sql: str) -> list[tuple]:
    return norm_rows(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return norm_rows([tuple(r) for r in df.collect()])
