"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> tuple[list, list]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall())
