"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "raw_orders", "customer_records", "customer_sheet", "order_docs", "stores", "rentals", "rent_requests",
    "track_results",
]


def canon(v):
    """A comparable text form of one value: floats to 9 significant digits, times without zone."""
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return "0"
        return f"{v:.9g}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return canon(v.tolist())
    except ImportError:
        pass
    return str(v)


def spark_rows(df, cols):
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql: str, folder: str, cols):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
