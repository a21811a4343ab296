"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order ignored)."""
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return as_bag(tuple(r) for r in df.collect())


def duckdb_bag(con, sql: str) -> Counter:
    return as_bag(con.execute(sql).fetchall())
