"""Comparing Spark results with DuckDB statements as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("athlete_bios", "event_results", "result_feed")


def normalise(value):
    if value is None:
        return None
    if isinstance(value, list):
        return tuple(map(normalise, value))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in RAW_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, sql: str, folder: str) -> None:
    """The DataFrame holds exactly the rows of the DuckDB query, as a multiset, same columns."""
    res = duck(folder).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = bag(res.fetchall())
    assert df.columns == want_cols
    got = bag(df.collect())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} vs {sum(want.values())} rows; extra={extra}; missing={missing}")
