"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "movies", "releases", "feed_pages", "genre_responses", "rec_requests", "movies_before", "release_changes")


def duck(data_dir: str, views: dict[str, pd.DataFrame] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(f"_{name}_frame", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}_frame")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> collections.Counter:
    out = collections.Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 8) -> tuple[list[str], collections.Counter]:
    cols = df.columns
    out = collections.Counter()
    for r in df.collect():
        out[tuple(_norm(r[c], digits) for c in cols)] += 1
    return cols, out


def difference(spark_df, sql: str, data_dir: str, digits: int = 8, views=None) -> tuple[int, int, list]:
    """Rows only in Spark's result, rows only in the SQL result, and a sample."""
    cols, got = spark_rows(spark_df, digits)
    con = duck(data_dir, views)
    want_frame = con.execute(sql).df()
    want_frame.columns = [c for c in want_frame.columns]
    want = rows_of(want_frame, cols, digits)
    extra = got - want
    missing = want - got
    sample = list(extra.items())[:3] + list(missing.items())[:3]
    return sum(extra.values()), sum(missing.values()), sample
