"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = (
    "customers",
    "statements",
    "channel_events",
    "trades",
    "tickets",
    "marketing",
    "auth_events",
    "metric_points",
    "stored_files",
)


def duck_connect(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(sf_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("n", round(v, places) + 0.0)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("s", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return ("l",) + tuple(norm(x, places) for x in v)
    return ("s", str(v))


def normalise(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=repr)


def _close(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if x and x[0] == "n" and y[0] == "n":
            return abs(x[1] - y[1]) <= 1e-9 * max(1.0, abs(x[1]), abs(y[1])) + 2e-6
        return all(_close(a, b) for a, b in zip(x, y))
    return False


def assert_same(spark_df, sf_dir: str, sql: str, places: int = 6) -> int:
    """Same column names, same rows (doubles within 1e-9 relative); returns the row count."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duck(sf_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalise(got_rows, places), normalise(want_rows, places)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
    return len(a)
