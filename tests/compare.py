"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


TABLES = ("purchase_log", "purchase_requests", "group_store", "store_commits", "store_offsets", "app_runs")


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", "")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", "" if v is None else str(v))
    return tuple(k(v) for v in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(1e-6, 1e-9 * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def mismatches(got: list[tuple], want: list[tuple]) -> list[str]:
    """Empty when the two row multisets agree (floats within tolerance)."""
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    out = []
    for g, w in zip(got, want):
        if not close(g, w):
            out.append(f"got {g!r} want {w!r}")
            if len(out) > 5:
                break
    return out
