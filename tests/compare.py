"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("yellow_trips", "taxi_zones", "trip_feed", "vehicle_trips")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return round(v, places) if places is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places=None):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql, places=None):
    return [tuple(_norm(v, places) for v in r) for r in con.sql(sql).fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    """Multiset difference both ways; empty lists mean equal."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
