"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("flight_positions", "feed_polls", "flight_details", "airports", "airlines",
          "airline_registry", "country_continent")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value, digits: int = 9):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
