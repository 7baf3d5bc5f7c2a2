"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

# Landed tables registered as views for reference SQL.
TABLES = [
    "continents", "countries", "puzzle_events", "demonyms", "competitions", "persons",
    "round_results", "export_pages", "load_ledger", "export_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"


def same(spark_rows, duck_rows) -> bool:
    return rows_of(spark_rows) == rows_of(duck_rows)
