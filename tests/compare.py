"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "website_sessions", "website_pageviews", "products", "shop_orders",
    "order_items", "order_item_refunds", "funnel_steps",
]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def rows_differ(spark_rows, duck_rows, max_report: int = 5) -> list[str]:
    """Compare two row lists as multisets; return human-readable differences."""
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= max_report:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    spark_rows = [tuple(r) for r in df.collect()]
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    problems = []
    if duck_cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} vs duckdb {duck_cols}")
    return problems + rows_differ(spark_rows, duck_rows)
