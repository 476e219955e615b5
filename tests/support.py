"""Helpers shared by the tests: data folders, an embedded SQL engine over the
same Parquet tables, and row comparison that ignores row order."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("categories", "products", "customers", "customer_feed", "employees", "stores", "order_headers",
          "order_details", "inventory_transactions", "web_signups", "late_order_lines", "purchase_orders")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, Decimal):
        return (2, f"{float(v):.9g}")
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def exact_key(v):
    """A comparison key that keeps decimals exact."""
    if isinstance(v, Decimal):
        return (2, str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int) and not isinstance(v, bool):
        return (2, str(Decimal(v).normalize()) if v != 0 else "0")
    return _norm(v)


def normalize(rows) -> list:
    return sorted(tuple(exact_key(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str) -> list:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(left: list, right: list, limit: int = 5) -> str:
    a, b = normalize(left), normalize(right)
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"


def same_rows(left: list, right: list) -> bool:
    return normalize(left) == normalize(right)
