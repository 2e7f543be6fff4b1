"""Differential comparison of a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("customer_orders", "runner_orders", "runners", "pizza_names", "pizza_recipes", "pizza_toppings")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def compare(spark_rows, sql_rows, places: int = 6) -> tuple[bool, str]:
    a, b = normalise(spark_rows, places), normalise(sql_rows, places)
    if a == b:
        return True, ""
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; only spark {only_spark}; only sql {only_sql}"
