"""Shared helpers of the tests: DuckDB runs of the reference SQL and row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ["regions_case", "stores_case", "sales_case",
              "regions_case_updates", "stores_case_updates", "sales_case_updates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def same_rows(got, expected, rel=1e-6) -> bool:
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_key)
    e = sorted((tuple(norm(v) for v in r) for r in expected), key=_key)
    if len(g) != len(e):
        return False
    for x, y in zip(g, e):
        for a, b in zip(x, y):
            if isinstance(a, float) and isinstance(b, float):
                if abs(a - b) > rel * max(1.0, abs(b)):
                    return False
            elif a != b:
                return False
    return True


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small test tables given as (schema, rows) into `folder` as Parquet."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
