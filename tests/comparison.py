"""Comparison of DataFrames with rows, and a DuckDB runner for SQL statements of the same results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["fct_prod", "target_fct_prod", "dim_products", "dim_customers", "dim_suppliers", "category",
          "dim_event_type", "shop_topic", "target_dim_products", "target_dim_customers", "target_dim_suppliers"]


def duck(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL on DuckDB with each shop table registered as a view under its own name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value):
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(df, expected: list[tuple]) -> bool:
    got = rows_of(df)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    return got == want


def assert_same(df, expected: list[tuple]):
    got = rows_of(df)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
