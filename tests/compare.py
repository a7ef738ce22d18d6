"""Helpers that compare a Spark result with DuckDB or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ["products", "inventory", "stock_alerts", "stock_changes", "sales_orders",
          "order_changes", "invoices", "exchange_rates", "rate_adjustments",
          "daily_sales_summary", "cron_job_logs", "job_run_details"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, normalized(zip(*[table.column(c).to_pylist() for c in cols])) if cols else []


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    return cols, normalized(zip(*[table.column(c).to_pylist() for c in cols]))


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset; return rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(duck(tables_dir), sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_spark = [r for r in s_rows if r not in d_set][:5]
        only_duck = [r for r in d_rows if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
            f"only in spark: {only_spark}; only in sql: {only_duck}")
    return len(s_rows)
