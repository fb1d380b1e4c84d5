"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("app_users", "catalog_entries", "catalog_manifest", "load_requests")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(v) for v in row) for row in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    d_rows = [tuple(normalise(v) for v in row) for row in d_rows]
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_spark = s_count - d_count
    only_duck = d_count - s_count
    assert not only_spark and not only_duck, (
        f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark (first 5): {list(only_spark)[:5]}; "
        f"only in SQL (first 5): {list(only_duck)[:5]}")
