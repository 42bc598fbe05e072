"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import math

import duckdb

TABLES = ("rentals", "fresh_rentals", "rental_files")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded to 6 places and lists as tuples."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return canonical(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canonical(con.execute(sql).fetchall())
