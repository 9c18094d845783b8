"""Compare a Spark result with a DuckDB query over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, float_digits: int = 9):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, float_digits: int = 9):
    out = [tuple(_norm(v, float_digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, float_digits: int = 9) -> int:
    """Assert equal column names and equal row multisets; returns the row count."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = normalise(rel.fetchall(), float_digits)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    got = normalise(spark_rows(df), float_digits)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
    return len(got)
