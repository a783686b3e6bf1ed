"""Helpers that compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tavola.sources.schemas import ALL_TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(source: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per raw table of ``source``."""
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, repr(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    """Spark and DuckDB give the same bag of rows (order-insensitive, floats to 1e-9)."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"first differing rows (spark, sql): {diff}")
