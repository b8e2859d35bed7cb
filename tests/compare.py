"""Helpers that compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

TABLES = ("incidents", "outcomes", "postcodes", "map_points")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def normalise(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same(df: DataFrame, sql: str, con: duckdb.DuckDBPyConnection, digits: int = 9) -> None:
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    want = normalise(expected.fetchall(), digits)
    assert df.columns == names, (df.columns, names)
    got = normalise(df.collect(), digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:5]
