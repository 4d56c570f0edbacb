"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from plant_analytics.schemas import ALL_TABLES


def duckdb_over(root: str, tables=tuple(ALL_TABLES)) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    got = normalized(spark_rows(spark_df))
    want = normalized(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def make(spark, table: str, rows: list[dict]):
    """A small DataFrame of sheet ``table`` with the declared schema; unspecified columns are NULL."""
    schema = ALL_TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
