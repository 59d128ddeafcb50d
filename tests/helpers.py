"""Comparing Spark results with DuckDB reference SQL, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["users", "posts", "post_likes", "purchases", "text_lines", "people"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, min_rows: int = 1):
    got = spark_rows(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert len(got) >= min_rows, "empty result proves nothing"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
