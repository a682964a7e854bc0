"""Helpers comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd

TABLES = ("uploads", "upload_lines", "hired_employees", "departments", "jobs", "runs", "upload_runs", "employee_backups")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(raw) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in raw]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def assert_same(spark_df, folder: str, sql: str) -> None:
    columns, expected = duckdb_result(folder, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = spark_rows(spark_df)
    want = rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
