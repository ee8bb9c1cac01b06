"""Comparison helpers: Spark results against expected-result SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "drive_readings",
    "landed_files",
    "result_runs",
    "saved_daily_failures",
    "saved_model_rankings",
    "saved_vault_rankings",
)


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    g, e = norm_rows(got), norm_rows(expected)
    if ordered:
        assert g == e
    else:
        cg, ce = Counter(g), Counter(e)
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        assert cg == ce, f"{len(g)} vs {len(e)} rows; missing {missing}; extra {extra}"
