"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["vuln_records", "feed_pages", "shard_files", "web_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        # Engines that round decimals half up may differ in the last bit; push such halves to one side.
        return round(value * (1 + 1e-13), 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> tuple[list[str], collections.Counter]:
    rows = df.collect()
    return df.columns, collections.Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, collections.Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:3]
        only_d = list((d_rows - s_rows).items())[:3]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())} duckdb {sum(d_rows.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
    return sum(s_rows.values())
