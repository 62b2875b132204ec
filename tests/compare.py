"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("coin_bars", "kline_pages", "equity_daily", "equity_hourly", "chart_payloads", "coin_equity_pairs")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, places: int | None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0 if places is None else round(v, places) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df: DataFrame, places: int | None) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str, places: int | None) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, places: int | None = 9) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when equal).

    Doubles are compared after rounding to ``places`` decimals, or exactly
    when ``places`` is None.
    """
    problems = []
    cols, expected = rows_of_duckdb(con, sql, places)
    if list(df.columns) != list(cols):
        problems.append(f"columns differ: {df.columns} vs {cols}")
    got = rows_of_spark(df, places)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set]
    extra = [r for r in got if r not in expected_set]
    if missing or extra:
        problems.append(f"{len(missing)} rows only in SQL, e.g. {missing[:2]}; {len(extra)} only in Spark, e.g. {extra[:2]}")
    return problems
