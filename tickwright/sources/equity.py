"""Normalisation of landed equity exports into typed equity tables.

Daily exports keep their exchange date (no zone conversion) from a fixed
history start. Hourly exports carry instants, converted to New York wall
clock and kept over a trailing lookback from the run's ``as_of`` date.
Repeated rows count once; distinct rows for one key keep the greatest
volume, then the greatest close. Volume is truncated to a whole number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright.functions.timeconv import local_from_instant, local_literal
from tickwright.schemas import conform
from tickwright.session import NEW_YORK

HISTORY_START = dt.date(2017, 1, 1)
# Time column of an export, by lower-cased header, and the name it takes.
TIME_HEADERS = {"date": "date_est", "datetime": "bar_time"}
HOURLY_LOOKBACK_DAYS = 729
PRICES = ("open", "high", "low", "close")


def normalize_headers(export: DataFrame) -> DataFrame:
    """Lower-case headers, keep the first level of two-level ones, name the time column.

    Exports may carry headers in any letter case and order, and some tools
    write two-level headers such as ``('Close', 'TICKER')`` flattened to
    ``"('Close', 'TICKER')"``. The first level names the column; ``Date``
    becomes ``date_est`` and ``Datetime`` becomes ``bar_time``.
    """
    def first_level(name: str) -> str:
        text = name.strip()
        if text.startswith("(") and "," in text:
            text = text[1:].split(",", 1)[0]
        return text.strip().strip("'\"").lower()

    names = [first_level(c) for c in export.columns]
    return export.toDF(*[TIME_HEADERS.get(n, n) for n in names])


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An export in Parquet under the columns of ``schema``, whatever the case, order or levels of its headers.

    The file's own columns are read and matched by name; those it lacks are null.
    """
    return conform(normalize_headers(spark.read.parquet(path)), schema)


def read_daily_export_csv(spark, path: str, ticker: str | None = None) -> DataFrame:
    """A daily export in CSV as typed columns (ticker, date_est, OHLC, volume).

    Headers are matched by name, never by position; ``ticker`` fills the
    column when the file holds one instrument without it.
    """
    raw = normalize_headers(spark.read.option("header", True).csv(path))
    if "ticker" not in raw.columns:
        raw = raw.withColumn("ticker", F.lit(ticker))
    return raw.select(
        F.col("ticker").cast("string"),
        F.to_date(F.col("date_est")).alias("date_est"),
        *[F.col(c).cast("double").alias(c) for c in (*PRICES, "volume")],
    )


def read_hourly_export_csv(spark, path: str, ticker: str | None = None) -> DataFrame:
    """An hourly export in CSV (zoned ISO times such as ``2024-07-03T13:30:00Z``) as typed columns."""
    raw = normalize_headers(spark.read.option("header", True).csv(path))
    if "ticker" not in raw.columns:
        raw = raw.withColumn("ticker", F.lit(ticker))
    return raw.select(
        F.col("ticker").cast("string"),
        F.to_timestamp(F.col("bar_time")).alias("bar_time"),
        *[F.col(c).cast("double").alias(c) for c in (*PRICES, "volume")],
    )


def _one_per_key(df: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Greatest (volume, close, open, high, low, extra...) row per key."""
    ranked = F.struct(
        F.col("volume"),
        F.col("close"),
        F.col("open"),
        F.col("high"),
        F.col("low"),
        *[F.col(c) for c in extra],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_b"))
    return best.select(*keys, *[F.col("_b")[c].alias(c) for c in (*PRICES, "volume", *extra)])


def normalize_equity_daily(
    export: DataFrame, as_of: dt.datetime, start: dt.date = HISTORY_START
) -> DataFrame:
    """Typed daily equity rows: ticker, date_est, OHLC, volume (bigint), load stamp."""
    recent = export.where(F.col("date_est") >= F.lit(start))
    best = _one_per_key(recent, ["ticker", "date_est"], [])
    return best.select(
        "ticker",
        "date_est",
        *PRICES,
        F.col("volume").cast("long").alias("volume"),
        local_literal(as_of).alias("load_datetime_est"),
    )


def normalize_equity_hourly(
    export: DataFrame,
    as_of: dt.datetime,
    lookback_days: int = HOURLY_LOOKBACK_DAYS,
    tz: str = NEW_YORK,
) -> DataFrame:
    """Typed hourly equity rows in wall-clock time over the trailing lookback.

    Keeps bars opening on or after midnight of ``as_of``'s date minus
    ``lookback_days``. Bars stamped at half past the hour keep their minutes.
    """
    cutoff = F.date_sub(F.to_date(local_literal(as_of)), lookback_days).cast("timestamp_ntz")
    # A day earlier than the cutoff in UTC: a coarse bound on the stored
    # instant that reaches the Parquet scan; the exact local bound follows.
    coarse = dt.datetime.combine(
        as_of.date() - dt.timedelta(days=lookback_days + 1), dt.time(0), tzinfo=dt.timezone.utc
    )
    local = export.where(F.col("bar_time") >= F.lit(coarse)).withColumn(
        "open_time_est", local_from_instant("bar_time", tz)
    )
    recent = local.where(F.col("open_time_est") >= cutoff)
    best = _one_per_key(recent, ["ticker", "bar_time"], ["open_time_est"])
    return best.select(
        "ticker",
        "open_time_est",
        *PRICES,
        F.col("volume").cast("long").alias("volume"),
        local_literal(as_of).alias("load_datetime_est"),
    )


def _rank_order(extra: tuple[str, ...] = ()) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in ("volume", "close", "open", "high", "low", *extra))


def typed_equity_daily_cte(source: str = "equity_daily", as_of_sql: str = "TIMESTAMP '2026-03-31 19:00:00'") -> str:
    """DuckDB CTE ``typed_equity_daily``: the daily normalisation over ``source``."""
    return (
        "typed_equity_daily AS (SELECT ticker, date_est, open, high, low, close, "
        f"CAST(trunc(volume) AS BIGINT) AS volume, {as_of_sql} AS load_datetime_est FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY ticker, date_est ORDER BY {_rank_order()}) AS _rn "
        f"FROM {source} WHERE date_est >= DATE '{HISTORY_START.isoformat()}') WHERE _rn = 1)"
    )


def typed_equity_hourly_cte(source: str = "equity_hourly", as_of_sql: str = "TIMESTAMP '2026-03-31 19:00:00'") -> str:
    """DuckDB CTE ``typed_equity_hourly``: the hourly normalisation over ``source``."""
    return (
        "typed_equity_hourly AS (SELECT ticker, open_time_est, open, high, low, close, "
        f"CAST(trunc(volume) AS BIGINT) AS volume, {as_of_sql} AS load_datetime_est FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY ticker, bar_time ORDER BY {_rank_order(('open_time_est',))}) AS _rn "
        f"FROM (SELECT *, timezone('{NEW_YORK}', bar_time) AS open_time_est FROM {source}) "
        f"WHERE open_time_est >= CAST(CAST({as_of_sql} AS DATE) - INTERVAL {HOURLY_LOOKBACK_DAYS} DAY AS TIMESTAMP)"
        ") WHERE _rn = 1)"
    )


# Reference SQL (DuckDB) for equity_daily_reload and equity_hourly_reload.
EQUITY_DAILY_RELOAD_SQL = f"WITH {typed_equity_daily_cte()} SELECT * FROM typed_equity_daily"
EQUITY_HOURLY_RELOAD_SQL = f"WITH {typed_equity_hourly_cte()} SELECT * FROM typed_equity_hourly"
