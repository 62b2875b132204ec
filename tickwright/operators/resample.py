"""Resampling hourly bars to days, weeks and trading sessions.

A bucket is a calendar period of the wall-clock open time. Within a bucket
the open is taken from the bar with the smallest ``open_ms`` and the close
from the one with the largest (even when NULL): epoch milliseconds order
the bars, because the autumn 01:00 hour appears twice in local time.
Totals are exact sums. Every aggregation is keyed by series and bucket, so
partial aggregation shrinks the data before the shuffle and one hot series
still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.exact import exact_sum
from tickwright.functions.numeric import return_pct
from tickwright.functions.timeconv import week_start
from tickwright.operators.dedupe import DAILY_COLUMNS, OHLCV_COLUMNS, canonical_bars_cte, dedupe_coin_bars
from tickwright.schemas import SERIES_KEYS

SESSION_FIRST_HOUR = 9
SESSION_LAST_HOUR = 15


def ohlcv_aggregates(
    order_col: str = "open_ms", totals: Sequence[str] = ("volume", "quote_volume"), exact: bool = True
) -> list[Column]:
    """First open, high, low, last close and totals.

    ``exact`` sums totals as decimals (independent of row order, about twice
    the aggregation cost); ``exact=False`` sums doubles directly.
    """
    aggs = [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
    ]
    aggs += [(exact_sum(t) if exact else F.sum(t)).alias(t) for t in totals]
    return aggs


def resample(
    bars: DataFrame,
    bucket: Column,
    bucket_name: str,
    keys: Sequence[str] = SERIES_KEYS,
    totals: Sequence[str] = ("volume", "quote_volume"),
    with_trades: bool = True,
    return_name: str = "return_pct",
    exact: bool = True,
) -> DataFrame:
    """One bar per (keys, bucket) with OHLC, totals and the open-to-close return."""
    aggs = ohlcv_aggregates(totals=totals, exact=exact)
    if with_trades:
        aggs.append(F.sum("trades").alias("trades"))
    out = bars.withColumn(bucket_name, bucket).groupBy(*keys, bucket_name).agg(*aggs)
    return out.withColumn(return_name, return_pct(F.col("open"), F.col("close")))


def daily_bars(canonical: DataFrame, keys: Sequence[str] = SERIES_KEYS, exact: bool = True) -> DataFrame:
    """Daily bars from canonical hourly bars: one row per series and New York date."""
    day = resample(
        canonical, F.to_date("open_time_est"), "date_est", keys, return_name="daily_return_pct", exact=exact
    )
    return day.select(
        *keys,
        "date_est",
        F.year("date_est").cast("long").alias("year"),
        F.month("date_est").cast("long").alias("month"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_volume",
        "trades",
        "daily_return_pct",
    )


def daily_closes(canonical: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and New York date: the close of the day's last bar (by open_ms)."""
    return canonical.groupBy(*keys, F.to_date("open_time_est").alias("date_est")).agg(
        F.max_by("close", "open_ms").alias("close")
    )


def coin_daily_bars(bars: DataFrame) -> DataFrame:
    """Daily bars per (venue, symbol) from the stored hourly table."""
    return daily_bars(dedupe_coin_bars(bars, DAILY_COLUMNS))


def weekly_bars(canonical: DataFrame, keys: Sequence[str] = SERIES_KEYS, exact: bool = True) -> DataFrame:
    """Weekly (Monday-based) bars from canonical hourly bars."""
    week = resample(
        canonical,
        week_start(F.to_date("open_time_est")),
        "week_start",
        keys,
        return_name="weekly_return_pct",
        exact=exact,
    )
    return week.select(
        *keys,
        "week_start",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_volume",
        "trades",
        "weekly_return_pct",
    )


def coin_weekly_bars(bars: DataFrame) -> DataFrame:
    """Weekly bars per (venue, symbol) from the stored hourly table."""
    return weekly_bars(dedupe_coin_bars(bars, DAILY_COLUMNS))


def in_session(time_col: str = "open_time_est", first_hour: int = SESSION_FIRST_HOUR, last_hour: int = SESSION_LAST_HOUR) -> Column:
    """Bars opening from ``first_hour``:00 to ``last_hour``:59 wall-clock time."""
    return F.hour(time_col).between(first_hour, last_hour)


def session_bars(
    canonical: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    first_hour: int = SESSION_FIRST_HOUR,
    last_hour: int = SESSION_LAST_HOUR,
    return_name: str = "session_return_pct",
    exact: bool = True,
) -> DataFrame:
    """One bar per series and date over the session hours, any day of the week."""
    sess = resample(
        canonical.where(in_session("open_time_est", first_hour, last_hour)),
        F.to_date("open_time_est"),
        "date_est",
        keys,
        totals=("volume",),
        with_trades=False,
        return_name=return_name,
        exact=exact,
    )
    return sess.select(*keys, "date_est", "open", "high", "low", "close", "volume", return_name)


def coin_session_bars(bars: DataFrame) -> DataFrame:
    """Session bars per (venue, symbol) from the stored hourly table."""
    return session_bars(dedupe_coin_bars(bars, OHLCV_COLUMNS))


def _bucket_cte(name: str, bucket_sql: str, source: str, totals: tuple[str, ...], trades: bool, where: str = "") -> str:
    cols = [
        "first(open ORDER BY open_ms) AS open",
        "max(high) AS high",
        "min(low) AS low",
        "last(close ORDER BY open_ms) AS close",
        *[f"{sqltext.exact_sum(t)} AS {t}" for t in totals],
    ]
    if trades:
        cols.append("CAST(sum(trades) AS BIGINT) AS trades")
    return (
        f"{name} AS (SELECT venue, symbol, {bucket_sql}, {', '.join(cols)} "
        f"FROM {source} {where} GROUP BY 1, 2, 3)"
    )


def daily_bars_cte(canonical: str = "canonical") -> str:
    """DuckDB CTEs ``daily_raw`` and ``daily``: daily bars over canonical bars."""
    raw = _bucket_cte("daily_raw", "CAST(open_time_est AS DATE) AS date_est", canonical, ("volume", "quote_volume"), True)
    return (
        f"{raw}, daily AS (SELECT venue, symbol, date_est, CAST(year(date_est) AS BIGINT) AS year, "
        "CAST(month(date_est) AS BIGINT) AS month, open, high, low, close, volume, quote_volume, trades, "
        f"{sqltext.return_pct('open', 'close')} AS daily_return_pct FROM daily_raw)"
    )


def daily_closes_cte(canonical: str = "canonical") -> str:
    """DuckDB CTE ``daily`` holding only the daily close, over canonical bars."""
    return (
        "daily AS (SELECT venue, symbol, CAST(open_time_est AS DATE) AS date_est, "
        f"last(close ORDER BY open_ms) AS close FROM {canonical} GROUP BY 1, 2, 3)"
    )


def weekly_bars_cte(canonical: str = "canonical") -> str:
    """DuckDB CTEs ``weekly_raw`` and ``weekly_bars`` over canonical bars."""
    raw = _bucket_cte(
        "weekly_raw",
        "CAST(date_trunc('week', CAST(open_time_est AS DATE)) AS DATE) AS week_start",
        canonical,
        ("volume", "quote_volume"),
        True,
    )
    return (
        f"{raw}, weekly_bars AS (SELECT venue, symbol, week_start, open, high, low, close, volume, quote_volume, "
        f"trades, {sqltext.return_pct('open', 'close')} AS weekly_return_pct FROM weekly_raw)"
    )


def session_bars_cte(canonical: str = "canonical", name: str = "session_bars", return_name: str = "session_return_pct") -> str:
    """DuckDB CTEs ``{name}_raw`` and ``{name}`` over canonical bars."""
    raw = _bucket_cte(
        f"{name}_raw",
        "CAST(open_time_est AS DATE) AS date_est",
        canonical,
        ("volume",),
        False,
        where=f"WHERE hour(open_time_est) BETWEEN {SESSION_FIRST_HOUR} AND {SESSION_LAST_HOUR}",
    )
    return (
        f"{raw}, {name} AS (SELECT venue, symbol, date_est, open, high, low, close, volume, "
        f"{sqltext.return_pct('open', 'close')} AS {return_name} FROM {name}_raw)"
    )


# Reference SQL (DuckDB) for coin_daily_bars, coin_weekly_bars and coin_session_bars.
COIN_DAILY_BARS_SQL = f"WITH {canonical_bars_cte(columns=DAILY_COLUMNS)}, {daily_bars_cte()} SELECT * FROM daily"
COIN_WEEKLY_BARS_SQL = f"WITH {canonical_bars_cte(columns=DAILY_COLUMNS)}, {weekly_bars_cte()} SELECT * FROM weekly_bars"
COIN_SESSION_BARS_SQL = f"WITH {canonical_bars_cte(columns=OHLCV_COLUMNS)}, {session_bars_cte()} SELECT * FROM session_bars"
