"""Staging models: bars with calendar columns, equity bars with tagged measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.dedupe import canonical_bars_cte, dedupe_coin_bars
from tickwright.sources.equity import typed_equity_daily_cte, typed_equity_hourly_cte

MEASURES = ("open", "high", "low", "close", "volume")


def with_calendar(bars: DataFrame, time_col: str = "open_time_est") -> DataFrame:
    """Add date_est, year, month and hour of the wall-clock ``time_col``."""
    t = F.col(time_col)
    return bars.withColumns(
        {
            "date_est": F.to_date(t),
            "year": F.year(t).cast("long"),
            "month": F.month(t).cast("long"),
            "hour": F.hour(t).cast("long"),
        }
    )


def stage_coin_bars(bars: DataFrame) -> DataFrame:
    """Canonical hourly bars with their New York date, year, month and hour."""
    return with_calendar(dedupe_coin_bars(bars))


def prefix_measures(df: DataFrame, prefix: str, measures=MEASURES) -> DataFrame:
    """Rename each measure ``m`` to ``{prefix}_{m}``."""
    return df.withColumnsRenamed({m: f"{prefix}_{m}" for m in measures})


def stage_equity_daily(equity_daily: DataFrame) -> DataFrame:
    """Typed daily equity bars with measures tagged ``equity_``; load stamp dropped."""
    return prefix_measures(equity_daily.select("ticker", "date_est", *MEASURES), "equity")


def stage_equity_hourly(equity_hourly: DataFrame) -> DataFrame:
    """Typed hourly equity bars with measures tagged ``equity_``; load stamp dropped."""
    return prefix_measures(equity_hourly.select("ticker", "open_time_est", *MEASURES), "equity")


def staged_bars_cte(canonical: str = "canonical") -> str:
    """DuckDB CTE ``staged``: canonical bars with calendar columns."""
    return (
        "staged AS (SELECT *, CAST(open_time_est AS DATE) AS date_est, "
        "CAST(year(open_time_est) AS BIGINT) AS year, CAST(month(open_time_est) AS BIGINT) AS month, "
        f"CAST(hour(open_time_est) AS BIGINT) AS hour FROM {canonical})"
    )


def stage_equity_daily_cte(typed: str = "typed_equity_daily") -> str:
    """DuckDB CTE ``stage_equity_daily`` over the typed daily equity rows."""
    return (
        "stage_equity_daily AS (SELECT ticker, date_est, open AS equity_open, high AS equity_high, "
        f"low AS equity_low, close AS equity_close, volume AS equity_volume FROM {typed})"
    )


def stage_equity_hourly_cte(typed: str = "typed_equity_hourly") -> str:
    """DuckDB CTE ``stage_equity_hourly`` over the typed hourly equity rows."""
    return (
        "stage_equity_hourly AS (SELECT ticker, open_time_est, open AS equity_open, high AS equity_high, "
        f"low AS equity_low, close AS equity_close, volume AS equity_volume FROM {typed})"
    )


# Reference SQL (DuckDB) for the three staging models.
STAGE_COIN_BARS_SQL = f"WITH {canonical_bars_cte()}, {staged_bars_cte()} SELECT * FROM staged"
STAGE_EQUITY_DAILY_SQL = f"WITH {typed_equity_daily_cte()}, {stage_equity_daily_cte()} SELECT * FROM stage_equity_daily"
STAGE_EQUITY_HOURLY_SQL = f"WITH {typed_equity_hourly_cte()}, {stage_equity_hourly_cte()} SELECT * FROM stage_equity_hourly"
