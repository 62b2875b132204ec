"""Coin bars beside equity bars, per coin/equity pair.

Pairs name which coin series (venue, symbol) each equity ticker is compared
with. Callers restrict the stored bars to paired series with ``paired_only``
before deduplicating them (a semi-join, broadcast when the pair table is
checked to be small), so unpaired series never reach a shuffle. Coin bars
are reduced to the compared grain before they meet the pairs, so a series
paired with several tickers is aggregated once. Pairs join as a checked
broadcast; the equity side joins on (ticker, time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.numeric import return_pct
from tickwright.operators.dedupe import DAILY_COLUMNS, OHLCV_COLUMNS, canonical_bars_cte
from tickwright.operators.joins import broadcast_if, is_small
from tickwright.operators.resample import daily_bars_cte, session_bars, session_bars_cte
from tickwright.operators.staging import (
    MEASURES,
    prefix_measures,
    stage_equity_daily_cte,
    stage_equity_hourly_cte,
)
from tickwright.sources.equity import typed_equity_daily_cte, typed_equity_hourly_cte

PAIR_COLUMNS = ("ticker", "venue", "symbol")


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """The distinct (ticker, venue, symbol) of a pair table; its id is ignored."""
    return pairs.select(*PAIR_COLUMNS).distinct()


def pairs_are_small(pairs: DataFrame) -> bool:
    """Whether the distinct pairs are few enough to broadcast (one bounded count).

    The paired series are a projection of the pairs, so the same answer
    bounds them too; compute it once and pass it to the functions below.
    """
    return is_small(distinct_pairs(pairs))


def _small(pairs: DataFrame, small: bool | None) -> bool:
    return pairs_are_small(pairs) if small is None else small


def paired_only(coin: DataFrame, pairs: DataFrame, small: bool | None = None) -> DataFrame:
    """Coin rows of series that appear in ``pairs``."""
    series = broadcast_if(pairs.select("venue", "symbol").distinct(), _small(pairs, small))
    return coin.join(series, ["venue", "symbol"], "left_semi")


def coin_equity_daily(
    coin_daily: DataFrame, equity_daily: DataFrame, pairs: DataFrame, small: bool | None = None
) -> DataFrame:
    """Daily coin and equity bars side by side on the dates both have.

    ``coin_daily`` holds daily coin bars, ``equity_daily`` staged daily
    equity bars (``equity_`` measures). The coin day is a whole New York day,
    not the equity session.
    """
    p = distinct_pairs(pairs)
    coin = prefix_measures(
        coin_daily.select(
            "venue", "symbol", "date_est", *MEASURES, F.col("daily_return_pct").alias("coin_daily_return_pct")
        ),
        "coin",
    )
    with_pairs = coin.join(broadcast_if(p, _small(pairs, small)), ["venue", "symbol"])
    joined = with_pairs.join(equity_daily, ["ticker", "date_est"])
    return joined.select(
        *PAIR_COLUMNS,
        "date_est",
        *[f"coin_{m}" for m in MEASURES],
        "coin_daily_return_pct",
        *[f"equity_{m}" for m in MEASURES],
        return_pct(F.col("equity_open"), F.col("equity_close")).alias("equity_daily_return_pct"),
    )


def coin_equity_hourly(
    coin_hourly: DataFrame,
    equity_hourly: DataFrame,
    pairs: DataFrame,
    align: str = "exact",
    small: bool | None = None,
) -> DataFrame:
    """Hourly coin and equity bars side by side where open times match.

    ``align='exact'`` matches wall-clock open times to the microsecond, so
    equity bars stamped at half past the hour match nothing. ``align='hour'``
    first truncates the equity open time to its hour and outputs that time;
    two equity bars in one hour then both pair with the coin bar.
    """
    if align not in ("exact", "hour"):
        raise ValueError("align must be 'exact' or 'hour'")
    p = distinct_pairs(pairs)
    coin = prefix_measures(coin_hourly.select("venue", "symbol", "open_time_est", *MEASURES), "coin")
    equity = equity_hourly
    if align == "hour":
        equity = equity.withColumn("open_time_est", F.date_trunc("hour", F.col("open_time_est")))
    with_pairs = coin.join(broadcast_if(p, _small(pairs, small)), ["venue", "symbol"])
    joined = with_pairs.join(equity, ["ticker", "open_time_est"])
    return joined.select(
        *PAIR_COLUMNS,
        "open_time_est",
        *[f"coin_{m}" for m in MEASURES],
        *[f"equity_{m}" for m in MEASURES],
    )


def coin_equity_session(
    canonical_coin: DataFrame, equity_daily: DataFrame, pairs: DataFrame, small: bool | None = None
) -> DataFrame:
    """Coin bars resampled over session hours on each equity trading day.

    A session bar opens at hour 9 to 15 on a date that is a trading day of
    the paired ticker. Sessions are aggregated once per coin series and
    date, then joined to the pairs and inner-joined to the equity days, so
    only trading days with at least one session bar remain.
    """
    p = distinct_pairs(pairs)
    sessions = prefix_measures(session_bars(canonical_coin, return_name="coin_return_pct"), "coin")
    with_pairs = sessions.join(broadcast_if(p, _small(pairs, small)), ["venue", "symbol"])
    joined = with_pairs.join(equity_daily, ["ticker", "date_est"])
    return joined.select(
        *PAIR_COLUMNS,
        "date_est",
        *[f"equity_{m}" for m in MEASURES],
        return_pct(F.col("equity_open"), F.col("equity_close")).alias("equity_return_pct"),
        *[f"coin_{m}" for m in MEASURES],
        "coin_return_pct",
    )


_COIN = ", ".join(f"c.{m} AS coin_{m}" for m in MEASURES)
_EQUITY = ", ".join(f"e.equity_{m}" for m in MEASURES)
PAIRS_CTE = "pairs_d AS (SELECT DISTINCT ticker, venue, symbol FROM coin_equity_pairs)"


def coin_equity_daily_cte(daily: str = "daily", equity: str = "stage_equity_daily") -> str:
    """DuckDB CTE ``coin_equity_daily`` (needs ``PAIRS_CTE``)."""
    return (
        f"coin_equity_daily AS (SELECT p.ticker, p.venue, p.symbol, c.date_est, {_COIN}, "
        f"c.daily_return_pct AS coin_daily_return_pct, {_EQUITY}, "
        f"{sqltext.return_pct('e.equity_open', 'e.equity_close')} AS equity_daily_return_pct "
        f"FROM {daily} c JOIN pairs_d p ON c.venue = p.venue AND c.symbol = p.symbol "
        f"JOIN {equity} e ON e.ticker = p.ticker AND e.date_est = c.date_est)"
    )


def coin_equity_hourly_cte(staged: str = "staged", equity: str = "stage_equity_hourly", floor: bool = False, name: str = "coin_equity_hourly") -> str:
    """DuckDB CTE ``name`` (needs ``PAIRS_CTE``); ``floor`` truncates equity times to the hour."""
    e_time = "date_trunc('hour', open_time_est)" if floor else "open_time_est"
    return (
        f"{name} AS (SELECT p.ticker, p.venue, p.symbol, c.open_time_est, {_COIN}, {_EQUITY} "
        f"FROM {staged} c JOIN pairs_d p ON c.venue = p.venue AND c.symbol = p.symbol "
        f"JOIN (SELECT * REPLACE ({e_time} AS open_time_est) FROM {equity}) e "
        "ON e.ticker = p.ticker AND e.open_time_est = c.open_time_est)"
    )


def coin_equity_session_cte(sessions: str = "pair_sessions", equity: str = "stage_equity_daily") -> str:
    """DuckDB CTE ``coin_equity_session`` over session bars (needs ``PAIRS_CTE``)."""
    return (
        "coin_equity_session AS (SELECT p.ticker, p.venue, p.symbol, c.date_est, "
        f"{_EQUITY}, {sqltext.return_pct('e.equity_open', 'e.equity_close')} AS equity_return_pct, "
        f"{_COIN}, c.coin_return_pct FROM {sessions} c "
        "JOIN pairs_d p ON c.venue = p.venue AND c.symbol = p.symbol "
        f"JOIN {equity} e ON e.ticker = p.ticker AND e.date_est = c.date_est)"
    )


_CANON = canonical_bars_cte(columns=OHLCV_COLUMNS)
# Reference SQL (DuckDB) for the four alignment jobs.
COIN_EQUITY_DAILY_SQL = (
    f"WITH {canonical_bars_cte(columns=DAILY_COLUMNS)}, {daily_bars_cte()}, {typed_equity_daily_cte()}, {stage_equity_daily_cte()}, {PAIRS_CTE}, "
    f"{coin_equity_daily_cte()} SELECT * FROM coin_equity_daily"
)
COIN_EQUITY_HOURLY_SQL = (
    f"WITH {_CANON}, {typed_equity_hourly_cte()}, {stage_equity_hourly_cte()}, {PAIRS_CTE}, "
    f"{coin_equity_hourly_cte('canonical')} SELECT * FROM coin_equity_hourly"
)
COIN_EQUITY_HOURLY_FLOOR_SQL = (
    f"WITH {_CANON}, {typed_equity_hourly_cte()}, {stage_equity_hourly_cte()}, {PAIRS_CTE}, "
    f"{coin_equity_hourly_cte('canonical', floor=True)} SELECT * FROM coin_equity_hourly"
)
COIN_EQUITY_SESSION_SQL = (
    f"WITH {_CANON}, {session_bars_cte(name='pair_sessions', return_name='coin_return_pct')}, "
    f"{typed_equity_daily_cte()}, {stage_equity_daily_cte()}, {PAIRS_CTE}, "
    f"{coin_equity_session_cte()} SELECT * FROM coin_equity_session"
)
