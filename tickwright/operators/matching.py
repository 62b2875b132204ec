"""Which coin series move most like an equity, found among all series.

Tickers and series are compared in blocks: each pair of blocks meets once as two
matrices of returns by date, whose products give every correlation. What is
shuffled grows with the number of series, not with series times tickers times days,
and only each ticker's best matches leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.numeric import return_pct
from tickwright.session import work_root

MATCHES = 5
#: Least number of dates on which both sides must have a return.
MIN_SHARED_DAYS = 60
#: Tickers, or coin series, in a block.
BLOCK = 512


def equity_coin_matches(coin_sessions: DataFrame, equity_daily: DataFrame, matches: int = MATCHES, min_days: int = MIN_SHARED_DAYS, block: int = BLOCK) -> DataFrame:
    """Per ticker the ``matches`` coin series whose session returns correlate most with its own.

    Pairs with fewer than ``min_days`` shared dates, or with all returns of a side
    equal on these, are left out. Equal correlations (to 6 places) rank by venue
    and symbol.
    """
    work_root(coin_sessions.sparkSession)
    equity = equity_daily.withColumn("r", return_pct(F.col("equity_open"), F.col("equity_close")))
    coins, tickers = _by_series(coin_sessions.withColumn("r", F.col("session_return_pct")), ["venue", "symbol"]), _by_series(equity, ["ticker"])
    blocks = {"coin_block": _blocks(coins, block), "ticker_block": _blocks(tickers, block)}

    def placed(series: DataFrame, keys: list[str], own: str, other: str) -> DataFrame:
        return series.withColumn(own, F.pmod(F.xxhash64(*keys), F.lit(blocks[own]))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))))

    def best(coin: pd.DataFrame, ticker: pd.DataFrame) -> pd.DataFrame:
        coin = coin.sort_values(["venue", "symbol"], ignore_index=True)
        shared, r = correlations(list(zip(ticker["days"], ticker["returns"])), list(zip(coin["days"], coin["returns"])), min_days)
        order = np.argsort(np.where(np.isnan(r), np.inf, -r), axis=1, kind="stable")[:, :matches]
        row = np.repeat(np.arange(len(ticker)), order.shape[1])
        found = pd.DataFrame({"ticker": ticker["ticker"].to_numpy()[row], **{c: coin[c].to_numpy()[order.ravel()] for c in ("venue", "symbol")}})
        found["shared_days"], found["correlation"] = shared[row, order.ravel()], r[row, order.ravel()]
        return found.dropna(subset="correlation")

    meet = ["ticker_block", "coin_block"]
    left = placed(coins, ["venue", "symbol"], "coin_block", "ticker_block").groupBy(*meet)
    right = placed(tickers, ["ticker"], "ticker_block", "coin_block").groupBy(*meet)
    found = left.cogroup(right).applyInPandas(best, "ticker string, venue string, symbol string, shared_days long, correlation double")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "venue", "symbol"))
    return found.withColumn("match_rank", rank).where(F.col("match_rank") <= matches).select("ticker", "match_rank", "venue", "symbol", "shared_days", "correlation")


def _by_series(returns: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series with its dates, as days since 1970, and its returns; the calendar bounds their number."""
    points = F.collect_list(F.struct(F.unix_date("date_est").alias("day"), "r")).alias("points")
    return returns.where("r is not null").groupBy(*keys).agg(points).select(*keys, F.col("points.day").alias("days"), F.col("points.r").alias("returns")).checkpoint()


def _blocks(series: DataFrame, size: int) -> int:
    return max(1, math.ceil(series.count() / size))


def correlations(rows: list[tuple[np.ndarray, np.ndarray]], columns: list[tuple[np.ndarray, np.ndarray]], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson's coefficient to 6 places for every row and column series (days, returns); NaN where none is defined."""
    if not rows or not columns:
        return np.zeros((len(rows), len(columns)), np.int64), np.zeros((len(rows), len(columns)))
    first = min(days.min() for days, _ in rows + columns)
    width = max(days.max() for days, _ in rows + columns) - first + 1

    def grid(series: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        values, present = np.zeros((len(series), width)), np.zeros((len(series), width))
        for at, (days, returns) in enumerate(series):
            values[at, days - first], present[at, days - first] = returns - np.mean(returns), 1.0
        return values, present

    (y, has_y), (x, has_x) = grid(rows), grid(columns)
    shared = has_y @ has_x.T
    n = np.maximum(shared, 1)
    sum_x, sum_y, square_x, square_y = has_y @ x.T, y @ has_x.T, has_y @ (x * x).T, (y * y) @ has_x.T
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    enough = shared >= min_days
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(enough, (y @ x.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), np.nan)
    # Where a side hardly varies, sums lose its digits: such pairs are computed from their values.
    for i, j in np.argwhere(enough & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))):
        _, at, to = np.intersect1d(rows[i][0], columns[j][0], return_indices=True)
        a, b = rows[i][1][at], columns[j][1][to]
        r[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return shared.astype(np.int64), np.copysign(np.floor(np.abs(r) * 1e6 + 0.5) / 1e6, r)


# Reference SQL (DuckDB) over the views coin_session_bars and stage_equity_daily.
EQUITY_COIN_MATCHES_SQL = f"""
WITH equity AS (SELECT ticker, date_est, {sqltext.return_pct('equity_open', 'equity_close')} AS y FROM stage_equity_daily),
pairs AS (SELECT ticker, venue, symbol, count(*) AS shared_days, corr(y, session_return_pct) AS r FROM equity JOIN coin_session_bars USING (date_est)
    WHERE y IS NOT NULL AND session_return_pct IS NOT NULL GROUP BY ALL
    HAVING count(*) >= {MIN_SHARED_DAYS} AND min(y) < max(y) AND min(session_return_pct) < max(session_return_pct)),
rounded AS (SELECT ticker, venue, symbol, shared_days, {sqltext.round_half_away('r', 6)} AS correlation FROM pairs)
SELECT ticker, row_number() OVER w AS match_rank, venue, symbol, shared_days, correlation FROM rounded
WINDOW w AS (PARTITION BY ticker ORDER BY correlation DESC, venue, symbol) QUALIFY match_rank <= {MATCHES}
"""
