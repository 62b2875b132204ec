"""How closely coins and equities move together, and how modelled caps compare with reported ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.numeric import return_pct, safe_divide
from tickwright.operators.align import PAIR_COLUMNS, distinct_pairs
from tickwright.operators.joins import broadcast_if_small

BETA_DAYS = 60


def coin_equity_beta(sessions: DataFrame, window: int = BETA_DAYS) -> DataFrame:
    """Rolling correlation and beta of the equity's session return against its coin's.

    ``sessions`` are coin and equity session bars side by side. Each row's frame
    is its day and up to ``window - 1`` preceding rows of the pair; only days
    with both returns count. A pair has one row per trading day, so the calendar
    bounds its window.
    """
    both = F.col("equity_return_pct").isNotNull() & F.col("coin_return_pct").isNotNull()
    x, y = (F.when(both, F.col(f"{side}_return_pct")) for side in ("coin", "equity"))
    frame = Window.partitionBy(*PAIR_COLUMNS).orderBy("date_est").rowsBetween(1 - window, 0)

    def varies(c: Column) -> Column:
        return F.min(c).over(frame) < F.max(c).over(frame)

    def spread(c: Column) -> Column:
        return F.stddev_samp(c).over(frame)

    return sessions.select(
        *PAIR_COLUMNS,
        "date_est",
        F.count(x).over(frame).alias("days_in_window"),
        # Spark's corr fails on a frame whose returns are all equal, even if its result is not used.
        F.when(varies(x) & varies(y), safe_divide(F.covar_samp(x, y).over(frame), spread(x) * spread(y))).alias("correlation"),
        F.when(varies(x), safe_divide(F.covar_samp(x, y).over(frame), F.var_samp(x).over(frame))).alias("beta"),
    )


def coin_equity_session_split(canonical: DataFrame, equity_daily: DataFrame, pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Equity and coin returns while the exchange is open and since it last closed, per pair and session.

    A session is an equity day that the calendar lists. Coin bars that overlap it
    are its session bars; those that lie wholly between the preceding session's
    close and its open are its overnight bars. Sessions meet bars by date: each
    is spread over the dates since the preceding one, and coin bars join on these.
    """
    listed = calendar.groupBy("ticker", "date_est").agg(F.min("open_time_est").alias("opens"), F.max("close_time_est").alias("closes"))
    in_order = Window.partitionBy("ticker").orderBy("date_est")
    sessions = equity_daily.join(listed, ["ticker", "date_est"]).select(
        "ticker", "date_est", "opens", "closes", "equity_open", "equity_close",
        *[F.lag(c).over(in_order).alias(f"last_{c}") for c in ("date_est", "closes", "equity_close")],
    )
    dates = F.explode(F.sequence(F.coalesce("last_date_est", "date_est"), "date_est"))
    spread = sessions.join(broadcast_if_small(distinct_pairs(pairs)), "ticker").withColumn("bar_date", dates)
    bars = canonical.select("venue", "symbol", "open_ms", F.col("open_time_est").alias("begins"), F.col("close_time_est").alias("ends"), "open", "close", F.to_date("open_time_est").alias("bar_date"))
    joined = spread.join(bars, ["venue", "symbol", "bar_date"])
    during = F.when((F.col("begins") < F.col("closes")) & (F.col("ends") > F.col("opens")), F.col("open_ms"))
    between = F.when((F.col("begins") >= F.col("last_closes")) & (F.col("ends") <= F.col("opens")), F.col("open_ms"))
    equity = ("equity_open", "equity_close", "last_equity_close")
    moves = joined.groupBy(*PAIR_COLUMNS, "date_est").agg(
        F.count(during).alias("bars"),
        *[F.first(c).alias(c) for c in equity],
        *[pick(price, at).alias(f"{name}_{price}") for name, at in (("session", during), ("overnight", between)) for pick, price in ((F.min_by, "open"), (F.max_by, "close"))],
    )
    return moves.where(F.col("bars") > 0).select(
        *PAIR_COLUMNS,
        "date_est",
        return_pct(F.col("equity_open"), F.col("equity_close")).alias("equity_session_pct"),
        return_pct(F.col("last_equity_close"), F.col("equity_open")).alias("equity_overnight_pct"),
        return_pct(F.col("session_open"), F.col("session_close")).alias("coin_session_pct"),
        return_pct(F.col("overnight_open"), F.col("overnight_close")).alias("coin_overnight_pct"),
    )


def market_cap_comparison(modelled: DataFrame, reported: DataFrame, coin_ids: DataFrame) -> DataFrame:
    """Modelled beside reported market caps in US dollars, per linked series and coin and day.

    ``reported`` are decoded points of each coin's latest payload; the last point
    of a date counts, of several at that time the greatest cap.
    """
    links = coin_ids.where(F.col("coin_id").isNotNull()).select("venue", "symbol", "coin_id").distinct()
    daily = reported.groupBy("coin_id", "date_est").agg(F.max(F.struct("ts_ms", "market_cap_usd")).alias("last"))
    in_dollars = modelled.where(F.endswith("symbol", F.lit("-USD"))).join(broadcast_if_small(links), ["venue", "symbol"])
    cap = F.col("last.market_cap_usd")
    return in_dollars.join(daily, ["coin_id", "date_est"]).select(
        "venue", "symbol", "coin_id", "date_est", "market_cap", cap.alias("reported_market_cap"), safe_divide(F.col("market_cap"), cap).alias("model_ratio")
    )


# Reference SQL (DuckDB) over the results of the jobs that these build on, given as views.
COIN_EQUITY_BETA_SQL = """
WITH used AS (SELECT *, CASE WHEN equity_return_pct IS NOT NULL THEN coin_return_pct END AS x,
                     CASE WHEN coin_return_pct IS NOT NULL THEN equity_return_pct END AS y FROM coin_equity_session)
SELECT ticker, venue, symbol, date_est, count(x) OVER w AS days_in_window,
       CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w THEN corr(y, x) OVER w END AS correlation,
       CASE WHEN min(x) OVER w < max(x) OVER w THEN covar_samp(y, x) OVER w / var_samp(x) OVER w END AS beta
FROM used WINDOW w AS (PARTITION BY ticker, venue, symbol ORDER BY date_est ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""
SESSION_SPLIT_SQL = """
WITH listed AS (SELECT ticker, date_est, min(open_time_est) AS o, max(close_time_est) AS c FROM equity_calendar GROUP BY ALL),
sessions AS (SELECT ticker, date_est, o, c, equity_open, equity_close, lag(c) OVER w AS pc, lag(equity_close) OVER w AS pe
             FROM stage_equity_daily JOIN listed USING (ticker, date_est) WINDOW w AS (PARTITION BY ticker ORDER BY date_est)),
paired AS (SELECT DISTINCT ticker, venue, symbol FROM coin_equity_pairs),
session_bars AS (SELECT p.ticker, p.venue, p.symbol, s.date_est, first(b.open ORDER BY open_ms) AS a, last(b.close ORDER BY open_ms) AS z
    FROM sessions s JOIN paired p USING (ticker) JOIN canonical b ON b.venue = p.venue AND b.symbol = p.symbol AND b.open_time_est < s.c AND b.close_time_est > s.o GROUP BY ALL),
overnight AS (SELECT p.ticker, p.venue, p.symbol, s.date_est, first(b.open ORDER BY open_ms) AS a, last(b.close ORDER BY open_ms) AS z
    FROM sessions s JOIN paired p USING (ticker) JOIN canonical b ON b.venue = p.venue AND b.symbol = p.symbol AND b.open_time_est >= s.pc AND b.close_time_est <= s.o GROUP BY ALL)
SELECT t.ticker, t.venue, t.symbol, t.date_est, (equity_close - equity_open) / nullif(equity_open, 0) * 100 AS equity_session_pct,
       (equity_open - pe) / nullif(pe, 0) * 100 AS equity_overnight_pct,
       (t.z - t.a) / nullif(t.a, 0) * 100 AS coin_session_pct, (n.z - n.a) / nullif(n.a, 0) * 100 AS coin_overnight_pct
FROM session_bars t JOIN sessions s USING (ticker, date_est) LEFT JOIN overnight n USING (ticker, venue, symbol, date_est)
"""
