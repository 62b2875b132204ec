"""Long-horizon indicators on daily bars: weekly closes, the 200-week moving
average, and modelled supply with market capitalisation.

The moving average is the unweighted mean of up to 200 weekly closes over
rows (missing weeks stretch the frame), emitted from the first week with a
partial frame. Each day carries its week's values, so earlier days of a week
already see the week's final close: a look-ahead that makes the daily view
unfit for backtests. Weeks are reduced per series before the window, so the
window sorts about 52 rows a year per series and is partitioned by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.exact import exact_mean_rounded
from tickwright.functions.numeric import round_half_away
from tickwright.functions import supply
from tickwright.functions.supply import issued_supply
from tickwright.functions.timeconv import week_start
from tickwright.operators.dedupe import CLOSE_COLUMNS, canonical_bars_cte, dedupe_coin_bars
from tickwright.operators.resample import daily_closes, daily_closes_cte
from tickwright.schemas import SERIES_KEYS

WINDOW_WEEKS = 200


def weekly_close(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, weeks: int = WINDOW_WEEKS) -> DataFrame:
    """Per series and week: the last daily close, its moving mean and frame size."""
    closes = (
        daily.withColumn("week_start", week_start(F.col("date_est")))
        .groupBy(*keys, "week_start")
        .agg(F.max_by("close", "date_est").alias("weekly_close"))
    )
    frame = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(-(weeks - 1), Window.currentRow)
    return closes.select(
        *keys,
        "week_start",
        "weekly_close",
        exact_mean_rounded("weekly_close", 2, frame).alias("wma_200"),
        F.count(F.lit(1)).over(frame).alias("weeks_in_window"),
    )


def moving_average_200w(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS, weeks: int = WINDOW_WEEKS) -> DataFrame:
    """Per series and day: price, its week's moving average, frame size, close and ratio.

    Computed with windows over the daily rows alone, so the daily input is
    read once and shuffled once, by series: the week's last close is taken
    over the (series, week) partition, each week is numbered by a dense rank,
    and the moving frame spans the current and up to ``weeks - 1`` preceding
    week numbers, counting only the week's last day. The numbered weeks are
    exactly the series' weeks having a day, so the frame counts week rows.
    """
    with_week = daily.select(*keys, "date_est", F.col("close").alias("price")).withColumn(
        "week_start", week_start(F.col("date_est"))
    )
    in_week = Window.partitionBy(*keys, "week_start")
    by_week = Window.partitionBy(*keys).orderBy("week_start")
    marked = with_week.select(
        "*",
        F.max_by("price", "date_est").over(in_week).alias("weekly_close"),
        (F.col("date_est") == F.max("date_est").over(in_week)).alias("_week_row"),
        F.dense_rank().over(by_week).alias("_week_no"),
    )
    frame = Window.partitionBy(*keys).orderBy("_week_no").rangeBetween(-(weeks - 1), Window.currentRow)
    week_close = F.when(F.col("_week_row"), F.col("weekly_close"))
    with_mean = marked.select(
        "*",
        exact_mean_rounded(week_close, 2, frame).alias("wma_200"),
        F.count(F.when(F.col("_week_row"), F.lit(1))).over(frame).alias("weeks_in_window"),
    )
    return with_mean.select(
        *keys,
        "date_est",
        "price",
        "wma_200",
        "weeks_in_window",
        "weekly_close",
        F.when(F.col("wma_200") > F.lit(0.0), round_half_away(F.col("price") / F.col("wma_200"), 4)).alias(
            "price_to_200wma_ratio"
        ),
    )


def closes_from_bars(bars: DataFrame) -> DataFrame:
    """Daily closes per series from the stored hourly table, reading only what they need."""
    return daily_closes(dedupe_coin_bars(bars, CLOSE_COLUMNS))


def market_cap(daily: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series and day: price, modelled circulating supply and market cap.

    The cap multiplies the unrounded supply; both are rounded half away from
    zero to 2 places. One schedule applies to every series.
    """
    supply = issued_supply(F.col("date_est"))
    return daily.select(
        *keys,
        "date_est",
        F.col("close").alias("price"),
        round_half_away(supply, 2).alias("circulating_supply"),
        round_half_away(supply * F.col("close"), 2).alias("market_cap"),
    )


def weekly_close_cte(daily: str = "daily") -> str:
    """DuckDB CTEs ``weekly`` and ``weekly_ma`` over daily bars."""
    frame = f"(PARTITION BY venue, symbol ORDER BY week_start ROWS BETWEEN {WINDOW_WEEKS - 1} PRECEDING AND CURRENT ROW)"
    total = f"sum(CAST(CAST(weekly_close AS VARCHAR) AS DECIMAL(38,10))) OVER {frame}"
    present = f"count(weekly_close) OVER {frame}"
    return (
        "weekly AS (SELECT venue, symbol, CAST(date_trunc('week', date_est) AS DATE) AS week_start, "
        f"last(close ORDER BY date_est) AS weekly_close FROM {daily} GROUP BY 1, 2, 3), "
        "weekly_ma AS (SELECT venue, symbol, week_start, weekly_close, "
        f"{sqltext.exact_mean_rounded_2(total, present)} AS wma_200, "
        f"count(*) OVER {frame} AS weeks_in_window FROM weekly)"
    )


def moving_average_cte(daily: str = "daily") -> str:
    """DuckDB CTE ``moving_average`` (needs ``weekly_close_cte``)."""
    ratio = sqltext.round_half_away("d.close / w.wma_200", 4)
    return (
        "moving_average AS (SELECT d.venue, d.symbol, d.date_est, d.close AS price, w.wma_200, w.weeks_in_window, "
        f"w.weekly_close, CASE WHEN w.wma_200 > 0 THEN {ratio} END AS price_to_200wma_ratio "
        f"FROM {daily} d JOIN weekly_ma w ON d.venue = w.venue AND d.symbol = w.symbol "
        "AND CAST(date_trunc('week', d.date_est) AS DATE) = w.week_start)"
    )


def supply_sql(date_sql: str) -> str:
    """DuckDB text of the same supply sum as ``functions.supply.issued_supply``."""
    h = f"(date_diff('day', DATE '{supply.GENESIS.isoformat()}', {date_sql}) * {supply.BLOCKS_PER_DAY})"
    terms = [
        f"CAST(least(greatest({h} - {supply.EPOCH_BLOCKS * k}, 0), {supply.EPOCH_BLOCKS}) AS DOUBLE) "
        f"* {supply.INITIAL_REWARD / 2**k!r}"
        for k in range(supply.EPOCHS)
    ]
    return "(" + " + ".join(terms) + ")"


def market_cap_cte(daily: str = "daily") -> str:
    """DuckDB CTE ``market_cap`` over daily bars."""
    s = supply_sql("date_est")
    return (
        "market_cap AS (SELECT venue, symbol, date_est, close AS price, "
        f"{sqltext.round_half_away(s, 2)} AS circulating_supply, "
        f"{sqltext.round_half_away(f'{s} * close', 2)} AS market_cap FROM {daily})"
    )


_DAILY = f"{canonical_bars_cte(columns=CLOSE_COLUMNS)}, {daily_closes_cte()}"
# Reference SQL (DuckDB) for coin_weekly_close, coin_200w_moving_average and coin_market_cap.
COIN_WEEKLY_CLOSE_SQL = f"WITH {_DAILY}, {weekly_close_cte()} SELECT * FROM weekly_ma"
COIN_200W_MOVING_AVERAGE_SQL = f"WITH {_DAILY}, {weekly_close_cte()}, {moving_average_cte()} SELECT * FROM moving_average"
COIN_MARKET_CAP_SQL = f"WITH {_DAILY}, {market_cap_cte()} SELECT * FROM market_cap"
