"""How coin bars were known over time, and what a series' history says about its risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.numeric import round_half_away
from tickwright.operators.dedupe import BAR_KEY, canonical_bars_cte

SERIES = ("venue", "symbol")
MEASURES = ("open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote")
#: Of a bar's rows that were stored at the same time the greatest in this order counts.
_STORED_ORDER = ("volume", "close", "open", "high", "low", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote", "close_time_est")

#: Size of a return summary: quantiles are exact up to about as many returns, and then off by well under 0.5 % of them.
SUMMARY_SIZE = 4096
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def coin_bar_versions(bars: DataFrame) -> DataFrame:
    """Every stored version of each bar with the time from which, and until which, it was the current one.

    Rows stored while the bar was open are versions too (``closed`` tells them
    apart). A row that repeats its predecessor continues that version. The
    versions known at a time T are those with ``known_from_est <= T`` and
    ``known_until_est`` null or later.
    """
    stored = bars.groupBy(*BAR_KEY, "load_datetime_est").agg(F.max(F.struct(*_STORED_ORDER)).alias("row"))
    closed = (F.col("load_datetime_est") > F.col("row.close_time_est")).alias("closed")
    state = stored.select(*BAR_KEY, F.col("load_datetime_est").alias("known_from_est"), F.struct(closed, *(f"row.{c}" for c in MEASURES)).alias("state"))
    in_order = Window.partitionBy(*BAR_KEY).orderBy("known_from_est")
    first = F.row_number().over(in_order) == 1
    changes = state.withColumn("new", first | ~F.col("state").eqNullSafe(F.lag("state").over(in_order))).where("new")
    until = F.lead("known_from_est").over(in_order).alias("known_until_est")
    return changes.select(*BAR_KEY, "known_from_est", until, "state.*")


def coin_drawdowns(canonical: DataFrame) -> DataFrame:
    """Per series the deepest fall of the hourly close from an earlier high, and where the series stands now.

    A bar belongs to the latest bar up to it that has the highest close so far. So
    falls are grouped by their peaks, and the next peak is where one is recovered.
    The calendar bounds a series' bars after deduplication, and so the window.
    """
    in_order = Window.partitionBy(*SERIES).orderBy("open_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = canonical.where("close > 0").select(*SERIES, "open_ms", "close", F.max(F.struct("close", "open_ms")).over(in_order).alias("peak"))
    fall = round_half_away((F.col("close") - F.col("peak.close")) / F.col("peak.close") * 100.0, 4)
    falls = peaks.withColumn("fall", fall).groupBy(*SERIES, F.col("peak.open_ms").alias("peak_ms")).agg(
        F.min(F.struct("fall", "open_ms")).alias("trough"), F.max(F.struct("open_ms", "fall")).alias("last")
    )
    next_peak = F.lead("peak_ms").over(Window.partitionBy(*SERIES).orderBy("peak_ms"))
    # A fall that rounds to nothing has its trough at the peak itself.
    recovered = F.when(F.col("trough.open_ms") == F.col("peak_ms"), F.col("peak_ms")).otherwise(next_peak)
    deepest = falls.withColumn("recovered_ms", recovered).groupBy(*SERIES).agg(
        F.min(F.struct("trough", "peak_ms", "recovered_ms")).alias("deepest"), F.max("last").alias("last")
    )
    return deepest.select(
        *SERIES, F.col("deepest.trough.fall").alias("max_drawdown_pct"), "deepest.peak_ms", F.col("deepest.trough.open_ms").alias("trough_ms"), "deepest.recovered_ms",
        F.col("last.fall").alias("last_drawdown_pct"),
    )


def monthly_return_summaries(canonical: DataFrame) -> DataFrame:
    """Per series and month a mergeable summary (a quantile sketch) of the hourly open-to-close returns in percent."""
    returns = canonical.where("open <> 0").select(*SERIES, F.trunc("open_time_est", "month").alias("month"), ((F.col("close") - F.col("open")) / F.col("open") * 100.0).alias("r"))
    return returns.where("r is not null").groupBy(*SERIES, "month").agg(F.count("*").alias("returns"), F.kll_sketch_agg_double("r", SUMMARY_SIZE).alias("summary"))


def return_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of the returns of every month, every year and the whole history, from monthly summaries alone."""

    def period(name: str, start: Column | None) -> DataFrame:
        keys = [*SERIES, *([start.alias("start")] if start is not None else [])]
        merged = summaries.groupBy(*keys).agg(F.min("month").alias("first"), F.sum("returns").alias("returns"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
        return merged.select(*SERIES, F.lit(name).alias("period"), (F.col("start") if start is not None else F.col("first")).alias("period_start"), "returns", "summary")

    every = period("month", F.col("month")).unionByName(period("year", F.trunc("month", "year"))).unionByName(period("all", None))
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in QUANTILES.items()]
    return every.select(*SERIES, "period", "period_start", "returns", *values)


# Reference SQL (DuckDB) for coin_bar_versions and coin_drawdowns.
_STORED_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in _STORED_ORDER)
_SAME_SQL = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in ("closed", *MEASURES))
COIN_BAR_VERSIONS_SQL = f"""
WITH stored AS (SELECT *, load_datetime_est > close_time_est AS closed FROM coin_bars
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, open_ms, load_datetime_est ORDER BY {_STORED_SQL}) = 1),
changes AS (SELECT * FROM stored WINDOW w AS (PARTITION BY venue, symbol, open_ms ORDER BY load_datetime_est)
    QUALIFY row_number() OVER w = 1 OR NOT ({_SAME_SQL}))
SELECT venue, symbol, open_ms, load_datetime_est AS known_from_est,
       lead(load_datetime_est) OVER (PARTITION BY venue, symbol, open_ms ORDER BY load_datetime_est) AS known_until_est, closed, {", ".join(MEASURES)}
FROM changes
"""
COIN_DRAWDOWNS_SQL = f"""
WITH {canonical_bars_cte()}, peaks AS (SELECT venue, symbol, open_ms, close, max(close) OVER (PARTITION BY venue, symbol ORDER BY open_ms) AS peak FROM canonical WHERE close > 0),
falls AS (SELECT *, {sqltext.round_half_away("(close - peak) / peak * 100.0", 4)} AS fall FROM peaks),
troughs AS (SELECT venue, symbol, min(fall) AS max_drawdown_pct, arg_min(open_ms, (fall, open_ms)) AS trough_ms, arg_min(peak, (fall, open_ms)) AS high,
            arg_max(fall, open_ms) AS last_drawdown_pct FROM falls GROUP BY ALL)
SELECT venue, symbol, max_drawdown_pct, max(open_ms) FILTER (open_ms <= trough_ms AND close = high) AS peak_ms, trough_ms,
       min(open_ms) FILTER (open_ms >= trough_ms AND close >= high) AS recovered_ms, last_drawdown_pct
FROM falls JOIN troughs USING (venue, symbol) GROUP BY ALL
"""
