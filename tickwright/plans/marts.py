"""The staging views and mart tables, built from the current raw tables.

Three staging models are published as views over the raw tables; six marts
are stored as tables, each replaced in full and written in series and time
order. The daily bars are stored first and read back by the three marts
that build on them, so the hourly-to-daily aggregation runs once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators import align, indicators, resample, staging
from tickwright.operators.dedupe import DAILY_COLUMNS, OHLCV_COLUMNS, canonical_bars_cte, dedupe_coin_bars
from tickwright.operators.resample import daily_bars_cte, session_bars_cte
from tickwright.operators.staging import stage_equity_daily_cte, stage_equity_hourly_cte, staged_bars_cte
from tickwright.plans.store import TableStore
from tickwright.sources.equity import typed_equity_daily_cte, typed_equity_hourly_cte

STAGING_MODELS = ("stage_coin_bars", "stage_equity_daily", "stage_equity_hourly")
MART_MODELS = (
    "coin_daily_bars",
    "coin_200w_moving_average",
    "coin_market_cap",
    "coin_equity_daily",
    "coin_equity_hourly",
    "coin_equity_session",
)
MODELS = STAGING_MODELS + MART_MODELS

# Order each mart is written in: series, then time.
MART_ORDER = {
    "coin_daily_bars": ["venue", "symbol", "date_est"],
    "coin_200w_moving_average": ["venue", "symbol", "date_est"],
    "coin_market_cap": ["venue", "symbol", "date_est"],
    "coin_equity_daily": ["ticker", "venue", "symbol", "date_est"],
    "coin_equity_hourly": ["ticker", "venue", "symbol", "open_time_est"],
    "coin_equity_session": ["ticker", "venue", "symbol", "date_est"],
}


def row_counts(tables: dict[str, DataFrame], label: str = "model") -> DataFrame:
    """One (label, rows) row per named frame, as a union of counts."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def rebuild_marts(
    store: TableStore,
    coin_bars: DataFrame,
    equity_daily: DataFrame,
    equity_hourly: DataFrame,
    pairs: DataFrame,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the staging views and replace the six marts; returns every model.

    ``equity_daily`` and ``equity_hourly`` are the typed equity tables (as
    written by the reloads). The returned frames read the views and the
    stored marts. With ``database``, each mart is also registered in the
    catalog as ``database.<mart>``.
    """
    canonical = dedupe_coin_bars(coin_bars)
    # Deduplicated once for all marts; the staging view stays over the raw table.
    bars = store.replace("_canonical_bars", dedupe_coin_bars(coin_bars, DAILY_COLUMNS), allow_empty=True)
    small = align.pairs_are_small(pairs)
    paired = align.paired_only(bars, pairs, small)
    views = {
        "stage_coin_bars": store.publish_view("stage_coin_bars", staging.with_calendar(canonical)),
        "stage_equity_daily": store.publish_view("stage_equity_daily", staging.stage_equity_daily(equity_daily)),
        "stage_equity_hourly": store.publish_view("stage_equity_hourly", staging.stage_equity_hourly(equity_hourly)),
    }

    def put(name: str, df: DataFrame) -> DataFrame:
        return store.replace(name, df, sort_by=MART_ORDER[name], allow_empty=True)

    daily = put("coin_daily_bars", resample.daily_bars(bars))
    marts = {
        "coin_daily_bars": daily,
        "coin_200w_moving_average": put("coin_200w_moving_average", indicators.moving_average_200w(daily)),
        "coin_market_cap": put("coin_market_cap", indicators.market_cap(daily)),
        "coin_equity_daily": put(
            "coin_equity_daily", align.coin_equity_daily(daily, views["stage_equity_daily"], pairs, small)
        ),
        "coin_equity_hourly": put(
            "coin_equity_hourly",
            align.coin_equity_hourly(paired, views["stage_equity_hourly"], pairs, small=small),
        ),
        "coin_equity_session": put(
            "coin_equity_session", align.coin_equity_session(paired, views["stage_equity_daily"], pairs, small)
        ),
    }
    if database:
        for name in marts:
            store.publish_table(name, database)
    return {**views, **marts}


def models_sql_ctes(coin_bars: str = "coin_bars", equity_daily: str = "equity_daily", equity_hourly: str = "equity_hourly") -> str:
    """DuckDB CTEs for all nine models over the named raw relations."""
    return ", ".join(
        [
            canonical_bars_cte(coin_bars),
            staged_bars_cte(),
            canonical_bars_cte(coin_bars, DAILY_COLUMNS, name="canonical_daily"),
            canonical_bars_cte(coin_bars, OHLCV_COLUMNS, name="canonical_ohlcv"),
            typed_equity_daily_cte(equity_daily),
            typed_equity_hourly_cte(equity_hourly),
            stage_equity_daily_cte(),
            stage_equity_hourly_cte(),
            daily_bars_cte("canonical_daily"),
            indicators.weekly_close_cte(),
            indicators.moving_average_cte(),
            indicators.market_cap_cte(),
            align.PAIRS_CTE,
            align.coin_equity_daily_cte(),
            align.coin_equity_hourly_cte("canonical_ohlcv"),
            session_bars_cte("canonical_ohlcv", name="pair_sessions", return_name="coin_return_pct"),
            align.coin_equity_session_cte(),
        ]
    )


# Relation of each model inside ``models_sql_ctes``.
MODEL_RELATIONS = {
    "stage_coin_bars": "staged",
    "stage_equity_daily": "stage_equity_daily",
    "stage_equity_hourly": "stage_equity_hourly",
    "coin_daily_bars": "daily",
    "coin_200w_moving_average": "moving_average",
    "coin_market_cap": "market_cap",
    "coin_equity_daily": "coin_equity_daily",
    "coin_equity_hourly": "coin_equity_hourly",
    "coin_equity_session": "coin_equity_session",
}


def model_counts_sql(label: str = "model") -> str:
    """DuckDB UNION of (label, rows) over the model relations."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, count(*) AS rows FROM {rel}" for name, rel in MODEL_RELATIONS.items()
    )


# Reference SQL (DuckDB) for rebuild_marts.
REBUILD_MARTS_SQL = f"WITH {models_sql_ctes()} {model_counts_sql()}"
