"""The weekday evening refresh as one Spark job.

In order: append new closed coin bars from the landed pages (nothing when
there are none), replace both
typed equity tables from their exports, then rebuild every staging view and
mart over the updated tables. A failing step raises and stops the job;
tables already written stay written. The market-chart table is refreshed by
its own loader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tickwright.plans import load, marts
from tickwright.plans.store import TableStore
from tickwright.schemas import COIN_BARS


def scheduled_refresh(
    store: TableStore,
    pages: DataFrame,
    equity_daily_export: DataFrame,
    equity_hourly_export: DataFrame,
    pairs: DataFrame,
    as_of: dt.datetime = load.DEFAULT_AS_OF,
) -> DataFrame:
    """Run the refresh against ``store``; returns (name, rows) per written table."""
    load.incremental_load(store, pages, as_of)
    equity_daily = load.reload_equity_daily(store, equity_daily_export, as_of)
    equity_hourly = load.reload_equity_hourly(store, equity_hourly_export, as_of)
    coin_bars = store.read("coin_bars", COIN_BARS)
    models = marts.rebuild_marts(store, coin_bars, equity_daily, equity_hourly, pairs)
    written = {"coin_bars": coin_bars, "equity_daily": equity_daily, "equity_hourly": equity_hourly, **models}
    return marts.row_counts(written, label="name")


# Reference SQL (DuckDB) for scheduled_refresh: the models over the stored bars
# with the appended rows added.
SCHEDULED_REFRESH_SQL = (
    f"WITH {load.KLINE_CTES}, {load.new_bars_cte()}, "
    "coin_bars_after AS (SELECT * FROM coin_bars UNION ALL SELECT * FROM new_bars), "
    f"{marts.models_sql_ctes('coin_bars_after')} "
    "SELECT 'coin_bars' AS name, count(*) AS rows FROM coin_bars_after "
    "UNION ALL SELECT 'equity_daily', count(*) FROM typed_equity_daily "
    "UNION ALL SELECT 'equity_hourly', count(*) FROM typed_equity_hourly "
    f"UNION ALL {marts.model_counts_sql('name')}"
)
