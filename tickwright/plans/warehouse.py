"""First-time set-up of the raw tables in a catalog database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.plans import load
from tickwright.plans.store import TableStore


def set_up(
    store: TableStore, pages: DataFrame, equity_daily: DataFrame, equity_hourly: DataFrame, payloads: DataFrame,
    database: str, as_of: dt.datetime = load.DEFAULT_AS_OF,
) -> DataFrame:
    """Load the four raw tables in full and register them in ``database``, which is created if missing.

    Returns each table's columns with their position and type, and its row
    count. An empty batch stops the set-up and leaves its table as it was.
    """
    written = {
        "coin_bars": load.full_load(store, pages, as_of),
        "equity_daily": load.reload_equity_daily(store, equity_daily, as_of),
        "equity_hourly": load.reload_equity_hourly(store, equity_hourly, as_of),
        "market_caps": load.reload_market_chart(store, payloads, as_of, table="market_caps"),
    }
    out = None
    for name, table in written.items():
        store.publish_table(name, database)
        columns = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"))
            for i, field in enumerate(table.schema, 1)
        ])
        counted = table.agg(F.count(F.lit(1)).alias("table_rows"))
        rows = counted.select(F.lit(name).alias("table_name"), F.explode(columns).alias("c"), "table_rows").select("table_name", "c.*", "table_rows")
        out = rows if out is None else out.unionByName(rows)
    return out
