"""Canonical hourly bars from the stored table.

The stored table holds exact repeats, bars stored while still open (partial
values, beside the later closed row) and late re-stores. A canonical bar is
one row per (venue, symbol, open_ms): rows stored before the bar closed are
dropped, then the row stored last wins, then the one with the greatest
volume. The remaining columns break any further tie, so exact repeats
collapse and the choice never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.schemas import COIN_BARS

BAR_KEY = ("venue", "symbol", "open_ms")
# Columns that most callers keep come first, so that they all choose the same values.
_FIRST = ("load_datetime_est", "volume", "open_time_est", "close")
_TIE_ORDER = _FIRST + tuple(f.name for f in COIN_BARS.fields if f.name not in BAR_KEY + _FIRST)


def closed_rows(bars: DataFrame) -> DataFrame:
    """Rows stored after their bar closed."""
    return bars.where(F.col("load_datetime_est") > F.col("close_time_est"))


# Column sets the bar pipelines read; deduping over a set lets the scan prune the rest.
DAILY_COLUMNS = ("open_time_est", "open", "high", "low", "close", "volume", "quote_volume", "trades")
OHLCV_COLUMNS = ("open_time_est", "open", "high", "low", "close", "volume")
CLOSE_COLUMNS = ("open_time_est", "close")
TIME_COLUMNS = ("open_time_est",)
SPAN_COLUMNS = ("open_time_est", "close_time_est", "open", "close")


def _kept(columns: Sequence[str] | None) -> list[str]:
    names = [f.name for f in COIN_BARS.fields if f.name not in BAR_KEY]
    return names if columns is None else [c for c in names if c in columns]


def tie_order(columns: Sequence[str] | None = None) -> list[str]:
    """Ordering that picks the winning row: load time, volume, then the kept columns."""
    kept = _kept(columns)
    return ["load_datetime_est", "volume"] + [c for c in _TIE_ORDER[2:] if c in kept]


def dedupe_coin_bars(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One closed row per (venue, symbol, open_ms).

    With ``columns`` of ``None`` every column is kept unchanged. Given a
    subset, only the key and those columns are returned and the remaining
    ties (rows equal in load time and volume) are broken on those columns
    alone, so the scan reads only what the caller needs.

    A single aggregation keyed by the bar identity: partial aggregation
    collapses repeats before the shuffle, and the fine-grained key spreads a
    hot series across all partitions.
    """
    kept = _kept(columns)
    best = closed_rows(bars).groupBy(*BAR_KEY).agg(F.max(F.struct(*tie_order(columns))).alias("_b"))
    return best.select(*BAR_KEY, *[F.col("_b")[c].alias(c) for c in kept])


def canonical_bars_cte(source: str = "coin_bars", columns: Sequence[str] | None = None, name: str = "canonical") -> str:
    """DuckDB CTE ``name``: the same choice of row per bar, over ``source``."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in tie_order(columns))
    cols = ", ".join([*BAR_KEY, *_kept(columns)])
    return (
        f"{name} AS (SELECT {cols} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY venue, symbol, open_ms ORDER BY {order}) AS _rn "
        f"FROM {source} WHERE load_datetime_est > close_time_est) WHERE _rn = 1)"
    )


# Reference SQL (DuckDB) for dedupe_coin_bars.
DEDUPE_COIN_BARS_SQL = f"WITH {canonical_bars_cte()} SELECT * FROM canonical"
