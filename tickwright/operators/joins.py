"""Join helpers for dimension-style inputs whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on purpose.
BROADCAST_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when ``small``, else unchanged."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the planner falls back to a shuffled join (and adaptive
    execution may still broadcast it if its measured size is small).
    """
    return broadcast_if(df, is_small(df, max_rows))
