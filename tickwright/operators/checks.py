"""Consistency checks on stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.timeconv import epoch_ms_from_local, local_from_epoch_ms
from tickwright.operators.dedupe import TIME_COLUMNS, canonical_bars_cte
from tickwright.session import NEW_YORK

HOUR_MS = 3_600_000


def bar_time_checks(bars: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Stored rows whose epoch and wall-clock times disagree or whose span is not one hour.

    A row passes when open_ms is on the hour, close_ms = open_ms + 3,599,999,
    and both wall-clock columns equal the epoch times in ``tz`` to the
    millisecond. A NULL in any of these columns fails. Every physical row is
    checked, so exact repeats each give a row. Prices are not checked.
    """
    passes = (
        (F.pmod(F.col("open_ms"), F.lit(HOUR_MS)) == F.lit(0))
        & (F.col("close_ms") == F.col("open_ms") + F.lit(HOUR_MS - 1))
        & (F.col("open_time_est") == local_from_epoch_ms("open_ms", tz))
        & (F.col("close_time_est") == local_from_epoch_ms("close_ms", tz))
    )
    return bars.where(~F.coalesce(passes, F.lit(False))).select(
        "venue", "symbol", "open_ms", "close_ms", "open_time_est", "close_time_est", "load_datetime_est"
    )


def repeated_local_hours(canonical: DataFrame) -> DataFrame:
    """Wall-clock open times shared by two or more bars of one series.

    For hourly bars these are the 01:00 hours when clocks fall back; the
    result shows that local time is not a key.
    """
    return (
        canonical.groupBy("venue", "symbol", "open_time_est")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.min("open_ms").alias("first_open_ms"),
            F.max("open_ms").alias("last_open_ms"),
        )
        .where(F.col("bars") >= F.lit(2))
    )


# Reference SQL (DuckDB) for bar_time_checks and repeated_local_hours.
BAR_TIME_CHECKS_SQL = (
    "SELECT venue, symbol, open_ms, close_ms, open_time_est, close_time_est, load_datetime_est FROM coin_bars "
    f"WHERE NOT coalesce(open_ms % {HOUR_MS} = 0 AND close_ms = open_ms + {HOUR_MS - 1} "
    f"AND open_time_est = {sqltext.local_from_ms('open_ms')} "
    f"AND close_time_est = {sqltext.local_from_ms('close_ms')}, false)"
)
REPEATED_LOCAL_HOURS_SQL = (
    f"WITH {canonical_bars_cte(columns=TIME_COLUMNS)} SELECT venue, symbol, open_time_est, count(*) AS bars, "
    "min(open_ms) AS first_open_ms, max(open_ms) AS last_open_ms FROM canonical "
    "GROUP BY venue, symbol, open_time_est HAVING count(*) >= 2"
)


def coin_bar_gaps(canonical: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Runs of missing hours between consecutive canonical bars of each series.

    One row per pair of consecutive bars at least two hours apart: the open
    times around the gap, the first and last missing hour (epoch and New
    York time) and how many whole hours are missing. The window is
    partitioned by series over deduplicated bars, which the calendar bounds
    to about 8,800 rows a series per year.
    """
    by_time = Window.partitionBy("venue", "symbol").orderBy("open_ms")
    with_next = canonical.select("venue", "symbol", "open_ms", F.lead("open_ms").over(by_time).alias("next_open_ms"))
    gaps = with_next.where(F.col("next_open_ms") - F.col("open_ms") >= F.lit(2 * HOUR_MS))
    missing = (F.floor((F.col("next_open_ms") - F.col("open_ms")) / F.lit(HOUR_MS)) - F.lit(1)).cast("long")
    last = F.col("open_ms") + missing * F.lit(HOUR_MS)
    return gaps.select(
        "venue",
        "symbol",
        F.col("open_ms").alias("before_open_ms"),
        F.col("next_open_ms").alias("after_open_ms"),
        (F.col("open_ms") + F.lit(HOUR_MS)).alias("first_missing_ms"),
        last.alias("last_missing_ms"),
        local_from_epoch_ms(F.col("open_ms") + F.lit(HOUR_MS), tz).alias("first_missing_est"),
        local_from_epoch_ms(last, tz).alias("last_missing_est"),
        missing.alias("missing_hours"),
    )


_LAST_MISSING = f"(open_ms + ((next_open_ms - open_ms) // {HOUR_MS} - 1) * {HOUR_MS})"
# Reference SQL (DuckDB) for coin_bar_gaps.
COIN_BAR_GAPS_SQL = (
    f"WITH {canonical_bars_cte(columns=())}, nxt AS (SELECT venue, symbol, open_ms, "
    "lead(open_ms) OVER (PARTITION BY venue, symbol ORDER BY open_ms) AS next_open_ms FROM canonical) "
    "SELECT venue, symbol, open_ms AS before_open_ms, next_open_ms AS after_open_ms, "
    f"open_ms + {HOUR_MS} AS first_missing_ms, {_LAST_MISSING} AS last_missing_ms, "
    f"{sqltext.local_from_ms(f'open_ms + {HOUR_MS}')} AS first_missing_est, "
    f"{sqltext.local_from_ms(_LAST_MISSING)} AS last_missing_est, "
    f"CAST((next_open_ms - open_ms) // {HOUR_MS} - 1 AS BIGINT) AS missing_hours "
    f"FROM nxt WHERE next_open_ms - open_ms >= {2 * HOUR_MS}"
)


def local_cursor_mismatches(canonical: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Bars whose wall-clock open time does not convert back to their epoch open.

    Converting a zone-less local time back to an instant is ambiguous in the
    repeated autumn hour (the earlier offset is taken) and undefined in the
    skipped spring hour, so a load cursor derived from local time would
    re-read or skip bars there. Listing those bars shows why the loads use
    epoch milliseconds as cursors.
    """
    back = epoch_ms_from_local(F.col("open_time_est"), tz)
    return canonical.select(
        "venue",
        "symbol",
        "open_ms",
        "open_time_est",
        back.alias("local_open_ms"),
        (back - F.col("open_ms")).alias("difference_ms"),
    ).where(F.col("local_open_ms") != F.col("open_ms"))


def open_bars_never_closed(bars: DataFrame) -> DataFrame:
    """Bars whose every stored row was stored while the bar was still open.

    The dedupe drops such rows (their values are partial), so these bars are
    missing from every model until a later page supplies the closed bar; the
    list is what a re-fetch must cover. Keyed by the bar identity.
    """
    stored_open = F.col("load_datetime_est") <= F.col("close_time_est")
    per_bar = bars.groupBy("venue", "symbol", "open_ms").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.bool_and(F.coalesce(stored_open, F.lit(True))).alias("_all_open"),
        F.max("load_datetime_est").alias("last_load_datetime_est"),
        F.min("open_time_est").alias("open_time_est"),
    )
    return per_bar.where(F.col("_all_open")).select(
        "venue", "symbol", "open_ms", "open_time_est", "stored_rows", "last_load_datetime_est"
    )


def series_freshness(canonical: DataFrame, as_of_ms: int, tz: str = NEW_YORK) -> DataFrame:
    """Per series: canonical bar count, first and last open, and whole hours the
    last bar's close lags ``as_of_ms`` (negative when it closes later)."""
    per_series = canonical.groupBy("venue", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("open_ms").alias("first_open_ms"),
        F.max("open_ms").alias("last_open_ms"),
    )
    return per_series.select(
        "venue",
        "symbol",
        "bars",
        "first_open_ms",
        "last_open_ms",
        local_from_epoch_ms("last_open_ms", tz).alias("last_open_time_est"),
        F.floor((F.lit(as_of_ms) - (F.col("last_open_ms") + F.lit(HOUR_MS))) / F.lit(HOUR_MS)).cast("long").alias("hours_behind"),
    )


# Reference SQL (DuckDB) for open_bars_never_closed.
OPEN_BARS_NEVER_CLOSED_SQL = (
    "SELECT venue, symbol, open_ms, min(open_time_est) AS open_time_est, count(*) AS stored_rows, "
    "max(load_datetime_est) AS last_load_datetime_est FROM coin_bars GROUP BY venue, symbol, open_ms "
    "HAVING bool_and(coalesce(load_datetime_est <= close_time_est, true))"
)


def series_freshness_sql(as_of_ms: int) -> str:
    """Reference SQL (DuckDB) for series_freshness at ``as_of_ms``."""
    return (
        f"WITH {canonical_bars_cte(columns=())}, s AS (SELECT venue, symbol, count(*) AS bars, "
        "min(open_ms) AS first_open_ms, max(open_ms) AS last_open_ms FROM canonical GROUP BY venue, symbol) "
        f"SELECT venue, symbol, bars, first_open_ms, last_open_ms, {sqltext.local_from_ms('last_open_ms')} AS last_open_time_est, "
        f"CAST(floor(({as_of_ms} - (last_open_ms + {HOUR_MS})) / {HOUR_MS}) AS BIGINT) AS hours_behind FROM s"
    )
