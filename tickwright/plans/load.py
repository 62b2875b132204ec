"""Loading hourly coin bars from landed exchange pages.

The position of each series (venue, symbol) is derived from the data: its
high-water mark is the latest stored ``close_ms`` plus 1 ms, or the history
start when the series has no stored rows. A load keeps the bars of valid
pages that open at or after the mark and had closed when their page was
fetched, one per (venue, symbol, open_ms) from the latest page. Marks come
from the stored rows themselves, so a repeated run appends nothing and a
rerun after a failure resumes where the data ends.

Marks are one row per series; they are joined to the decoded bars on the
series key, broadcast when the series count is checked to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.timeconv import local_from_epoch_ms, local_literal
from tickwright.operators.dedupe import canonical_bars_cte, closed_rows, dedupe_coin_bars
from tickwright.operators.history import MEASURES
from tickwright.operators.joins import broadcast_if_small
from tickwright.plans.store import TableStore
from tickwright.schemas import COIN_BARS, DAILY_MARKET_CAP, EQUITY_DAILY, EQUITY_HOURLY, conform
from tickwright.session import work_root
from tickwright.sources import klines
from tickwright.sources.equity import normalize_equity_daily, normalize_equity_hourly, normalize_headers
from tickwright.sources.market_chart import (
    CHART_CHECKED_CTE,
    chart_decoded_cte,
    decode_market_chart,
    invalid_chart_payloads,
    latest_valid_fetch,
)

# 2017-01-01 00:00 New York time, in epoch milliseconds: where a series with
# no stored bars starts.
HISTORY_START_MS = 1483246800000
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 19, 0, 0)
# Order of stored bars within written files: series, then time.
BAR_ORDER = ("venue", "symbol", "open_ms")


def high_water_marks(stored: DataFrame) -> DataFrame:
    """Per stored series: venue, symbol, mark = max(close_ms) + 1 over all its rows."""
    return stored.groupBy("venue", "symbol").agg((F.max("close_ms") + F.lit(1)).alias("mark"))


def high_water_mark(stored: DataFrame, pages: DataFrame, default_ms: int = HISTORY_START_MS) -> DataFrame:
    """Per series found in the stored bars or the pages: the next cursor and
    whether the next load is a full one (no stored rows)."""
    marks = high_water_marks(stored)
    series = pages.select("venue", "symbol").unionByName(stored.select("venue", "symbol")).distinct()
    joined = series.join(marks, ["venue", "symbol"], "left")
    return joined.select(
        "venue",
        "symbol",
        F.coalesce(F.col("mark"), F.lit(default_ms)).alias("next_cursor_ms"),
        F.col("mark").isNull().alias("full_load"),
    )


def stored_for_pages(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored rows of the series that the pages name."""
    return stored.join(broadcast_if_small(pages.select("venue", "symbol").distinct()), ["venue", "symbol"], "left_semi")


def pages_after_marks(stored: DataFrame | None, pages: DataFrame, default_ms: int = HISTORY_START_MS) -> DataFrame:
    """Pages that can hold a new bar, each with its series' ``mark``.

    The marks (one row per series) are checkpointed to the shared folder, so
    the stored table is aggregated once.
    """
    if stored is None:
        return pages.withColumn("mark", F.lit(default_ms)).where(F.col("fetched_ms") > F.lit(default_ms))
    work_root(stored.sparkSession)
    return with_marks(pages, high_water_marks(stored_for_pages(stored, pages)).checkpoint(), default_ms)


def with_marks(pages: DataFrame, marks: DataFrame, default_ms: int = HISTORY_START_MS) -> DataFrame:
    """Pages that can hold a bar from their series' mark on, each with that ``mark``.

    A kept bar opens at or after the mark and closed before its page was
    fetched, so a page fetched at or before the mark holds none and is not
    parsed. The marks are broadcast only when the series are checked to be few.
    """
    marked = pages.join(broadcast_if_small(marks), ["venue", "symbol"], "left")
    return marked.withColumn("mark", F.coalesce("mark", F.lit(default_ms))).where(F.col("fetched_ms") > F.col("mark"))


def new_bars(
    stored: DataFrame | None,
    pages: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    default_ms: int = HISTORY_START_MS,
) -> DataFrame:
    """Bars a load would append, in the stored table's columns.

    ``stored`` of ``None`` means an empty target: every series starts at
    ``default_ms``. ``load_datetime_est`` is ``as_of``.
    """
    return bars_beyond_marks(pages_after_marks(stored, pages, default_ms), as_of)


def bars_beyond_marks(marked_pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closed bars at or after their page's ``mark``, once per bar from the latest page."""
    decoded = klines.closed_when_fetched(klines.decode_kline_pages(marked_pages, carry=("mark",)))
    beyond = decoded.where(F.col("open_ms") >= F.col("mark")).drop("mark")
    bars = klines.latest_per_bar(beyond)
    return bars.withColumn("load_datetime_est", local_literal(as_of)).select(*COIN_BARS.fieldNames())


def load_summary(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """Per series with new rows: how many, first and last open time, table size after."""
    per_series = appended.groupBy("venue", "symbol").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.min_by("open_time_est", "open_ms").alias("first_open_time_est"),
        F.max_by("open_time_est", "open_ms").alias("last_open_time_est"),
    )
    sizes = stored.groupBy("venue", "symbol").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = per_series.join(sizes, ["venue", "symbol"], "left")
    return joined.select(
        "venue",
        "symbol",
        "new_rows",
        "first_open_time_est",
        "last_open_time_est",
        (F.coalesce(F.col("stored_rows"), F.lit(0)) + F.col("new_rows")).alias("table_rows"),
    )


def quarantine(store: TableStore, name: str, invalid: DataFrame) -> DataFrame:
    """Append invalid inputs to the quarantine table ``name``, each once however often it is met.

    The first column of ``invalid`` (``schemas.KLINE_QUARANTINE`` or
    ``schemas.CHART_QUARANTINE`` rows) identifies an input.
    """
    known = store.read(name, invalid.schema).select(invalid.columns[0])
    return store.append(name, invalid.join(known, invalid.columns[0], "left_anti").select(*invalid.columns))


def incremental_load(
    store: TableStore, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "coin_bars"
) -> DataFrame:
    """Append newly closed bars to ``table``; returns the appended rows.

    A missing or empty table starts at the history start. Invalid pages go to
    ``{table}_quarantine``. Nothing is written when no bar is new.
    """
    quarantine(store, f"{table}_quarantine", klines.invalid_kline_pages(pages))
    bars = new_bars(store.read(table, COIN_BARS), pages, as_of)
    return store.append(table, conform(bars, COIN_BARS), sort_by=list(BAR_ORDER))


def full_load(
    store: TableStore, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "coin_bars"
) -> DataFrame:
    """Rebuild ``table`` from all pages, as for an empty target.

    Raises ``EmptyReplacementError`` and keeps the old table when no bar
    qualifies.
    """
    quarantine(store, f"{table}_quarantine", klines.invalid_kline_pages(pages))
    return store.replace(table, conform(new_bars(None, pages, as_of), COIN_BARS), sort_by=list(BAR_ORDER))


def lacking_bars(stored: DataFrame, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closed bars that the pages hold before their series' mark but the stored table lacks.

    A bar that was stored only while still open counts as lacking. Series
    without stored rows and bars from the mark on are left to the incremental
    load.
    """
    marks = high_water_marks(stored_for_pages(stored, pages)).withColumnRenamed("mark", "next")
    candidates = new_bars(None, pages, as_of).where(F.col("close_time_est") < F.col("load_datetime_est"))
    before = candidates.join(broadcast_if_small(marks), ["venue", "symbol"]).where(F.col("open_ms") < F.col("next")).drop("next")
    held = closed_rows(stored_for_pages(stored, pages)).select(*BAR_ORDER)
    return before.join(held, list(BAR_ORDER), "left_anti").select(*COIN_BARS.fieldNames())


def backfill(store: TableStore, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "coin_bars") -> DataFrame:
    """Append the bars that ``table`` lacks before its marks; returns them. A repeated run appends nothing."""
    return store.append(table, conform(lacking_bars(store.read(table, COIN_BARS), pages, as_of), COIN_BARS), sort_by=list(BAR_ORDER))


def restated_bars(stored: DataFrame, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Closed bars whose values on a landed page differ from the stored ones and are newer than these.

    Bars that the table lacks are left to the incremental load and the backfill.
    """
    fetched = klines.closed_when_fetched(klines.decode_kline_pages(pages.where(F.col("fetched_ms") > HISTORY_START_MS)))
    landed = klines.latest_per_bar(fetched.where(F.col("open_ms") >= HISTORY_START_MS), keep=("fetched_ms",))
    landed = landed.withColumn("fetched_est", local_from_epoch_ms("fetched_ms")).where(F.col("fetched_est") < local_literal(as_of))
    values = lambda prefix="": F.struct(*(F.col(f"{prefix}{c}").alias(c) for c in MEASURES))
    held = dedupe_coin_bars(stored_for_pages(stored, pages)).select(*BAR_ORDER, values().alias("held"), F.col("load_datetime_est").alias("held_since"))
    newer = landed.join(held, list(BAR_ORDER)).where((F.col("fetched_est") > F.col("held_since")) & ~values().eqNullSafe(F.col("held")))
    return newer.withColumn("load_datetime_est", local_literal(as_of)).select(*COIN_BARS.fieldNames())


def correct(store: TableStore, pages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "coin_bars") -> DataFrame:
    """Append restated bars beside the old rows, which stay; returns them.

    The dedupe then takes the newer values. A repeated run appends nothing.
    """
    return store.append(table, conform(restated_bars(store.read(table, COIN_BARS), pages, as_of), COIN_BARS), sort_by=list(BAR_ORDER))


def reload_equity_daily(
    store: TableStore, export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "equity_daily"
) -> DataFrame:
    """Replace the typed daily equity table from the landed export, whose headers may be raw."""
    return store.replace(table, conform(normalize_equity_daily(normalize_headers(export), as_of), EQUITY_DAILY), sort_by=["ticker", "date_est"])


def reload_equity_hourly(
    store: TableStore, export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "equity_hourly"
) -> DataFrame:
    """Replace the typed hourly equity table from the landed export, whose headers may be raw."""
    return store.replace(table, conform(normalize_equity_hourly(normalize_headers(export), as_of), EQUITY_HOURLY), sort_by=["ticker", "open_time_est"])


def market_chart_rows(payloads: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily price, cap and volume rows from each coin's latest valid payload."""
    decoded = decode_market_chart(latest_valid_fetch(payloads))
    return decoded.select(
        "coin_id",
        "date_est",
        "price_usd",
        "market_cap_usd",
        "volume_usd",
        local_literal(as_of).alias("load_datetime_est"),
    )


def reload_market_chart(
    store: TableStore, payloads: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, table: str = "daily_market_cap"
) -> DataFrame:
    """Replace the daily market-cap table; error payloads go to quarantine."""
    quarantine(store, f"{table}_quarantine", invalid_chart_payloads(payloads))
    return store.replace(table, conform(market_chart_rows(payloads, as_of), DAILY_MARKET_CAP), sort_by=["coin_id", "date_est"])


def new_bars_cte(stored: str | None = "coin_bars", as_of_sql: str = sqltext.AS_OF_SQL) -> str:
    """DuckDB CTEs ending in ``new_bars`` (needs the kline CTEs); ``stored=None`` is an empty target."""
    closed = "kline_closed AS (SELECT * FROM kline_decoded WHERE close_ms < fetched_ms)"
    if stored is None:
        beyond = f"kline_beyond AS (SELECT * FROM kline_closed WHERE open_ms >= {sqltext.HISTORY_START_MS_SQL})"
        marks = ""
    else:
        marks = f"marks AS (SELECT venue, symbol, max(close_ms) + 1 AS mark FROM {stored} GROUP BY venue, symbol), "
        beyond = (
            "kline_beyond AS (SELECT k.* FROM kline_closed k LEFT JOIN marks m "
            "ON k.venue = m.venue AND k.symbol = m.symbol "
            f"WHERE k.open_ms >= coalesce(m.mark, {sqltext.HISTORY_START_MS_SQL}))"
        )
    return (
        f"{marks}{closed}, {beyond}, {klines.latest_bars_cte('kline_beyond', 'latest_bars')}, "
        f"new_bars AS (SELECT b.*, {as_of_sql} AS load_datetime_est FROM latest_bars b)"
    )


KLINE_CTES = f"{klines.KLINE_CHECKED_CTE}, {klines.KLINE_DECODED_CTE}"

# Reference SQL (DuckDB) for the loads.
CRYPTO_INCREMENTAL_LOAD_SQL = f"WITH {KLINE_CTES}, {new_bars_cte()} SELECT * FROM new_bars"
CRYPTO_FULL_LOAD_SQL = f"WITH {KLINE_CTES}, {new_bars_cte(None)} SELECT * FROM new_bars"
COIN_BAR_CORRECTIONS_SQL = (
    f"WITH {KLINE_CTES}, closed AS (SELECT * FROM kline_decoded WHERE close_ms < fetched_ms AND open_ms >= {sqltext.HISTORY_START_MS_SQL}), "
    "landed AS (SELECT * FROM closed QUALIFY row_number() OVER (PARTITION BY venue, symbol, open_ms ORDER BY fetched_ms DESC, page_id DESC, position DESC) = 1), "
    f"{canonical_bars_cte()} SELECT {', '.join(f'l.{c}' for c in COIN_BARS.fieldNames() if c != 'load_datetime_est')}, {sqltext.AS_OF_SQL} AS load_datetime_est "
    "FROM landed l JOIN canonical c ON l.venue = c.venue AND l.symbol = c.symbol AND l.open_ms = c.open_ms "
    f"WHERE {sqltext.local_from_ms('l.fetched_ms')} > c.load_datetime_est AND {sqltext.local_from_ms('l.fetched_ms')} < {sqltext.AS_OF_SQL} "
    f"AND ({' OR '.join(f'l.{m} IS DISTINCT FROM c.{m}' for m in MEASURES)})"
)
HIGH_WATER_MARK_SQL = (
    "WITH marks AS (SELECT venue, symbol, max(close_ms) + 1 AS mark FROM coin_bars GROUP BY venue, symbol), "
    "series AS (SELECT venue, symbol FROM kline_pages UNION SELECT venue, symbol FROM coin_bars) "
    f"SELECT s.venue, s.symbol, coalesce(m.mark, {sqltext.HISTORY_START_MS_SQL}) AS next_cursor_ms, "
    "m.mark IS NULL AS full_load FROM series s LEFT JOIN marks m ON s.venue = m.venue AND s.symbol = m.symbol"
)
LOAD_SUMMARY_SQL = (
    f"WITH {KLINE_CTES}, {new_bars_cte()}, "
    "per_series AS (SELECT venue, symbol, count(*) AS new_rows, first(open_time_est ORDER BY open_ms) AS first_open_time_est, "
    "last(open_time_est ORDER BY open_ms) AS last_open_time_est FROM new_bars GROUP BY venue, symbol), "
    "sizes AS (SELECT venue, symbol, count(*) AS stored_rows FROM coin_bars GROUP BY venue, symbol) "
    "SELECT p.venue, p.symbol, p.new_rows, p.first_open_time_est, p.last_open_time_est, "
    "coalesce(s.stored_rows, 0) + p.new_rows AS table_rows FROM per_series p "
    "LEFT JOIN sizes s ON p.venue = s.venue AND p.symbol = s.symbol"
)
MARKET_CHART_RELOAD_SQL = (
    f"WITH {CHART_CHECKED_CTE}, chart_valid AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY coin_id ORDER BY fetched_ms DESC, fetch_id DESC) AS _rn FROM chart_checked WHERE reason IS NULL) "
    f"WHERE _rn = 1), {chart_decoded_cte()} SELECT coin_id, date_est, price_usd, market_cap_usd, volume_usd, "
    f"{sqltext.AS_OF_SQL} AS load_datetime_est FROM chart_decoded"
)
