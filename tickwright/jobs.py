"""Runnable jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
tables (``coin_bars``, ``kline_pages``, ``equity_daily``, ``equity_hourly``,
``chart_payloads``, ``coin_equity_pairs`` as Parquet) and returns the job's
result as a DataFrame. Jobs that write do so into a fresh table store under
the session's shared work folder (``spark.checkpoint.dir``), where stored rows
are read in place, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import align, checks, comparison, history, indicators, matching, resample, staging
from tickwright.operators.dedupe import CLOSE_COLUMNS, DAILY_COLUMNS, OHLCV_COLUMNS, SPAN_COLUMNS, TIME_COLUMNS, dedupe_coin_bars
from tickwright.plans import load, marts, refresh, warehouse
from tickwright.plans.store import TableStore
from tickwright.schemas import COIN_BARS, SOURCES
from tickwright.session import fresh_dir
from tickwright.sources import klines, market_chart
from tickwright.sources.equity import normalize_equity_daily, normalize_equity_hourly, read_export
from tickwright.sources.tables import landed_files, read_if_exists, read_source, source_path
from tickwright.streaming.ingest import ingest_pages_stream

AS_OF = load.DEFAULT_AS_OF
# AS_OF (2026-03-31 19:00 New York, daylight saving) in epoch milliseconds.
AS_OF_MS = 1774998000000
# Default range of the history read: 2026-03-01 00:00 to 2026-03-31 19:00 New York.
RANGE_START_MS = 1772341200000
RANGE_END_MS = 1774998000000


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def _stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bar table; a missing one reads as empty (every series a full load)."""
    return read_if_exists(spark, source_path(folder, "coin_bars"), COIN_BARS)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, fresh_dir(spark, label))


def _seeded_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    store = _store(spark, label)
    store.attach("coin_bars", _stored_bars(spark, folder))
    return store


def _exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landed daily and hourly equity exports, whose headers may be raw."""
    return tuple(read_export(spark, source_path(folder, name), SOURCES[name]) for name in ("equity_daily", "equity_hourly"))


def _equity_daily(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_equity_daily(_exports(spark, folder)[0], AS_OF)


def _equity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_equity_hourly(_exports(spark, folder)[1], AS_OF)


# Cleaning and staging


def dedupe_coin_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical hourly bars: one closed row per series and open time."""
    return dedupe_coin_bars(_src(spark, folder, "coin_bars"))


def stage_coin_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical hourly bars with New York date, year, month and hour."""
    return staging.stage_coin_bars(_src(spark, folder, "coin_bars"))


def stage_equity_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily equity bars with ``equity_`` measures."""
    return staging.stage_equity_daily(_equity_daily(spark, folder))


def stage_equity_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed hourly equity bars in New York time with ``equity_`` measures."""
    return staging.stage_equity_hourly(_equity_hourly(spark, folder))


# Resampling and indicators


def coin_daily_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars per series with the open-to-close return."""
    return resample.coin_daily_bars(_src(spark, folder, "coin_bars"))


def coin_weekly_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-based weekly bars per series with the open-to-close return."""
    return resample.coin_weekly_bars(_src(spark, folder, "coin_bars"))


def coin_session_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bars over the 09:00-15:59 New York session per series and date."""
    return resample.coin_session_bars(_src(spark, folder, "coin_bars"))


def coin_weekly_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly closes with their 200-week moving average and frame size."""
    return indicators.weekly_close(indicators.closes_from_bars(_src(spark, folder, "coin_bars")))


def coin_200w_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price beside its week's 200-week moving average."""
    return indicators.moving_average_200w(indicators.closes_from_bars(_src(spark, folder, "coin_bars")))


def coin_market_cap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily modelled supply and market capitalisation per series."""
    return indicators.market_cap(indicators.closes_from_bars(_src(spark, folder, "coin_bars")))


# Alignment


def coin_equity_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily coin and equity bars per pair on shared dates."""
    pairs = _src(spark, folder, "coin_equity_pairs")
    small = align.pairs_are_small(pairs)
    paired = align.paired_only(_src(spark, folder, "coin_bars"), pairs, small)
    daily = resample.daily_bars(dedupe_coin_bars(paired, DAILY_COLUMNS))
    equity = staging.stage_equity_daily(_equity_daily(spark, folder))
    return align.coin_equity_daily(daily, equity, pairs, small)


def coin_equity_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly coin and equity bars per pair on exactly equal open times."""
    pairs = _src(spark, folder, "coin_equity_pairs")
    small = align.pairs_are_small(pairs)
    coin = dedupe_coin_bars(align.paired_only(_src(spark, folder, "coin_bars"), pairs, small), OHLCV_COLUMNS)
    equity = staging.stage_equity_hourly(_equity_hourly(spark, folder))
    return align.coin_equity_hourly(coin, equity, pairs, align="exact", small=small)


def coin_equity_hourly_floor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly coin and equity bars per pair, equity times floored to the hour."""
    pairs = _src(spark, folder, "coin_equity_pairs")
    small = align.pairs_are_small(pairs)
    coin = dedupe_coin_bars(align.paired_only(_src(spark, folder, "coin_bars"), pairs, small), OHLCV_COLUMNS)
    equity = staging.stage_equity_hourly(_equity_hourly(spark, folder))
    return align.coin_equity_hourly(coin, equity, pairs, align="hour", small=small)


def coin_equity_session_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coin session bars on equity trading days beside the equity day."""
    pairs = _src(spark, folder, "coin_equity_pairs")
    small = align.pairs_are_small(pairs)
    coin = dedupe_coin_bars(align.paired_only(_src(spark, folder, "coin_bars"), pairs, small), OHLCV_COLUMNS)
    equity = staging.stage_equity_daily(_equity_daily(spark, folder))
    return align.coin_equity_session(coin, equity, pairs, small)


def coin_equity_beta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling correlation and beta of each equity's session return against its coin's."""
    return comparison.coin_equity_beta(coin_equity_session_job(spark, folder))


def coin_equity_session_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Returns while the exchange is open and since it last closed, per pair and session."""
    pairs = _src(spark, folder, "coin_equity_pairs")
    bars = dedupe_coin_bars(align.paired_only(_src(spark, folder, "coin_bars"), pairs), SPAN_COLUMNS)
    equity = staging.stage_equity_daily(_equity_daily(spark, folder))
    return comparison.coin_equity_session_split(bars, equity, pairs, _src(spark, folder, "equity_calendar"))


def equity_coin_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The coin series that move most like each equity, found among all series."""
    return matching.equity_coin_matches(coin_session_bars_job(spark, folder), stage_equity_daily_job(spark, folder))


def market_cap_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Modelled market caps beside those that the market-chart provider reports."""
    payloads = _src(spark, folder, "chart_payloads").where("vs_currency = 'usd'")
    reported = market_chart.decode_market_chart(market_chart.latest_valid_fetch(payloads))
    return comparison.market_cap_comparison(coin_market_cap_job(spark, folder), reported, _src(spark, folder, "coin_ids"))


# History and risk


def coin_bar_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored version of each bar with the time span in which it was current."""
    return history.coin_bar_versions(_src(spark, folder, "coin_bars"))


def coin_drawdowns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deepest fall of each series from an earlier high."""
    return history.coin_drawdowns(dedupe_coin_bars(_src(spark, folder, "coin_bars"), CLOSE_COLUMNS))


def coin_return_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly summaries of hourly returns; quantiles per month, year and history from these."""
    bars = dedupe_coin_bars(_src(spark, folder, "coin_bars"), ("open_time_est", "open", "close"))
    summaries = _store(spark, "return-summaries").seed("coin_return_summaries", history.monthly_return_summaries(bars))
    return history.return_quantiles(summaries)


# Checks


def bar_time_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose epoch and wall-clock times disagree."""
    return checks.bar_time_checks(_src(spark, folder, "coin_bars"))


def repeated_local_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock open times shared by several bars of one series."""
    return checks.repeated_local_hours(dedupe_coin_bars(_src(spark, folder, "coin_bars"), TIME_COLUMNS))


def coin_bar_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing hours inside each series of canonical bars."""
    return checks.coin_bar_gaps(dedupe_coin_bars(_src(spark, folder, "coin_bars"), ()))


def local_cursor_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical bars whose local open time does not map back to their epoch open."""
    return checks.local_cursor_mismatches(dedupe_coin_bars(_src(spark, folder, "coin_bars"), TIME_COLUMNS))


def open_bars_never_closed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that were only ever stored while still open."""
    return checks.open_bars_never_closed(_src(spark, folder, "coin_bars"))


def series_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: bars held and how many hours the last one lags the run time."""
    return checks.series_freshness(dedupe_coin_bars(_src(spark, folder, "coin_bars"), ()), AS_OF_MS)


# Decoding landed payloads


def decode_kline_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars of every valid landed exchange page; the others go to quarantine."""
    pages = _src(spark, folder, "kline_pages")
    load.quarantine(_store(spark, "decode-pages"), "kline_quarantine", klines.invalid_kline_pages(pages))
    return klines.decode_kline_pages(pages)


def invalid_kline_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed exchange pages that cannot be decoded."""
    return klines.invalid_kline_pages(_src(spark, folder, "kline_pages"))


def kline_history_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed bars within the default epoch range, once per series and open time."""
    pages = klines.pages_fetched_after(_src(spark, folder, "kline_pages"), RANGE_START_MS)
    return klines.history_range(klines.decode_kline_pages(pages), RANGE_START_MS, RANGE_END_MS)


def decode_market_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price, cap and volume rows of every valid market-chart payload; the others go to quarantine."""
    payloads = _src(spark, folder, "chart_payloads")
    load.quarantine(_store(spark, "decode-charts"), "chart_quarantine", market_chart.invalid_chart_payloads(payloads))
    return market_chart.decode_market_chart(payloads)


def invalid_chart_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed market-chart payloads that cannot be decoded."""
    return market_chart.invalid_chart_payloads(_src(spark, folder, "chart_payloads"))


# Loads


def high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: the cursor of the next load and whether it is a full one."""
    return load.high_water_mark(_stored_bars(spark, folder), _src(spark, folder, "kline_pages"))


def load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: bars an incremental load would append and the table size after."""
    stored = _stored_bars(spark, folder)
    appended = load.new_bars(stored, _src(spark, folder, "kline_pages"), AS_OF)
    return load.load_summary(stored, appended)


def crypto_incremental_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append new closed bars beside the stored table; returns the appended rows."""
    store = _seeded_store(spark, folder, "incremental-load")
    return load.incremental_load(store, _src(spark, folder, "kline_pages"), AS_OF)


def coin_bar_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append bars that the stored table lacks before its marks; returns the appended rows."""
    return load.backfill(_seeded_store(spark, folder, "backfill"), _src(spark, folder, "kline_pages"), AS_OF)


def coin_bar_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the values of bars that the exchange has restated since they were stored; returns the appended rows."""
    return load.correct(_seeded_store(spark, folder, "corrections"), _src(spark, folder, "kline_pages"), AS_OF)


def crypto_full_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored bar table from all landed pages; returns the new table."""
    store = _store(spark, "full-load")
    return load.full_load(store, _src(spark, folder, "kline_pages"), AS_OF)


def crypto_stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest over the landed pages; returns the appended rows."""
    store = _seeded_store(spark, folder, "stream-ingest")
    query = ingest_pages_stream(spark, landed_files(folder, "kline_pages"), store, checkpoint=f"{store.root}/_checkpoint")
    query.awaitTermination()
    return store.written("coin_bars", COIN_BARS)


def equity_daily_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the typed daily equity table from the export; returns it."""
    return load.reload_equity_daily(_store(spark, "equity-daily"), _exports(spark, folder)[0], AS_OF)


def equity_hourly_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the typed hourly equity table from the export; returns it."""
    return load.reload_equity_hourly(_store(spark, "equity-hourly"), _exports(spark, folder)[1], AS_OF)


def market_chart_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the daily market-cap table from each coin's latest payload; returns it."""
    return load.reload_market_chart(_store(spark, "market-chart"), _src(spark, folder, "chart_payloads"), AS_OF)


def warehouse_setup_job(spark: SparkSession, folder: str, database: str = "market") -> DataFrame:
    """Load the four raw tables into a database; returns their columns and sizes."""
    pages, payloads = _src(spark, folder, "kline_pages"), _src(spark, folder, "chart_payloads")
    return warehouse.set_up(_store(spark, "warehouse"), pages, *_exports(spark, folder), payloads, database, AS_OF)


def rebuild_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views and replace the marts; returns rows per model."""
    store = _store(spark, "marts")
    models = marts.rebuild_marts(
        store,
        _src(spark, folder, "coin_bars"),
        _equity_daily(spark, folder),
        _equity_hourly(spark, folder),
        _src(spark, folder, "coin_equity_pairs"),
    )
    return marts.row_counts(models)


def scheduled_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekday refresh with new bars beside the stored ones; returns rows per table."""
    store = _seeded_store(spark, folder, "refresh")
    return refresh.scheduled_refresh(
        store,
        _src(spark, folder, "kline_pages"),
        *_exports(spark, folder),
        _src(spark, folder, "coin_equity_pairs"),
        AS_OF,
    )

