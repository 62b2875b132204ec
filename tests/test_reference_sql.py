"""Each job against its reference SQL in DuckDB, on the landed test tables."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_connection
from tickwright import jobs
from tickwright.operators import align, checks, dedupe, history, indicators, resample, staging
from tickwright.plans import load, marts, refresh
from tickwright.sources import equity, klines, market_chart

CASES = {
    "dedupe_coin_bars": (jobs.dedupe_coin_bars_job, dedupe.DEDUPE_COIN_BARS_SQL),
    "stage_coin_bars": (jobs.stage_coin_bars_job, staging.STAGE_COIN_BARS_SQL),
    "stage_equity_daily": (jobs.stage_equity_daily_job, staging.STAGE_EQUITY_DAILY_SQL),
    "stage_equity_hourly": (jobs.stage_equity_hourly_job, staging.STAGE_EQUITY_HOURLY_SQL),
    "coin_daily_bars": (jobs.coin_daily_bars_job, resample.COIN_DAILY_BARS_SQL),
    "coin_weekly_bars": (jobs.coin_weekly_bars_job, resample.COIN_WEEKLY_BARS_SQL),
    "coin_session_bars": (jobs.coin_session_bars_job, resample.COIN_SESSION_BARS_SQL),
    "coin_weekly_close": (jobs.coin_weekly_close_job, indicators.COIN_WEEKLY_CLOSE_SQL),
    "coin_200w_moving_average": (jobs.coin_200w_moving_average_job, indicators.COIN_200W_MOVING_AVERAGE_SQL),
    "coin_market_cap": (jobs.coin_market_cap_job, indicators.COIN_MARKET_CAP_SQL),
    "coin_equity_daily": (jobs.coin_equity_daily_job, align.COIN_EQUITY_DAILY_SQL),
    "coin_equity_hourly": (jobs.coin_equity_hourly_job, align.COIN_EQUITY_HOURLY_SQL),
    "coin_equity_hourly_floor": (jobs.coin_equity_hourly_floor_job, align.COIN_EQUITY_HOURLY_FLOOR_SQL),
    "coin_equity_session": (jobs.coin_equity_session_job, align.COIN_EQUITY_SESSION_SQL),
    "coin_bar_versions": (jobs.coin_bar_versions_job, history.COIN_BAR_VERSIONS_SQL),
    "coin_drawdowns": (jobs.coin_drawdowns_job, history.COIN_DRAWDOWNS_SQL),
    "coin_bar_corrections": (jobs.coin_bar_corrections_job, load.COIN_BAR_CORRECTIONS_SQL),
    "bar_time_checks": (jobs.bar_time_checks_job, checks.BAR_TIME_CHECKS_SQL),
    "repeated_local_hours": (jobs.repeated_local_hours_job, checks.REPEATED_LOCAL_HOURS_SQL),
    "coin_bar_gaps": (jobs.coin_bar_gaps_job, checks.COIN_BAR_GAPS_SQL),
    "open_bars_never_closed": (jobs.open_bars_never_closed_job, checks.OPEN_BARS_NEVER_CLOSED_SQL),
    "series_freshness": (jobs.series_freshness_job, checks.series_freshness_sql(jobs.AS_OF_MS)),
    "decode_kline_pages": (jobs.decode_kline_pages_job, klines.DECODE_KLINE_PAGES_SQL),
    "invalid_kline_pages": (jobs.invalid_kline_pages_job, klines.INVALID_KLINE_PAGES_SQL),
    "kline_history_range": (jobs.kline_history_range_job, klines.KLINE_HISTORY_RANGE_SQL),
    "decode_market_chart": (jobs.decode_market_chart_job, market_chart.DECODE_MARKET_CHART_SQL),
    "invalid_chart_payloads": (jobs.invalid_chart_payloads_job, market_chart.INVALID_CHART_PAYLOADS_SQL),
    "high_water_mark": (jobs.high_water_mark_job, load.HIGH_WATER_MARK_SQL),
    "load_summary": (jobs.load_summary_job, load.LOAD_SUMMARY_SQL),
    "crypto_incremental_load": (jobs.crypto_incremental_load_job, load.CRYPTO_INCREMENTAL_LOAD_SQL),
    "crypto_full_load": (jobs.crypto_full_load_job, load.CRYPTO_FULL_LOAD_SQL),
    "equity_daily_reload": (jobs.equity_daily_reload_job, equity.EQUITY_DAILY_RELOAD_SQL),
    "equity_hourly_reload": (jobs.equity_hourly_reload_job, equity.EQUITY_HOURLY_RELOAD_SQL),
    "market_chart_reload": (jobs.market_chart_reload_job, load.MARKET_CHART_RELOAD_SQL),
    "rebuild_marts": (jobs.rebuild_marts_job, marts.REBUILD_MARTS_SQL),
    "scheduled_refresh": (jobs.scheduled_refresh_job, refresh.SCHEDULED_REFRESH_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert compare(job(spark, folder), con, sql, places=None) == []


def test_stream_job_appends_what_the_batch_load_appends(spark, folder):
    streamed = jobs.crypto_stream_ingest_job(spark, folder).drop("load_datetime_est")
    batch = jobs.crypto_incremental_load_job(spark, folder).drop("load_datetime_est")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
