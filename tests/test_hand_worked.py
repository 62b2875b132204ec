"""Results worked out by hand for small invented tables."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from builders import LOADED, bar, coin_bars, kline, local_of_ms, page, pages
from test_properties import plan_text
from tickwright import session
from tickwright.operators import checks, indicators, resample
from tickwright.operators.dedupe import CLOSE_COLUMNS, TIME_COLUMNS, dedupe_coin_bars
from tickwright.plans import load
from tickwright.plans.store import EmptyReplacementError, TableStore
from tickwright.schemas import CHART_PAYLOADS
from tickwright.sources import klines, market_chart

H = 3_600_000
T0 = 1704067200000  # 2024-01-01 00:00 UTC
LATER = LOADED + dt.timedelta(days=1)


def test_the_row_stored_last_then_the_greatest_volume_counts(spark):
    bars = coin_bars(spark, [
        bar("V", "S", T0, 1, 1, 1, 1, 90),
        bar("V", "S", T0, 2, 2, 2, 2, 5, loaded=LATER),
        bar("V", "S", T0, 3, 3, 3, 3, 7, loaded=LATER),
        bar("V", "S", T0, 4, 4, 4, 4, 99, loaded=local_of_ms(T0 + 60_000)),
        bar("V", "S", T0 + H, 5, 5, 5, 5, 1, loaded=local_of_ms(T0 + H)),
    ])
    assert [(r.open_ms, r.close, r.volume) for r in dedupe_coin_bars(bars).collect()] == [(T0, 3.0, 7.0)]


def test_every_column_set_chooses_the_same_row_of_a_tie(spark):
    bars = coin_bars(spark, [bar("V", "S", T0, 9, 9, 1, 1, 5), bar("V", "S", T0, 1, 9, 1, 2, 5)])
    closes = {r.close for columns in (None, CLOSE_COLUMNS) for r in dedupe_coin_bars(bars, columns).collect()}
    day = resample.coin_daily_bars(bars).first()
    week = indicators.moving_average_200w(indicators.closes_from_bars(bars)).first()
    assert closes == {2.0} and day["close"] == 2.0 and week["price"] == 2.0


def test_repeated_autumn_hour_is_found(spark):
    first = 1699160400000  # 2023-11-05 01:00 New York, daylight saving; the next hour is 01:00 again
    bars = coin_bars(spark, [bar("V", "S", first + i * H, 1, 1, 1, 1, 1) for i in range(-1, 3)])
    found = checks.repeated_local_hours(dedupe_coin_bars(bars, TIME_COLUMNS)).collect()
    assert [(r.open_time_est, r.bars, r.first_open_ms, r.last_open_ms) for r in found] == [(dt.datetime(2023, 11, 5, 1), 2, first, first + H)]


def test_bars_with_wrong_times_are_found(spark):
    good = bar("V", "S", T0, 1, 1, 1, 1, 1)
    long = bar("V", "S", T0 + H, 1, 1, 1, 1, 1, close_ms=T0 + 3 * H)
    moved = list(bar("V", "S", T0 + 5 * H, 1, 1, 1, 1, 1))
    moved[4] += dt.timedelta(hours=1)
    found = checks.bar_time_checks(coin_bars(spark, [good, long, tuple(moved)])).collect()
    assert sorted(r.open_ms for r in found) == [T0 + H, T0 + 5 * H]


def test_gap_of_an_hour_and_a_half_misses_no_whole_hour(spark):
    bars = coin_bars(spark, [bar("V", "S", T0 + int(at * H), 1, 1, 1, 1, 1) for at in (0, 1.5, 4)])
    found = checks.coin_bar_gaps(dedupe_coin_bars(bars, ())).collect()
    assert [(r.first_missing_ms, r.last_missing_ms, r.missing_hours) for r in found] == [(T0 + int(2.5 * H), T0 + int(2.5 * H), 1)]


def test_load_summary(spark):
    stored = coin_bars(spark, [bar("V", "S", T0 + i * H, 1, 1, 1, 1, 1) for i in range(2)])
    landed = pages(spark, [page(1, s, "S", T0 + 9 * H, [kline(T0 + i * H, 1, 1, 1, 1, 1) for i in range(4)]) for s in ("V", "NEW")])
    rows = load.load_summary(stored, load.new_bars(stored, landed)).collect()
    at = lambda i: local_of_ms(T0 + i * H)
    assert sorted(tuple(r) for r in rows) == [("NEW", "S", 4, at(0), at(3), 4), ("V", "S", 2, at(2), at(3), 4)]


def test_market_chart_reload_refuses_an_empty_result(spark, run_dir):
    store = TableStore(spark, run_dir)
    body = '{"prices":[[1704067200000,1.5]],"market_caps":[[1704067200000,9]],"total_volumes":[[1704067200000,null]]}'
    rows = [(1, "a", "usd", T0, body), (2, "a", "usd", T0 + 1, body + " more")]
    kept = load.reload_market_chart(store, spark.createDataFrame(rows, CHART_PAYLOADS)).collect()
    assert [(r.coin_id, r.price_usd, r.market_cap_usd, r.volume_usd) for r in kept] == [("a", 1.5, 9.0, None)]
    with pytest.raises(EmptyReplacementError):
        load.reload_market_chart(store, spark.createDataFrame(rows[1:], CHART_PAYLOADS))
    assert len(TableStore(spark, run_dir).read("daily_market_cap", load.DAILY_MARKET_CAP).collect()) == 1


def test_each_body_is_parsed_once(spark):
    landed = pages(spark, [page(1, "V", "S", T0, "[]")])
    payloads = spark.createDataFrame([(1, "a", "usd", T0, "{}")], CHART_PAYLOADS)
    for df in (klines.decode_kline_pages(landed), klines.invalid_kline_pages(landed), market_chart.decode_market_chart(payloads), market_chart.invalid_chart_payloads(payloads)):
        assert plan_text(df).split("Initial Plan")[0].count("from_json") == 1


def test_work_folder_is_never_guessed(spark):
    assert session.work_root(spark)
    without = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="checkpoint folder"):
        session.work_root(without)
