"""Hand-worked cases: daily bars, moving average, market cap and the three alignments."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import bar, coin_bars, ms_of_local
from tickwright import schemas
from tickwright.operators import align, indicators, resample, staging
from tickwright.operators.dedupe import dedupe_coin_bars

# Invented hourly bars: (local open time, open, high, low, close, volume, quote volume, trades).
HOURLY = [
    (dt.datetime(2024, 7, 3, 8), 100, 104, 99, 102, 1, 101, 10),
    (dt.datetime(2024, 7, 3, 9), 102, 106, 101, 105, 2, 207, 20),
    (dt.datetime(2024, 7, 3, 15), 105, 112, 103, 110, 3, 322, 30),
    (dt.datetime(2024, 7, 3, 16), 110, 120, 95, 108, 4, 436, 40),
    (dt.datetime(2024, 7, 4, 10), 108, 109, 100, 101, 5, 522, 50),
    (dt.datetime(2024, 7, 5, 20), 0, 99, 0, 98, 6, 294, 60),
    (dt.datetime(2024, 7, 7, 23), 98, 99, 89, 90, 7, 658, 70),
    (dt.datetime(2024, 7, 8, 0), 90, 121, 90, 120, 8, 840, 80),
]


@pytest.fixture(scope="module")
def hourly(spark):
    rows = [bar("V", "S", ms_of_local(t), o, h, lo, c, v, qv, n) for t, o, h, lo, c, v, qv, n in HOURLY]
    return dedupe_coin_bars(coin_bars(spark, rows))


@pytest.fixture(scope="module")
def daily(hourly):
    return resample.daily_bars(hourly)


@pytest.fixture(scope="module")
def equity_daily(spark):
    rows = [
        ("EQ", dt.date(2024, 7, 3), 50.0, 56.0, 49.0, 55.0, 1000, dt.datetime(2024, 7, 20)),
        ("EQ", dt.date(2024, 7, 5), 55.0, 55.0, 43.0, 44.0, 2000, dt.datetime(2024, 7, 20)),
        ("EQ", dt.date(2024, 7, 9), 44.0, 46.0, 44.0, 45.0, 3000, dt.datetime(2024, 7, 20)),
    ]
    return staging.stage_equity_daily(spark.createDataFrame(rows, schemas.EQUITY_DAILY))


@pytest.fixture(scope="module")
def equity_hourly(spark):
    rows = [
        ("EQ", dt.datetime(2024, 7, 3, 9, 30), 50.0, 52.0, 49.0, 51.0, 400, dt.datetime(2024, 7, 20)),
        ("EQ", dt.datetime(2024, 7, 3, 15, 0), 54.0, 56.0, 53.0, 55.0, 600, dt.datetime(2024, 7, 20)),
    ]
    return staging.stage_equity_hourly(spark.createDataFrame(rows, schemas.EQUITY_HOURLY))


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([(1, "EQ", "V", "S"), (2, "EQ", "V", "S")], schemas.COIN_EQUITY_PAIRS)


def by_date(df, *cols):
    return {r["date_est"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_bars(daily):
    got = by_date(daily, "open", "high", "low", "close", "volume", "quote_volume", "trades", "daily_return_pct")
    assert got == {
        dt.date(2024, 7, 3): (100, 120, 95, 108, 10, 1066, 100, 8.0),
        dt.date(2024, 7, 4): (108, 109, 100, 101, 5, 522, 50, -6.4815),
        dt.date(2024, 7, 5): (0, 99, 0, 98, 6, 294, 60, None),
        dt.date(2024, 7, 7): (98, 99, 89, 90, 7, 658, 70, -8.1633),
        dt.date(2024, 7, 8): (90, 121, 90, 120, 8, 840, 80, 33.3333),
    }
    assert {(r["year"], r["month"]) for r in daily.collect()} == {(2024, 7)}


def test_moving_average_and_market_cap(daily):
    ma = by_date(indicators.moving_average_200w(daily), "price", "wma_200", "weeks_in_window", "weekly_close", "price_to_200wma_ratio")
    assert ma == {
        dt.date(2024, 7, 3): (108, 90, 1, 90, 1.2),
        dt.date(2024, 7, 4): (101, 90, 1, 90, 1.1222),
        dt.date(2024, 7, 5): (98, 90, 1, 90, 1.0889),
        dt.date(2024, 7, 7): (90, 90, 1, 90, 1.0),
        dt.date(2024, 7, 8): (120, 105, 2, 120, 1.1429),
    }
    cap = by_date(indicators.market_cap(daily), "circulating_supply", "market_cap")
    assert cap == {
        dt.date(2024, 7, 3): (19531500, 2109402000),
        dt.date(2024, 7, 4): (19532400, 1972772400),
        dt.date(2024, 7, 5): (19533300, 1914263400),
        dt.date(2024, 7, 7): (19535100, 1758159000),
        dt.date(2024, 7, 8): (19536000, 2344320000),
    }


def test_daily_alignment(daily, equity_daily, pairs):
    got = by_date(align.coin_equity_daily(daily, equity_daily, pairs), "coin_daily_return_pct", "equity_daily_return_pct")
    assert got == {dt.date(2024, 7, 3): (8.0, 10.0), dt.date(2024, 7, 5): (None, -20.0)}


def test_hourly_alignment_exact_and_floored(hourly, equity_hourly, pairs):
    staged = staging.with_calendar(hourly)
    exact = align.coin_equity_hourly(staged, equity_hourly, pairs).collect()
    assert [r["open_time_est"] for r in exact] == [dt.datetime(2024, 7, 3, 15)]
    floored = align.coin_equity_hourly(staged, equity_hourly, pairs, align="hour").collect()
    assert sorted(r["open_time_est"] for r in floored) == [dt.datetime(2024, 7, 3, 9), dt.datetime(2024, 7, 3, 15)]
    nine = [r for r in floored if r["open_time_est"].hour == 9][0]
    assert (nine["coin_open"], nine["equity_open"]) == (102.0, 50.0)


def test_session_alignment(hourly, equity_daily, pairs):
    rows = align.coin_equity_session(hourly, equity_daily, pairs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["date_est"] == dt.date(2024, 7, 3)
    assert (r["coin_open"], r["coin_high"], r["coin_low"], r["coin_close"], r["coin_volume"]) == (102, 112, 101, 110, 5)
    assert (r["coin_return_pct"], r["equity_return_pct"]) == (7.8431, 10.0)


def test_full_frame_of_205_weeks(spark):
    monday = dt.date(2020, 1, 6)
    rows = [("V", "S", monday + dt.timedelta(weeks=i), float(i + 1)) for i in range(205)]
    daily = spark.createDataFrame(rows, "venue string, symbol string, date_est date, close double")
    weeks = {r["week_start"]: r for r in indicators.weekly_close(daily).collect()}
    def at(n):
        return weeks[monday + dt.timedelta(weeks=n - 1)]

    assert (at(200)["wma_200"], at(201)["wma_200"], at(205)["wma_200"]) == (100.5, 101.5, 105.5)
    assert {at(n)["weeks_in_window"] for n in (200, 201, 205)} == {200}
    assert at(1)["weeks_in_window"] == 1


def test_weekly_bars_volume_adds_up(hourly, daily):
    weekly = {r["week_start"]: r["volume"] for r in resample.weekly_bars(hourly).collect()}
    assert weekly == {dt.date(2024, 7, 1): 28.0, dt.date(2024, 7, 8): 8.0}


def test_gaps_between_bars(spark):
    from tickwright.operators.checks import coin_bar_gaps

    t0 = ms_of_local(dt.datetime(2024, 7, 3, 0))
    hour = 3_600_000
    opens = [t0, t0 + hour, t0 + 4 * hour, t0 + 5 * hour, t0 + 30 * hour]
    rows = [bar("V", "S", t, 1, 1, 1, 1, 1) for t in opens] + [bar("V", "S", t0 + hour, 1, 1, 1, 1, 1)]
    gaps = coin_bar_gaps(dedupe_coin_bars(coin_bars(spark, rows), ())).orderBy("before_open_ms").collect()
    assert [(g["first_missing_ms"], g["last_missing_ms"], g["missing_hours"]) for g in gaps] == [
        (t0 + 2 * hour, t0 + 3 * hour, 2),
        (t0 + 6 * hour, t0 + 29 * hour, 24),
    ]
    assert gaps[0]["first_missing_est"] == dt.datetime(2024, 7, 3, 2)


def test_open_bars_never_closed_and_freshness(spark):
    from tickwright.operators.checks import open_bars_never_closed, series_freshness

    t0 = ms_of_local(dt.datetime(2024, 7, 3, 18))
    hour = 3_600_000
    early = dt.datetime(2024, 7, 3, 18, 0, 30)  # stored 30 s after the bar opened
    rows = [
        bar("V", "S", t0, 1, 1, 1, 1, 1, loaded=early),
        bar("V", "S", t0, 1, 2, 1, 2, 5),  # the closed row stored later
        bar("V", "S", t0 + hour, 1, 1, 1, 1, 1, loaded=dt.datetime(2024, 7, 3, 19, 0, 30)),
    ]
    never = open_bars_never_closed(coin_bars(spark, rows)).collect()
    assert [(r["open_ms"], r["stored_rows"]) for r in never] == [(t0 + hour, 1)]
    fresh = series_freshness(dedupe_coin_bars(coin_bars(spark, rows), ()), t0 + 10 * hour).collect()
    assert [(r["bars"], r["last_open_ms"], r["hours_behind"]) for r in fresh] == [(1, t0, 9)]


def test_local_cursor_mismatches_brute_force(spark):
    from zoneinfo import ZoneInfo

    from tickwright.operators.checks import local_cursor_mismatches

    hour = 3_600_000
    start = 1730599200000  # 2024-11-02 22:00 New York, three hours before clocks fall back
    stored = dt.datetime(2024, 11, 10)
    rows = [bar("V", "S", start + i * hour, 1, 1, 1, 1, 1, loaded=stored) for i in range(12)]
    canonical = dedupe_coin_bars(coin_bars(spark, rows))
    got = sorted((r["open_ms"], r["difference_ms"]) for r in local_cursor_mismatches(canonical).collect())
    ny = ZoneInfo("America/New_York")
    expected = []
    for r in canonical.collect():
        back = int(r["open_time_est"].replace(tzinfo=ny, fold=0).timestamp() * 1000)
        if back != r["open_ms"]:
            expected.append((r["open_ms"], back - r["open_ms"]))
    assert got == sorted(expected) == [(1730613600000, -hour)]
