"""Decoding landed exchange pages and market-chart payloads, including bad ones."""

from __future__ import annotations

import datetime as dt
import json

from builders import kline, page, pages
from tickwright import schemas
from tickwright.sources import klines, market_chart

GOOD = [[1704067200000, "100.0", "104.0", "99.0", "102.0", "1.5", 1704070799999, "151.5", 10, "0.5", "50.5", "0"]]


def test_decode_one_bar(spark):
    df = pages(spark, [page(1, "V", "S", 1704070800000 + 5, GOOD)])
    rows = klines.decode_kline_pages(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["position"], r["open_ms"], r["close_ms"], r["trades"]) == (0, 1704067200000, 1704070799999, 10)
    assert r["open_time_est"] == dt.datetime(2023, 12, 31, 19, 0)
    assert r["close_time_est"] == dt.datetime(2023, 12, 31, 19, 59, 59, 999000)
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"], r["quote_volume"]) == (100, 104, 99, 102, 1.5, 151.5)
    assert (r["taker_buy_base"], r["taker_buy_quote"]) == (0.5, 50.5)


def test_invalid_pages_are_quarantined_not_decoded(spark):
    # Made-up bodies: an error answer, truncated text, a short row, a non-numeric value.
    bodies = {
        1: GOOD,
        2: "[]",
        3: '{"code":-1003,"msg":"Request weight over limit"}',
        4: '[[1704067200000,"100.0"',
        5: [[1704067200000, "100.0", "104.0"]],
        6: [kline(1704067200000, "abc", 1, 1, 1, 1)],
        7: [kline(1704067200000, 1, 1, 1, 1, 1)[:11] + [None]],
        8: "[1,2,3]",
    }
    df = pages(spark, [page(i, "V", "S", 1704070900000, b) for i, b in bodies.items()])
    decoded = klines.decode_kline_pages(df).collect()
    assert {r["page_id"] for r in decoded} == {1}
    invalid = {r["page_id"]: r for r in klines.invalid_kline_pages(df).collect()}
    assert set(invalid) == {3, 4, 5, 6, 7, 8}
    assert invalid[3]["error_code"] == -1003
    assert all(invalid[i]["error_code"] is None for i in (4, 5, 6, 7, 8))
    assert all(r["reason"] for r in invalid.values())


def test_history_range_keeps_latest_closed_bar(spark):
    t0 = 1704067200000
    first = [kline(t0, 1, 1, 1, 1, 1), kline(t0 + 3600000, 2, 2, 2, 2, 2)]
    retry = [kline(t0, 9, 9, 9, 9, 9)]
    df = pages(
        spark,
        [
            page(10, "V", "S", t0 + 3600000 + 10, first),  # second bar still open when fetched
            page(11, "V", "S", t0 + 3600000 + 10, retry),  # same fetch time, higher page id wins
        ],
    )
    got = klines.history_range(klines.decode_kline_pages(df), t0, t0 + 10 * 3600000).collect()
    assert [(r["open_ms"], r["open"]) for r in got] == [(t0, 9.0)]


def test_market_chart_aligns_on_timestamps(spark):
    body = {
        "prices": [[1704067200000, 100.0], [1704153600000, 110.0]],
        "market_caps": [[1704067200000, 2000.0]],
        "total_volumes": [[1704067200000, 30.0], [1704153600000, 40.0]],
    }
    rows = [
        (1, "coin", "usd", 1704200000000, json.dumps(body)),
        (2, "coin", "usd", 1704200000001, '{"status": {"error_code": 429, "error_message": "throttled"}}'),
    ]
    df = spark.createDataFrame(rows, schemas.CHART_PAYLOADS)
    got = [tuple(r) for r in market_chart.decode_market_chart(df).select("date_est", "price_usd", "market_cap_usd", "volume_usd").collect()]
    assert got == [(dt.date(2023, 12, 31), 100.0, 2000.0, 30.0)]
    bad = market_chart.invalid_chart_payloads(df).collect()
    assert [(r["fetch_id"], r["reason"]) for r in bad] == [(2, "error answer 429")]
    latest = market_chart.latest_valid_fetch(df).collect()
    assert [r["fetch_id"] for r in latest] == [1]


def test_market_chart_repeated_timestamps_multiply_and_nulls_stay(spark):
    body = {
        "prices": [[1, 1.0], [1, 2.0]],
        "market_caps": [[1, None]],
        "total_volumes": [[1, 5.0], [1, 6.0]],
    }
    df = spark.createDataFrame([(1, "c", "usd", 10, json.dumps(body))], schemas.CHART_PAYLOADS)
    got = market_chart.decode_market_chart(df).collect()
    assert len(got) == 4
    assert all(r["market_cap_usd"] is None for r in got)
