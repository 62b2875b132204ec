"""Round trips: random bars and chart points encoded as landed JSON, then decoded."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import page, pages
from tickwright import schemas
from tickwright.sources import klines, market_chart

H = 3_600_000
T0 = 1704067200000

prices = st.floats(min_value=0.001, max_value=40_000, allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=0, max_value=10**6)


@st.composite
def bar_pages(draw):
    n = draw(st.integers(min_value=0, max_value=30))
    start = T0 + draw(st.integers(min_value=0, max_value=1000)) * H
    bars = []
    for i in range(n):
        values = [draw(prices) for _ in range(8)]
        trades = draw(counts)
        quoted = draw(st.lists(st.booleans(), min_size=12, max_size=12))
        raw = [start + i * H, *values[:5], start + i * H + H - 1, values[5], trades, values[6], values[7], 0]
        bars.append([json.dumps(str(v)) if q else json.dumps(v) for v, q in zip(raw, quoted)])
        bars[-1] = (raw, "[" + ",".join(bars[-1]) + "]")
    return bars


@settings(max_examples=15, deadline=None)
@given(bar_pages())
def test_kline_pages_round_trip(spark, bars):
    body = "[" + ",".join(text for _, text in bars) + "]"
    df = pages(spark, [page(1, "V", "S", T0 + 10**6 * H, body)])
    got = klines.decode_kline_pages(df).orderBy("position").collect()
    assert len(got) == len(bars)
    names = ["open_ms", "open", "high", "low", "close", "volume", "close_ms", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote"]
    for row, (raw, _) in zip(got, bars):
        assert [row[n] for n in names] == raw[:11]
    assert klines.invalid_kline_pages(df).count() == 0


points = st.lists(
    st.tuples(st.integers(min_value=0, max_value=50), st.one_of(st.none(), st.floats(min_value=0, max_value=1e12, allow_nan=False))),
    max_size=20,
)


@settings(max_examples=15, deadline=None)
@given(points, points, points)
def test_market_chart_round_trip_aligns_like_a_join(spark, p, m, v):
    def as_list(pts):
        return [[T0 + day * 86_400_000, val] for day, val in pts]

    body = json.dumps({"prices": as_list(p), "market_caps": as_list(m), "total_volumes": as_list(v)})
    df = spark.createDataFrame([(1, "coin", "usd", T0, body)], schemas.CHART_PAYLOADS)
    columns = ("ts_ms", "price_usd", "market_cap_usd", "volume_usd")
    got = [tuple(r) for r in market_chart.decode_market_chart(df).select(*columns).collect()]
    expected = [
        (T0 + a * 86_400_000, pa, mb, vc)
        for a, pa in p
        for b, mb in m
        for c, vc in v
        if a == b == c
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
