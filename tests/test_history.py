"""Versions, corrections, drawdowns and return quantiles, by hand and against all returns (bars invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import bar, coin_bars, kline, local_of_ms, page, pages
from tickwright import jobs, schemas
from tickwright.operators import history
from tickwright.operators.dedupe import dedupe_coin_bars
from tickwright.plans import load
from tickwright.plans.store import TableStore
from tickwright.sources.tables import read_source

H = 3_600_000
T0 = 1704067200000
AS_OF = dt.datetime(2024, 1, 10, 19, 0)


def test_versions_know_what_was_current(spark):
    times = [local_of_ms(T0 + h * H + 60_000) for h in (0, 2, 5, 9, 12)]
    values = [1, 2, 2, 3, 2]  # the first while the bar was open; the third row repeats the second
    bars = coin_bars(spark, [bar("V", "S", T0, 1, 9, 1, v, 5, loaded=t) for v, t in zip(values, times)] * 2)
    found = sorted((r.known_from_est, r.known_until_est, r.closed, r.close) for r in history.coin_bar_versions(bars).collect())
    assert found == [(times[0], times[1], False, 1.0), (times[1], times[3], True, 2.0), (times[3], times[4], True, 3.0), (times[4], None, True, 2.0)]


def test_drawdowns(spark):
    closes = {"A": [10, 8, 12, 12, 6, 9, 12, 11], "B": [1, 2, 3], "C": [4, 2, 3], "D": [0, 0, 5, 4]}
    bars = coin_bars(spark, [bar("V", s, T0 + i * H, 1, 99, 0, c, 1) for s, cs in closes.items() for i, c in enumerate(cs)])
    found = {r.symbol: (r.max_drawdown_pct, *((t - T0) // H if t else None for t in (r.peak_ms, r.trough_ms, r.recovered_ms)), r.last_drawdown_pct) for r in history.coin_drawdowns(dedupe_coin_bars(bars)).collect()}
    assert found == {"A": (-50.0, 3, 4, 6, -8.3333), "B": (0.0, 0, 0, 0, 0.0), "C": (-50.0, 0, 1, None, -25.0), "D": (-20.0, 2, 3, None, -20.0)}


def test_corrections_append_once_and_win(spark, run_dir):
    store = TableStore(spark, run_dir)
    early, late = local_of_ms(T0 + 2 * H), local_of_ms(T0 + 90 * H)
    store.seed("coin_bars", coin_bars(spark, [bar("V", "S", T0, 1, 2, 1, 1, 5, loaded=early), bar("V", "S", T0 + H, 1, 2, 1, 1, 5, loaded=late)]))
    landed = pages(spark, [page(1, "V", "S", T0 + 50 * H, [kline(T0 + i * H, 1, 2, 1, 1.5, 5) for i in range(3)])])
    assert [(r.open_ms, r.close) for r in load.correct(store, landed, AS_OF).collect()] == [(T0, 1.5)]
    assert load.correct(store, landed, AS_OF).count() == 0
    current = {r.open_ms: r.close for r in dedupe_coin_bars(store.read("coin_bars", schemas.COIN_BARS)).collect()}
    assert current == {T0: 1.5, T0 + H: 1.0}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quantiles_are_near_for_every_period(spark, data_root, name):
    folder = f"{data_root}/{name}"
    values = {}
    for r in dedupe_coin_bars(read_source(spark, folder, "coin_bars")).where("open <> 0").select("venue", "symbol", "open_time_est", "open", "close").collect():
        month = r.open_time_est.date().replace(day=1)
        for period in (("month", month), ("year", month.replace(month=1)), ("all", None)):
            values.setdefault((r.venue, r.symbol, *period), []).append((r.close - r.open) / r.open * 100)
    found = jobs.coin_return_quantiles_job(spark, folder).collect()
    assert len(found) == len(values)
    for r in found:
        own = values[r.venue, r.symbol, r.period, None if r.period == "all" else r.period_start]
        assert r.returns == len(own)
        shown = [r[c] for c in history.QUANTILES]
        assert shown == sorted(shown)
        for q, p in zip(shown, history.QUANTILES.values()):
            assert sum(v < q for v in own) <= (p + 0.005) * len(own) and sum(v <= q for v in own) >= (p - 0.005) * len(own)
