"""Incremental and full loads, reloads and the refusal of empty replacements."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from builders import bar, coin_bars, kline, local_of_ms, page, pages
from tickwright import schemas
from tickwright.plans import load
from tickwright.plans.store import EmptyReplacementError, TableStore

AS_OF = dt.datetime(2024, 1, 10, 19, 0)
H = 3_600_000
T0 = 1704067200000  # 2024-01-01 00:00 UTC


def hours(n, start=T0):
    """Klines whose values depend only on the open time, as a re-fetch returns them."""
    out = []
    for i in range(n):
        k = (start - T0) // H + i
        out.append(kline(start + i * H, 1 + k, 2 + k, 0.5 + k, 1.5 + k, 10 + k))
    return out


@pytest.fixture
def store(spark, run_dir):
    return TableStore(spark, run_dir)


def test_high_water_mark_defaults_and_marks(spark):
    stored = coin_bars(spark, [bar("V", "S", T0, 1, 1, 1, 1, 1), bar("V", "S", T0 + H, 1, 1, 1, 1, 1)])
    pg = pages(spark, [page(1, "V", "S", T0, "[]"), page(2, "W", "S", T0, "[]")])
    got = {(r["venue"], r["symbol"]): (r["next_cursor_ms"], r["full_load"]) for r in load.high_water_mark(stored, pg).collect()}
    assert got == {("V", "S"): (T0 + 2 * H, False), ("W", "S"): (load.HISTORY_START_MS, True)}


def test_incremental_load_appends_closed_new_bars_once(spark, store):
    store.seed("coin_bars", coin_bars(spark, [bar("V", "S", T0, 1, 1, 1, 1, 1)]))
    fetched = T0 + 3 * H + 10  # the fourth bar is still open
    pg = pages(spark, [page(1, "V", "S", fetched, hours(4)), page(2, "N", "X", fetched, hours(2)), page(3, "V", "S", fetched, '{"code":-1}')])
    appended = load.incremental_load(store, pg, AS_OF).collect()
    assert sorted((r["venue"], r["open_ms"]) for r in appended) == [("N", T0), ("N", T0 + H), ("V", T0 + H), ("V", T0 + 2 * H)]
    assert {r["load_datetime_est"] for r in appended} == {AS_OF}
    assert store.read("coin_bars", schemas.COIN_BARS).count() == 5
    quarantined = store.read("coin_bars_quarantine", schemas.KLINE_QUARANTINE).collect()
    assert [(r["page_id"], r["error_code"]) for r in quarantined] == [(3, -1)]  # kept for re-fetch
    again = load.incremental_load(store, pg, AS_OF)
    assert again.count() == 0
    assert store.read("coin_bars", schemas.COIN_BARS).count() == 5


def test_two_incremental_loads_equal_one_full_load(spark, run_dir):
    early = pages(spark, [page(1, "V", "S", T0 + 5 * H, hours(5))])
    late = pages(spark, [page(1, "V", "S", T0 + 5 * H, hours(5)), page(2, "V", "S", T0 + 9 * H, hours(6, T0 + 3 * H))])
    stepwise = TableStore(spark, run_dir + "/a")
    load.incremental_load(stepwise, early, AS_OF)
    load.incremental_load(stepwise, late, AS_OF)
    once = TableStore(spark, run_dir + "/b")
    load.full_load(once, late, AS_OF)
    cols = ["venue", "symbol", "open_ms", "close"]
    a = sorted(tuple(r) for r in stepwise.read("coin_bars", schemas.COIN_BARS).select(*cols).collect())
    b = sorted(tuple(r) for r in once.read("coin_bars", schemas.COIN_BARS).select(*cols).collect())
    assert a == b and len(a) == 9


def test_full_load_refuses_empty_and_keeps_table(spark, store):
    load.full_load(store, pages(spark, [page(1, "V", "S", T0 + 3 * H, hours(2))]), AS_OF)
    with pytest.raises(EmptyReplacementError):
        load.full_load(store, pages(spark, [page(2, "V", "S", T0, "[]")]), AS_OF)
    assert store.read("coin_bars", schemas.COIN_BARS).count() == 2


def test_equity_reload_refuses_empty(spark, store):
    export = spark.createDataFrame(
        [("EQ", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100.9), ("EQ", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100.9), ("EQ", dt.date(2016, 12, 30), 1.0, 1.0, 1.0, 1.0, 5.0)],
        schemas.EQUITY_DAILY_EXPORT,
    )
    rows = load.reload_equity_daily(store, export, AS_OF).collect()
    assert [(r["date_est"], r["volume"]) for r in rows] == [(dt.date(2024, 1, 2), 100)]
    with pytest.raises(EmptyReplacementError):
        load.reload_equity_daily(store, export.where("date_est < '2017-01-01'"), AS_OF)
    assert store.read("equity_daily", schemas.EQUITY_DAILY).count() == 1


def test_equity_hourly_lookback_and_local_time(spark, store):
    export = spark.createDataFrame(
        [
            ("EQ", dt.datetime(2024, 7, 3, 13, 30, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 10.0),
            ("EQ", dt.datetime(2022, 7, 3, 13, 30, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 10.0),
        ],
        schemas.EQUITY_HOURLY_EXPORT,
    )
    rows = load.reload_equity_hourly(store, export, dt.datetime(2024, 7, 10, 19)).collect()
    assert [r["open_time_est"] for r in rows] == [dt.datetime(2024, 7, 3, 9, 30)]


def test_missing_target_is_a_full_load_but_broken_one_fails(spark, store, tmp_path):
    assert store.read("never_written", schemas.COIN_BARS).count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        TableStore(spark, str(tmp_path)).read("broken", schemas.COIN_BARS).count()


def test_conform_binds_by_name_and_fills_missing(spark):
    df = spark.createDataFrame([(2.0, "S", "V")], "close double, symbol string, venue string")
    out = schemas.conform(df, schemas.COIN_BARS)
    assert out.schema == schemas.COIN_BARS
    r = out.first()
    assert (r["venue"], r["symbol"], r["close"], r["open"]) == ("V", "S", 2.0, None)


def test_empty_target_loads_from_history_start_and_nothing_new_writes_nothing(spark, store):
    assert load.incremental_load(store, pages(spark, [page(3, "V", "S", T0, "[]")]), AS_OF).count() == 0
    assert not store.has("coin_bars")
    first = pages(spark, [page(1, "V", "S", T0 + 3 * H, hours(3))])
    assert load.incremental_load(store, first, AS_OF).count() == 3
    later = pages(spark, [page(2, "V", "S", T0 + 5 * H, hours(5))])
    assert sorted(r["open_ms"] for r in load.incremental_load(store, later, AS_OF).collect()) == [T0 + 3 * H, T0 + 4 * H]
    assert store.read("coin_bars", schemas.COIN_BARS).count() == 5


def test_one_bad_page_is_quarantined_once_and_stops_no_load(spark, store):
    good = hours(1)[0]
    wrong = {10: "[null]", 11: json.dumps([good, None]), 12: "[] xyz", 13: json.dumps([[*good[:1], "NaN", *good[2:]]])}
    wrong |= {14: json.dumps([[*good[:8], "1e30", *good[9:]]]), 15: json.dumps([[*good[:1], "3d", *good[2:]]]), 16: "[],[]", 17: "[]]"}
    landed = pages(spark, [page(i, "BAD", "S", T0 + 9 * H, body) for i, body in wrong.items()] + [page(1, "V", "S", T0 + 3 * H, hours(3)), page(18, "V", "S", T0 - 9 * H, "[null]")])
    assert {r["venue"] for r in load.incremental_load(store, landed, AS_OF).collect()} == {"V"}
    assert load.incremental_load(store, landed, AS_OF).count() == 0
    listed = sorted(r["page_id"] for r in store.read("coin_bars_quarantine", schemas.KLINE_QUARANTINE).collect())
    assert listed == [*wrong, 18]


def test_interrupted_append_leaves_no_rows(spark, store):
    first = pages(spark, [page(1, "V", "S", T0 + 3 * H, hours(3))])
    load.incremental_load(store, first, AS_OF)
    rows = store.read("coin_bars", schemas.COIN_BARS)
    rows.write.parquet(f"{store.path('coin_bars')}/_temporary/0")  # as if the process had ended before its files were committed
    later = pages(spark, [page(2, "V", "S", T0 + 5 * H, hours(5))])
    load.incremental_load(store, later, AS_OF)
    assert sorted(r["open_ms"] for r in store.read("coin_bars", schemas.COIN_BARS).collect()) == [T0 + i * H for i in range(5)]


def test_attached_rows_are_read_in_place(spark, store):
    store.attach("coin_bars", coin_bars(spark, [bar("V", "S", T0, 1, 1, 1, 1, 1)]))
    added = load.incremental_load(store, pages(spark, [page(1, "V", "S", T0 + 3 * H, hours(3))]), AS_OF)
    assert added.count() == 2 and store.read("coin_bars", schemas.COIN_BARS).count() == 3


def test_backfill_appends_what_is_lacking_before_the_mark(spark, store):
    while_open = bar("V", "S", T0 + H, 9, 9, 9, 9, 9, loaded=local_of_ms(T0 + H + 60_000))
    store.seed("coin_bars", coin_bars(spark, [while_open, bar("V", "S", T0 + 3 * H, 1, 1, 1, 1, 1)]))
    landed = pages(spark, [page(1, "V", "S", T0 + 6 * H, hours(6)), page(2, "NEW", "S", T0 + 6 * H, hours(6))])
    assert sorted(r["open_ms"] for r in load.backfill(store, landed, AS_OF).collect()) == [T0, T0 + H, T0 + 2 * H]
    assert load.backfill(store, landed, AS_OF).count() == 0


def test_refresh_stops_at_first_failing_step_and_keeps_earlier_writes(spark, store, sf001):
    from tickwright.plans.refresh import scheduled_refresh
    from tickwright.sources.tables import read_source

    store.seed("coin_bars", read_source(spark, sf001, "coin_bars"))
    before = store.read("coin_bars", schemas.COIN_BARS).count()
    empty_daily = read_source(spark, sf001, "equity_daily").where("false")
    with pytest.raises(EmptyReplacementError):
        scheduled_refresh(
            store,
            read_source(spark, sf001, "kline_pages"),
            empty_daily,
            read_source(spark, sf001, "equity_hourly"),
            read_source(spark, sf001, "coin_equity_pairs"),
            dt.datetime(2026, 3, 31, 19),
        )
    assert store.read("coin_bars", schemas.COIN_BARS).count() > before
    assert store.read("equity_hourly", schemas.EQUITY_HOURLY).count() == 0
