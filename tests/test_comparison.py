"""Comparisons of coins with equities and of modelled with reported caps, against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from tickwright import jobs
from tickwright.operators import comparison, matching
from tickwright.operators.dedupe import SPAN_COLUMNS, dedupe_coin_bars
from tickwright.sources.tables import read_source


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows_equal(found, expected, keys, tolerance):
    """Equal keys, and equal numbers to within the tolerance (rounding, or the order of a sum)."""
    left, right = ({r[:keys]: r[keys:] for r in rows} for rows in (found, expected))
    assert len(left) == len(found) and left.keys() == right.keys()
    for key, values in left.items():
        assert values == pytest.approx(right[key], abs=tolerance), key


def views(con, **frames):
    for name, df in frames.items():
        con.register(name, df.toArrow())


def test_beta_matches_sql(spark, folder):
    con = duckdb.connect()
    views(con, coin_equity_session=jobs.coin_equity_session_job(spark, folder))
    found = [tuple(r) for r in jobs.coin_equity_beta_job(spark, folder).collect()]
    rows_equal(found, con.sql(comparison.COIN_EQUITY_BETA_SQL).fetchall(), 4, 1e-6)


def test_beta_of_equal_returns(spark):
    """Returns invented for the test: on the first days those of one side, or of both, do not change."""
    returns = {"A": [(1.0, 0.0), (2.0, 0.0), (3.0, 2.0)], "B": [(0.0, 1.0), (0.0, 2.0), (1.0, 4.0)], "C": [(0.5, 0.5), (0.5, 0.5), (None, 0.5)]}
    rows = [(ticker, "V", "S", dt.date(2024, 1, 2 + day), *pair) for ticker, pairs in returns.items() for day, pair in enumerate(pairs)]
    sessions = spark.createDataFrame(rows, "ticker string, venue string, symbol string, date_est date, equity_return_pct double, coin_return_pct double")
    found = {(r.ticker, r.date_est.day - 1): (r.days_in_window, r.correlation, r.beta) for r in comparison.coin_equity_beta(sessions).collect()}
    assert found.pop(("A", 3)) == pytest.approx((3, 0.75**0.5, 0.75))
    assert found.pop(("B", 3)) == pytest.approx((3, 5 / 28**0.5, 5 / 14))
    assert found == {("A", 1): (1, None, None), ("A", 2): (2, None, None), ("B", 1): (1, None, None), ("B", 2): (2, None, 0.0), ("C", 1): (1, None, None), ("C", 2): (2, None, None), ("C", 3): (2, None, None)}


def test_session_split_matches_sql(spark, folder):
    con = duckdb.connect()
    names = ("coin_equity_pairs", "equity_calendar")
    views(con, canonical=dedupe_coin_bars(read_source(spark, folder, "coin_bars"), SPAN_COLUMNS), stage_equity_daily=jobs.stage_equity_daily_job(spark, folder), **{n: read_source(spark, folder, n) for n in names})
    found = [tuple(r) for r in jobs.coin_equity_session_split_job(spark, folder).collect()]
    assert found
    rows_equal(found, con.sql(comparison.SESSION_SPLIT_SQL).fetchall(), 4, 5.1e-5)


def test_market_caps_side_by_side(spark):
    day = dt.date(2024, 1, 2)
    modelled = spark.createDataFrame([("V", "A-USD", day, 10.0), ("V", "A-EUR", day, 9.0), ("W", "A-USD", day, 8.0)], "venue string, symbol string, date_est date, market_cap double")
    reported = spark.createDataFrame([("a", day, 1, 4.0), ("a", day, 2, None), ("a", day, 2, 5.0), ("b", day, 1, 0.0)], "coin_id string, date_est date, ts_ms long, market_cap_usd double")
    ids = spark.createDataFrame([(1, "V", "A-USD", "a"), (2, "V", "A-USD", "a"), (3, "V", "A-USD", "b"), (4, "V", "A-EUR", "a"), (5, "W", "A-USD", None)], "map_id long, venue string, symbol string, coin_id string")
    found = sorted(tuple(r) for r in comparison.market_cap_comparison(modelled, reported, ids).collect())
    assert found == [("V", "A-USD", "a", day, 10.0, 5.0, 2.0), ("V", "A-USD", "b", day, 10.0, 0.0, None)]


def test_warehouse_setup_reports_each_table(spark, folder):
    first, again = (jobs.warehouse_setup_job(spark, folder, "market_setup_test").collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    sizes = {r.table_name: r.table_rows for r in first}
    assert {name: spark.table(f"market_setup_test.{name}").count() for name in sizes} == sizes
    assert [r.column_name for r in sorted(first, key=lambda r: r.position) if r.table_name == "coin_bars"][:3] == ["venue", "symbol", "open_ms"]
    assert {(r.data_type) for r in first if r.column_name == "load_datetime_est"} == {"timestamp_ntz"}
    spark.sql("DROP DATABASE market_setup_test CASCADE")


@pytest.mark.parametrize("block", [2, 512])
def test_matches_equal_sql(spark, folder, block):
    """Also with more blocks than one on each side."""
    con = duckdb.connect()
    frames = {"coin_session_bars": jobs.coin_session_bars_job(spark, folder), "stage_equity_daily": jobs.stage_equity_daily_job(spark, folder)}
    views(con, **frames)
    found = sorted(tuple(r) for r in matching.equity_coin_matches(*frames.values(), block=block).collect())
    expected = sorted(con.sql(matching.EQUITY_COIN_MATCHES_SQL).fetchall())
    assert found and [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected], abs=1.1e-6)


def test_matches_leave_out_constant_and_short_series():
    """Returns invented for the test: one pair is constant on the shared days only."""
    days = np.arange(100)
    wave = np.sin(days) * 3
    jump = np.where(days < 70, 0.1, 50.0)
    coins = [(days, wave), (days, -wave), (days, jump), (days[:40], wave[:40]), (days, np.full(100, 0.3))]
    shared, r = matching.correlations([(days[:70], wave[:70] * 2 + 1)], coins, 60)
    assert shared.tolist() == [[70, 70, 70, 40, 70]]
    assert r[0, :2].tolist() == [1.0, -1.0] and np.isnan(r[0, 2:]).all()


def test_matches_of_empty_tables(spark, data_root):
    frames = (job(spark, f"{data_root}/sf0.001").limit(0) for job in (jobs.coin_session_bars_job, jobs.stage_equity_daily_job))
    assert matching.equity_coin_matches(*frames).collect() == []
