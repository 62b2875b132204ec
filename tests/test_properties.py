"""Properties of results and plans that hold on any data."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tickwright import jobs
from tickwright.operators import indicators, resample
from tickwright.operators.dedupe import dedupe_coin_bars
from tickwright.sources.equity import normalize_equity_daily
from tickwright.sources.tables import read_source


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_daily_volume_is_sum_of_hourly(spark, odd):
    canonical = dedupe_coin_bars(read_source(spark, odd, "coin_bars"))
    hourly = (
        canonical.groupBy("venue", "symbol", F.to_date("open_time_est").alias("date_est"))
        .agg(F.sum(F.col("volume").cast("decimal(38,10)")).cast("double").alias("v"))
    )
    daily = resample.daily_bars(canonical)
    diff = daily.join(hourly, ["venue", "symbol", "date_est"]).where(F.col("volume") != F.col("v"))
    assert diff.count() == 0


def test_weekly_volume_is_sum_of_days(spark, odd):
    bars = read_source(spark, odd, "coin_bars")
    daily = resample.coin_daily_bars(bars).withColumn("week_start", F.trunc("date_est", "week"))
    per_week = daily.groupBy("venue", "symbol", "week_start").agg(F.sum("volume").alias("v"))
    weekly = resample.coin_weekly_bars(bars)
    joined = weekly.join(per_week, ["venue", "symbol", "week_start"])
    assert joined.count() == weekly.count()
    assert joined.where(F.abs(F.col("volume") - F.col("v")) > 1e-6 * F.abs(F.col("v"))).count() == 0


def test_supply_never_falls(spark, sf001):
    cap = jobs.coin_market_cap_job(spark, sf001).select("date_est", "circulating_supply").distinct()
    values = [r["circulating_supply"] for r in cap.orderBy("date_est").collect()]
    assert values == sorted(values)


def test_many_series_equal_union_of_single_series(spark, odd):
    bars = read_source(spark, odd, "coin_bars")
    together = indicators.moving_average_200w(resample.coin_daily_bars(bars))
    series = [tuple(r) for r in bars.select("venue", "symbol").distinct().collect()]
    parts = None
    for venue, symbol in series:
        one = bars.where((F.col("venue") == venue) & (F.col("symbol") == symbol))
        part = indicators.moving_average_200w(resample.coin_daily_bars(one))
        parts = part if parts is None else parts.unionByName(part)
    assert together.exceptAll(parts).count() == 0 and parts.exceptAll(together).count() == 0


def test_results_ignore_partitioning(spark, odd):
    bars = read_source(spark, odd, "coin_bars")
    a = resample.coin_daily_bars(bars)
    b = resample.coin_daily_bars(bars.repartition(13, "open_ms"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for name in ("coin_200w_moving_average", "coin_equity_session", "coin_equity_hourly_floor", "decode_kline_pages", "load_summary", "decode_market_chart"):
        job = getattr(jobs, f"{name}_job")
        text = plan_text(job(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_moving_average_window_is_partitioned_by_series(spark, sf001):
    text = plan_text(jobs.coin_weekly_close_job(spark, sf001))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(normalize_equity_daily(read_source(spark, sf001, "equity_daily"), dt.datetime(2026, 3, 31, 19)))
    assert "PushedFilters: [IsNotNull(date_est), GreaterThanOrEqual(date_est,2017-01-01)]" in plan
    session = plan_text(jobs.coin_session_bars_job(spark, sf001))
    assert "taker_buy_base" not in session.split("ReadSchema:")[1].split("\n")[0]


def test_results_ignore_session_time_zone(spark, odd):
    def snapshot():
        return {
            name: sorted(tuple(r) for r in getattr(jobs, f"{name}_job")(spark, odd).collect())
            for name in ("coin_session_bars", "coin_daily_bars", "stage_equity_hourly", "decode_market_chart", "bar_time_checks")
        }

    base = snapshot()
    for zone in ("Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert snapshot() == base, zone
        finally:
            spark.conf.unset("spark.sql.session.timeZone")


def test_double_totals_agree_with_exact_ones(spark, odd):
    canonical = dedupe_coin_bars(read_source(spark, odd, "coin_bars"), resample.DAILY_COLUMNS)
    exact = resample.daily_bars(canonical).select("venue", "symbol", "date_est", F.col("volume").alias("a"))
    fast = resample.daily_bars(canonical, exact=False).select("venue", "symbol", "date_est", F.col("volume").alias("b"))
    joined = exact.join(fast, ["venue", "symbol", "date_est"])
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("a") - F.col("b")) > 1e-9 * F.abs(F.col("a")) + 1e-12).count() == 0


def test_close_only_jobs_read_only_what_they_need(spark, sf001):
    for name in ("coin_200w_moving_average", "coin_market_cap", "coin_weekly_close"):
        plan = plan_text(getattr(jobs, f"{name}_job")(spark, sf001))
        schema = plan.split("ReadSchema: ")[1].split("\n")[0]
        for unused in ("taker_buy_base", "taker_buy_quote", "quote_volume", "trades", "high", "low"):
            assert f"{unused}:" not in schema, (name, unused)


def test_load_skips_pages_before_marks_in_the_plan(spark, sf001):
    from tickwright.plans import load as load_plan

    stored = read_source(spark, sf001, "coin_bars")
    pages = read_source(spark, sf001, "kline_pages")
    plan = plan_text(load_plan.new_bars(stored, pages))
    assert "(fetched_ms" in plan and "mark" in plan
    assert "BroadcastHashJoin" in plan
