"""Equity exports in CSV, local-time cursors and catalog publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import bar, coin_bars
from tickwright import schemas
from tickwright.functions.timeconv import epoch_ms_from_local, local_from_epoch_ms
from tickwright.plans.store import TableStore
from tickwright.sources.equity import normalize_equity_daily, normalize_equity_hourly, read_daily_export_csv, read_hourly_export_csv


def test_daily_csv_headers_in_any_case_and_order(spark, tmp_path):
    # An invented export with mixed-case, reordered headers.
    path = tmp_path / "daily.csv"
    path.write_text("Volume,CLOSE,Date,open,High,Low\n1000.7,55,2024-07-03,50,56,49\n")
    df = read_daily_export_csv(spark, str(path), ticker="EQ")
    rows = normalize_equity_daily(df, dt.datetime(2024, 7, 10, 19)).collect()
    assert [(r["ticker"], r["date_est"], r["open"], r["close"], r["volume"]) for r in rows] == [
        ("EQ", dt.date(2024, 7, 3), 50.0, 55.0, 1000)
    ]


def test_hourly_csv_two_level_headers_and_zone(spark, tmp_path):
    # An invented export whose headers carry a second level.
    path = tmp_path / "hourly.csv"
    path.write_text(
        "\"('Datetime', '')\",\"('Open', 'EQ')\",\"('High', 'EQ')\",\"('Low', 'EQ')\",\"('Close', 'EQ')\",\"('Volume', 'EQ')\"\n"
        "2024-07-03T13:30:00Z,50,52,49,51,400\n"
    )
    df = read_hourly_export_csv(spark, str(path), ticker="EQ")
    rows = normalize_equity_hourly(df, dt.datetime(2024, 7, 10, 19)).collect()
    assert [(r["open_time_est"], r["open"], r["volume"]) for r in rows] == [(dt.datetime(2024, 7, 3, 9, 30), 50.0, 400)]


def test_local_time_cursor_round_trip(spark):
    df = spark.createDataFrame([(1704070799999,), (1710054000000,), (1720013400000,)], "ms long")
    back = df.select("ms", epoch_ms_from_local(local_from_epoch_ms("ms")).alias("again")).collect()
    assert all(r["ms"] == r["again"] for r in back)
    nxt = spark.range(1).select((epoch_ms_from_local(F.lit(dt.datetime(2023, 12, 31, 19, 59, 59, 999000)).cast("timestamp_ntz")) + 1).alias("c"))
    assert nxt.first()["c"] == 1704070800000


def test_publish_table_in_catalog(spark, run_dir):
    store = TableStore(spark, run_dir)
    store.seed("coin_bars", coin_bars(spark, [bar("V", "S", 1704067200000, 1, 2, 0.5, 1.5, 3)]))
    name = store.publish_table("coin_bars", "market_test")
    assert spark.table(name).count() == 1
    assert spark.table(name).schema == schemas.COIN_BARS


def test_rebuild_marts_registers_tables(spark, run_dir, sf001):
    from tickwright.plans import marts
    from tickwright.sources.equity import normalize_equity_daily, normalize_equity_hourly
    from tickwright.sources.tables import read_source

    as_of = dt.datetime(2026, 3, 31, 19)
    store = TableStore(spark, run_dir)
    models = marts.rebuild_marts(
        store,
        read_source(spark, sf001, "coin_bars"),
        normalize_equity_daily(read_source(spark, sf001, "equity_daily"), as_of),
        normalize_equity_hourly(read_source(spark, sf001, "equity_hourly"), as_of),
        read_source(spark, sf001, "coin_equity_pairs"),
        database="marts_test",
    )
    assert spark.table("marts_test.coin_daily_bars").count() == models["coin_daily_bars"].count()
    assert spark.table("stage_coin_bars").count() == models["stage_coin_bars"].count()
    per_file = (
        spark.table("marts_test.coin_daily_bars")
        .withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.min(F.struct("venue", "symbol", "date_est")).alias("lo"), F.max(F.struct("venue", "symbol", "date_est")).alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert all(tuple(a["hi"]) <= tuple(b["lo"]) for a, b in zip(per_file, per_file[1:]))


def test_warehouse_setup_accepts_raw_headers(spark, run_dir, sf001):
    """The same tables, whether exports carry final column names or those that download tools write."""
    from tickwright import jobs

    for name in ("kline_pages", "chart_payloads"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{run_dir}/{name}.parquet")
    daily = spark.read.parquet(f"{sf001}/equity_daily.parquet")
    hourly = spark.read.parquet(f"{sf001}/equity_hourly.parquet")
    raw = {c: f"('{c.title()}', 'EQ')" for c in ("open", "high", "low", "close", "volume")}
    daily.withColumnsRenamed({**raw, "date_est": "Date"}).select("Date", *reversed(raw.values()), "ticker").write.parquet(f"{run_dir}/equity_daily.parquet")
    hourly.withColumnsRenamed({"bar_time": "DATETIME", "close": "Close", "ticker": "Ticker"}).write.parquet(f"{run_dir}/equity_hourly.parquet")
    found = jobs.warehouse_setup_job(spark, run_dir, "raw_headers").collect()
    tables = {name: spark.table(f"raw_headers.{name}").collect() for name in ("equity_daily", "equity_hourly")}
    assert sorted(found) == sorted(jobs.warehouse_setup_job(spark, sf001, "final_headers").collect())
    for name, rows in tables.items():
        assert rows and sorted(rows) == sorted(spark.table(f"final_headers.{name}").collect())
