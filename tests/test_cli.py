"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os

from tickwright.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "coin_daily_bars" in names and "crypto_stream_ingest" in names
    assert all(not n.endswith("_job") for n in names)


def test_cli_writes_result(spark, data_root, run_dir):
    out = run_dir + "/market_cap"
    main(["coin_market_cap", os.path.join(data_root, "sf0.001"), "--out", out])
    df = spark.read.parquet(out)
    assert df.columns == ["venue", "symbol", "date_est", "price", "circulating_supply", "market_cap"]
    assert df.count() > 0
