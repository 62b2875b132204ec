"""The streaming ingest: resumable, exactly once, and equal to the batch load."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import bar, coin_bars, kline, page, pages
from tickwright import schemas
from tickwright.plans import load
from tickwright.plans.store import TableStore
from tickwright.streaming.ingest import ingest_pages_stream

H = 3_600_000
T0 = 1704067200000
AS_OF = dt.datetime(2024, 1, 10, 19, 0)
KEY = ["venue", "symbol", "open_ms"]


def bars_from(start, n):
    """Klines whose values depend only on the open time, as a re-fetch returns them."""
    out = []
    for i in range(n):
        k = (start - T0) // H + i
        out.append(kline(start + i * H, 10 + k, 11 + k, 9 + k, 10.5 + k, 100 + k))
    return out


def landed_pages():
    """Three landings of invented pages: overlaps, a retry, an open bar and an error answer."""
    return [
        [page(1, "V", "S", T0 + 4 * H + 5, bars_from(T0 - 2 * H, 6)), page(2, "N", "X", T0 + 2 * H + 5, bars_from(T0, 3))],
        [page(3, "V", "S", T0 + 6 * H + 5, bars_from(T0 + 3 * H, 4)), page(4, "V", "S", T0 + 6 * H + 9, '{"code":-1003}')],
        [page(5, "V", "S", T0 + 6 * H + 7, bars_from(T0 + 3 * H, 4)), page(6, "N", "X", T0 + 9 * H, bars_from(T0 + H, 8))],
    ]


def land(spark, folder, i, rows):
    path = os.path.join(folder, f"pages-{i:03d}.parquet")
    pages(spark, rows).toPandas().to_parquet(path, index=False)
    stamp = 1_700_000_000 + i * 10
    os.utime(path, (stamp, stamp))


@pytest.fixture
def seeded(spark, run_dir):
    store = TableStore(spark, run_dir + "/store")
    store.seed("coin_bars", coin_bars(spark, [bar("V", "S", T0 - 3 * H, 1, 1, 1, 1, 1)]))
    return store


def batch_result(spark, store_root):
    store = TableStore(spark, store_root)
    store.seed("coin_bars", coin_bars(spark, [bar("V", "S", T0 - 3 * H, 1, 1, 1, 1, 1)]))
    every = [p for landing in landed_pages() for p in landing]
    rows = load.incremental_load(store, pages(spark, every), AS_OF).drop("load_datetime_est").collect()
    return sorted(tuple(r) for r in rows)


def appended_to(store):
    """What the stream added to the one bar that the table began with."""
    return store.read("coin_bars", schemas.COIN_BARS).where(f"open_ms <> {T0 - 3 * H}")


def test_stream_resumes_and_matches_batch(spark, run_dir, seeded):
    landing = run_dir + "/landing"
    os.makedirs(landing)
    checkpoint = run_dir + "/checkpoint"
    batches = landed_pages()
    land(spark, landing, 0, batches[0])
    land(spark, landing, 1, batches[1])
    ingest_pages_stream(spark, landing, seeded, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(spark, landing, 2, batches[2])
    ingest_pages_stream(spark, landing, seeded, checkpoint, max_files_per_trigger=1).awaitTermination()

    appended = appended_to(seeded)
    got = sorted(tuple(r) for r in appended.drop("load_datetime_est").collect())
    assert got == batch_result(spark, run_dir + "/batch")
    assert appended.groupBy(*KEY).count().where("count > 1").count() == 0
    table = seeded.read("coin_bars", schemas.COIN_BARS)
    assert table.count() == 1 + len(got)
    quarantined = seeded.read("coin_bars_quarantine", schemas.KLINE_QUARANTINE).collect()
    assert [(r["page_id"], r["error_code"]) for r in quarantined] == [(4, -1003)]


def test_stream_survives_a_failed_batch(spark, run_dir, seeded):
    landing = run_dir + "/landing"
    os.makedirs(landing)
    checkpoint = run_dir + "/checkpoint"
    for i, rows in enumerate(landed_pages()):
        land(spark, landing, i, rows)
    calls = []

    def failing_clock():
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("simulated failure in the second micro-batch")
        return AS_OF

    with pytest.raises(Exception):
        ingest_pages_stream(spark, landing, seeded, checkpoint, max_files_per_trigger=1, clock=failing_clock).awaitTermination()
    ingest_pages_stream(spark, landing, seeded, checkpoint, max_files_per_trigger=1, clock=lambda: AS_OF).awaitTermination()
    got = sorted(tuple(r) for r in appended_to(seeded).drop("load_datetime_est").collect())
    assert got == batch_result(spark, run_dir + "/batch")
    assert seeded.read("coin_bars", schemas.COIN_BARS).groupBy(*KEY).count().where("count > 1").count() == 0


def test_order_and_number_of_files_do_not_matter(spark, run_dir, seeded):
    landing = run_dir + "/landing"
    os.makedirs(landing)
    for i, rows in enumerate(reversed(landed_pages())):
        land(spark, landing, i, rows)
    ingest_pages_stream(spark, landing, seeded, run_dir + "/checkpoint", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in appended_to(seeded).drop("load_datetime_est").collect())
    assert got == batch_result(spark, run_dir + "/batch")
