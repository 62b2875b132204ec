"""Small hand-made inputs for tests (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tickwright import schemas

NY = ZoneInfo("America/New_York")
LOADED = dt.datetime(2024, 7, 20, 18, 0)


def ms_of_local(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=NY).timestamp() * 1000)


def local_of_ms(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).astimezone(NY).replace(tzinfo=None)


def bar(venue, symbol, open_ms, o, h, lo, c, v, qv=None, trades=1, loaded=LOADED, close_ms=None, tb=0.5, tq=0.5):
    close_ms = open_ms + 3_599_999 if close_ms is None else close_ms
    return (
        venue,
        symbol,
        open_ms,
        close_ms,
        local_of_ms(open_ms),
        local_of_ms(close_ms),
        float(o),
        float(h),
        float(lo),
        float(c),
        float(v),
        None if qv is None else float(qv),
        trades,
        tb,
        tq,
        loaded,
    )


def coin_bars(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.COIN_BARS)


def kline(open_ms, o, h, lo, c, v, close_ms=None, qv="1.0", trades=1, tb="0.5", tq="0.5"):
    close_ms = open_ms + 3_599_999 if close_ms is None else close_ms
    return [open_ms, str(o), str(h), str(lo), str(c), str(v), close_ms, qv, trades, tb, tq, "0"]


def page(page_id, venue, symbol, fetched_ms, body, request_start_ms=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (page_id, venue, symbol, "1h", request_start_ms, fetched_ms, text)


def pages(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.KLINE_PAGES)
