"""Resumable ingest of landed exchange pages with Structured Streaming.

Pages are read from a landing folder as a file stream, in whatever order they
land. Each series' high-water mark is taken once, when the stream first starts.
Every micro-batch then appends the closed bars from that mark on that the target
does not hold yet, stamped with its processing time (New York wall clock). So
neither the order of files nor their number in a micro-batch decides which bars
are stored. Invalid pages are quarantined and never stop the stream.

As bars that the target holds are left out, a micro-batch that is replayed after a
stop appends only what is still lacking. With ``availableNow`` the
query processes the pages already landed and stops.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwright.plans.load import BAR_ORDER, bars_beyond_marks, high_water_marks, quarantine, with_marks
from tickwright.plans.store import TableStore
from tickwright.schemas import COIN_BARS, KLINE_PAGES
from tickwright.session import NEW_YORK, work_root
from tickwright.sources.klines import invalid_kline_pages


def new_york_now() -> dt.datetime:
    """Current New York wall-clock time without a zone."""
    return dt.datetime.now(ZoneInfo(NEW_YORK)).replace(tzinfo=None)


def first_marks(store: TableStore, table: str, checkpoint: str) -> DataFrame:
    """The series' marks as they were when the stream of this checkpoint first started."""
    name = f"_marks/{table}-{zlib.crc32(checkpoint.encode()):08x}"
    schema = "venue string, symbol string, mark long"
    if not store.has(name):
        store.replace(name, high_water_marks(store.read(table, COIN_BARS)), allow_empty=True)
    return store.read(name, T.StructType.fromDDL(schema))


def ingest_pages_stream(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    table: str = "coin_bars",
    max_files_per_trigger: int | None = 1000,
    clock: Callable[[], dt.datetime] = new_york_now,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream over ``landing`` (a folder or glob of page files).

    Returns the running query; with ``availableNow`` it stops by itself
    once every landed page is processed. ``every`` (such as ``"5 minutes"``)
    keeps the stream running with that processing-time trigger instead.
    ``max_files_per_trigger`` bounds each micro-batch (``None`` takes
    everything landed in one batch).
    """
    reader = spark.readStream.schema(KLINE_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(landing)

    marks = first_marks(store, table, checkpoint)
    work_root(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(store, f"{table}_quarantine", invalid_kline_pages(batch))
        rows = bars_beyond_marks(with_marks(batch, marks), clock()).checkpoint()
        low, high = rows.agg(F.min("open_ms"), F.max("open_ms")).first()
        if low is not None:
            held = store.read(table, COIN_BARS).where(F.col("open_ms").between(low, high)).select(*BAR_ORDER)
            store.append(table, rows.join(held, list(BAR_ORDER), "left_anti").select(*rows.columns), sort_by=list(BAR_ORDER))

    writer = pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
