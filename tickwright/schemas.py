"""Explicit schemas of the landed and stored tables.

Every source is read with its schema spelled out; types are never inferred.
``conform`` binds a frame to a schema by column name, so column order in a
file never decides which value lands where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_KEYS = ("venue", "symbol")

# The eight measures of a stored coin bar besides trades, in stored order.
COIN_MEASURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "trades",
    "taker_buy_base",
    "taker_buy_quote",
)

COIN_BARS = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open_ms", T.LongType()),
        T.StructField("close_ms", T.LongType()),
        T.StructField("open_time_est", T.TimestampNTZType()),
        T.StructField("close_time_est", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("taker_buy_base", T.DoubleType()),
        T.StructField("taker_buy_quote", T.DoubleType()),
        T.StructField("load_datetime_est", T.TimestampNTZType()),
    ]
)

KLINE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("request_start_ms", T.LongType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

EQUITY_DAILY_EXPORT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date_est", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

EQUITY_HOURLY_EXPORT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

CHART_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

COIN_IDS = T.StructType(
    [
        T.StructField("map_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("coin_id", T.StringType()),
    ]
)

EQUITY_CALENDAR = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date_est", T.DateType()),
        T.StructField("open_time_est", T.TimestampNTZType()),
        T.StructField("close_time_est", T.TimestampNTZType()),
    ]
)

COIN_EQUITY_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

# Stored (typed) tables written by the loaders.
EQUITY_DAILY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date_est", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("load_datetime_est", T.TimestampNTZType()),
    ]
)

EQUITY_HOURLY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open_time_est", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("load_datetime_est", T.TimestampNTZType()),
    ]
)

DAILY_MARKET_CAP = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("date_est", T.DateType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("volume_usd", T.DoubleType()),
        T.StructField("load_datetime_est", T.TimestampNTZType()),
    ]
)

# Quarantine listings of landed payloads that cannot be decoded.
KLINE_QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("request_start_ms", T.LongType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("error_code", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

CHART_QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("fetched_ms", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

SOURCES = {
    "coin_bars": COIN_BARS,
    "kline_pages": KLINE_PAGES,
    "equity_daily": EQUITY_DAILY_EXPORT,
    "equity_hourly": EQUITY_HOURLY_EXPORT,
    "chart_payloads": CHART_PAYLOADS,
    "coin_equity_pairs": COIN_EQUITY_PAIRS,
    "coin_ids": COIN_IDS,
    "equity_calendar": EQUITY_CALENDAR,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types.

    A column the frame lacks is added as NULL when the field is nullable;
    otherwise the frame is rejected, as a schema-bound load would be.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.nullable:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is required by the schema")
    return df.select(*cols)
