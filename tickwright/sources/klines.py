"""Decoding of landed exchange pages of hourly klines.

A page body is a JSON array of positional 12-element arrays::

    [open_ms, open, high, low, close, volume, close_ms, quote_volume,
     trades, taker_buy_base, taker_buy_quote, ignore]

with numbers possibly quoted. ``[]`` is a valid empty page. Anything else
(an error object, malformed text, short rows, non-numeric values) makes the
whole page invalid: it yields no bars and is listed for quarantine.

Decoding is one ``from_json`` per page followed by ``posexplode``; each page
is decoded where it is read, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.timeconv import local_from_epoch_ms
from tickwright.session import NEW_YORK

KLINE_WIDTH = 12

# Positions of the named values inside one kline array.
POSITIONS = {
    "open_ms": 0,
    "open": 1,
    "high": 2,
    "low": 3,
    "close": 4,
    "volume": 5,
    "close_ms": 6,
    "quote_volume": 7,
    "trades": 8,
    "taker_buy_base": 9,
    "taker_buy_quote": 10,
}
DOUBLE_FIELDS = ("open", "high", "low", "close", "volume", "quote_volume", "taker_buy_base", "taker_buy_quote")
LONG_FIELDS = ("open_ms", "close_ms", "trades")

BAR_COLUMNS = (
    "venue",
    "symbol",
    "open_ms",
    "close_ms",
    "open_time_est",
    "close_time_est",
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

_PARSED = "_klines"


# A plain decimal number, as text.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Follows the body inside one outer array: where it does not come second, the body holds more than one JSON value.
_END = '[["end of body"]]'


def _numeric(v: Column) -> Column:
    return v.try_cast("double")


def _as_long(v: Column) -> Column:
    return F.coalesce(v.try_cast("long"), _numeric(v).try_cast("long"))


def with_validity(pages: DataFrame) -> DataFrame:
    """Add the parsed body and a ``reason`` column (NULL for a valid page)."""
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f",{_END}]")), "array<array<array<string>>>")
    parsed = pages.withColumn("_whole", whole).withColumn(_PARSED, F.when(_alone(F.col("_whole")), F.col("_whole")[0])).drop("_whole")

    def is_number(v: Column) -> Column:
        return F.coalesce(v.rlike(NUMBER) & (F.abs(_numeric(v)) < float("inf")), F.lit(False))

    def whole_numbers(e: Column) -> Column:
        return F.array(*[_as_long(e[POSITIONS[name]]) for name in LONG_FIELDS])

    elements = F.col(_PARSED)
    return parsed.withColumn(
        "reason",
        F.when(F.col("body").isNull(), F.lit("empty body"))
        .when(elements.isNull(), F.lit("body is not a JSON array of arrays"))
        .when(~F.forall(elements, lambda e: F.coalesce(F.size(e) == KLINE_WIDTH, F.lit(False))), F.lit("element is not a 12-element array"))
        .when(~F.forall(elements, lambda e: F.forall(e, is_number)), F.lit("value is not a number"))
        .when(~F.forall(elements, lambda e: F.forall(whole_numbers(e), lambda v: v.isNotNull())), F.lit("time or count is out of range")),
    )


def _alone(whole: Column) -> Column:
    return (F.size(whole) == 2) & F.coalesce(F.get(F.get(F.get(whole, F.lit(1)), F.lit(0)), F.lit(0)) == "end of body", F.lit(False))


def decode_kline_pages(pages: DataFrame, tz: str = NEW_YORK, carry: Sequence[str] = ()) -> DataFrame:
    """One typed bar per element of every valid page.

    Columns: page_id, position (0-based), venue, symbol, fetched_ms, open_ms,
    close_ms, open_time_est, close_time_est (wall-clock time in ``tz``), the
    eight measures as double and trades as bigint, then the page columns named
    in ``carry``. Repeats across pages and bars still open when fetched are kept.
    """
    # Pages are dropped after the explode: a filter on the reason would be pushed down and parse every body again.
    exploded = with_validity(pages).select(
        "page_id",
        "venue",
        "symbol",
        "fetched_ms",
        *carry,
        F.posexplode_outer(F.when(F.col("reason").isNull(), F.col(_PARSED))).alias("position", "_k"),
    ).where(F.col("position").isNotNull())
    k = F.col("_k")
    typed = exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "venue",
        "symbol",
        "fetched_ms",
        *[_as_long(k[POSITIONS[n]]).alias(n) for n in ("open_ms", "close_ms")],
        *[_numeric(k[POSITIONS[n]]).alias(n) for n in DOUBLE_FIELDS[:5]],
        _numeric(k[POSITIONS["quote_volume"]]).alias("quote_volume"),
        _as_long(k[POSITIONS["trades"]]).alias("trades"),
        _numeric(k[POSITIONS["taker_buy_base"]]).alias("taker_buy_base"),
        _numeric(k[POSITIONS["taker_buy_quote"]]).alias("taker_buy_quote"),
        *carry,
    )
    return typed.select(
        "page_id",
        "position",
        "venue",
        "symbol",
        "fetched_ms",
        "open_ms",
        "close_ms",
        local_from_epoch_ms("open_ms", tz).alias("open_time_est"),
        local_from_epoch_ms("close_ms", tz).alias("close_time_est"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
        *carry,
    )


def invalid_kline_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be decoded, with the error code of an error answer.

    Columns: page_id, venue, symbol, request_start_ms, fetched_ms,
    error_code (the integer ``code`` member of a JSON object body, else
    NULL) and a short reason.
    """
    return (
        with_validity(pages)
        # Through an array, so that the filter is not pushed down, where it would parse every body again.
        .withColumn("reason", F.explode_outer(F.array("reason")))
        .where(F.col("reason").isNotNull())
        .select(
            "page_id",
            "venue",
            "symbol",
            "request_start_ms",
            "fetched_ms",
            F.when(
                F.startswith(F.ltrim(F.col("body")), F.lit("{")),
                F.get_json_object("body", "$.code").try_cast("long"),
            ).alias("error_code"),
            "reason",
        )
    )


def closed_when_fetched(decoded: DataFrame) -> DataFrame:
    """Keep bars that had closed when their page was fetched."""
    return decoded.where(F.col("close_ms") < F.col("fetched_ms"))


def latest_per_bar(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One bar per (venue, symbol, open_ms), from the latest page.

    The latest page is the one with the greatest fetched_ms, then the
    greatest page_id. Returns the bar columns, and of the page's those in ``keep``.
    """
    latest_first = F.struct(
        F.col("fetched_ms"),
        F.col("page_id"),
        F.col("position"),
        *[F.col(c) for c in BAR_COLUMNS if c not in ("venue", "symbol", "open_ms")],
    )
    best = decoded.groupBy("venue", "symbol", "open_ms").agg(F.max(latest_first).alias("_b"))
    return best.select(
        "venue",
        "symbol",
        "open_ms",
        *[F.col("_b")[c].alias(c) for c in (*BAR_COLUMNS, *keep) if c not in ("venue", "symbol", "open_ms")],
    ).select(*BAR_COLUMNS, *keep)


def pages_fetched_after(pages: DataFrame, start_ms: int) -> DataFrame:
    """Pages that can hold a bar opening at or after ``start_ms`` and closed when fetched.

    A bar closed when fetched has ``open_ms < close_ms < fetched_ms``, so a page
    fetched at or before ``start_ms`` holds none; the bound reaches the scan.
    """
    return pages.where(F.col("fetched_ms") > F.lit(start_ms))


def history_range(decoded: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Closed bars with ``start_ms <= open_ms < end_ms``, once per series and open time."""
    in_range = decoded.where((F.col("open_ms") >= F.lit(start_ms)) & (F.col("open_ms") < F.lit(end_ms)))
    return latest_per_bar(closed_when_fetched(in_range))


def _all(list_sql: str, var: str, cond: str) -> str:
    return f"coalesce(list_bool_and(list_transform({list_sql}, lambda {var}: {cond})), true)"


_ELEMS = "json_extract(body, '$[*]')"
_VALUE_OK = f"coalesce(regexp_matches(v, '{NUMBER}') AND isfinite(TRY_CAST(v AS DOUBLE)), false)"

# DuckDB CTE ``kline_checked``: every page with its reason (NULL when valid).
KLINE_CHECKED_CTE = (
    "kline_checked AS (SELECT *, CASE "
    "WHEN body IS NULL THEN 'empty body' "
    "WHEN NOT json_valid(body) OR json_type(body) <> 'ARRAY' "
    f"OR NOT {_all(_ELEMS, 'e', "json_type(e) IN ('ARRAY', 'NULL')")} THEN 'body is not a JSON array of arrays' "
    f"WHEN NOT {_all(_ELEMS, 'e', f"json_type(e) = 'ARRAY' AND json_array_length(e) = {KLINE_WIDTH}")} "
    "THEN 'element is not a 12-element array' "
    f"WHEN NOT {_all(_ELEMS, 'e', _all("json_extract_string(e, '$[*]')", 'v', _VALUE_OK))} "
    "THEN 'value is not a number' END AS reason FROM kline_pages)"
)


def _value(i: int) -> str:
    return f"json_extract_string(e, '$[{i}]')"


_DECODED_VALUES = ", ".join(
    [
        f"{sqltext.as_long(_value(POSITIONS['open_ms']))} AS open_ms",
        f"{sqltext.as_long(_value(POSITIONS['close_ms']))} AS close_ms",
        *[f"TRY_CAST({_value(POSITIONS[n])} AS DOUBLE) AS {n}" for n in DOUBLE_FIELDS[:6]],
        f"{sqltext.as_long(_value(POSITIONS['trades']))} AS trades",
        *[f"TRY_CAST({_value(POSITIONS[n])} AS DOUBLE) AS {n}" for n in DOUBLE_FIELDS[6:]],
    ]
)

# DuckDB CTE ``kline_decoded`` (needs ``KLINE_CHECKED_CTE``).
KLINE_DECODED_CTE = (
    "kline_elems AS (SELECT page_id, venue, symbol, fetched_ms, "
    f"unnest(range(len({_ELEMS}))) AS position, unnest({_ELEMS}) AS e FROM kline_checked WHERE reason IS NULL), "
    "kline_values AS (SELECT page_id, CAST(position AS INTEGER) AS position, venue, symbol, fetched_ms, "
    f"{_DECODED_VALUES} FROM kline_elems), "
    "kline_decoded AS (SELECT page_id, position, venue, symbol, fetched_ms, open_ms, close_ms, "
    f"{sqltext.local_from_ms('open_ms')} AS open_time_est, {sqltext.local_from_ms('close_ms')} AS close_time_est, "
    "open, high, low, close, volume, quote_volume, trades, taker_buy_base, taker_buy_quote FROM kline_values)"
)


def latest_bars_cte(source: str, name: str) -> str:
    """DuckDB CTE ``name``: one bar per (venue, symbol, open_ms) from the latest page."""
    return (
        f"{name} AS (SELECT {', '.join(BAR_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY venue, symbol, "
        f"open_ms ORDER BY fetched_ms DESC, page_id DESC, position DESC) AS _rn FROM {source}) WHERE _rn = 1)"
    )


# Reference SQL (DuckDB) for decode_kline_pages, invalid_kline_pages and kline_history_range.
DECODE_KLINE_PAGES_SQL = f"WITH {KLINE_CHECKED_CTE}, {KLINE_DECODED_CTE} SELECT * FROM kline_decoded"
INVALID_KLINE_PAGES_SQL = (
    f"WITH {KLINE_CHECKED_CTE} SELECT page_id, venue, symbol, request_start_ms, fetched_ms, "
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
    "THEN TRY_CAST(json_extract_string(body, '$.code') AS BIGINT) END AS error_code, reason "
    "FROM kline_checked WHERE reason IS NOT NULL"
)
KLINE_HISTORY_RANGE_SQL = (
    f"WITH {KLINE_CHECKED_CTE}, {KLINE_DECODED_CTE}, in_range AS (SELECT * FROM kline_decoded "
    "WHERE open_ms >= 1772341200000 AND open_ms < 1774998000000 AND close_ms < fetched_ms), "
    f"{latest_bars_cte('in_range', 'history')} SELECT * FROM history"
)
