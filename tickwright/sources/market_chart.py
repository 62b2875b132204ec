"""Decoding of landed market-chart payloads.

A body is a JSON object with three lists of ``[ts_ms, value]`` points:
``prices``, ``market_caps`` and ``total_volumes``. The lists are aligned on
their timestamps (never by position): all points are unpacked once and grouped
by fetch and timestamp, so a timestamp missing from any list gives no row and
repeated timestamps multiply. Values may be NULL and stay so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import sqltext
from tickwright.functions.timeconv import local_from_epoch_ms
from tickwright.session import NEW_YORK

LISTS = {"prices": "price_usd", "market_caps": "market_cap_usd", "total_volumes": "volume_usd"}
_SCHEMA = "array<struct<prices: array<array<double>>, market_caps: array<array<double>>, total_volumes: array<array<double>>, end_of_body: boolean>>"
_PARSED = "_chart"
# Follows the body inside one outer array: where it does not come second, the body holds more than one JSON value.
_END = '{"end_of_body":true}'


def _points_ok(points: Column) -> Column:
    return F.forall(points, lambda p: F.coalesce((F.size(p) == 2) & F.get(p, F.lit(0)).isNotNull(), F.lit(False)))


def with_validity(payloads: DataFrame) -> DataFrame:
    """Add the parsed body and a ``reason`` column (NULL for a valid payload)."""
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f",{_END}]")), _SCHEMA)
    alone = (F.size("_whole") == 2) & F.coalesce(F.get(F.col("_whole"), F.lit(1))["end_of_body"], F.lit(False))
    lists = [F.col(_PARSED)[name] for name in LISTS]
    missing = lists[0].isNull() | lists[1].isNull() | lists[2].isNull()
    malformed = ~(_points_ok(lists[0]) & _points_ok(lists[1]) & _points_ok(lists[2]))
    error_status = F.get_json_object("body", "$.status.error_code")
    parsed = payloads.withColumn("_whole", whole).withColumn(_PARSED, F.when(alone, F.col("_whole")[0])).drop("_whole")
    return parsed.withColumn(
        "reason",
        F.when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col(_PARSED).isNull(), F.lit("body is not a JSON object"))
        .when(missing & error_status.isNotNull(), F.concat(F.lit("error answer "), error_status))
        .when(missing, F.lit("prices, market_caps or total_volumes missing"))
        .when(malformed, F.lit("point is not a [ts_ms, value] pair")),
    )


def invalid_chart_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be decoded: fetch_id, coin_id, fetched_ms, reason."""
    return (
        with_validity(payloads)
        # Through an array, so that the filter is not pushed down, where it would parse every body again.
        .withColumn("reason", F.explode_outer(F.array("reason")))
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "coin_id", "fetched_ms", "reason")
    )


def decode_market_chart(payloads: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Rows of price, market cap and volume aligned on shared timestamps.

    Columns: fetch_id, coin_id, fetched_ms, ts_ms, date_est (the calendar
    date of ts_ms in ``tz``, so a 00:00 UTC point lands on the previous New
    York day), price_usd, market_cap_usd, volume_usd.
    """

    def tagged(name: str) -> Column:
        return F.transform(F.col(_PARSED)[name], lambda p: F.struct(F.lit(name).alias("list"), p[0].cast("long").alias("ts_ms"), p[1].alias("value")))

    fetch = ("fetch_id", "coin_id", "fetched_ms")
    points = F.when(F.col("reason").isNull(), F.concat(*map(tagged, LISTS)))
    unpacked = with_validity(payloads).select(*fetch, F.explode_outer(points).alias("_p")).where(F.col("_p").isNotNull())
    of_list = [F.collect_list(F.when(F.col("_p.list") == name, F.struct(F.col("_p.value").alias("value")))).alias(name) for name in LISTS]
    aligned = unpacked.groupBy(*fetch, F.col("_p.ts_ms").alias("ts_ms")).agg(*of_list)
    for name, column in LISTS.items():
        aligned = aligned.withColumn(name, F.explode(name)).withColumn(column, F.col(name)["value"])
    return aligned.select(*fetch, "ts_ms", F.to_date(local_from_epoch_ms("ts_ms", tz)).alias("date_est"), *LISTS.values())


def latest_valid_fetch(payloads: DataFrame) -> DataFrame:
    """Each coin's valid payload with the greatest fetched_ms, then fetch_id.

    Validity is decided on a narrow projection and the winners are picked
    by a small aggregate; the chosen payloads are then taken from the input
    with a semi-join, so bodies are never shuffled.
    """
    flags = with_validity(payloads).where(F.col("reason").isNull()).select("coin_id", "fetched_ms", "fetch_id")
    winners = flags.groupBy("coin_id").agg(
        F.max(F.struct("fetched_ms", "fetch_id"))["fetch_id"].alias("fetch_id")
    )
    return payloads.join(winners, ["coin_id", "fetch_id"], "left_semi")


def _points_ok_sql(list_name: str) -> str:
    cond = "json_type(p) = 'ARRAY' AND json_array_length(p) = 2 AND json_type(p, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    return f"coalesce(list_bool_and(list_transform(json_extract(body, '$.{list_name}[*]'), lambda p: {cond})), true)"


_MISSING = " OR ".join(f"json_type(body, '$.{name}') IS DISTINCT FROM 'ARRAY'" for name in LISTS)
_STATUS = "json_extract_string(body, '$.status.error_code')"

# DuckDB CTE ``chart_checked``: every payload with its reason (NULL when valid).
CHART_CHECKED_CTE = (
    "chart_checked AS (SELECT *, CASE "
    "WHEN body IS NULL THEN 'empty body' "
    "WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'body is not a JSON object' "
    f"WHEN ({_MISSING}) AND {_STATUS} IS NOT NULL THEN 'error answer ' || {_STATUS} "
    f"WHEN {_MISSING} THEN 'prices, market_caps or total_volumes missing' "
    f"WHEN NOT ({' AND '.join(_points_ok_sql(n) for n in LISTS)}) THEN 'point is not a [ts_ms, value] pair' "
    "END AS reason FROM chart_payloads)"
)

_TRANSFORM = '{"prices": [["DOUBLE"]], "market_caps": [["DOUBLE"]], "total_volumes": [["DOUBLE"]]}'


def chart_decoded_cte(valid: str = "chart_valid") -> str:
    """DuckDB CTEs ending in ``chart_decoded`` over valid payload rows ``valid``."""
    parts = [f"chart_parsed AS (SELECT fetch_id, coin_id, fetched_ms, json_transform(body, '{_TRANSFORM}') AS j FROM {valid})"]
    for name, out in LISTS.items():
        parts.append(
            f"pts_{name} AS (SELECT fetch_id, CAST(p[1] AS BIGINT) AS ts_ms, p[2] AS {out} "
            f"FROM (SELECT fetch_id, unnest(j.{name}) AS p FROM chart_parsed))"
        )
    parts.append(
        "chart_decoded AS (SELECT c.fetch_id, c.coin_id, c.fetched_ms, a.ts_ms, "
        f"CAST({sqltext.local_from_ms('a.ts_ms')} AS DATE) AS date_est, a.price_usd, b.market_cap_usd, v.volume_usd "
        "FROM pts_prices a JOIN pts_market_caps b ON a.fetch_id = b.fetch_id AND a.ts_ms = b.ts_ms "
        "JOIN pts_total_volumes v ON a.fetch_id = v.fetch_id AND a.ts_ms = v.ts_ms "
        "JOIN chart_parsed c ON c.fetch_id = a.fetch_id)"
    )
    return ", ".join(parts)


# Reference SQL (DuckDB) for invalid_chart_payloads.
INVALID_CHART_PAYLOADS_SQL = (
    f"WITH {CHART_CHECKED_CTE} SELECT fetch_id, coin_id, fetched_ms, reason FROM chart_checked WHERE reason IS NOT NULL"
)

# Reference SQL (DuckDB) for decode_market_chart.
DECODE_MARKET_CHART_SQL = (
    f"WITH {CHART_CHECKED_CTE}, chart_valid AS (SELECT * FROM chart_checked WHERE reason IS NULL), "
    f"{chart_decoded_cte()} SELECT * FROM chart_decoded"
)
