"""Column expressions: rounding, time conversion, week start and supply."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwright.functions import issued_supply, local_from_epoch_ms, return_pct, round_half_away, week_start
from tickwright.functions.timeconv import local_from_instant


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "x, places, expected",
    [(0.125, 2, 0.13), (-0.125, 2, -0.13), (1.005, 2, 1.0), (2.5, 0, 3.0), (-2.5, 0, -3.0), (-0.00001, 2, 0.0), (None, 2, None)],
)
def test_round_half_away(spark, x, places, expected):
    got = one(spark, round_half_away(F.lit(x).cast("double"), places))
    assert got == expected
    if expected == 0.0:
        assert str(got) == "0.0"


def test_return_pct_divides_first_and_guards_zero(spark):
    assert one(spark, return_pct(F.lit(100.0), F.lit(108.0))) == 8.0
    assert one(spark, return_pct(F.lit(108.0), F.lit(101.0))) == -6.4815
    assert one(spark, return_pct(F.lit(0.0), F.lit(98.0))) is None
    assert one(spark, return_pct(F.lit(None).cast("double"), F.lit(98.0))) is None


def test_autumn_clock_change_gives_two_equal_local_hours(spark):
    a = one(spark, local_from_epoch_ms(F.lit(1730610000000)))
    b = one(spark, local_from_epoch_ms(F.lit(1730613600000)))
    assert a == b == dt.datetime(2024, 11, 3, 1, 0)


def test_spring_clock_change(spark):
    assert one(spark, local_from_epoch_ms(F.lit(1710054000000))) == dt.datetime(2024, 3, 10, 3, 0)


def test_kline_example_times(spark):
    assert one(spark, local_from_epoch_ms(F.lit(1704067200000))) == dt.datetime(2023, 12, 31, 19, 0)
    assert one(spark, local_from_epoch_ms(F.lit(1704070799999))) == dt.datetime(2023, 12, 31, 19, 59, 59, 999000)


def test_instant_to_local_ignores_session_zone(spark):
    instant = dt.datetime(2024, 7, 3, 13, 30, tzinfo=dt.timezone.utc)
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert one(spark, local_from_instant(F.lit(instant))) == dt.datetime(2024, 7, 3, 9, 30)
        finally:
            spark.conf.unset("spark.sql.session.timeZone")


def test_week_start_crosses_year(spark):
    assert one(spark, week_start(F.lit(dt.date(2025, 1, 1)))) == dt.date(2024, 12, 30)
    assert one(spark, week_start(F.lit(dt.date(2024, 7, 7)))) == dt.date(2024, 7, 1)


@pytest.mark.parametrize(
    "day, expected",
    [
        (dt.date(2008, 12, 31), 0.0),
        (dt.date(2009, 1, 3), 0.0),
        (dt.date(2009, 1, 4), 7200.0),
        (dt.date(2020, 12, 26), 18375000.0),
        (dt.date(2020, 12, 27), 18375900.0),
        (dt.date(2032, 12, 18), 20671875.0),
        (dt.date(2040, 1, 1), 20671875.0),
    ],
)
def test_supply_schedule(spark, day, expected):
    assert one(spark, issued_supply(F.lit(day))) == expected


def test_supply_null_date(spark):
    assert one(spark, issued_supply(F.lit(None).cast("date"))) is None
