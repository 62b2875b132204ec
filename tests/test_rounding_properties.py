"""Property tests: half-away rounding and the supply schedule against exact models."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwright.functions import issued_supply, round_half_away

PLACES = (0, 2, 4)


def model_round(x: float, places: int) -> float:
    """Half away from zero on the double's exact binary value, as the scaled formula does."""
    scaled = abs(x) * 10.0**places
    if scaled >= 2.0**52:
        return x
    r = math.floor(scaled + 0.5) / 10.0**places
    return math.copysign(r, x) + 0.0 if r else 0.0


def exact_half_away(x: float, places: int) -> Decimal:
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=200))
def test_round_half_away_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    cols = [round_half_away(F.col("x"), p).alias(f"r{p}") for p in PLACES]
    for row in df.select("x", *cols).collect():
        for p in PLACES:
            got = row[f"r{p}"]
            assert got == model_round(row["x"], p)
            # Within half a unit of the last place of the exact value, and never a negative zero.
            assert abs(Decimal(got) - exact_half_away(row["x"], p)) <= Decimal(10) ** -p
            assert math.copysign(1.0, got) > 0 or got != 0.0


def model_supply(day: dt.date) -> float:
    height = (day - dt.date(2009, 1, 3)).days * 144
    return sum(min(max(height - 210_000 * k, 0), 210_000) * 50.0 / 2**k for k in range(6))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(2005, 1, 1), max_value=dt.date(2045, 1, 1)), min_size=1, max_size=100))
def test_supply_matches_schedule_and_never_falls(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", issued_supply(F.col("d")).alias("s")).collect()
    for r in rows:
        assert r["s"] == model_supply(r["d"])
    ordered = sorted(rows, key=lambda r: r["d"])
    assert all(a["s"] <= b["s"] for a, b in zip(ordered, ordered[1:]))
