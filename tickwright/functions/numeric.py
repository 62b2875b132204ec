"""Rounding, safe division and open-to-close returns as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude (2**52) a scaled double has no fractional part left.
_EXACT_LIMIT = float(2**52)


def round_half_away(c: Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Works on the double's binary value: ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``,
    so 1.005 (stored just below 1.005) rounds to 1.0 and 0.125 to 0.13.
    NULL and NaN pass through, as do values too large to carry decimals;
    adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    scaled = F.abs(c) * F.lit(scale)
    rounded = F.signum(c) * F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale) + F.lit(0.0)
    return F.when(c.isNull() | F.isnan(c) | (scaled >= F.lit(_EXACT_LIMIT)), c).otherwise(rounded)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is zero or NULL."""
    return F.when(den != F.lit(0.0), num / den)


def return_pct(open_: Column, close: Column, places: int = 4) -> Column:
    """Open-to-close return in percent: divide first, then multiply by 100.

    NULL when the open is zero or NULL; rounded half away from zero.
    """
    return round_half_away(safe_divide(close - open_, open_) * F.lit(100.0), places)
