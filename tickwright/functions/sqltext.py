"""DuckDB expression text used by the reference SQL that checks each job.

The reference SQL restates what a job returns in a second engine, over views
named after the landed tables. These builders keep its arithmetic identical
to the column expressions: the same half-away rounding on doubles, exact
decimal sums, and epoch-to-New-York conversions.
"""

from __future__ import annotations

NEW_YORK_SQL = "'America/New_York'"
AS_OF_SQL = "TIMESTAMP '2026-03-31 19:00:00'"
HISTORY_START_MS_SQL = "1483246800000"


def local_from_ms(expr: str) -> str:
    """Epoch milliseconds as New York wall-clock TIMESTAMP."""
    return f"timezone({NEW_YORK_SQL}, make_timestamptz(({expr}) * 1000))"


def round_half_away(expr: str, places: int) -> str:
    """Same arithmetic as ``functions.numeric.round_half_away``."""
    scale = f"{float(10 ** places)!r}"
    return (
        f"(CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR abs({expr}) * {scale} >= 4503599627370496.0 "
        f"THEN ({expr}) ELSE sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0 END)"
    )


def return_pct(open_: str, close: str) -> str:
    """Open-to-close percent, divide first, NULL for a zero or NULL open."""
    return round_half_away(f"(({close}) - ({open_})) / nullif({open_}, 0.0) * 100.0", 4)


def exact_sum(expr: str) -> str:
    """Decimal sum converted back to double, as ``functions.exact.exact_sum``.

    The conversion goes through text, which rounds correctly to the nearest
    double, as Spark's decimal-to-double cast does.
    """
    return f"CAST(CAST(sum(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10))) AS VARCHAR) AS DOUBLE)"


def exact_mean_rounded_2(sum_expr: str, count_expr: str) -> str:
    """Exact mean of a DECIMAL(38,10) sum over a count, rounded half away to 2 places."""
    units = f"CAST(({sum_expr}) * 10000000000 AS HUGEINT)"
    den = f"CAST({count_expr} AS HUGEINT) * 10000000000"
    q = f"((2 * abs({units}) * 100 + {den}) // (2 * {den}))"
    return f"(CASE WHEN {count_expr} > 0 THEN CAST(sign({units}) * {q} AS DOUBLE) / 100.0 END)"


def as_long(text: str) -> str:
    """A numeric text as BIGINT, truncating a fractional part."""
    return (
        f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) "
        f"ELSE CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END)"
    )
