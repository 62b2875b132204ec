"""Column expressions shared by the operators: time, rounding, supply."""

from tickwright.functions.numeric import return_pct, round_half_away, safe_divide
from tickwright.functions.supply import issued_supply
from tickwright.functions.timeconv import (
    local_from_epoch_ms,
    local_from_instant,
    local_literal,
    week_start,
)

__all__ = [
    "issued_supply",
    "local_from_epoch_ms",
    "local_from_instant",
    "local_literal",
    "return_pct",
    "round_half_away",
    "safe_divide",
    "week_start",
]
