"""Bit maps of distributed key sets: by them a scan leaves out most rows that would find no partner.

A map has a fixed size, whatever the input. Keys outside the set can share a bit
with one inside, so what a map lets through still has to be joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map, as a power of two: 8 MB.
BITS = 26


def bit_map(keys: DataFrame, column: str) -> np.ndarray:
    """A map with the bits set that the low bits of the column's 64-bit keys name."""
    place = F.col(column).bitwiseAND((1 << BITS) - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may belong to the set."""
    place = keys.astype(np.int64) & ((1 << BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
