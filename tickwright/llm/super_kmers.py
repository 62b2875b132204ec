"""Substring deduplication by words: windows travel in super-k-mers and are counted exactly by sorting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwright.llm import texts
from tickwright.llm.repeats import cut_repeats, word_units

WINDOW = 35
#: Words in the grams that serve as minimisers.
MINIMISER = 6


def names(*parts: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs, by sorting them."""
    first, second = parts
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1].ravel()


def window_names(codes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` codes a number that equal runs share and others do not."""
    size, done, level, width = len(codes) - window + 1, 0, codes, 1
    out = np.zeros(max(size, 0), np.int64)
    while size > 0:
        if window & width:
            out = names(out, level[done : done + size])
            done += width
        if width * 2 > window:
            break
        level = names(level[:-width], level[width:])
        width *= 2
    return out


def shared_windows(window: int):
    """Tells which windows of distinct strings of words also occur in another of them."""

    def compare(strings: pa.Array, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(strings.cast(pa.large_string()), " ")
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        codes = pc.list_flatten(words).dictionary_encode().indices.to_numpy().astype(np.int64)
        ends = texts.starts(sizes)
        counts = sizes - window + 1
        at = np.repeat(ends[:-1] - texts.starts(counts)[:-1], counts) + np.arange(counts.sum())
        found = window_names(codes, window)[at]
        return np.bincount(found)[found] > 1, counts

    return compare


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every word that lies in a window of ``window`` words found anywhere else, the same document included.

    Returns per row ``doc_id``, ``n_units`` (words), ``n_removed``, ``n_spans``
    and ``kept``: the other words joined by one space, as UTF-8. A repeated row
    is another copy of its text. Null and short texts keep what they have.
    """
    return cut_repeats(docs, word_units, window, min(MINIMISER, window), shared_windows(window), keep_first=False)
