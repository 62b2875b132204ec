"""Substring deduplication by bytes with suffix arrays, sorted by the difference-cover method.

Strings that may share a passage meet in one partition (see ``repeats``). There
their suffixes are sorted: those at places not divisible by three by their
first three symbols, recursively on the names of these triples, then the others
by one symbol and the sorted rest, and both are merged. Equal passages are
neighbours in that order, so comparing adjacent prefixes finds them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm import texts
from tickwright.llm.repeats import byte_units, cut_repeats

LENGTH = 100
#: Bytes in the grams that bring equal passages together.
GRAM = 24


def _triples(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """A number for each triple, in the order of the triples; their members are below 2**31."""
    if max(part.max(initial=0) for part in (first, second, third)) < 1 << 21:
        return (first << 42) | (second << 21) | third
    return (np.unique((first << 31) | second, return_inverse=True)[1].ravel() << 31) | third


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The places of all suffixes in ascending order. Symbols are positive and, like the length, below 2**31."""
    size = len(symbols)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: symbols[i:].tolist()), np.int64)
    padded = np.r_[symbols, 0, 0, 0].astype(np.int64)
    # One empty suffix more where needed keeps the two residues apart in the recursion.
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sampled = np.r_[ones, twos]
    triples = _triples(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    distinct, named = np.unique(triples, return_inverse=True)
    if len(distinct) < len(sampled):
        order = suffix_order(named.ravel() + 1)
    else:
        order = np.argsort(named.ravel())
    rank = np.zeros(size + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sample = sampled[order]
    sample = sample[sample < size]
    rest = np.arange(0, size, 3)
    rest = rest[np.argsort((padded[rest] << 31) | rank[rest + 1])]
    # Each other suffix goes behind the sampled ones that are less; both residues are compared by what is ranked.
    by_one, by_two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    less = np.searchsorted((padded[by_one] << 31) | rank[by_one + 1], (padded[rest] << 31) | rank[rest + 1])
    both = np.r_[by_two, rest]
    keys = _triples(padded[both], padded[both + 1], rank[both + 2])
    less += np.searchsorted(keys[: len(by_two)], keys[len(by_two) :])
    out = np.empty(size, np.int64)
    taken = np.zeros(size, bool)
    taken[less + np.arange(len(rest))] = True
    out[taken], out[~taken] = rest, sample
    return out


def same_prefix(data: np.ndarray, first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` bytes from each first and second place are equal, compared eight at a time."""
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    alike = np.arange(len(first))
    for step in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        alike = alike[(eights[first[alike] + step] == eights[second[alike] + step]).all(axis=1)]
    out = np.zeros(len(first), bool)
    out[alike] = True
    return out


def earlier_passages(length: int):
    """Tells which passages of distinct strings occur earlier in another of them."""

    def compare(strings: pa.Array, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, at = texts.utf8(strings)
        sizes = np.diff(at)
        counts = sizes - length + 1
        inner = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(inner)) - texts.starts(counts)[inner]
        place = at[inner] + inner + offset  # one empty symbol stands between strings
        symbols = np.full(len(data) + len(sizes), 1, np.int64)
        symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.int64) + 2
        passage = np.full(len(symbols), -1)
        passage[place] = np.arange(len(place))
        ranked = passage[suffix_order(symbols)]
        ranked = ranked[ranked >= 0]
        bytes_ = np.r_[(symbols - 2).astype(np.uint8), np.zeros(8, np.uint8)]
        follows = np.r_[False, same_prefix(bytes_, place[ranked[:-1]], place[ranked[1:]], length)]
        group = np.cumsum(~follows) - 1
        when = order[inner[ranked]] + offset[ranked]
        least = np.minimum.reduceat(when, np.flatnonzero(~follows)) if len(when) else when
        found = np.zeros(len(place), bool)
        found[ranked] = when > least[group]
        return found, counts

    return compare


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id`` (null first) or a smaller place in the same
    document. Returns per row ``doc_id``, ``n_units`` (bytes), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the other bytes. A repeated
    row starts where its copy does, so neither is earlier than the other.
    """
    return cut_repeats(docs, byte_units, length, min(GRAM, length), earlier_passages(length), keep_first=True)
