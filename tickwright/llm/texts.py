"""Column-wise views of text batches: UTF-8 bytes, words and their hashes as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once inside a task, in bytes; one longer text is handled alone.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 15


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in pieces of about ``size`` bytes of text, so memory does not follow the batch size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = min(max(at + 1, int(np.searchsorted(ends, before + size, "right"))), at + SLICE_ROWS)
            yield batch.slice(at, to - at)
            at = to


def starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs: 0, then the running total of the lengths."""
    out = np.zeros(len(lengths) + 1, np.uint64 if lengths.dtype == np.uint64 else np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and each text's offset in them. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each run."""
    return np.diff(starts(values)[offsets])


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task: a sum over its bytes, each scattered with its place."""
    data, at = utf8(strings)
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    each = totals(mixed(((place << 8) | data) + 1), at)
    return mixed(each + np.diff(at).astype(np.uint64))


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of each text: a code per word, the distinct words, and each text's offset."""

    def __init__(self, texts: pa.Array) -> None:
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = pc.list_flatten(lists).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        self.vocabulary: pa.Array = coded.dictionary
        offsets = starts(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        blank = pc.index(self.vocabulary, "").as_py() if len(self.vocabulary) else -1
        if blank >= 0:
            real = codes != blank
            offsets, codes = starts(real)[offsets], codes[real]
        self.codes, self.offsets = codes, offsets

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        return hashes(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """For every word the position of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scattered over their whole range (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def gram_hashes(units: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive 64-bit units (none if there are fewer), by doubling the run's length."""
    size = len(units) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    level, width, done, out = units, 1, 0, np.zeros(size, np.uint64)
    while True:
        if n & width:
            out = out * np.uint64(0x9E3779B97F4A7C15) + level[done : done + size]
            done += width
        if width * 2 > n:
            return mixed(out)
        level = level[:-width] * np.uint64(0xD6E8FEB86659FD93 + 4 * width) + level[width:]
        width *= 2


def covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    edges = np.bincount(begins, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(edges[:size]) > 0
