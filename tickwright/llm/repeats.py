"""Finds windows of text that repeat anywhere in a corpus, and cuts them out.

Every window of consecutive units (words or bytes) has an anchor: the leftmost
of its short grams with the least hash. Equal windows have equal anchors, so
only windows whose anchors' grams are equal need comparing, and consecutive
windows with one anchor travel together as one packed string:

1. All strings of a gram meet by their digests. Identical ones are merged there,
   so however often a passage is copied, its text travels at most once.
2. Where a gram has different strings, one occurrence of each sends its text to
   the partition of that gram. Grams with many different strings are divided
   further by a second anchor, so that no common phrase fills one partition. Where
   that could still leave too many, every window goes by its own digest, without text.
3. There an exact comparison tells which windows of different strings are equal.
4. What both steps found returns to the documents, which are cut in one pass.

Ids are whole numbers. Rows may repeat, share an id or have none: a place holds a
checksum of its text, so equal ids are told apart. A null text has no units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import texts
from tickwright.llm.storage import stored

#: Windows whose anchors are found at once.
BLOCK = 1 << 21
PLACE_BITS = np.uint64(24)
#: Text bytes handled at once in a task.
SLICE = 2 << 20
#: A gram with more different strings is divided by a second anchor.
OFTEN = 1000
#: A gram with more different strings than this is divided into single windows.
CROWDED = 20_000
#: Bytes of packed strings compared at once; the strings of one gram stay together.
COMPARED = 1 << 20
#: Stands for a missing id, before all others.
NO_ID = -(1 << 63)


@dataclass
class Units:
    """The units of some texts: a hash of each, each text's offset, and where each unit's bytes begin in ``data``.

    ``gap`` is the number of separating bytes after each unit.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    at: np.ndarray
    gap: int

    def packed(self, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each range of units."""
        low, sizes = self.at[begins], np.maximum(self.at[ends] - self.at[begins] - self.gap, 0)
        offsets = texts.starts(sizes)
        data = self.data[np.repeat(low - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def without(self, removed: np.ndarray) -> pa.Array:
        """Each text's units that stay."""
        stays = np.flatnonzero(~removed)
        sizes = np.diff(self.at)[stays]
        inner = texts.starts(sizes)
        data = self.data[np.repeat(self.at[:-1][stays] - inner[:-1], sizes) + np.arange(inner[-1])]
        ends = inner[texts.starts(~removed)[self.offsets]]
        if self.gap:  # no separator after a text's last unit
            last = ends[1:][np.diff(ends) > 0] - 1
            data = np.delete(data, last)
            ends = ends - np.searchsorted(last, ends, "left")
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def word_units(column: pa.Array) -> Units:
    """Words, written with one space after each."""
    words = texts.Words(column)
    data, at = texts.utf8(words.vocabulary)
    sizes = np.diff(at)[words.codes] + 1
    offsets = texts.starts(sizes)
    place = np.repeat(at[:-1][words.codes] - offsets[:-1], sizes) + np.arange(offsets[-1])
    joined = np.append(data, np.uint8(32))[np.minimum(place, len(data))]
    joined[offsets[1:] - 1] = 32
    return Units(words.hashes(), words.offsets, joined, offsets, 1)


_BYTE_HASHES = texts.mixed(np.arange(1, 257, dtype=np.uint64))


def byte_units(column: pa.Array) -> Units:
    data, at = texts.utf8(column)
    return Units(_BYTE_HASHES[data], at, data, np.arange(len(data) + 1), 0)


def extremes(keys: np.ndarray, size: int, least: bool = True) -> np.ndarray:
    """The least (or greatest) of each ``size`` consecutive keys."""
    pick, width = np.minimum if least else np.maximum, 1
    while width * 2 <= size:
        keys = pick(keys[:-width], keys[width:])
        width *= 2
    return pick(keys[: len(keys) - (size - width)], keys[size - width :]) if size > width else keys


@dataclass
class Runs:
    """Consecutive windows with one anchor: first window's place, number of windows, and the hash they share."""

    begins: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    owners: np.ndarray


def window_runs(units: Units, window: int, gram: int, often: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> Runs:
    """All windows within one text each, as runs. ``often`` tells which (gram, text) pairs to divide by a second anchor."""
    sizes = np.diff(units.offsets)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    parts = []
    for low in range(0, max(len(owners) - window + 1, 0), BLOCK):
        high = min(low + BLOCK, len(owners) - window + 1)
        hashes = texts.gram_hashes(units.hashes[low : high + window - 1], gram)
        keys = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        mask = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
        anchors = (extremes(keys, window - gram + 1) & mask).astype(np.int64)
        inside = owners[low:high] == owners[low + window - 1 : high + window - 1]
        changes = np.r_[True, (anchors[1:] != anchors[:-1]) | (owners[low + 1 : high] != owners[low : high - 1])]
        shared = hashes[anchors]
        if often is not None:
            hot = often(shared, owners[low:high]) & inside
            if hot.any():
                second = (extremes(keys, window - gram + 1, least=False) & mask).astype(np.int64)
                changes[1:] |= hot[1:] & (second[1:] != second[:-1])
                shared = np.where(hot, texts.mixed(shared + texts.mixed(hashes[second])), shared)
        changes[1:] |= inside[1:] != inside[:-1]
        first = np.flatnonzero(changes)
        counts = np.diff(np.r_[first, high - low])
        real = inside[first]
        first, counts = first[real], counts[real]
        parts.append((first + low, counts, shared[first], owners[first + low]))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)]
    return Runs(*columns)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def range_digests(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each range of units, from running totals of a polynomial over all of them."""
    powers = np.cumprod(np.full(len(hashes) + 1, _BASE, np.uint64))
    totals = texts.starts(hashes * powers[:-1])
    back = np.cumprod(np.full(len(hashes) + 1, _INVERSE, np.uint64))
    return texts.mixed((totals[ends] - totals[begins]) * back[begins] + (ends - begins).astype(np.uint64))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Rows that arrive sorted by ``key`` in tables of about ``size`` bytes that never divide a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield from _divided(table.slice(0, cut), keys[:cut], size)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield from _divided(table, table[key].to_numpy(), size)


def _divided(table: pa.Table, keys: np.ndarray, size: int) -> Iterator[pa.Table]:
    at, rows = 0, max(1, int(len(keys) * size / max(table.nbytes, 1)))
    while at < len(keys):
        to = int(np.searchsorted(keys, keys[min(at + rows, len(keys)) - 1], "right"))
        yield table.slice(at, to - at)
        at = to


def dealt(buckets: int, by: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket of the values ``by``, with its part of every column packed into bytes."""
    bucket = (by % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    ends = np.r_[first[1:], len(order)].astype(np.int64)
    packed = [pa.array([column[order[i:j]].tobytes() for i, j in zip(first, ends)], pa.binary()) for column in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *packed], ["bucket", *columns])


def from_binary(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def places(column: pa.Array, runs: Runs, offsets: np.ndarray) -> np.ndarray:
    """Each run as one number: 24 bits of its text's checksum, 32 of its first unit's place there, 8 of its number of windows."""
    checksums = np.array([xxhash.xxh32_intdigest(text or "") & 0xFFFFFF for text in column.to_pylist()], np.uint64)
    begins = (runs.begins - offsets[runs.owners]).astype(np.uint64)
    return (checksums[runs.owners] << np.uint64(40)) | (begins << np.uint64(8)) | runs.counts.astype(np.uint64)


def located(column: pa.Array, lists: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs that the lists of places name in their own texts: first units, windows, texts, and positions in the joined lists."""
    joined = [b"".join(row or ()) for row in lists.to_pylist()]
    found = np.frombuffer(b"".join(joined), np.uint64)
    owners = np.repeat(np.arange(len(joined)), [len(j) // 8 for j in joined])
    checksums = np.array([xxhash.xxh32_intdigest(text or "") & 0xFFFFFF if j else 0 for text, j in zip(column.to_pylist(), joined)], np.uint64)
    own = np.flatnonzero(checksums[owners] == found >> np.uint64(40))
    found, owners = found[own], owners[own]
    begins = ((found >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(np.int64) + offsets[owners]
    return begins, (found & np.uint64(0xFF)).astype(np.int64), owners, own


def _met(docs: DataFrame, units: Callable[[pa.Array], Units], window: int, gram: int, keep_first: bool) -> DataFrame:
    """Per id the places of runs that repeat whole (``whole``), and of those that have to send their string (``sends``, ``grams``, ``often``)."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text", SLICE):
            own = units(batch["text"])
            runs = window_runs(own, window, gram)
            digests = range_digests(own.hashes, runs.begins, runs.begins + runs.counts + window - 1)
            yield dealt(buckets, runs.grams, ids=batch["_id"].to_numpy()[runs.owners], places=places(batch["text"], runs, own.offsets), grams=runs.grams, digests=digests)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": np.int64, "places": np.uint64, "grams": np.uint64, "digests": np.uint64}
        for table in whole_groups(batches, "bucket", 1):
            ids, at, grams, digests = (from_binary(table[name], kind) for name, kind in kinds.items())
            begins = at & np.uint64(0xFFFFFFFFFF)
            order = np.lexsort((begins, ids, digests, grams))
            ids, at, grams, digests, begins = (c[order] for c in (ids, at, grams, digests, begins))
            new_gram = np.r_[True, grams[1:] != grams[:-1]][: len(grams)]
            new_string = new_gram | np.r_[True, digests[1:] != digests[:-1]][: len(grams)]
            first = np.flatnonzero(new_string)
            string = np.cumsum(new_string) - 1
            copies = np.bincount(string, minlength=len(first))[string]
            strings = np.add.reduceat(new_string, np.flatnonzero(new_gram), dtype=np.int64)[np.cumsum(new_gram) - 1] if len(grams) else copies
            whole = copies > 1
            if keep_first:
                whole &= (ids != ids[first][string]) | (begins != begins[first][string])
            sends = new_string & (strings > 1)
            used = np.flatnonzero(whole | sends)
            used = used[np.argsort(ids[used], kind="stable")]
            cuts = np.flatnonzero(np.r_[True, ids[used][1:] != ids[used][:-1]]) if len(used) else np.zeros(0, np.int64)
            groups = np.split(used, cuts[1:]) if len(used) else []
            lists = [[at[g[whole[g]]].tobytes() for g in groups], *([c[g[sends[g]]].tobytes() for g in groups] for c in (at, grams, np.add(strings > OFTEN, strings > CROWDED, dtype=np.uint8)))]
            yield pa.RecordBatch.from_arrays([pa.array(ids[used][cuts]), *(pa.array(x, pa.binary()) for x in lists)], ["_id", "whole", "sends", "grams", "often"])

    sent = docs.select("_id", "text").mapInArrow(emit, "bucket int, ids binary, places binary, grams binary, digests binary")
    found = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "_id long, whole binary, sends binary, grams binary, often binary")
    lists = F.collect_list(F.struct("whole", "sends", "grams", "often")).alias("found")
    return found.groupBy("_id").agg(lists)


def _strings(listed: DataFrame, units: Callable[[pa.Array], Units], window: int, gram: int) -> DataFrame:
    """The strings that have to be sent, with the gram that decides where to. Single windows have an empty string and their digest as gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text", SLICE):
            own = units(batch["text"])
            begins, counts, owners, at = located(batch["text"], batch["sends"], own.offsets)
            grams, often = (np.frombuffer(b"".join(b"".join(row or ()) for row in batch[c].to_pylist()), kind)[at] for c, kind in (("grams", np.uint64), ("often", np.uint8)))
            crowded = often > 1
            runs, often = Runs(*(c[~crowded] for c in (begins, counts, grams, owners))), often[~crowded]
            if often.any():
                runs = _divided_runs(runs, often > 0, own, window, gram)
            ends = runs.begins + runs.counts + window - 1
            if crowded.any():
                single = _single_windows(begins[crowded], counts[crowded], owners[crowded], own, window)
                runs, ends = Runs(*(np.r_[getattr(runs, f), getattr(single, f)] for f in ("begins", "counts", "grams", "owners"))), np.r_[ends, single.begins]
            packed = own.packed(runs.begins, ends).cast(pa.binary())
            columns = [pa.array(runs.grams.view(np.int64)), batch["_id"].take(pa.array(runs.owners)), pa.array(places(batch["text"], runs, own.offsets).view(np.int64)), packed]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "_id", "place", "string"])

    return listed.mapInArrow(run, "gram long, _id long, place long, string binary")


def _single_windows(begins: np.ndarray, counts: np.ndarray, owners: np.ndarray, own: Units, window: int) -> Runs:
    """Every window of some runs by itself, with its digest in place of a gram."""
    first = np.repeat(begins - texts.starts(counts)[:-1], counts) + np.arange(counts.sum())
    return Runs(first, np.ones(len(first), np.int64), range_digests(own.hashes, first, first + window), np.repeat(owners, counts))


def _equal_windows(digests: np.ndarray, order: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which single windows repeat; each digest occurs at least twice. With ``keep_first`` the earliest of each does not count."""
    if not keep_first:
        return np.ones(len(digests), bool)
    group = np.unique(digests, return_inverse=True)[1].ravel()
    least = np.full(len(digests), np.iinfo(np.int64).max)
    np.minimum.at(least, group, order)
    return order > least[group]


def _divided_runs(runs: Runs, often: np.ndarray, own: Units, window: int, gram: int) -> Runs:
    """The runs, with those marked divided where their windows' second anchor changes."""
    pairs = np.unique(texts.mixed(runs.grams[often] + texts.mixed(runs.owners[often] + 1)))

    def is_often(grams: np.ndarray, owners: np.ndarray) -> np.ndarray:
        keys = texts.mixed(grams + texts.mixed(owners + 1))
        return pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] == keys

    finer = window_runs(own, window, gram, is_often)
    order = np.argsort(runs.begins[often])
    begins, ends = runs.begins[often][order], (runs.begins + runs.counts)[often][order]
    place = np.searchsorted(begins, finer.begins, "right") - 1
    inside = (place >= 0) & (finer.begins < ends[np.maximum(place, 0)])
    return Runs(*(np.r_[getattr(runs, f)[~often], getattr(finer, f)[inside]] for f in ("begins", "counts", "grams", "owners")))


def cut_repeats(
    docs: DataFrame, units: Callable[[pa.Array], Units], window: int, gram: int,
    compare: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]], keep_first: bool,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept``, the bytes of the units that stay.

    A unit goes if a window around it repeats. With ``keep_first`` the earliest
    occurrence of each window (least ``doc_id``, nulls first, then least place)
    does not count as a repeat. ``compare`` gets distinct strings and the order of
    their first occurrences; it returns a flag for each window of each string, end
    to end, and the number of windows of each.
    """
    if window - gram >= 255:
        raise ValueError("a window may have at most 255 grams")
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"))
    met = stored(_met(keyed, units, window, gram, keep_first))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram", COMPARED):
            grams = table["gram"].to_numpy()
            several = np.diff(np.flatnonzero(np.r_[True, grams[1:] != grams[:-1], True]))
            rivals = table.take(pa.array(np.flatnonzero(np.repeat(several > 1, several)))).combine_chunks()
            if not rivals.num_rows:
                continue
            at = rivals["place"].to_numpy().view(np.uint64)
            ranks = np.unique(rivals["_id"].to_numpy(), return_inverse=True)[1].astype(np.int64)
            begins = ((at >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            order, strings = (ranks << 33) + begins, rivals["string"].chunk(0)
            is_single = pc.binary_length(strings).to_numpy(zero_copy_only=False) == 0
            single, longer = np.flatnonzero(is_single), np.flatnonzero(~is_single)
            some = single[_equal_windows(rivals["gram"].to_numpy()[single], order[single], keep_first)]
            flags = [np.packbits([True]).tobytes()] * len(some)
            if len(longer):
                found, sizes = compare(strings.take(pa.array(longer)), order[longer])
                ends = texts.starts(sizes)
                repeated = np.flatnonzero(texts.totals(found, ends))
                flags += [np.packbits(found[ends[i] : ends[i + 1]]).tobytes() for i in repeated]
                some = np.r_[some, longer[repeated]]
            yield pa.RecordBatch.from_arrays([rivals["_id"].chunk(0).take(pa.array(some)), pa.array([at[i : i + 1].tobytes() for i in some], pa.binary()), pa.array(flags, pa.binary())], ["_id", "place", "flags"])

    sending = met.select("_id", *(F.col("found")[c].alias(c) for c in ("sends", "grams", "often")))
    strings = _strings(keyed.join(sending.where(F.exists("sends", lambda s: F.length(s) > 0)), "_id"), units, window, gram)
    settled = strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(settle, "_id long, place binary, flags binary")
    parts = settled.groupBy("_id").agg(F.collect_list("place").alias("parts"), F.collect_list("flags").alias("flags"))
    whole = met.select("_id", F.col("found")["whole"].alias("whole"))
    cut = keyed.join(whole, "_id", "left").join(parts, "_id", "left").select("doc_id", "text", "whole", "parts", "flags")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text", SLICE):
            own = units(batch["text"])
            begins, counts, _, _ = located(batch["text"], batch["whole"], own.offsets)
            removed = texts.covered(begins, begins + counts + window - 1, len(own.hashes))
            begins, counts, _, at = located(batch["text"], batch["parts"], own.offsets)
            if len(begins):
                flags = [flag for row in batch["flags"].to_pylist() for flag in row or ()]
                single = np.concatenate([b + np.flatnonzero(np.unpackbits(np.frombuffer(flags[i], np.uint8), count=n)) for b, n, i in zip(begins, counts, at)])
                removed |= texts.covered(single, single + window, len(own.hashes))
            inner = np.ones(len(removed), bool)
            inner[own.offsets[:-1][np.diff(own.offsets) > 0]] = False
            spans = removed & ~(np.r_[False, removed[:-1]] & inner)
            values = [np.diff(own.offsets), texts.totals(removed, own.offsets), texts.totals(spans, own.offsets)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, values), own.without(removed).cast(pa.binary())], ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    return cut.mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_units long, n_removed long, n_spans long, kept binary")
