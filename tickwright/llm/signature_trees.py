"""Exact similarity join on word shingles, with signature trees over the documents that can match.

Two texts link when their sets of shingles have a Jaccard similarity of at least
the threshold, so their sets differ in few shingles. Each set is divided by hash
into more segments than that, and texts that link agree in at least one whole
segment. That brings possible partners together without losing any:

1. Sets that agree in a segment meet with short token bitmaps. Pairs that can
   overlap enough by these connect the sets to blocks. Texts that share only a
   passage agree in segments too, but do not end up in one block for it.
2. Large blocks are divided by set size and hash into pairs of bounded parts.
3. In each part a tree is built whose nodes hold the OR of the token bitmaps
   below them and the range of set sizes. Pairs of nodes are followed downwards
   together and left when their greatest possible overlap is too small, or when
   all below them is linked already. Pairs of sets that remain are compared exactly.

The third step runs twice. First only short bitmaps travel, and sets that can
overlap enough with no other drop out, such as those that share just a passage.
The whole sets of the others follow.

Equal sets are one node of the graph, so copies cost nothing. Hashes of
shingles have 48 bits, those of whole sets 64.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import texts
from tickwright.llm.bitmaps import bit_map, in_map
from tickwright.llm.components import components
from tickwright.llm.repeats import dealt, from_binary, whole_groups
from tickwright.llm.storage import stored

SHINGLE = 5
#: Least similarity of linked texts, in percent.
SIMILARITY = 80
#: Sets that a tree holds from each part of a large block.
PART = 4000
#: Sets in a part from which a tree is built for it; fewer are compared pair by pair.
FEW = 32
#: Bytes of sets compared at once where parts are small.
COMPARED = 1 << 20
#: Children of a node.
FAN = 8
#: Bits of the token bitmaps, per token of a middling set.
SPREAD = 16
#: Bits, per token of a set, of the bitmap that travels ahead of it.
SHORT_SPREAD = 2
HASH_BITS = 48


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, end to end, and each text's offset in them."""
    words = texts.Words(column)
    words.vocabulary = pc.ascii_lower(words.vocabulary)
    hashes, counts = words.hashes(), np.diff(words.offsets)
    owners = words.owners()
    grams = texts.gram_hashes(hashes, size)
    inside = owners[: len(grams)] == owners[len(owners) - len(grams) :]
    found, whose = [grams[inside]], [owners[: len(grams)][inside]]
    for few in range(1, size):  # a short text is one shingle
        short = np.flatnonzero(counts == few)
        if len(short):
            found.append(texts.mixed(texts.gram_hashes(hashes, few)[words.offsets[short]] + np.uint64(few)))
            whose.append(short)
    keys = (np.concatenate(whose).astype(np.uint64) << np.uint64(HASH_BITS)) | (np.concatenate(found) >> np.uint64(64 - HASH_BITS))
    keys = np.sort(keys)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    offsets = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), offsets


def segment_hashes(hashes: np.ndarray, offsets: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that any two sets of sufficient similarity share at least one of, with the position of each one's set.

    Sizes fall in classes that grow by half. The smaller set's class fixes the
    number of segments, so a set is divided for its own class and for that of
    the smallest set it may link with. A set with too many empty segments gives
    its least shingles instead, of which two such sets share one.
    """
    sizes = np.diff(offsets)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    edge = lambda size: np.floor(np.log(np.maximum(size, 1)) / math.log(1.5) + 1e-9).astype(np.int64)
    own, lower = edge(sizes), edge(-(-sizes * similarity // 100))
    found, whose, sparse = [], [], np.zeros(len(sizes), bool)
    for group, active in ((own, sizes > 0), (lower, (sizes > 0) & (lower != own))):
        largest = np.ceil(1.5 ** (group + 1) + 1e-6)
        differ = np.floor(largest * (100 - similarity) / similarity + 1e-9).astype(np.int64)
        segments = differ + 3 + differ // 8
        chosen = active[owners]
        at, mine = hashes[chosen], owners[chosen]
        if not len(at):
            continue
        segment = ((at >> np.uint64(HASH_BITS - 32)) * segments[mine].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (mine[1:] != mine[:-1])])
        sums = np.add.reduceat(texts.mixed(at), first)
        found.append(texts.mixed(sums + texts.mixed((segment[first] << np.uint64(8)) | group[mine[first]].astype(np.uint64))))
        whose.append(mine[first])
        sparse |= active & (np.bincount(mine[first], minlength=len(sizes)) <= differ)
    some = np.flatnonzero(sparse)
    if len(some):
        prefix = sizes[some] - -(-sizes[some] * similarity // 100) + 1
        at = np.repeat(offsets[some] - texts.starts(prefix)[:-1], prefix) + np.arange(prefix.sum())
        found.append(texts.mixed(hashes[at] ^ np.uint64(0x5BD1E995)))
        whose.append(np.repeat(some, prefix))
    return (np.concatenate(found), np.concatenate(whose)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def six_bytes(values: np.ndarray) -> np.ndarray:
    """48-bit values in rows of six bytes."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def from_six_bytes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column of byte strings that lie end to end in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return texts.mixed(texts.totals(texts.mixed(hashes), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def short_maps(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's token bitmap, end to end, and each one's offset in them; widths are powers of two that grow with the set."""
    sizes = np.diff(offsets)
    widths = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(SHORT_SPREAD * sizes, 1)))).astype(np.int64)
    begins = texts.starts(widths)
    marks = np.zeros(begins[-1], bool)
    marks[np.repeat(begins[:-1], sizes) + (hashes.astype(np.int64) & np.repeat(widths - 1, sizes))] = True
    return np.packbits(marks, bitorder="little"), begins // 8


class Tree:
    """Nodes over sets, with bitmaps, size ranges and spare tokens; similar sets should be neighbours."""

    def __init__(self, maps: np.ndarray, sizes: np.ndarray, spare: np.ndarray) -> None:
        self.width = 64 * maps.shape[1]
        #: Per level from the sets upwards: bitmaps, least and greatest size, most tokens that share a bit with another.
        self.levels = [(maps, sizes, sizes, spare)]
        while len(self.levels[-1][1]) > 1:
            maps, least, most, spare = self.levels[-1]
            at = np.arange(0, len(least), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(spare, at)))

    @classmethod
    def of_sets(cls, sets: list[np.ndarray]) -> Tree:
        sizes = np.array([len(s) for s in sets])
        width = 1 << max(6, math.ceil(math.log2(SPREAD * np.median(sizes))))
        bits = np.zeros((len(sets), width // 8), np.uint8)
        for row, tokens in zip(bits, sets):
            marks = np.zeros(width, np.uint8)
            marks[(tokens % np.uint64(width)).astype(np.int64)] = 1
            row[:] = np.packbits(marks)
        maps = bits.view(np.uint64)
        return cls(maps, sizes, sizes - np.bitwise_count(maps).sum(axis=1).astype(np.int64))

    @classmethod
    def of_short_maps(cls, short: list[bytes], sizes: np.ndarray) -> Tree:
        """A tree over bitmaps of several widths: wider ones are folded to the middling width, narrower ones repeated."""
        widths = np.array([len(s) for s in short])
        width = int(np.sort(widths)[len(widths) // 2])
        bits = np.zeros((len(short), width), np.uint8)
        for row, own in zip(bits, short):
            own = np.frombuffer(own, np.uint8)
            row[:] = np.bitwise_or.reduce(own.reshape(-1, width), axis=0) if len(own) > width else np.resize(own, width)
        maps = bits.view(np.uint64)
        marked = np.bitwise_count(maps).sum(axis=1).astype(np.int64) * np.minimum(widths, width) // width
        return cls(maps, sizes, sizes - marked)

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, similarity: int) -> np.ndarray:
        """Whether anything below nodes ``a`` can overlap enough with anything below nodes ``b``."""
        maps, least, most, spare = self.levels[level]
        fits = (100 * most[a] >= similarity * least[b]) & (100 * most[b] >= similarity * least[a])
        for at in np.array_split(np.flatnonzero(fits), 1 + int(fits.sum()) * self.width // (2 << 24)):
            x, y = a[at], b[at]
            overlap = np.bitwise_count(maps[x] & maps[y]).sum(axis=1).astype(np.int64) + np.minimum(spare[x], spare[y])
            fits[at] = (100 + similarity) * overlap >= similarity * (least[x] + least[y])
        return fits

    def links(self, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect all sets which similar pairs connect; needless pairs are not compared."""

        def similar(x: int, y: int) -> bool:
            common = np.intersect1d(sets[x], sets[y], assume_unique=True).size
            return 100 * common >= similarity * (len(sets[x]) + len(sets[y]) - common)

        return self._connecting(similar, similarity)

    def possible_links(self, similarity: int) -> list[tuple[int, int]]:
        """The same for pairs that may be similar, as far as the bitmaps tell."""
        return self._connecting(lambda x, y: True, similarity)

    def _connecting(self, similar: Callable[[int, int], bool], similarity: int) -> list[tuple[int, int]]:
        label, out = np.arange(len(self.levels[0][1])), []

        def compare(a: np.ndarray, b: np.ndarray) -> None:
            apart = label[a] != label[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                if label[x] != label[y] and similar(x, y):
                    out.append((x, y))
                    label[label == label[y]] = label[x]

        self._follow(label, compare, similarity)
        return out

    def with_partners(self, similarity: int) -> np.ndarray:
        """Which sets may be similar to another one, as far as the bitmaps tell."""
        label = np.arange(len(self.levels[0][1]))

        def mark(a: np.ndarray, b: np.ndarray) -> None:
            label[a] = label[b] = -1

        self._follow(label, mark, similarity)
        return label < 0

    def _follow(self, label: np.ndarray, compare: Callable[[np.ndarray, np.ndarray], None], similarity: int) -> None:
        """Calls ``compare`` with possible pairs, neighbours first; sets that have one label by then need no comparison."""
        near = np.arange(len(label) - 1)
        near = near[self.possible(0, near, near + 1, similarity)]
        compare(near, near + 1)
        down = np.arange(FAN)
        todo = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                compare(a, b)
                continue
            low, high = (f.reduceat(label, np.arange(0, len(label), FAN**level)) for f in (np.minimum, np.maximum))
            open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            # Few node pairs are opened at a time, so those that wait stay few too.
            a, b = a[open_, None, None], b[open_, None, None]
            level -= 1
            left = (a * FAN + down[:, None] + 0 * down).ravel()
            right = (b * FAN + 0 * down[:, None] + down).ravel()
            below = len(self.levels[level][1])
            real = (left < below) & (right < below) & ((left < right) if level == 0 else (left <= right))
            left, right = left[real], right[real]
            fits = self.possible(level, left, right, similarity)
            left, right = left[fits], right[fits]
            todo += [(level, *pair) for pair in zip(*(np.array_split(side, 1 + len(side) // 4096) for side in (left, right)))]


def possible_pairs(parts: np.ndarray, short: list[bytes], sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with one part whose sets may be similar, as far as their short bitmaps tell. Equal parts are neighbours."""
    later = np.searchsorted(parts, parts, "right") - np.arange(len(parts)) - 1
    a = np.repeat(np.arange(len(parts)), later)
    b = a + 1 + np.arange(len(a)) - np.repeat(texts.starts(later)[:-1], later)
    near = (100 * sizes[a] >= similarity * sizes[b]) & (100 * sizes[b] >= similarity * sizes[a])
    a, b = a[near], b[near]
    fits, widths = np.zeros(len(a), bool), np.array([len(s) for s in short])[a]
    for width in np.unique(widths):  # bitmaps of about one width, so that none is folded much
        at = np.flatnonzero(widths == width)
        used, place = np.unique(np.r_[a[at], b[at]], return_inverse=True)
        fits[at] = Tree.of_short_maps([short[i] for i in used], sizes[used]).possible(0, *np.split(place.ravel(), 2), similarity)
    return a[fits], b[fits]


def connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the least one that pairs connect it with."""
    label = np.arange(size)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
    return label


def _agreements(sets: DataFrame) -> DataFrame:
    """Which sets (``node``) agree in a segment: they share a ``component``, and only one for all segments that the same sets agree in."""
    buckets = 4 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["segments"].to_pylist()
            sizes, segments = np.array([len(s) // 6 for s in packed], np.int64), from_six_bytes(b"".join(packed))
            sent = dealt(buckets, segments, nodes=np.repeat(batch["node"].to_numpy(), sizes), segments=six_bytes(segments))
            # A set has several segments in a bucket, so it is named once there, with their number.
            runs = [np.frombuffer(nodes, np.int64) for nodes in sent["nodes"].to_pylist()]
            begins = [np.flatnonzero(np.r_[True, run[1:] != run[:-1]]) for run in runs]
            nodes = pa.array([run[first].tobytes() for run, first in zip(runs, begins)], pa.binary())
            counts = pa.array([np.diff(np.r_[first, len(run)]).astype(np.uint32).tobytes() for run, first in zip(runs, begins)], pa.binary())
            yield pa.RecordBatch.from_arrays([sent["bucket"], nodes, counts, sent["segments"]], ["bucket", "nodes", "counts", "segments"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", 1):
            nodes = np.repeat(from_binary(table["nodes"], np.int64), from_binary(table["counts"], np.uint32))
            segments = from_six_bytes(b"".join(table["segments"].to_pylist()))
            order = np.lexsort((nodes, segments))
            nodes, segments = nodes[order], segments[order]
            new = np.r_[True, (segments[1:] != segments[:-1]) | (nodes[1:] != nodes[:-1])][: len(nodes)]
            nodes, segments = nodes[new], segments[new]
            begins = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]][: len(nodes)])
            ends = np.r_[begins, len(nodes)].astype(np.int64)
            several = np.flatnonzero(np.diff(ends) > 1)
            groups, first = np.unique(_digests(nodes.view(np.uint64), ends)[several], return_index=True)
            chosen = several[first]
            sizes = np.diff(ends)[chosen]
            members = np.repeat(ends[chosen] - texts.starts(sizes)[:-1], sizes) + np.arange(sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(groups, sizes)), pa.array(nodes[members])], ["component", "node"])

    sent = sets.select("node", "segments").mapInArrow(emit, "bucket int, nodes binary, counts binary, segments binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(agree, "component long, node long").distinct()


def _blocks(members: DataFrame, agreements: DataFrame, similarity: int) -> DataFrame:
    """Which sets (``node``) may be similar, directly or through others: their ``component``."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", COMPARED):
            parts, nodes, sizes = (table[c].to_numpy() for c in ("part", "node", "n_shingles"))
            short = table["short"].to_pylist()
            ends = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True])
            small = np.flatnonzero(np.repeat(np.diff(ends) <= FEW, np.diff(ends)))
            label = connected(len(small), *possible_pairs(parts[small], [short[i] for i in small], sizes[small], similarity))
            found = [np.column_stack([nodes[small], nodes[small][label]])]
            for begin, end in zip(ends[:-1], ends[1:]):
                if end - begin > FEW:
                    order = begin + np.argsort(table["least"][begin:end].to_numpy(), kind="stable")
                    order = order[Tree.of_short_maps([short[i] for i in order], sizes[order]).with_partners(similarity)]
                    if len(order):
                        pairs = Tree.of_short_maps([short[i] for i in order], sizes[order]).possible_links(similarity)
                        found.append(nodes[order[np.array(pairs, np.int64).reshape(-1, 2)]])
            pairs = np.concatenate(found)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    # Bitmaps join last, so that they travel once for each part and no more.
    placed = _parts(members.select("node", "n_shingles").join(agreements, "node"), similarity)
    met = placed.join(members.select("node", "least", "short"), "node")
    return components(met.repartition("part").sortWithinPartitions("part").mapInArrow(connect, "a long, b long"))


def _parts(members: DataFrame, similarity: int) -> DataFrame:
    """Each member with every part of its block that it is compared in; a small block is one part."""
    ratio = -math.log(similarity / 100) if similarity < 100 else 1e-9
    sizes = members.groupBy("component").agg(F.count("*").alias("total"))
    banded = members.join(sizes, "component").withColumn("band", F.when(F.col("total") <= PART, 0).otherwise(F.floor(F.log(F.greatest("n_shingles", F.lit(1))) / ratio + 1e-9)).cast("long"))
    shares = banded.groupBy("component", "band").agg(F.ceil(F.count("*") / PART).alias("shares"))
    above, below = (shares.select("component", (F.col("band") + step).alias("band"), F.col("shares").alias(name)) for step, name in ((-1, "above"), (1, "below")))
    shares = shares.join(above, ["component", "band"], "left").join(below, ["component", "band"], "left")
    own = F.pmod(F.xxhash64("node"), F.col("shares"))
    # A part that joins neighbouring bands also compares the sets of each, so a set meets its own share there.
    alone = F.coalesce("above", "below").isNull()

    def pairs(count: str, band: int, form) -> F.Column:
        partners = F.when(F.col(count) > 0, F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).otherwise(F.array().cast("array<bigint>"))
        if count == "shares":
            partners = F.filter(partners, lambda other: alone | (other != own))
        return F.transform(partners, lambda other: F.xxhash64("component", F.col("band") + band, *form(other)))

    every = F.concat(
        pairs("shares", 0, lambda other: (F.lit(0), F.least(own, other), F.greatest(own, other))),
        pairs("above", 0, lambda other: (F.lit(1), own, other)),
        pairs("below", -1, lambda other: (F.lit(1), other, own)),
    )
    return banded.join(shares, ["component", "band"]).select(*(c for c in members.columns if c != "component"), F.explode(every).alias("part"))


def groups(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``_key`` (a hash of id and text), ``doc_id``, ``n_shingles``, ``component_id`` and ``stays``.

    ``component_id`` is the least ``doc_id`` that links reach; ``stays`` marks
    the row with that id (and its exact repetitions). Texts without words link
    with nothing. A row without an id can link, but names no component.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            hashes, offsets = shingle_sets(batch["text"], shingle)
            found, whose = segment_hashes(hashes, offsets, similarity)
            order = np.argsort(whose, kind="stable")
            ends = texts.starts(np.bincount(whose, minlength=batch.num_rows))
            least = np.r_[hashes, np.uint64(0)][offsets[:-1]].astype(np.int64)
            maps, begins = short_maps(hashes, offsets)
            columns = {
                "_key": batch["_key"], "doc_id": batch["doc_id"], "n_shingles": pa.array(np.diff(offsets)), "node": pa.array(_digests(hashes, offsets)),
                "least": pa.array(least), "short": _binary(maps, begins), "segments": _binary(six_bytes(found[order] >> np.uint64(16)), ends * 6),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", 1):
            table = table.sort_by("least")
            some = Tree.of_short_maps(table["short"].to_pylist(), table["n_shingles"].to_numpy()).with_partners(similarity)
            yield from table.select(["_key", "node", "part"]).filter(pa.array(some)).combine_chunks().to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part", 1):
            nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
            sets = [from_six_bytes(s.as_py()) for s in table["tokens"].take(pa.array(first))]
            order = sorted(range(len(sets)), key=lambda i: (sets[i][:4].tolist(), len(sets[i])))
            ordered = [sets[i] for i in order]
            found = Tree.of_sets(ordered).links(ordered, similarity) if len(sets) > 1 else []
            a, b = (np.array([nodes[order[pair[k]]] for pair in found], np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(in_map(marked.value, batch["_key"].to_numpy())))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(map(candidates, batches)):
            hashes, offsets = shingle_sets(batch["text"], shingle)
            yield pa.RecordBatch.from_arrays([batch["_key"], _binary(six_bytes(hashes), offsets * 6)], ["_key", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_key"), "doc_id", "text")
    rows = stored(keyed.mapInArrow(describe, f"_key long, doc_id {kind}, n_shingles long, node long, least long, short binary, segments binary"))
    sets = rows.where("n_shingles > 0")
    agreements = stored(_agreements(sets))
    distinct = sets.groupBy("node").agg(F.min("_key").alias("_key"), *(F.first(c).alias(c) for c in ("n_shingles", "least", "short")))
    members = stored(distinct.join(agreements, "node", "left_semi"))
    met = _parts(members.join(_blocks(members, agreements, similarity), "node"), similarity).repartition("part").sortWithinPartitions("part")
    parts = stored(met.mapInArrow(sift, "_key long, node long, part long"))
    # Only sets that can link travel: the map lets few other texts through, which the join drops.
    marked = docs.sparkSession.sparkContext.broadcast(bit_map(parts, "_key"))
    tokens = keyed.select("_key", "text").mapInArrow(unpack, "_key long, tokens binary")
    compared = parts.join(tokens, "_key").select("part", "node", "tokens").repartition("part").sortWithinPartitions("part")
    linked = components(compared.mapInArrow(compare, "a long, b long"))
    joined = rows.select("_key", "doc_id", "n_shingles", "node").join(linked, "node", "left")
    # Texts without words all have the same empty set, yet each is a group of its own.
    own = joined.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("_key")))
    first = own.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first"))
    return own.join(first, "component").select("_key", "doc_id", "n_shingles", "component_id", (F.col("_key") == F.col("first._key")).alias("stays"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without all but one of each group of linked texts; all columns stay as they are."""
    stays = groups(docs, shingle, similarity).where("stays").select(F.col("_key").alias("_stays")).distinct()
    keyed = docs.withColumn("_stays", F.xxhash64("doc_id", "text")).join(stays, "_stays", "left_semi")
    return keyed.dropDuplicates(["_stays"]).drop("_stays")
