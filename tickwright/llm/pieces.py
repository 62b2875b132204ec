"""SentencePiece segmentation with exact N-best lists, and decoding.

Over the lattice of all vocabulary pieces in a text, a forward Viterbi pass
gives the best score of every prefix. A backward A* search from the end uses
these scores as its estimate of what remains. The estimate is exact, so
segmentations leave the queue in order of their score and nothing else is
explored.

Where no piece of the vocabulary crosses from one word to the next, the lattice
of a text is a chain of small lattices, one for each word. The Viterbi passes of
all new words run together and give each word's best segmentation and what its
second best loses. Only the few words of a text that lose least can take part in
its next best segmentations, so only these are searched.
Pieces are scored by the logarithm of their rank, as frequencies in text fall
with rank; characters without a piece are written as bytes.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import texts
from tickwright.llm.repeats import range_digests

BEST = 4
#: Loss in score of each byte of a character that has no piece.
BYTE_LOSS = 20.0
#: Scores are whole numbers of this part, so that equal totals are exactly equal.
UNIT = 1e-6
NOTHING = -(1 << 60)
#: Words up to this length are segmented together, so many at a time.
SHORT, TOGETHER = 24, 2_000
#: Distinct words whose lists a worker remembers.
REMEMBERED = 600_000
#: Ways to divide a text, finest first; a model uses the first that none of its pieces crosses.
DIVISIONS = (
    re.compile(r"\n| *[A-Za-z\u00C0-\u024F]+| *[^ \nA-Za-z\u00C0-\u024F]+| +"),
    re.compile(r"\n| *[^ \n]+| +"),
    re.compile(r"(?s).+"),
)


class Segmenter:
    """Segments texts with the pieces of one model; what it has found for a word serves all later ones."""

    def __init__(self, model_file: str, best: int = BEST) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.best = best
        count = model.get_piece_size()
        pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(count)]
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = sorted(plain, key=lambda i: -model.get_score(i))
        self.scores = {pieces[i]: (round(-math.log(rank + 10) / UNIT), (i,)) for rank, i in enumerate(ranked)}
        self.longest = max(map(len, self.scores))
        spelt = "".join(self.scores).encode("utf-32-le")
        ends = np.cumsum([0, *map(len, self.scores)])
        digests = range_digests(texts.mixed(np.frombuffer(spelt, np.uint32).astype(np.uint64) + np.uint64(1)), ends[:-1], ends[1:])
        order = np.argsort(digests)
        #: Digests of the pieces in ascending order, and with each its score and id.
        self.digests, self.by_digest = digests[order], np.array([(score, ids[0]) for score, ids in self.scores.values()])[order]
        self.divide = next(d.findall for d in DIVISIONS if all(len(d.findall(piece)) == 1 for piece in self.scores))
        self.spelling = [piece.encode() for piece in pieces]
        for byte, i in self.bytes.items():
            self.spelling[i] = bytes([byte])
        self.spelt = np.frombuffer(b"".join(self.spelling), np.uint8)
        self.spelt_at = texts.starts(np.array(list(map(len, self.spelling)), np.int64))
        self.byte_loss = round(BYTE_LOSS / UNIT)
        self._forget()

    def _forget(self) -> None:
        #: Hashes of the known words in ascending order, and the entry of each. Strings would take many times the memory.
        self.known, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        #: Per word the loss of its second best segmentation, and the offset of its best one's ids.
        self.second, self.ids, self.at = np.zeros(0), np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.searched: dict[str, list[tuple[int, tuple[int, ...]]]] = {}

    def lattice(self, word: str) -> tuple[list[list[tuple[int, int, tuple[int, ...]]]], list[int]]:
        """For each place the edges that end there (best score of a path through the edge, its begin and ids), and each prefix's best score."""
        piece, longest = self.scores.get, self.longest
        into: list[list[tuple[int, int, tuple[int, ...]]]] = [[]]
        forward = [0]
        for end in range(1, len(word) + 1):
            edges, best = [], NOTHING
            for begin in range(end - longest if end > longest else 0, end):
                if found := piece(word[begin:end]):
                    total = forward[begin] + found[0]
                    edges.append((total, begin, found[1]))
                    if total > best:
                        best = total
            if not edges or edges[-1][1] != end - 1:  # a character without a piece of its own
                data = word[end - 1].encode()
                total = forward[-1] - self.byte_loss * len(data)
                edges.append((total, end - 1, tuple(self.bytes[b] for b in data)))
                best = max(best, total)
            into.append(edges)
            forward.append(best)
        return into, forward

    def search(self, word: str) -> list[tuple[int, tuple[int, ...]]]:
        """The best segmentations of a word with what they lose against the best, best first.

        An open path reaches from some place to the end. As the prefix scores are
        exact, what it loses is final: some whole path through it loses just that.
        So no more open paths are kept than segmentations are still wanted.
        """
        into, forward = self.lattice(word)
        queue: list[tuple] = [(0, len(word), 0, None)]
        found: list[tuple[int, tuple[int, ...]]] = []
        pushed = 0
        while queue and len(found) < self.best:
            loss, place, _, tail = queue.pop(0)
            wanted = self.best - len(found)
            while place:
                best = forward[place]
                follow = None
                for total, begin, ids in into[place]:
                    if total == best and follow is None:
                        follow = begin, (ids, tail)
                    elif len(queue) < wanted or loss + best - total < queue[-1][0]:
                        pushed += 1
                        insort(queue, (loss + best - total, begin, pushed, (ids, tail)))
                        del queue[wanted:]
                place, tail = follow
            path: list[int] = []
            while tail:
                path += tail[0]
                tail = tail[1]
            found.append((loss, tuple(path)))
        return found

    def _find(self, words: pa.Array) -> np.ndarray:
        """The entries of distinct words; new ones are segmented first."""
        hashes = texts.hashes(words)
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.r_[self.known, np.uint64(0)][place] != hashes)
        if len(new):
            new = new[np.argsort(hashes[new])]
            entries = self._learn(words.take(pa.array(new)).to_pylist())
            self.known, self.entries = np.insert(self.known, place[new], hashes[new]), np.insert(self.entries, place[new], entries)
            place = np.searchsorted(self.known, hashes)
        return self.entries[place]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Segments new words and returns their entries."""
        order, second, ids, sizes = [], [self.second], [self.ids], []
        for low in range(0, len(words), TOGETHER):
            lengths = np.array(list(map(len, words[low : low + TOGETHER])))
            short = low + np.flatnonzero(lengths <= SHORT)
            found, counts, losses, whole = self._viterbi([words[i] for i in short])
            rest = np.r_[short[~whole], low + np.flatnonzero(lengths > SHORT)]  # long words and those with characters to be written as bytes
            lists = [self.search(words[i])[:2] for i in rest]
            order += [short[whole], rest]
            second += [losses[whole], np.array([some[1][0] if len(some) > 1 else math.inf for some in lists])]
            ids += [found[np.repeat(whole, counts)], np.array([i for some in lists for i in some[0][1]], np.int32)]
            sizes += [counts[whole], np.array([len(some[0][1]) for some in lists], np.int64)]
        entries = np.zeros(len(words), np.int64)
        entries[np.concatenate(order)] = len(self.second) + np.arange(len(words))
        self.second, self.ids = np.concatenate(second), np.concatenate(ids)
        self.at = np.r_[self.at, self.at[-1] + np.cumsum(np.concatenate(sizes))]
        return entries

    def _viterbi(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words at once: the ids of their best segmentations, how many, what the second best loses, and whether all characters have pieces."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        at = texts.starts(lengths)
        units = texts.mixed(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        left = np.repeat(at[1:], lengths) - np.arange(len(units))
        widest = min(self.longest, SHORT)
        scores = np.full((widest + 1, len(units)), NOTHING)
        ids = np.zeros((widest + 1, len(units)), np.int32)
        for size in range(1, widest + 1):
            begins = np.flatnonzero(left >= size)
            digests = range_digests(units, begins, begins + size)
            place = np.minimum(np.searchsorted(self.digests, digests), len(self.digests) - 1)
            real = self.digests[place] == digests
            scores[size, begins[real]], ids[size, begins[real]] = self.by_digest[place[real]].T
        whole = texts.totals(scores[1] == NOTHING, at) == 0
        scores[1][scores[1] == NOTHING] = -self.byte_loss
        # Best scores up to and from each place, word by row; of equal ones the longest last piece counts.
        ahead, behind = np.full((2, len(words), SHORT + widest + 1), NOTHING)
        step = np.zeros((len(words), SHORT + 1), np.int64)
        ahead[:, 0] = 0
        behind[np.arange(len(words)), lengths] = 0
        for end in range(1, SHORT + 1):
            rows = np.flatnonzero(lengths >= end)
            for size in range(min(end, widest), 0, -1):
                total = ahead[rows, end - size] + scores[size, at[rows] + end - size]
                more = total > ahead[rows, end]
                ahead[rows[more], end], step[rows[more], end] = total[more], size
        for begin in range(SHORT - 1, -1, -1):
            rows = np.flatnonzero(lengths > begin)
            for size in range(1, widest + 1):
                behind[rows, begin] = np.maximum(behind[rows, begin], scores[size, at[rows] + begin] + behind[rows, begin + size])
        path, rows, ends = [], np.flatnonzero(lengths), lengths.copy()
        while len(rows):
            sizes = step[rows, ends[rows]]
            ends[rows] -= sizes
            path.append((at[rows] + ends[rows], sizes))
            rows = rows[ends[rows] > 0]
        begins, sizes = (np.concatenate(c) for c in zip(*path)) if path else (np.zeros(0, np.int64),) * 2
        order = np.argsort(begins)
        begins, sizes = begins[order], sizes[order]
        best = ahead[np.arange(len(words)), lengths]
        # Every other path has an edge that the best one lacks; the best path through each such edge is known.
        row = np.repeat(np.arange(len(words)), lengths)
        inner = np.arange(len(units)) - at[row]
        through = np.full(len(units), NOTHING)
        other = scores.copy()
        other[sizes, begins] = NOTHING
        for size in range(1, widest + 1):
            through = np.maximum(through, ahead[row, inner] + other[size] + behind[row, inner + size])
        second = best - np.maximum.reduceat(through, at[:-1]) if len(words) else best
        return ids[sizes, begins], np.diff(np.searchsorted(begins, at)), np.where(second < -NOTHING // 2, second, math.inf), whole

    def encode(self, column: pa.Array) -> tuple[pa.ListArray, list[list[dict]]]:
        """Each text's best ids, and its next best segmentations: what they lose, and which of the best ids they replace by which."""
        split = [self.divide(f" {text}") if text else [] for text in column.to_pylist()]
        words = [word for found in split for word in found]
        if len(self.known) > REMEMBERED:
            self._forget()
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        entries = self._find(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.at[entries + 1] - self.at[entries]
        ends = texts.starts(sizes)
        ids = self.ids[np.repeat(self.at[entries] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = texts.starts(np.array([len(found) for found in split], np.int64))
        second = self.second[entries]
        others = []
        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            near = np.arange(low, high) if self.best > 1 else np.arange(0)
            if len(near) >= self.best:
                near = near[np.argpartition(second[low:high], self.best - 2)[: self.best - 1]]
            lists = {place: self._searched(words[place]) for place in near.tolist()}
            losses = [(loss, place, rank) for place, found in lists.items() for rank, (loss, _) in enumerate(found) if rank]
            others.append([
                {"loss": total * UNIT, "changes": [{"at": int(ends[p] - ends[low]), "length": int(sizes[p]), "ids": list(lists[p][rank][1])} for p, rank in chosen]}
                for total, chosen in merged(losses, self.best)[1:]
            ])
        return pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(ids)), others

    def _searched(self, word: str) -> list[tuple[int, tuple[int, ...]]]:
        if word not in self.searched:
            self.searched[word] = self.search(word)
        return self.searched[word]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; exact for whatever ``encode`` returned."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")[1:]


    def decode_all(self, column: pa.Array) -> pa.Array:
        """The texts of many lists of ids; null where a list is."""
        ids, counts = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        sizes = np.diff(self.spelt_at)[ids]
        inner = texts.starts(sizes)
        data = self.spelt[np.repeat(self.spelt_at[ids] - inner[:-1], sizes) + np.arange(inner[-1])]
        ends = inner[texts.starts(counts)]
        some = np.flatnonzero(np.diff(ends))
        if (data[ends[some]] != 32).any():  # not lists that encode() made
            return pa.array([None if row is None else self.decode(row) for row in column.to_pylist()], pa.string())
        data = np.delete(data, ends[some])
        ends -= texts.starts(np.diff(ends) > 0)
        decoded = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pc.if_else(column.is_valid(), decoded, None).cast(pa.binary()).cast(pa.string())


@cache
def segmenter(model_file: str, best: int = BEST) -> Segmenter:
    """One for each process, so that what it has found serves later tasks."""
    return Segmenter(model_file, best)


def merged(losses: list[tuple[int, int, int]], best: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """The ``best`` least totals of choices in which each place takes at most one loss.

    ``losses`` holds (loss, place, rank) for every place that can matter.
    Returned are the totals with the chosen (place, rank) pairs, least first.
    """
    by_place: dict[int, list[tuple[int, int]]] = {}
    for loss, place, rank in losses:
        by_place.setdefault(place, []).append((loss, rank))
    totals: list[tuple[int, tuple[tuple[int, int], ...]]] = [(0, ())]
    for place, options in sorted(by_place.items()):
        more = [(total + loss, (*chosen, (place, rank))) for total, chosen in totals for loss, rank in options]
        totals = heapq.nsmallest(best, [*totals, *more])
    return totals


ALTERNATIVES = "array<struct<loss:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>"


def encode(docs: DataFrame, model_file: str, best: int = BEST, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with ``ids``, the best segmentation of ``text``, and ``alternatives``, the next best.

    An alternative holds its loss in score and the places where it replaces some
    of ``ids`` by others. Null and empty texts have no ids and no alternatives.
    Columns of ``docs`` named like these two are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "alternatives")]
    rows = docs.select(*kept, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "_text", texts.SLICE_BYTES // 2):
            ids, others = segmenter(model_file, best).encode(batch["_text"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids, pa.array(others, arrow)], [*kept, "ids", "alternatives"])

    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    arrow = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))]))
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) + f", ids array<int>, alternatives {ALTERNATIVES}")


def decode(encoded: DataFrame, model_file: str, name: str = "decoded") -> DataFrame:
    """Adds the text that ``ids`` stand for; null where they are."""
    columns = [c for c in encoded.columns if c != name]
    rows = encoded.select(*columns)
    place = columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, segmenter(model_file).decode_all(part.column(place))], [*columns, name])

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", `{name}` string")
