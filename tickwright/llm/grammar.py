"""Token ids in files compressed by a grammar that keeps random access.

Every shard of consecutive documents is compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, and the pairs
become the rules. With each rule goes the number of ids it expands to, so any
document is decoded by finding its place among the symbols and expanding only
these. A file row holds one shard; the files are Parquet, so a failed task is
simply written again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm import texts

#: Passes over a shard, each replacing all pairs that are then frequent.
ROUNDS = 5
#: Occurrences from which a pair is worth a rule (its two symbols, its length, and a pass).
FREQUENT = 12
#: Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: New words that the tokeniser gets as one text.
TOGETHER = 200
#: A word of Latin letters that keep their number in lower case, with or without a mark after it.
PLAIN = "^[A-Za-z\u00AA\u00B5\u00BA\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+[,.]?$"
_TABLE = np.uint64(20)


class WordEncoder:
    """Encodes texts word by word, for lower-casing byte-level tokenisers that split at white space and around letters.

    Each Latin word is looked up once, whatever its case and with or without a
    comma or full stop.
    """

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        #: Which ids end a word.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _tokenize(self, plain: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each plain word has, and all ids; many words go to the tokeniser as one text, and the ids tell where each ends."""
        lines = [" ".join(plain[low : low + TOGETHER]) for low in range(0, len(plain), TOGETHER)]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], np.uint32)
        return np.diff(np.flatnonzero(self.last[ids]), prepend=-1), ids

    def _add(self, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Keeps the ids of some words and returns the words' entries."""
        entries = len(self.at) - 1 + np.arange(len(sizes))
        self.ids, self.at = np.r_[self.ids, ids], np.r_[self.at, self.at[-1] + np.cumsum(sizes)]
        return entries

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The entries of new words; those that differ in case or in the mark after them share one look-up."""
        entries = np.zeros(len(words), np.int64)
        is_plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        others = [e.ids for e in self.tokenizer.encode_batch_fast(words.filter(pa.array(~is_plain)).to_pylist(), add_special_tokens=False)]
        entries[~is_plain] = self._add(np.array(list(map(len, others)), np.int64), np.array(list(chain.from_iterable(others)), np.uint32))
        plain = words.filter(pa.array(is_plain))
        bare = pc.utf8_rtrim(plain, ",.")
        coded = pc.utf8_lower(bare).dictionary_encode()
        lower = coded.dictionary.to_pylist()
        if new := [word for word in lower if word not in self.known]:
            self.known.update(zip(new, self._add(*self._tokenize(new)).tolist()))
        found = np.array([self.known[word] for word in lower], np.int64)[coded.indices.to_numpy()]
        marked = np.flatnonzero(pc.not_equal(plain, bare).to_numpy(zero_copy_only=False))
        if len(marked):
            sizes = np.diff(self.at)[found[marked]] + 1
            ends = np.cumsum(sizes)
            place = np.repeat(self.at[:-1][found[marked]] - ends + sizes, sizes) + np.arange(ends[-1])
            ids = self.ids[np.minimum(place, len(self.ids) - 1)]
            comma, stop = (self.tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in ",.")
            ids[ends - 1] = np.where(pc.ends_with(plain.take(pa.array(marked)), ",").to_numpy(zero_copy_only=False), comma, stop)
            found[marked] = self._add(sizes, ids)
        entries[is_plain] = found
        return entries

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, ``end`` after each text, and each text's offset."""
        words = texts.Words(column)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self._forget()
        found = np.array([self.known.get(word, -1) for word in vocabulary], np.int64)
        if len(new := np.flatnonzero(found < 0)):
            found[new] = self._learn(words.vocabulary.take(pa.array(new)))
            self.known.update(zip([vocabulary[i] for i in new.tolist()], found[new].tolist()))
        entries = found[words.codes]
        sizes = np.diff(self.at)[entries]
        inner = texts.starts(sizes)
        count = len(words.offsets) - 1
        offsets = inner[words.offsets] + np.arange(count + 1)
        out = np.full(offsets[-1], end, np.uint32)
        place = np.ones(len(out), bool)
        place[offsets[1:] - 1] = False
        out[place] = self.ids[np.repeat(self.at[:-1][entries] - inner[:-1], sizes) + np.arange(inner[-1])]
        return out, offsets


@cache
def encoder(file: str) -> WordEncoder:
    """One encoder for each process and file, so that what it has learnt serves later tasks."""
    return WordEncoder(file)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and the rules' expansion lengths. Rule ``i`` is the pair that symbol ``base + i`` stands for, with ``base`` one above the greatest id."""
    symbols = ids.astype(np.uint64)
    base = int(ids.max(initial=0)) + 1
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - _TABLE)).astype(np.int64)
        crowded = np.flatnonzero(np.bincount(slots, minlength=1 << int(_TABLE))[slots] >= FREQUENT)
        found, code, counts = np.unique(pairs[crowded], return_inverse=True, return_counts=True)
        worth = counts >= FREQUENT
        if not worth.any():
            break
        taken = worth[code]
        at, code = crowded[taken], code[taken]
        # Of pairs that overlap, every second is replaced.
        begins = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        chosen = (np.arange(len(at)) - np.repeat(begins, np.diff(np.r_[begins, len(at)]))) % 2 == 0
        at, code = at[chosen], code[chosen]
        is_used = np.zeros(len(found), bool)
        is_used[code] = True
        used, code = np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[code]
        pair = np.column_stack([found[used] >> np.uint64(32), found[used] & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
        symbols[at] = base + len(rules) + code
        symbols = np.delete(symbols, at + 1)
        lengths = np.r_[lengths, expanded_sizes(pair.ravel(), base, lengths).reshape(-1, 2).sum(axis=1).astype(np.uint32)]
        rules = np.r_[rules, pair]
    return symbols.astype(np.uint32), rules, lengths


def expanded_sizes(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    """The number of ids that each symbol stands for."""
    return np.r_[lengths, np.uint32(1)][np.where(symbols >= base, symbols.astype(np.int64) - base, len(lengths))].astype(np.int64)


def expand(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(at := np.flatnonzero(symbols >= base)):
        sizes = np.ones(len(symbols), np.int64)
        sizes[at] = 2
        first = texts.starts(sizes)[at]
        pairs = rules[symbols[at].astype(np.int64) - base]
        symbols = np.repeat(symbols, sizes)
        symbols[first], symbols[first + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end: int) -> None:
    """Writes the ids of every whole text, each followed by ``end``, in ascending order of ``doc_id`` (null first).

    A null text has no ids but the end. Repeated rows are written each.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered = ordered.withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, batch in enumerate(texts.slices(batches)):
            ids, offsets = encoder(tokenizer_file).encode(batch["text"], end)
            symbols, rules, lengths = compress(ids)
            packed = symbols.astype(np.uint16) if symbols.max() < 1 << 16 else symbols
            doc_ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc_id"])
            row = [[shard], [np.diff(offsets)], [int(ids.max()) + 1], [packed.itemsize], [packed.tobytes()], [rules.tobytes()], [lengths.tobytes()]]
            yield pa.RecordBatch.from_arrays([batch["part"][:1], doc_ids, *map(pa.array, row)], ["part", "doc_ids", "shard", "sizes", "base", "width", "symbols", "rules", "lengths"])

    identity = docs.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(run, f"part int, doc_ids array<{identity}>, shard long, sizes array<long>, base long, width long, symbols binary, rules binary, lengths binary").write.parquet(path)


class Shard:
    """One row of the files; decodes any range of its ids without expanding the rest."""

    def __init__(self, base: int, width: int, symbols: bytes, rules: bytes, lengths: bytes) -> None:
        self.base = base
        self.symbols = np.frombuffer(symbols, np.uint16 if width == 2 else np.uint32).astype(np.uint32)
        sizes = np.frombuffer(lengths, np.uint32)
        self.ends = texts.starts(expanded_sizes(self.symbols, base, sizes))
        #: What each rule stands for, end to end.
        self.phrases = expand(np.arange(base, base + len(sizes), dtype=np.uint32), base, np.frombuffer(rules, np.uint32).reshape(-1, 2))
        self.phrase_at = texts.starts(sizes.astype(np.int64))

    def ids(self, begin: int, end: int) -> np.ndarray:
        low = max(int(np.searchsorted(self.ends, begin, "right")) - 1, 0)
        high = int(np.searchsorted(self.ends, end, "left"))
        sizes = np.diff(self.ends[low : high + 1])
        whole = np.repeat(self.symbols[low:high], sizes)
        inner = np.arange(len(whole)) - np.repeat(self.ends[low:high] - self.ends[low], sizes)
        made = np.flatnonzero(whole >= self.base)
        whole[made] = self.phrases[self.phrase_at[whole[made].astype(np.int64) - self.base] + inner[made]]
        return whole[begin - self.ends[low] : end - self.ends[low]]


def read_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``."""
    files = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(*(batch[name][i].as_py() for name in ("base", "width", "symbols", "rules", "lengths")))
                offsets = texts.starts(batch["sizes"][i].values.to_numpy())
                ids = shard.ids(0, int(offsets[-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                count = len(sums)
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))] if with_ids else []
                values = [pa.repeat(batch["part"][i], count), pa.repeat(batch["shard"][i], count), batch["doc_ids"][i].values, pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(values, names)

    names = ["part", "shard", "doc_id", "inner", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    identity = files.schema["doc_ids"].dataType.elementType.simpleString()
    decoded = files.mapInArrow(run, f"part int, shard long, doc_id {identity}, inner long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else ""))
    # Running totals over the shards of each partition, then over the partitions, which are few.
    shards = files.select("part", "shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    parts = shards.groupBy("part").agg(F.sum("total").alias("total")).select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    within = F.sum("total").over(Window.partitionBy("part").orderBy("shard")) - F.col("total")
    begins = shards.select("part", "shard", within.alias("within")).join(parts, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("begin"))
    return decoded.join(begins, ["part", "shard"]).select("doc_id", (F.col("begin") + F.col("inner")).alias("start"), *names[4:])
