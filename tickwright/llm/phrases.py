"""Finds phrases whose words occur together far more often than their parts do apart.

Texts are divided into shards, and each shard's words are indexed: its suffixes are
sorted by their first words, and beside each stands the word before it. All places
of a phrase are then one interval of the index, and the words before them extend the
phrase to the left, which moves every interval at once. Counts of the shards are
summed. Phrases of one and two words come first; longer ones are only counted where
every two neighbouring words are frequent together, for which a bit map is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm import texts
from tickwright.llm.bitmaps import bit_map, in_map
from tickwright.llm.storage import stored

#: Words of the longest phrases.
LONGEST = 4
#: Text bytes of a shard, about.
SHARD = 5 << 20
#: Documents without a language form this one.
NO_LANGUAGE = "und"
#: What ends a piece of text; phrases don't reach across. Written as a word of its own, which no real word equals.
PIECE_END, END = "[.,;:!?\\n\\x0b\\x0c\\r]", "."


class PhraseIndex:
    """The sorted suffixes of a list of word codes, of which one (``end``) ends a piece, with the word before each.

    ``places`` holds the suffixes' positions in the order of their first
    ``LONGEST`` words, and ``phrase`` for each the number of the interval it lies
    in, or -1 where the piece ends too soon. Intervals begin with those of single words.
    """

    def __init__(self, codes: np.ndarray, end: int) -> None:
        rank, size = codes.astype(np.int64), 1
        while size < LONGEST:  # ranks of runs of twice the length
            both = (rank << 32) | np.r_[rank[size:], np.zeros(min(size, len(rank)), np.int64)]
            rank = np.unique(both, return_inverse=True)[1]
            size *= 2
        self.codes, self.end, self.length = codes, end, 1
        self.places = np.argsort(rank, kind="stable")
        before = np.r_[end, codes[:-1]][self.places]
        #: Where each suffix's longer neighbour, which begins one word earlier, stands among the suffixes: occurrences of a word keep their order.
        self.earlier = np.argsort(before, kind="stable")
        self.before = before[self.earlier]
        first = codes[self.places]
        self.phrase = np.where(first == end, -1, np.cumsum(np.r_[True, first[1:] != first[:-1]]) - 1)

    def extend(self) -> None:
        """Moves every interval to those of the phrases that are one word longer, by the words before it."""
        inner, word = self.phrase[self.earlier], self.before
        real = (inner >= 0) & (word != self.end)
        new = np.r_[True, (inner[1:] != inner[:-1]) | (word[1:] != word[:-1])]
        found = np.where(real, np.cumsum(new) - 1, -1)
        # The text's last suffix has none that begins earlier than the first word; its row is that of the end mark.
        self.phrase, self.length = self._aligned(found), self.length + 1

    def _aligned(self, found: np.ndarray) -> np.ndarray:
        """Values of the suffixes one word earlier, given in the order of ``earlier``, in the order of ``places``."""
        by_place = np.full(len(self.codes) + 1, -1)
        by_place[self.places[self.earlier] - 1] = found
        return by_place[self.places]

    def drop(self, keep: np.ndarray) -> None:
        """Leaves out the suffixes at positions that ``keep`` does not mark."""
        self.phrase = np.where(keep[self.places], self.phrase, -1)

    def intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """A place of each phrase and the number of its occurrences."""
        real = np.flatnonzero(self.phrase >= 0)
        phrase = self.phrase[real]
        begins = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]]) if len(real) else real
        return self.places[real[begins]], np.diff(np.r_[begins, len(real)])


def shard_phrases(column: pa.Array, shortest: int, longest: int, linked: np.ndarray | None = None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length the distinct phrases of some texts and how often each occurs; length 0 gives the number of all words.

    With ``linked``, a map of hashed word pairs, only phrases are found whose neighbouring words are all in it.
    """
    parts = pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), PIECE_END, f" {END} ")
    words = texts.Words(pc.binary_join_element_wise(parts, pa.scalar(END, pa.large_string()), pa.scalar(" ", pa.large_string())))
    lowered = pc.ascii_lower(words.vocabulary).dictionary_encode()
    words.codes, words.vocabulary = lowered.indices.to_numpy()[words.codes], lowered.dictionary
    if not len(words.codes):
        return
    end = pc.index(words.vocabulary, END).as_py()
    keep = None
    if linked is not None:
        keep = np.r_[in_map(linked, texts.gram_hashes(words.hashes(), 2)), False]
    if shortest == 1:
        yield 0, pa.array([""], pa.large_string()), np.array([(words.codes != end).sum()])
    index = PhraseIndex(words.codes, end)
    for size in range(1, longest + 1):
        if size > 1:
            index.extend()
            if keep is not None:
                index.drop(keep)
        if size >= shortest:
            places, counts = index.intervals()
            yield size, pc.binary_join_element_wise(*(words.vocabulary.take(pa.array(words.codes[places + i])) for i in range(size)), pa.scalar(" ", pa.large_string())), counts


def count_phrases(docs: DataFrame, shortest: int, longest: int, least: int, linked: np.ndarray | None = None) -> DataFrame:
    """The phrases that occur ``least`` times in the texts of a language: ``lang``, ``size``, ``phrase`` and ``n``.

    If single words are among them, a row of size 0 holds the number of all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(linked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, size=SHARD):
            for lang in pc.unique(batch["lang"]):
                own = batch.filter(pc.equal(batch["lang"], lang))["text"]
                for size, phrases, counts in shard_phrases(own, shortest, longest, shared.value):
                    for at in range(0, len(counts), 1 << 16):
                        some = phrases.slice(at, 1 << 16).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(some)), pa.array(np.full(len(some), size, np.int32)), some, pa.array(counts[at : at + (1 << 16)])], ["lang", "size", "phrase", "n"])

    named = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counted = named.mapInArrow(run, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0))


def _pair_map(pairs: DataFrame) -> np.ndarray:
    """The bit map of phrases of two words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = texts.Words(batch["phrase"])
                yield pa.RecordBatch.from_arrays([pa.array(texts.gram_hashes(words.hashes(), 2)[words.offsets[:-1]].view(np.int64))], ["pair"])

    return bit_map(pairs.select("phrase").mapInArrow(run, "pair long"), "pair")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """Each language's firmest phrases of two to four words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a`` times, ``least`` at least. Cut in two, its parts occur
    ``l`` and ``r`` times, and its score is ``a / (l + r)`` in two-millionths at
    the cut where that is lowest. A phrase goes if a longer one contains it in
    ``covered`` percent of its places. ``n`` is the number of the language's
    words. Null and empty texts have no phrases; a missing language is ``und``.
    """
    short = stored(count_phrases(docs, 1, 2, least))
    linked = _pair_map(short.where("size = 2"))
    counted = stored(short.unionByName(count_phrases(docs, 3, LONGEST, least, linked)))
    phrases = counted.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    # Of longer phrases those with one word more are enough: what lies between a phrase and a longer one is at least as frequent.
    shorter = F.explode(F.array(F.expr("slice(words, 1, size - 1)"), F.expr("slice(words, 2, size - 1)")))
    longer = phrases.where("size > 2").select("lang", "a", shorter.alias("inner")).groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("within"))
    firm = phrases.join(longer, ["lang", "phrase"], "left").where("within is null or 100 * within < %d * a" % covered)
    part = lambda column, name: counted.where(f"size between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias(column), F.col("n").alias(name))
    cuts = firm.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = counted.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
