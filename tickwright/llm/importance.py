"""Draws the documents that look most like a target collection, by hashed word features.

Features are runs of consecutive words. A table of 256 entries lower-cases the
UTF-8 bytes of a text and blanks what separates words, so splitting them gives the
words; the checksum of a run is that of the run before it, carried on by one more
word. Features fall into buckets by checksum. What a bucket gains is how much more
frequent it is in the target than in the corpus, and a document's weight is the mean
gain of its features. Noise that depends on the id alone turns the highest scores
into a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.storage import stored

#: Buckets of the features: what the driver holds of both collections.
BUCKETS = 10_000
#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20
#: Upper-case letters become lower-case, digits, lower-case letters and bytes of longer characters stay, the rest is blank.
WORD_BYTES = bytes(
    byte + 32 if byte in range(65, 91) else byte if byte in range(48, 58) or byte in range(97, 123) or byte >= 128 else 32
    for byte in range(256)
)


def feature_sums(text: bytes, longest: int = 1) -> Iterator[tuple[int, list[int]]]:
    """The checksums of all runs of up to ``longest`` words, in lists that each hold runs of the length that comes first."""
    data, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        sums = list(map(crc32, words))
        yield 1, sums[len(before) :]
        for length in range(2, longest + 1):
            sums = [crc32(b" " + word, run) for run, word in zip(sums, words[length - 1 :])]
            yield length, sums[max(len(before) - length + 1, 0) :]
        before, at = words[len(words) - min(longest - 1, len(words)) :], end


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                for _, sums in feature_sums(text.as_py() or b"", longest):
                    found.update([value % buckets for value in sums])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of each bucket's log ratio of its share in the target to that in the corpus, rounded down; every bucket counts one more."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down. Without words all three are 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()):
                words = features = total = 0
                for length, sums in feature_sums(text.as_py() or b"", longest):
                    words += len(sums) if length == 1 else 0
                    features += len(sums)
                    total += int(gains[np.array(sums, np.int64) % len(gains)].sum())
                rows.append((words, features, total // features if features else 0))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(column, pa.int64()) for column in zip(*rows))], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def id_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a digest of seed and id."""
    digest = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((digest + 0.5) / 4294967296.0)))


def draw(weighed: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """Adds ``score`` and, for the rows drawn, ``rank`` from 1 by falling score; ties go to the smaller id, and a missing id comes last.

    ``percent`` of the rows with enough words are drawn, rounded down. Ranks are
    counted within narrow bands of scores, so no task has to order all rows.
    """
    scored = weighed.withColumn("score", F.col("weight") + id_noise(F.col("doc_id"), seed))
    scored = stored(scored.withColumns({"_able": F.col("n_words") >= least_words, "_band": F.floor(F.col("score") / 10)}))
    bands = scored.where("_able").groupBy("_band").agg(F.count("*").alias("_size"))
    higher = Window.orderBy(F.desc("_band"))
    bands = bands.select(F.lit(True).alias("_able"), "_band", (F.sum("_size").over(higher) - F.col("_size")).alias("_above"), F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_all"))
    inner = Window.partitionBy("_able", "_band").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight")
    rank = F.col("_above") + F.row_number().over(inner)
    ranked = scored.join(bands, ["_able", "_band"], "left").withColumn("rank", rank)
    drawn = F.col("rank") <= F.floor(F.col("_all") * percent / 100)
    return ranked.withColumn("rank", F.when(drawn, F.col("rank"))).drop("_able", "_band", "_above", "_all")


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Every document's features, weight, score and its rank among those drawn to resemble the texts of ``target``.

    Null and empty texts have no features and weight 0. Rows that repeat are
    drawn one by one. An empty target or corpus leaves all buckets with the same share.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw(weigh(docs, gains, longest), percent, least_words, seed)
