"""Toxicity scores from a small convolutional text classifier, trained and applied in numpy.

Each word is the sum of hashed embeddings of itself and of its beginnings, so
that unseen word forms share what was learnt. Filters of several widths slide
over the words, the strongest response of each filter stands for the text, and
a logistic unit turns these into a score. Scores are shifted per language, told
from function words in the text itself, so that 0.5 is each language's own
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import texts

BUCKETS = 1 << 17
#: Bytes of a word's beginnings that have embeddings of their own.
BEGINNINGS = (5, 7)
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
BATCH = 64
#: Empty places after each text; windows begin on the text's words and on the first of these.
PADS = max(WIDTHS)
#: The most labelled texts that training reads, taken in the order of a hash of their ids.
SAMPLE = 5000
#: A language with fewer labelled examples of either class shares the common threshold.
LEAST_EXAMPLES = 25

#: Common function words of each language.
FUNCTION_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he this are",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au",
}


class Features:
    """The words of some texts as embedding buckets, laid end to end with empty places between texts."""

    def __init__(self, column: pa.Array) -> None:
        words = texts.Words(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
        bare = pc.utf8_trim(words.vocabulary, characters=".,;:!?\"'()[]")
        data, at = texts.utf8(bare)
        place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
        sums = texts.starts(texts.mixed(((place << 8) | data) + 1))
        cuts = [at[1:], *(np.minimum(at[1:], at[:-1] + n) for n in BEGINNINGS)]
        hashes = [texts.mixed(sums[cut] - sums[at[:-1]] + np.uint64(i)) for i, cut in enumerate(cuts)]
        #: Per distinct word its buckets; the last row is that of empty places.
        self.buckets = np.vstack([np.column_stack(hashes) % np.uint64(BUCKETS), np.full((1, len(cuts)), BUCKETS, np.uint64)]).astype(np.int64)
        sizes = np.diff(words.offsets)
        self.begins = words.offsets[:-1] + PADS * np.arange(len(sizes))
        self.ends = self.begins + sizes + 1
        self.codes = np.full(len(words.codes) + PADS * (len(sizes) + 1), len(bare), np.int64)
        self.codes[np.arange(len(words.codes)) + PADS * words.owners()] = words.codes
        self.languages = self._languages(bare, words)

    @staticmethod
    def _languages(bare: pa.Array, words: texts.Words) -> np.ndarray:
        """Per text the position of the language with most function words, or -1 without any."""
        counts = []
        for listed in FUNCTION_WORDS.values():
            is_one = pc.is_in(bare, pa.array(listed.split(), bare.type)).to_numpy(zero_copy_only=False)
            counts.append(texts.totals(is_one[words.codes], words.offsets))
        return np.where(np.max(counts, axis=0) > 0, np.argmax(counts, axis=0), -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float
    #: Per language, and last for texts without one, what to take from the response.
    thresholds: np.ndarray

    def pooled(self, seen: Features) -> np.ndarray:
        """Per text the strongest response of each filter."""
        vectors = self.embeddings[seen.buckets].sum(axis=1)
        out = []
        for width, kernel, bias in zip(WIDTHS, self.filters, self.biases):
            size = len(seen.codes) - width + 1
            response = sum((vectors @ kernel[j])[seen.codes[j : j + size]] for j in range(width))
            edges = np.minimum(np.column_stack([seen.begins, seen.ends]).ravel(), size - 1)
            out.append(np.maximum(np.maximum.reduceat(response, edges)[::2] + bias, 0) if len(edges) else np.zeros((0, FILTERS), np.float32))
        return np.hstack(out)

    def responses(self, seen: Features) -> np.ndarray:
        return self.pooled(seen) @ self.weights + self.offset

    def scores(self, seen: Features) -> np.ndarray:
        return sigmoid(self.responses(seen) - self.thresholds[seen.languages])


def train(column: pa.Array, labels: np.ndarray, seed: int = 7) -> Model:
    """Fits the classifier to labelled texts; a fifth of them serves only to set the thresholds.

    Embeddings start from how much more often a bucket occurs in texts of one
    class than of the other. Without examples of both classes all scores equal
    the share of label 1.
    """
    random = np.random.default_rng(seed)
    labels = labels.astype(np.float32)
    order = random.permutation(len(labels))
    fitted, judged = order[len(order) // 5 :], order[: len(order) // 5]
    bags = [Features(column.slice(int(i), 1)) for i in range(len(labels))]
    share = float((labels.sum() + 0.5) / (len(labels) + 1))
    embeddings = random.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
    seen = np.full((2, BUCKETS + 1), 0.5)
    for i in fitted:
        seen[int(labels[i]), np.unique(bags[i].buckets[:-1])] += 1
    sizes = np.maximum(np.bincount(labels[fitted].astype(int), minlength=2), 1)
    embeddings[:, 0] = np.log(seen[1] / (sizes[1] + 1)) - np.log(seen[0] / (sizes[0] + 1))
    embeddings[seen.sum(axis=0) < 3, 0] = 0
    embeddings[:, 0] *= 0.3
    embeddings[BUCKETS] = 0
    kernels = [random.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for kernel in kernels:
        kernel[:, 0, : FILTERS // 2] = np.abs(kernel[:, 0, : FILTERS // 2]) + 0.3
    model = Model(embeddings, kernels, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], random.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32), float(np.log(share / (1 - share))), np.zeros(len(FUNCTION_WORDS) + 1))
    if len(set(labels[fitted].tolist())) < 2:
        model.weights[:] = 0
        return model
    squares: dict[object, np.ndarray | float] = {}

    def step(name: object, value: np.ndarray, gradient: np.ndarray, at: object = slice(None), rate: float = 0.05) -> None:
        """A descent step whose rate falls with the gradients already seen."""
        total = squares.setdefault(name, np.full(value.shape, 1e-4, np.float32))
        total[at] += gradient**2
        value[at] -= rate * gradient / np.sqrt(total[at])

    offset = np.array([model.offset], np.float32)
    for _ in range(EPOCHS):
        for chosen in np.array_split(random.permutation(fitted), max(1, len(fitted) // BATCH)):
            by_bucket, by_kernel = {}, [np.zeros_like(k) for k in kernels]
            by_bias, by_weight, by_offset = [np.zeros_like(b) for b in model.biases], np.zeros_like(model.weights), 0.0
            for i in chosen:
                bag = bags[i]
                vectors = embeddings[bag.buckets].sum(axis=1)
                words, strongest, pooled = bag.codes, [], []
                for width, kernel, bias in zip(WIDTHS, kernels, model.biases):
                    size = int(bag.ends[0])
                    response = sum((vectors @ kernel[j])[words[j : j + size]] for j in range(width)) + bias
                    strongest.append(response.argmax(axis=0))
                    pooled.append(np.maximum(response.max(axis=0), 0))
                found = np.concatenate(pooled)
                error = float(sigmoid(found @ model.weights + offset[0]) - labels[i]) / len(chosen)
                by_weight += error * found
                by_offset += error
                back = error * model.weights * (found > 0)
                for k, width in enumerate(WIDTHS):
                    part = back[k * FILTERS : (k + 1) * FILTERS]
                    by_bias[k] += part
                    for j in range(width):
                        at = words[strongest[k] + j]
                        by_kernel[k][j] += (vectors[at] * part[:, None]).T
                        for bucket, gradient in zip(bag.buckets[at], kernels[k][j].T * part[:, None]):
                            for b in bucket.tolist():
                                by_bucket[b] = by_bucket.get(b, 0) + gradient
            by_bucket.pop(BUCKETS, None)
            if by_bucket:
                step("embeddings", embeddings, np.array(list(by_bucket.values())), list(by_bucket), 0.02)
            step("weights", model.weights, by_weight + 1e-4 * model.weights)
            step("offset", offset, np.array([by_offset], np.float32))
            for k in range(len(WIDTHS)):
                step(("kernel", k), kernels[k], by_kernel[k], rate=0.02)
                step(("bias", k), model.biases[k], by_bias[k], rate=0.02)
    model.offset = float(offset[0])
    if len(judged):
        response = np.array([model.responses(bags[i])[0] for i in judged])
        languages = np.array([bags[i].languages[0] for i in judged])
        common = threshold(response, labels[judged])
        model.thresholds[:] = common
        for language in range(len(FUNCTION_WORDS)):
            own = languages == language
            if min(labels[judged][own].sum(), (1 - labels[judged][own]).sum()) >= LEAST_EXAMPLES:
                model.thresholds[language] = threshold(response[own], labels[judged][own])
    return model


def threshold(response: np.ndarray, labels: np.ndarray) -> float:
    """The response that best parts the classes by the F1 measure, midway between neighbours; 0 if a class is absent."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(-response)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    best = int(np.argmax(f1))
    after = response[order[min(best + 1, len(order) - 1)]]
    return float((response[order[best]] + after) / 2)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Trains on the texts of at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic``), in the order of a hash of the id.

    Rows without an id or a label are left out.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic", "text").toArrow()
    return train(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each whole text's ``score``. A null text scores like an empty one."""
    rows = docs.select(*keep, F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "_text", texts.SLICE_BYTES // 2):
            scores = model.scores(Features(batch["_text"])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*keep, "score"])

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) + ", score double")
