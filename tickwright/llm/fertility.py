"""Quality rules on how well a public tokeniser's vocabulary fits a text.

Prose in one language takes a steady number of tokens per letter, hardly any
byte-fallback tokens, and a varied mix of tokens. Symbol noise, encoded data,
tables and repeated fragments do not. So each language gets a band around what
its own texts measure, learnt over all documents, and texts outside are rejected.
How many letters a token has depends on the language, so texts whose language is
unknown or too rare for a band are judged by the rest only, within their script.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm import texts
from tickwright.llm.storage import stored

#: Letters per token that a text may have, as shares of its language's median.
LETTERS_BAND = (0.75, 1.5)
#: Share of byte-fallback tokens that a text may have beyond its language's median.
BYTES_OVER = 0.10
#: The least entropy of a text's tokens, as a share of its language's median.
ENTROPY_LEAST = 0.70
#: Fewer tokens than this say little about their spread, so entropy is not judged.
ENTROPY_TOKENS = 100
#: A language or script with fewer documents has no band.
LEAST_DOCS = 20
MIN_WORDS = 50
#: The greatest share of words in repeated three-word windows, in percent.
MAX_REPEATED = 50
WINDOW = 3
SPACE = " \t\n\v\f\r"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, letters_per_token double, byte_share double, token_entropy double, script int"
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_SPACE = np.isin(np.arange(256), list(SPACE.encode()))
_BEGINS_CHAR = (np.arange(256) & 0xC0) != 0x80
#: ASCII letters and digits, and the first bytes of all other characters.
_IS_LETTER = np.array([chr(b).isalnum() if b < 128 else b >= 0xC0 for b in range(256)])

#: Where scripts begin among the code points, in steps that the first two bytes in UTF-8 tell apart; 0 is Latin, -1 no script.
_SCRIPTS = {
    0x80: -1, 0xC0: 0, 0x300: -1, 0x380: 1, 0x400: 2, 0x540: 3, 0x5C0: 4, 0x600: 5, 0x700: 6, 0x780: 7, 0x7C0: 8, 0x800: 9,
    **{0x900 + 0x80 * i: 10 + i for i in range(13)},  # from Devanagari to Tibetan
    0x1000: 24, 0x10C0: 25, 0x1100: 26, 0x1200: 27, 0x13C0: 28, 0x1400: 29, 0x1680: 30, 0x1780: 31, 0x1800: 32, 0x1900: 33,
    0x1C80: 2, 0x1CC0: 33, 0x1D00: 0, 0x1F00: 1, 0x2000: -1, 0x2C00: 34, 0x2C80: 35, 0x2D00: 25, 0x2D40: 36, 0x2D80: 27, 0x2E00: -1,
    0x3040: 37, 0x3100: 38, 0xA000: 39, 0xA640: 2, 0xA6C0: 40, 0xA700: 0, 0xA800: 40, 0xAC00: 26, 0xE000: -1, 0xF900: 38,
    0xFB40: 5, 0xFE00: -1, 0xFE80: 5, 0xFF00: -1, 0x10000: 41, 0x1F000: -1, 0x20000: 38,
}
_SCRIPT_BEGINS = np.array([int.from_bytes(chr(c).encode()[:2]) for c in _SCRIPTS])
_SCRIPT_OF = np.array(list(_SCRIPTS.values()))
_IS_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def _scripts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text the script of most of its letters; Latin without any."""
    wide = np.flatnonzero(data >= 0xC0)
    found = _SCRIPT_OF[np.searchsorted(_SCRIPT_BEGINS, (data[wide].astype(np.int64) << 8) | data[wide + 1], "right") - 1]
    owners, kinds = np.searchsorted(at, wide, "right") - 1, int(_SCRIPT_OF.max()) + 1
    real = found >= 0
    counts = np.bincount(owners[real] * kinds + found[real], minlength=(len(at) - 1) * kinds).reshape(-1, kinds)
    counts[:, 0] += texts.totals(_IS_ASCII_LETTER[data], at)
    return counts.argmax(axis=1).astype(np.int32)


def _repeated_words(words: texts.Words) -> np.ndarray:
    """Per text, the words that lie in a window of three words found at least twice in that text."""
    owners = words.owners()
    grams = texts.gram_hashes(texts.mixed(words.codes.astype(np.uint64) + np.uint64(1)), WINDOW)
    at = np.flatnonzero(owners[: len(grams)] == owners[len(owners) - len(grams) :]) if len(grams) else np.zeros(0, np.int64)
    keys = texts.mixed(grams[at] + owners[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    found = at[again]
    return texts.totals(texts.covered(found, found + WINDOW, len(owners)), words.offsets)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def _token_measures(words: texts.Words, model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray):
    """Per text: tokens, byte-fallback tokens, and the entropy of its tokens in bits. Each distinct word is encoded once."""
    pieces = model.encode(words.vocabulary.to_pylist(), num_threads=1)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ids = np.fromiter((i for word in pieces for i in word), np.int64, int(sizes.sum()))
    taken = sizes[words.codes]
    ends = texts.starts(taken)
    tokens = ids[np.repeat(texts.starts(sizes)[:-1][words.codes] - ends[:-1], taken) + np.arange(ends[-1])]
    offsets = ends[words.offsets]
    keys = np.sort((np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32) | tokens)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    total = np.diff(offsets)
    parts = np.bincount(keys[first] >> 32, counts * np.log2(counts), len(total))
    entropy = np.where(total > 0, np.log2(np.maximum(total, 1)) - parts / np.maximum(total, 1), 0.0)
    return total, texts.totals(is_byte[tokens], offsets), np.maximum(entropy, 0.0)


def measure(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and the measures of every whole text, as columns of one struct ``measures``.

    A null or empty text measures zero in everything.
    """
    kept = docs.columns if keep is None else keep
    rows = docs.select(*kept, F.col("text").alias("_text"))
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        for batch in texts.slices(batches, "_text"):
            column = batch["_text"]
            data, at = texts.utf8(column)
            words = texts.Words(column)
            n_tokens, n_bytes, entropy = _token_measures(words, model, is_byte)
            chars = texts.totals(_BEGINS_CHAR[data] & ~_IS_SPACE[data], at)
            values = [
                np.diff(words.offsets), chars, texts.totals(_IS_SYMBOL[data], at),
                np.array([_repeated_lines(text) for text in column.to_pylist()], np.int64), _repeated_words(words),
                n_tokens, texts.totals(_IS_LETTER[data], at) / np.maximum(n_tokens, 1), n_bytes / np.maximum(n_tokens, 1), entropy, _scripts(data, at),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.StructArray.from_arrays(list(map(pa.array, values)), names)], [*kept, "measures"])

    fields = ",".join(part.replace(" ", ":") for part in MEASURES.split(", "))
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) + f", measures struct<{fields}>")


def base_failed() -> F.Column:
    """Too few words, or too many of them repeated."""
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def fit_bands(measured: DataFrame, by: F.Column, name: str) -> DataFrame:
    """The medians of each group with enough documents, as a struct ``_band_<name>``, over all texts that pass the base rules."""
    medians = [F.percentile_approx(F.col("measures")[c], 0.5).alias(c) for c in ("letters_per_token", "byte_share", "token_entropy")]
    groups = measured.where(~base_failed()).groupBy(by.alias(f"_{name}")).agg(F.count("*").alias("_n"), F.struct(*medians).alias(f"_band_{name}"))
    return groups.where(F.col("_n") >= LEAST_DOCS).drop("_n")


def judge(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default), the struct ``measures``, and ``base_failed`` and ``kept``.

    ``docs`` needs ``text`` and ``lang``; either can be null. An empty text fails the base rules.
    """
    wanted = docs.columns if keep is None else keep
    measured = stored(measure(docs, model_file, list(dict.fromkeys([*wanted, "lang"]))))
    m = F.col("measures")
    banded = measured
    for name, by in (("lang", F.col("lang")), ("script", m["script"])):
        bands = fit_bands(measured, by, name)  # a row for each language or script
        banded = banded.join(F.broadcast(bands), by == F.col(f"_{name}"), "left")
    own, median = F.col("_band_lang"), F.coalesce("_band_lang", "_band_script")
    low, high = (share * own["letters_per_token"] for share in LETTERS_BAND)
    verdict = (
        F.coalesce(m["letters_per_token"].between(low, high), F.lit(True)) & F.coalesce(m["byte_share"] <= median["byte_share"] + BYTES_OVER, F.lit(True))
        & F.coalesce((m["n_tokens"] < ENTROPY_TOKENS) | (m["token_entropy"] >= ENTROPY_LEAST * median["token_entropy"]), F.lit(True))
    )
    return banded.select(*wanted, "measures", base_failed().alias("base_failed"), (~base_failed() & verdict).alias("kept"))
