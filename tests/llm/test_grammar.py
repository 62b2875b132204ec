"""Exact round trips of token ids through the compressed files."""

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickwright.llm import grammar
from tickwright.session import fresh_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=400), st.data())
def test_any_range_decodes(ids, data):
    ids = np.array(ids * 5, np.uint32)
    symbols, rules, lengths = grammar.compress(ids)
    shard = grammar.Shard(int(ids.max()) + 1, 4, symbols.tobytes(), rules.tobytes(), lengths.tobytes())
    begin = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(begin, len(ids)))
    assert shard.ids(begin, end).tolist() == ids[begin:end].tolist()


def test_repetitive_ids_shrink():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    assert len(grammar.compress(ids)[0]) < len(ids) / 10


words = st.text(st.characters(codec="utf-8"), max_size=6) | st.sampled_from(["Don't", "The,", "héros.", "ǅ", "İx", "Σίσυφος", "éa", "H̱", "<|endoftext|>", "naïve", "ß.", ",.", "a,,", "12.5", "ªº"])


@settings(max_examples=300, deadline=None)
@given(st.lists(words, max_size=8).map(" ".join))
def test_words_encode_like_the_whole_text(text):
    expected = _whole.encode(text, add_special_tokens=False).ids
    ids, offsets = grammar.encoder(FILE).encode(pa.array([text, None]), 2)
    assert ids.tolist() == [*expected, 2, 2] and offsets.tolist() == [0, len(expected) + 1, len(expected) + 2]


_whole = Tokenizer.from_file(FILE)


def test_new_words_are_looked_up_together():
    asked = []

    def encode_batch(lines, **options):
        asked.extend(lines)
        return _whole.encode_batch_fast(lines, **options)

    text = " ".join(a + b + c for a in ("Un", "é", "st") for b in "abcdefghijklmnopqrst" for c in ("ing", "ION,", "ø", "er."))
    encoder = grammar.WordEncoder(FILE)
    encoder.tokenizer = SimpleNamespace(encode=_whole.encode, encode_batch_fast=encode_batch)
    assert encoder.encode(pa.array([text]), 2)[0].tolist() == [*_whole.encode(text, add_special_tokens=False).ids, 2]
    assert len(asked) < 5


def test_files(spark):
    rows = [(5, "Some words, some more words."), (2, None), (9, ""), (7, "é漢 " * 500), (3, "x"), (3, "x"), (None, "first")]
    docs = spark.createDataFrame([(*row, "other") for row in rows], "doc_id long, text string, part string")
    path = fresh_dir(spark, "ids")
    grammar.write_ids(docs, path, FILE, 2)
    found = sorted(grammar.read_ids(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for row, (key, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*_whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (key, at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    empty = fresh_dir(spark, "ids")
    grammar.write_ids(docs.limit(0), empty, FILE, 2)
    assert grammar.read_ids(spark, empty).count() == 0
