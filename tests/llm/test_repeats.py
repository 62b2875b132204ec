"""Repeated passages against brute-force searches over small invented texts."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import repeats, suffix_arrays, super_kmers

WORD = re.compile("[^\x20\x09-\x0D]+")


def corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts made of shared and own phrases, with empty, null, periodic and very long ones."""
    pick = random.Random(seed)
    words = ["ab", "c", "é漢", "dd.", "xyz", "q"]
    phrases = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 30))) for _ in range(12)]
    rows = [(i, pick.choice([" ", "\n", "  "]).join(pick.choice(phrases) if pick.random() < 0.4 else pick.choice(words) for _ in range(pick.randint(0, 12)))) for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "ab " * 400), (103, rows[3][1]), (104, rows[3][1]), (105, " ".join(phrases) * 3), (None, phrases[0] + " z " + phrases[1])]


def words_kept(rows, window):
    split = [WORD.findall(text or "") for _, text in rows]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    for (key, _), w in zip(rows, split):
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        yield key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone).encode()


def bytes_kept(rows, length):
    seen = set()
    for key, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone |= set(range(i, i + length))
            seen.add(data[i : i + length])
        spans = sum(j not in gone and j + 1 in gone for j in range(-1, len(data)))
        yield key, len(data), len(gone), spans, bytes(b for j, b in enumerate(data) if j not in gone)


def by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))


def test_words(spark, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 5)
    for seed, window in ((1, 7), (2, 9)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string")
        got = [(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in super_kmers.drop_repeated_passages(docs, window).collect()]
        assert by_id(got) == by_id(words_kept(rows, window))


def test_bytes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 5)
    for seed, length in ((3, 30), (4, 41)):
        rows = corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = [(r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_arrays.drop_repeated_bytes(docs, length).collect()]
        assert by_id(got) == by_id(bytes_kept(rows, length))


def test_phrases_with_very_many_strings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "OFTEN", 2)
    monkeypatch.setattr(repeats, "CROWDED", 4)
    rows = corpus(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_arrays.drop_repeated_bytes(docs, 30).collect()]
    assert by_id(got) == by_id(bytes_kept(rows, 30))
    got = [(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in super_kmers.drop_repeated_passages(docs, 7).collect()]
    assert by_id(got) == by_id(words_kept(rows, 7))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in super_kmers.drop_repeated_passages(docs).collect()] == [50, 50]
    assert [r.n_removed for r in suffix_arrays.drop_repeated_bytes(docs).collect()] == [0, 0]
    assert super_kmers.drop_repeated_passages(docs.limit(0)).count() == suffix_arrays.drop_repeated_bytes(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60) | st.lists(st.sampled_from([1, 2, 1 << 21, (1 << 21) + 1, 1 << 30]), max_size=60))
def test_suffix_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_arrays.suffix_order(np.array(symbols, np.int64)).tolist() == expected
