"""The draw of documents like a target, against plain counting with joined words."""

import hashlib
import math
import random
import re
import zlib

import pytest

from tickwright.llm import importance


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(rows, target, longest, percent, least_words, buckets):
    corpus, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((corpus, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for value in features(text, longest)[1]:
                counts[value % buckets] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(corpus, wanted)]
    out = []
    for key, text in rows:
        n_words, found = features(text, longest)
        weight = sum(gain[v % buckets] for v in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append((key, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((row for row in out if row[1] >= least_words), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    ranks = {row: i for i, row in enumerate(able[: percent * len(able) // 100], 1)}
    return [(row[0], *row[2:], ranks.get(row)) for row in out]


@pytest.mark.parametrize("longest, block", [(1, 1 << 20), (3, 16)])
def test_resample(spark, monkeypatch, longest, block):
    monkeypatch.setattr(importance, "BLOCK", block)
    pick = random.Random(longest)
    words = ["Alpha", "beta2", "Été", "漢字", "x", "DON'T", "_", "a-b", "ümlaut"]
    rows = [(i, pick.choice([" ", "\n", "."]).join(pick.choices(words, k=pick.randint(0, 40)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "..."), (903, "alpha " * 5000), (None, "beta2 " * 30)]
    target = ["alpha beta2 alpha", "été x", None, ""]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, rank int").repartition(4)
    other = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, other, longest, 30, 5, buckets=64).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows, target, longest, 30, 5, 64), key=repr)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 10, "doc_id long, text string")
    empty = docs.limit(0)
    assert sorted(r["rank"] or 0 for r in importance.resample(docs, empty, percent=50, least_words=2).collect()) == [0] * 5 + [1, 2, 3, 4, 5]
    assert importance.resample(empty, docs).count() == 0
