"""Collocations against counting every phrase of small invented texts."""

import random
import re
from collections import Counter

from tickwright.llm import phrases


def expected(rows, least, covered, top):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        found = []
        for words, a in f.items():
            if len(words) < 2 or a < least:
                continue
            inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            if any(len(o) > len(words) and c >= least and 100 * c >= covered * a and inside(o) for o, c in f.items()):
                continue
            score, k = min((2000000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
            found.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def test_collocations(spark, monkeypatch):
    pick = random.Random(4)
    words = ["a", "B", "c-d", "é", "Über", "漢", "x\x00y", "b", "the"]
    fixed = ["New york city hall", "of THE", "a b", "e. coli", "the the the"]
    rows = []
    for i in range(250):
        text = pick.choice([" ", "\t", "  "]).join(pick.choice(fixed) if pick.random() < 0.3 else pick.choice(words) + pick.choice(["", "", "", ".", ",", "\n", "!"]) for _ in range(pick.randint(0, 30)))
        rows.append((pick.choice(["en", "en", "de", None]), text))
    rows += [("en", None), ("en", ""), ("fr", " . "), ("en", "the " * 500), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(5)
    for least, covered, top in ((5, 80, 2000), (3, 50, 7)):
        assert sorted(map(tuple, phrases.collocations(docs, least, covered, top).collect())) == sorted(expected(rows, least, covered, top))
    assert phrases.collocations(docs.limit(0)).count() == 0
