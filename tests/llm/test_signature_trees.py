"""Similarity groups against comparing every pair of small invented texts."""

import random
import re

import numpy as np
import pytest

from tickwright.llm import signature_trees
from tickwright.llm.components import components


def expected(rows, size, similarity):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return [(row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root)]


def corpus(seed, count):
    """Texts of all lengths with copies edited in a few places, repeated rows, and rows without text, words or id."""
    pick = random.Random(seed)
    texts = [[f"w{pick.randint(0, 60)}" for _ in range(pick.choice([1, 2, 3, 8, 12, 20, 60, 200]))] for _ in range(count // 6)]
    while len(texts) < count:
        copy = list(pick.choice(texts))
        for _ in range(pick.choice([0, 1, 1, 2, 5])):
            copy[pick.randrange(len(copy))] = pick.choice(["X", "W1", f"w{pick.randint(0, 60)}"])
        texts.append(copy)
    rows = [(i, pick.choice([" ", "\n"]).join(t)) for i, t in enumerate(texts)]
    return rows + [(9000, None), (9001, ""), (9002, " \n"), rows[0], (None, rows[1][1])]


@pytest.mark.parametrize("size, similarity, part", [(3, 90, 2000), (5, 80, 2000), (2, 60, 10)])
def test_groups(spark, monkeypatch, size, similarity, part):
    monkeypatch.setattr(signature_trees, "PART", part)
    rows = corpus(similarity, 300)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component long")
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in signature_trees.groups(docs, size, similarity).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows, size, similarity), key=repr)


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(3, text), (2, text + " z"), (5, "other words"), (5, "other words"), (6, None), (7, "")]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, node string")
    assert sorted(signature_trees.drop_near_copies(docs).collect()) == [(2, text + " z", "kept"), (5, "other words", "kept"), (6, None, "kept"), (7, "", "kept")]
    assert signature_trees.drop_near_copies(docs.limit(0)).count() == 0


def test_texts_that_share_a_passage_form_no_block(spark, monkeypatch):
    """Invented texts, all with one passage in common: only those with an edited copy are worth comparing, whatever their number."""
    pick, passage = random.Random(3), [f"p{i}" for i in range(60)]
    texts = [[f"w{pick.randint(0, 10**9)}" for _ in range(90)] + passage for _ in range(400)]
    texts += [["edited", *text[1:]] for text in texts[:5]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    blocks = []
    form = signature_trees._blocks
    monkeypatch.setattr(signature_trees, "_blocks", lambda *given: blocks.append(form(*given)) or blocks[-1])
    found = {r.doc_id: r.component_id for r in signature_trees.groups(docs).collect()}
    assert found == {i: i - 400 if i >= 400 else i for i in range(405)}
    assert [r["count"] for r in blocks[0].groupBy("component").count().collect()] == [2] * 5


def test_components(spark):
    pick = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100 + pick.randint(0, 60), 100 + pick.randint(0, 60)) for _ in range(40)] + [(7, 7)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if n in {x for e in edges if e[0] != e[1] for x in e}}


def test_short_bitmaps_keep_every_set_with_a_partner():
    """Sets of very different sizes meet in one tree; none that is similar to another may drop out."""
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 48, size, dtype=np.uint64)) for size in (1, 2, 9, 40, 41, 300, 320, 2500, 30000) for _ in range(12)]
    changed = [np.unique(np.r_[s[len(s) // 10 :], rng.integers(0, 1 << 48, len(s) // 12, dtype=np.uint64)]) for s in sets[::3]]
    both = sorted(sets + changed, key=lambda s: int(s[0]))
    offsets = np.cumsum([0, *map(len, both)])
    maps, begins = signature_trees.short_maps(np.concatenate(both), offsets)
    short = [maps[a:b].tobytes() for a, b in zip(begins, begins[1:])]
    kept = signature_trees.Tree.of_short_maps(short, np.diff(offsets)).with_partners(80)
    similar = {i for i, a in enumerate(both) for j, b in enumerate(both) if i != j and len(np.intersect1d(a, b)) * 100 >= 80 * len(np.union1d(a, b))}
    assert len(similar) > 50 and similar <= set(np.flatnonzero(kept))
    assert kept.sum() < len(both) * 0.8
