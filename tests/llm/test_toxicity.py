"""The classifier learns from invented labels and scores any text."""

import random

import numpy as np
import pyarrow as pa

from tickwright.llm import toxicity


def corpus(count, seed):
    """Texts of invented words; those with label 1 hold words that begin with one of two stems."""
    pick = random.Random(seed)
    plain = ["".join(pick.choice("abdeilmnorstu") for _ in range(6)) for _ in range(300)]
    rows = []
    for i in range(count):
        words = [pick.choice(plain) for _ in range(pick.randint(5, 80))]
        bad = i % 5 == 0
        if bad:
            words[pick.randrange(len(words))] = pick.choice(["grumpf", "schnark"]) + pick.choice(plain)
        rows.append((" ".join(words), int(bad)))
    return rows


def test_unseen_texts_are_told_apart():
    rows = corpus(900, 1)
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    model = toxicity.train(texts[:700], labels[:700])
    scores = model.scores(toxicity.Features(texts[700:]))
    assert ((scores >= 0.5) == labels[700:]).mean() > 0.95


def test_scores_of_odd_texts_do_not_depend_on_neighbours():
    rows = corpus(100, 2)
    model = toxicity.train(pa.array([t for t, _ in rows]), np.array([y for _, y in rows]))
    odd = [None, "", " \n", "x", "é漢 " * 30000, rows[0][0], "a b"]
    together = model.scores(toxicity.Features(pa.array(odd)))
    alone = [model.scores(toxicity.Features(pa.array([t], pa.string())))[0] for t in odd]
    assert np.allclose(together, alone, atol=1e-5) and ((together >= 0) & (together <= 1)).all()


def test_tables(spark):
    rows = corpus(60, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)] + [(None, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert toxicity.score(docs, model, ["doc_id"]).count() == 61
    none = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs.limit(0), none, ["doc_id"]).count() == 0
    assert len({r.score for r in toxicity.score(docs, none, ["doc_id"]).collect()}) == 1
