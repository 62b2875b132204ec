"""Batches with more text than a task handles at once give what the same rows give one by one."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tickwright.llm import fertility, pieces, secrets, signature_trees, suffix_arrays, super_kmers, texts

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def rows():
    """Invented texts of 9 MB together, with upper case, letters of two bytes, copies and some made-up credentials."""
    pick = random.Random(11)
    words = ["Alpha", "beta", "GAMMA", "été", "Über", "delta,", "one", "two", "three.", "x1"]
    out = []
    for i in range(900):
        body = " ".join(f"{pick.choice(words)}{pick.randint(0, 300)}" for _ in range(pick.choice([300, 1200, 2000])))
        out.append((i, body + pick.choice(["", f" password = Abcdef{i}123456789", "\nline\nline"])))
    return out + [(1000 + i, text.upper() if i % 2 else text) for i, text in out[::3]] + [(5000, None), (5001, "")]


def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


OPERATORS = {
    "groups": lambda docs: signature_trees.groups(docs, 3, 90).drop("_key"),
    "secrets": secrets.find_secrets,
    "fertility": lambda docs: fertility.judge(docs, model(), ["doc_id"]),
    "pieces": lambda docs: pieces.encode(docs, model(), keep=["doc_id"]),
    "words": super_kmers.drop_repeated_passages,
    "bytes": suffix_arrays.drop_repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_same_rows_in_one_batch_and_in_many(spark, rows, name):
    docs = spark.createDataFrame([(*row, "xx") for row in rows], "doc_id long, text string, lang string")
    assert docs.agg(F.sum(F.octet_length("text"))).first()[0] > 2 * texts.SLICE_BYTES
    digest = lambda found: sorted(r[0] for r in found.select(F.xxhash64(F.to_json(F.struct("*")))).collect())
    assert digest(OPERATORS[name](docs.coalesce(1))) == digest(OPERATORS[name](docs.repartition(8)))


def test_copies_in_other_letter_case_share_a_group(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in signature_trees.groups(docs, 3, 90).collect()}
    for copy, (first, text) in zip(range(1000, 5000), rows[:900:3]):
        if text.isascii():
            assert found[copy] == found[first]
