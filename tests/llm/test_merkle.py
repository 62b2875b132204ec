"""Hash-tree fingerprints over small invented texts."""

import hashlib

from pyspark.sql import functions as F

from tickwright.llm import merkle


def test_edits_follow_the_next_document(spark):
    texts = {4: "One. Two. Three.\nFour é. Five.\n\nSix.", -7: "Abc", 9: None, 12: "漢字漢字漢", 30: "One. Two. Three.\nFour é. Five.\n\nSix.", 31: "x" * 50000}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, id string").repartition(3)
    found = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for key, following in zip(order, order[1:] + order[:1]):
        text, other = texts[key] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert found[4].fingerprint == found[30].fingerprint
    assert found[4].near_edited > found[4].near_next == 0
    assert merkle.compare_with_edits(docs.limit(0)).count() == 0


def test_rows_with_equal_or_no_id(spark):
    docs = spark.createDataFrame([(1, "aaaa"), (1, "aaaa"), (None, "bb"), (2, "cc")], "doc_id long, text string")
    rows = merkle.compare_with_edits(docs).collect()
    expected = {None: "ba", 1: "aacc", 2: "cb"}
    assert sorted((r.doc_id or 0, r.edited_sha256) for r in rows) == sorted((k or 0, hashlib.sha256(expected[k].encode()).hexdigest()) for k in (1, 1, None, 2))


def test_differing_branches_locate_edits(spark):
    df = spark.createDataFrame([("A. B.\nC.\n\nD.\n", "A. B.\nX.\n\nD.\nE."), ("same", "same"), ("a\nb", "a\n\nb")], "a string, b string")
    prints = merkle.with_fingerprint(merkle.with_fingerprint(df, "a", "x"), "b", "y")
    found = [r[0] for r in prints.select(merkle.changed_paragraphs(F.col("x"), F.col("y"))).collect()]
    assert found == [[1, 4], [], [1, 2]]
