"""The stages one after another on a small invented corpus."""

import random

import corpus_pipeline
from tickwright.llm import mixing


def test_stages(spark, tmp_path):
    pick = random.Random(3)
    words = "the of and river stone morning walked under quiet green house letters found again winter".split()
    texts = {i: " ".join(pick.choice(words) + str(pick.randint(0, 99)) * (pick.random() < 0.3) for _ in range(120)) for i in range(30)}
    texts[100] = texts[4] + " more"  # a near copy
    texts[101] = "too short"
    texts[102] = texts[5] + " token=abcdefghijklmnop1234"  # a made-up credential, and a near copy of 5
    texts[103] = " ".join(["### $$$ %%% &&&"] * 100)
    texts[104] = None
    texts[7] += " password: qwertyuiopasdfgh"  # made up as well
    rows = [(k, t, None if k == 9 else "en", "a" if k % 3 else None, len(t or "")) for k, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == list(range(30))
    assert kept[7].text.endswith(" [assign]") and kept[7].n_chars == len(kept[7].text)
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in encoded) == list(range(30)) and all(r.ids and r.alternatives for r in encoded)
    (tmp_path / "none").mkdir()
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_result_keeps_the_mixed_order(spark, tmp_path, monkeypatch):
    pick = random.Random(4)
    rows = [(i, "word " * pick.choice([1, 400]) + str(i), "en", "ab"[i % 2], 9) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = mixing.place(docs, mixing.natural_weights(docs)).orderBy("mix_slot", "mix_offset").collect()
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    try:
        encoded = corpus_pipeline.run(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert encoded.select("_metadata.file_name").distinct().count() > 1
    for order in (["place"], ["_metadata.file_name", "_metadata.row_index"]):
        assert [r.doc_id for r in encoded.orderBy(*order).collect()] == [r.doc_id for r in placed]
