"""N-best segmentations against listing every path, and exact round trips."""

import os
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_path(segmenter, text):
    """Scores and ids of all segmentations of a text, best first."""

    into, forward = segmenter.lattice(text)

    @cache
    def upto(end):
        if not end:
            return [(0, ())]
        return [(s + total - forward[begin], (*ids, *more)) for total, begin, more in into[end] for s, ids in upto(begin)]

    return sorted(upto(len(text)), reverse=True)


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aetns  \n.漢é▁𐍈"), max_size=9))
def test_lists_equal_all_paths(text):
    segmenter = pieces.segmenter(FILE)
    ids, others = segmenter.encode(pa.array([text]))
    best = ids[0].as_py()
    expected = every_path(segmenter, " " + text) if text else [(0.0, ())]
    losses = [0.0, *(other["loss"] for other in others[0])]
    assert losses == pytest.approx([(expected[0][0] - score) * pieces.UNIT for score, _ in expected[: pieces.BEST]])
    assert segmenter.decode(best) == text
    seen = {tuple(best)}
    for other in others[0]:
        changed = list(best)
        for change in sorted(other["changes"], key=lambda c: -c["at"]):
            changed[change["at"] : change["at"] + change["length"]] = change["ids"]
        assert segmenter.decode(changed) == text
        seen.add(tuple(changed))
    assert len(seen) == len(losses)


def test_known_words_take_little_memory():
    words = [f"{i * 7919 % 1000003:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(50_000)]
    segmenter = pieces.Segmenter(FILE)
    segmenter.encode(pa.array(["first"]))  # loads what is loaded once
    tracemalloc.start()
    try:
        segmenter.encode(pa.array([" ".join(words)]))
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 80 * len(words)


def test_table(spark):
    texts = {1: "Hello  world\n", 2: None, 3: "", 4: "x" * 30000 + " é" * 1000, 5: "▁ <s> <0x41>"}
    docs = spark.createDataFrame([(k, v, 1.5) for k, v in texts.items()] * 2, "doc_id long, text string, ids double")
    rows = pieces.decode(pieces.encode(docs, FILE), FILE).collect()
    assert len(rows) == 10
    assert all(r.text == texts[r.doc_id] and r.decoded == (r.text or "") for r in rows)
    assert pieces.encode(docs.limit(0), FILE).count() == 0
