"""Fair schedules: no source strays a whole block from its weight, and every document is placed once."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import mixing


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text(max_size=3), st.floats(0.001, 1000), min_size=1, max_size=12))
def test_deviation_stays_below_one_block(weights):
    shares = mixing.frame_shares(weights, 240)
    assert sum(shares.values()) == 240
    placed = Counter()
    for slot, (source, block) in enumerate(mixing.schedule(shares), 1):
        assert block == placed[source]
        placed[source] += 1
        assert all(abs(placed[s] * 240 - slot * share) < 240 for s, share in shares.items())
    assert placed == shares


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RUN_ROWS", 20)
    rows = [(i, "x" * 9, "big" if i % 4 else "small") for i in range(400)] + [(1000, None, None), (1001, "", "small"), (1001, "", "small"), (1002, "y" * 200, None), (None, "z", "big")]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, source string, mix_slot int")
    placed = mixing.place(docs, {"big": 1, "small": 1, "": 2}, block=50).collect()
    assert Counter(r[:3] for r in placed) == Counter(rows)
    in_order = sorted(placed, key=lambda r: (r.mix_slot, r.mix_offset))
    early = Counter(r.source for r in in_order[:150])
    assert abs(early["big"] - early["small"]) <= 5 + 2
    per_slot = {r.mix_slot: r.source for r in placed}
    assert all(per_slot[r.mix_slot] == r.source for r in placed)
    mixed = mixing.mix(docs, mixing.natural_weights(docs), block=50)
    assert mixed.columns == docs.columns and Counter(mixed.collect()) == Counter(docs.collect())
    with pytest.raises(Exception, match="no weight for source"):
        mixing.place(docs, {"big": 1}).collect()


def test_thousands_of_sources_keep_their_shares(spark):
    shares = mixing.frame_shares({f"s{i}": 1 + i % 97 for i in range(5000)})
    frame, placed = sum(shares.values()), Counter()
    for slot, (source, _) in enumerate(mixing.schedule(shares)):
        # A source is farthest from its share right before and right after one of its blocks.
        assert placed[source] * frame > slot * shares[source] - frame and (placed[source] + 1) * frame < (slot + 1) * shares[source] + frame
        placed[source] += 1
    assert placed == shares
    docs = spark.createDataFrame([(i, "some text", f"s{i % 5000}") for i in range(6000)], "doc_id long, text string, source string")
    placed = mixing.place(docs, mixing.natural_weights(docs)).collect()
    assert len(placed) == 6000 and len({r.mix_slot for r in placed}) == 5000
