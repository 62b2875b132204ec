"""Quality measures against plain counting, and bands over a small invented corpus."""

import os
import random
import re
from collections import Counter

import numpy as np

from tickwright.llm import fertility

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile("[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(spark):
    pick = random.Random(1)
    common = "the river under morning green letters found walking again quietly winter house".split()
    prose = {i: " ".join(pick.choice(common) + pick.choice(["", ",", "s", "ing"]) for _ in range(90)) for i in range(40)}
    odd = {50: None, 51: "", 52: "a b c\na b c\n\n a b c ", 53: "é漢 𐍈 x\x0bz", 54: "###$$$ %%% &&& " * 60 + prose[3], 55: "x " * 20000, 56: "\n \n"}
    odd[57] = " ".join(format(pick.getrandbits(64), "x") for _ in range(200))  # like encoded data
    rows = [(i, text, None if i == 7 else "en", i) for i, text in (prose | odd).items()] + [(0, prose[0], "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, measures long").drop("measures")
    found = fertility.judge(docs, FILE).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.measures)[:5] == counted(row.text), row.doc_id
    assert {row.doc_id for row in found if row.kept} == set(prose)
    assert {row.doc_id for row in found if row.base_failed} >= {50, 51, 52, 53, 55, 56}
    assert fertility.judge(docs.limit(0), FILE).count() == 0


def test_rare_languages_are_not_judged_by_others(spark):
    pick = random.Random(2)
    words = {
        "en": "the river under morning green letters found walking again quietly winter house",
        "ru": "река утром зелёный письма нашли снова тихо зима дом город дорога вечер",
        "el": "ποτάμι πρωί πράσινο γράμματα βρήκαν πάλι ήσυχα χειμώνας σπίτι πόλη δρόμος βράδυ",
        "pl": "rzeka rankiem zielony listy znaleziono znowu cicho zimą dom źródło ścieżka wieczór",
    }
    rows = [(lang, " ".join(pick.choice(words[lang].split()) + pick.choice(["", ","]) for _ in range(90))) for lang, n in (("en", 3000), ("ru", 25), ("el", 2), ("pl", 2)) for _ in range(n)]
    rows += [(None, text) for lang, text in rows if lang in ("el", "pl")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = fertility.judge(docs, FILE, ["lang"]).where("not base_failed").groupBy("lang", "kept").count().collect()
    assert {(r.lang, r.kept) for r in found} == {(lang, True) for lang in ("en", "ru", "el", "pl", None)}


def test_scripts():
    texts = ["the house, été", "ποτάμι πρωί a", "река b", "漢字漢字", "ひらがな", "한국어", "ภาษาไทย", "", "123 – “”", "Tiếng Việt"]
    data = [text.encode() for text in texts]
    found = fertility._scripts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])).tolist()
    assert found[0] == found[7] == found[8] == found[9] == 0 and len(set(found[:7])) == 7
