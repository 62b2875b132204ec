"""The automaton scan against Python's regular expressions."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import secrets
from tickwright.llm.automaton import Automaton, mirrored, parse

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def expected(text: str) -> list[tuple[int, int, int]]:
    """Matches found by a backtracking engine; failing ones are dropped after matching."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 16])


@pytest.fixture(scope="module")
def scanner():
    return secrets.Scanner(secrets.BASE_RULES)


# The credentials below are made up for these tests.
pieces = st.sampled_from(["password", "Token", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "dead", "é", "漢", "x", ".", "\n", "12345678901", "k"])


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=14).map("".join))
def test_scan_equals_regular_expressions(text):
    assert test_scan_equals_regular_expressions.scanner.spans(text) == expected(text)


test_scan_equals_regular_expressions.scanner = secrets.Scanner(secrets.BASE_RULES)


def test_consumed_failing_match_hides_what_it_covers(scanner):
    text = "token=secret: abcdefghijklmnop"
    assert scanner.spans(text) == expected(text) == []


@pytest.mark.parametrize("pattern", ["a(b|c)*d", "[a-c]{2,3}x?", "(ab|a)b", "[^a]b{2}", "a.c", r"\x61\.b"])
@pytest.mark.parametrize("text", ["abcd", "aabbx", "abb", "xbb", "a.b", "", "aaa", "a\nc", "abc"])
def test_longest_match_from_the_start(pattern, text):
    longest = max((n for n in range(len(text) + 1) if re.fullmatch(pattern, text[:n])), default=-1)
    assert Automaton([parse(pattern)], anywhere=False).longest(text.encode(), 0) == longest
    back = Automaton([mirrored(parse(pattern))], anywhere=False)
    assert (back.longest(text.encode()[::-1], 0) == len(text)) == bool(re.fullmatch(pattern, text))


def test_table_of_spans(spark):
    # Made-up keys: the second text has one of a service, the third none.
    rows = [(1, "api_key = 'abcdefghijklmnop'", "x"), (2, "é ghp_" + "a1B2" * 10, None), (3, None, None), (4, "", "y"), (4, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(secrets.find_secrets(docs).collect())
    assert [(r.doc_id, r.n_assign, r.spans) for r in found] == [(1, 1, "assign:0:27"), (2, 0, "github:2:46"), (3, 0, ""), (4, 0, ""), (4, 0, "")]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:27").hexdigest()
    cleaned = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert cleaned == {1: "[assign]'", 2: "é [github]", 3: None, 4: ""}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_private_keys_go_with_their_body(spark):
    # The keys are made up for this test; their last line is shorter than the others.
    body = ["MIIEmadeUp+/" + "Ab3/" * 13, "q7+Z" * 16, "c2hvcnQ="]
    encrypted = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    keys = [
        newline.join(["-----BEGIN RSA PRIVATE KEY-----", *headers, *body, *end])
        for newline in ("\n", "\r\n", "\\n", "\n    ") for headers in ([], encrypted) for end in (["-----END RSA PRIVATE KEY-----"], [])
    ]
    one = keys[0]
    rows = [(f"é before {key}\n\nand after",) for key in keys]
    rows += [(f"{one}\nbetween\n{one}\nA line -----BEGIN PRIVATE KEY----- begins such a key.",)]
    cleaned = [row.text for row in secrets.redact(spark.createDataFrame(rows, "text string").coalesce(1)).collect()]
    assert cleaned == ["é before [private_key]\n\nand after"] * len(keys) + ["[private_key]\nbetween\n[private_key]\nA line [private_key] begins such a key."]
