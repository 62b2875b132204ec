"""Secret scans: all rules compiled into one automaton that reads each text once.

The automaton holds the rules mirrored and reads a text from its end, so that
it marks every byte where some rule's match begins. Spans then follow from left
to right: the longest match from the first mark, and on from its end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm import texts
from tickwright.llm.automaton import Automaton, mirrored, parse


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what may precede it, its own form, its least length in bytes without what precedes it, and a regular expression for what else goes with it where present."""

    kind: str
    before: str
    form: str
    least: int
    after: str = ""


#: Assignments of credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}", 16),
)
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
#: What follows a private key's header: all up to its END line or, where that is missing, the lines of base64.
KEY_BODY = (
    r"[^-]*+(?:-[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Za-z-]+: [^\n\\]*+)*+(?:(?:\s|\\[nr])++[A-Za-z0-9+/]{{20,}}+=*+)++(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=[\s\\\"']*(?:[\r\n\\\"']|\Z)))?"
)
#: Published token formats of common services, signed web tokens and private keys.
SERVICE_RULES = (
    Rule("github", "", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", "", "AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", "", "[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 27, KEY_BODY),
)
RULES = BASE_RULES + SERVICE_RULES


class Scanner:
    """Finds the leftmost non-overlapping matches of each rule; matches shorter than the rule's least length are dropped."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = tuple(rules)
        nodes = [parse(rule.before + rule.form) for rule in self.rules]
        self.begins = Automaton([mirrored(node) for node in nodes], anywhere=True)
        self.whole = [Automaton([node], anywhere=False) for node in nodes]
        self.before = [Automaton([parse(rule.before)], anywhere=False) for rule in self.rules]
        self.after = [re.compile(rule.after.encode()) for rule in self.rules]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Begin, rule's position and end of each match, in order; places count code points, ends are exclusive."""
        data = (text or "").encode()
        marks = self.begins.trace(data[::-1])[::-1]
        done, found = [0] * len(self.rules), []
        for at in np.flatnonzero(marks).tolist():
            for i, rule in enumerate(self.rules):
                if marks[at] >> i & 1 and at >= done[i]:
                    done[i] = self.whole[i].longest(data, at)
                    if done[i] - self.before[i].longest(data, at) >= rule.least:
                        if more := self.after[i].match(data, done[i]):
                            done[i] = more.end()
                        found.append((at, i, done[i]))
        if found and len(data) != len(text):
            place = texts.starts((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            found = [(int(place[a]), i, int(place[b])) for a, i, b in found]
        return sorted(found)


def listed(spans: list[tuple[int, int, int]], rules: Sequence[Rule]) -> str:
    return ",".join(f"{rules[i].kind}:{a}:{b}" for a, i, b in spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id") -> DataFrame:
    """Per row its key, the number of spans of each base rule, a digest of these, and all spans as ``kind:begin:end``.

    A null text has no spans; repeated rows are scanned each.
    """
    base = len(BASE_RULES)
    names = [key, *(f"n_{rule.kind}" for rule in BASE_RULES), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner((*BASE_RULES, *(rule for rule in rules if rule not in BASE_RULES)))
        for batch in batches:
            found = [scanner.spans(text.as_py()) for text in batch.column(1)]
            counts = [pa.array([sum(s[1] == i for s in spans) for spans in found], pa.int64()) for i in range(base)]
            digests = [hashlib.sha256(listed([s for s in spans if s[1] < base], scanner.rules).encode()).hexdigest() for spans in found]
            spelt = [listed(spans, scanner.rules) for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(spelt, pa.string())], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in names[1:-2]) + ", base_sha256 string, spans string")


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by its kind in brackets; overlapping spans become one."""
    place = docs.columns.index("text")

    def clean(scanner: Scanner, text: str | None) -> str | None:
        parts, at = [], 0
        for begin, i, end in scanner.spans(text):
            if begin >= at:
                parts += [text[at:begin], f"[{scanner.rules[i].kind}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            cleaned = pa.array([clean(scanner, text.as_py()) for text in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([cleaned if i == place else column for i, column in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
