"""Regular expressions over bytes as deterministic automata in transition arrays.

Supported are literals, escapes, classes, groups, ``|`` and the quantifiers
``? * + {m} {m,} {m,n}``. All byte strings are matched; ``.`` and negated
classes leave out line feeds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from operator import getitem

import numpy as np

_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "v": "\v"}
_ANY = frozenset(range(256)) - {10}


def parse(pattern: str) -> tuple:
    """The pattern as nested tuples: ``("set", bytes)``, ``("cat", parts)``, ``("alt", parts)`` or ``("rep", part, least, most)``."""
    node, rest = _alternatives(pattern)
    if rest:
        raise ValueError(f"unbalanced ) in {pattern!r}")
    return node


def _alternatives(text: str) -> tuple[tuple, str]:
    branches, parts = [], []
    while text and text[0] != ")":
        if text[0] == "|":
            branches.append(("cat", parts))
            parts, text = [], text[1:]
            continue
        if text[0] == "(":
            part, text = _alternatives(text[1:].removeprefix("?:"))
            text = text[1:]
        elif text[0] == "[":
            part, text = _byte_class(text[1:])
        elif text[0] == ".":
            part, text = ("set", _ANY), text[1:]
        else:
            char, text = _character(text)
            part = ("cat", [("set", frozenset([b])) for b in char.encode()])
        if found := re.match(r"[?*+]|\{(\d+)(,?)(\d*)\}", text):
            text = text[found.end() :]
            least, comma, most = found.groups()
            span = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(found[0]) or (int(least), int(most) if most else None if comma else int(least))
            part = ("rep", part, *span)
        parts.append(part)
    return ("alt", [*branches, ("cat", parts)]), text


def _character(text: str) -> tuple[str, str]:
    if text[0] != "\\":
        return text[0], text[1:]
    if text[1] == "x":
        return chr(int(text[2:4], 16)), text[4:]
    return _ESCAPES.get(text[1], text[1]), text[2:]


def _byte_class(text: str) -> tuple[tuple, str]:
    negated, text, members = text[0] == "^", text.removeprefix("^"), set()
    while text[0] != "]":
        low, text = _character(text)
        high = low
        if text[0] == "-" and text[1] != "]":
            high, text = _character(text[1:])
        members |= set(range(ord(low), ord(high) + 1))
    return ("set", _ANY - members if negated else frozenset(members)), text[1:]


def mirrored(node: tuple) -> tuple:
    """The pattern that matches the same strings read backwards."""
    if node[0] == "set":
        return node
    if node[0] == "rep":
        return ("rep", mirrored(node[1]), *node[2:])
    return (node[0], [mirrored(part) for part in (reversed(node[1]) if node[0] == "cat" else node[1])])


class _Graph:
    """A nondeterministic automaton: per state its steps on bytes and its free steps."""

    def __init__(self) -> None:
        self.steps: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node: tuple, begin: int) -> int:
        """Adds the node behind the state ``begin``; returns the state where it ends."""
        if node[0] == "set":
            origin, end = self.state(), self.state()
            self.free[begin].append(origin)
            self.steps[origin] = (node[1], end)
            return end
        if node[0] == "cat":
            for part in node[1]:
                begin = self.add(part, begin)
            return begin
        if node[0] == "alt":
            end = self.state()
            for part in node[1]:
                self.free[self.add(part, begin)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            begin = self.add(part, begin)
        if most is None:
            loop = self.state()
            self.free[begin].append(loop)
            self.free[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        self.free[begin].append(end)
        for _ in range(most - least):
            begin = self.add(part, begin)
            self.free[begin].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(s for s in seen if self.steps[s] or not self.free[s])


class Automaton:
    """One minimal deterministic automaton for several patterns.

    ``table[state, byte]`` is the next state; ``accepts[state]`` has bit ``i``
    set where pattern ``i`` has just matched. With ``anywhere`` a match may
    begin at any byte, else only at the first. State 0 is the first.
    """

    def __init__(self, nodes: Sequence[tuple], anywhere: bool) -> None:
        graph = _Graph()
        root = graph.state()
        ends = {}
        for i, node in enumerate(nodes):
            end = graph.state()
            graph.free[graph.add(node, root)].append(end)
            ends[end] = 1 << i
        table, accepts = self._subsets(graph, root, ends, anywhere)
        self.table, self.accepts = self._minimal(table, accepts)
        # A row is a list of rows, so that a pass over bytes is a chain of lookups; its length tells what it accepts.
        self.masks = np.r_[0, np.unique(self.accepts[self.accepts > 0])]
        rows: list[list] = [[] for _ in self.table]
        for row, following, mask in zip(rows, self.table.tolist(), self.accepts):
            row.extend(rows[i] for i in following)
            row.extend([None] * int(np.searchsorted(self.masks, mask)))
        self._first = rows[0]

    @staticmethod
    def _subsets(graph: _Graph, root: int, ends: dict[int, int], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
        sets = {step[0] for step in graph.steps if step}
        alike: dict[tuple, list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in s for s in sets), []).append(byte)
        begin = graph.closure({root})
        known, rows, accepts, todo = {begin: 0}, [], [], [begin]
        for states in todo:  # grows while it is read
            row = np.zeros(256, np.int64)
            for members in alike.values():
                after = {graph.steps[s][1] for s in states if graph.steps[s] and members[0] in graph.steps[s][0]}
                target = graph.closure(after | {root} if anywhere else after)
                if target not in known:
                    known[target] = len(known)
                    todo.append(target)
                row[members] = known[target]
            rows.append(row)
            accepts.append(sum(ends.get(s, 0) for s in states))
        return np.array(rows), np.array(accepts)

    @staticmethod
    def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges states that no continuation tells apart, by refining their partition until it is stable."""
        part = np.unique(accepts, return_inverse=True)[1].ravel()
        while True:
            finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == part.max():
                break
            part = finer
        order = np.unique(part, return_index=True)[1]
        place = np.argsort(np.argsort(np.where(np.arange(len(order)) == part[0], -1, order)))
        merged, kept = np.empty((len(order), 256), np.int64), np.empty(len(order), np.int64)
        merged[place], kept[place] = place[part[table[order]]], accepts[order]
        return merged, kept

    def trace(self, data: bytes) -> np.ndarray:
        """After each byte, the patterns that match up to there, as a bit mask."""
        found = np.fromiter(map(len, accumulate(data, getitem, initial=self._first)), np.int64, len(data) + 1)
        return self.masks[found[1:] - 256]

    def longest(self, data: bytes, begin: int) -> int:
        """The end of the longest match that begins at ``begin``, or -1."""
        state, end = 0, begin if self.accepts[0] else -1
        for at in range(begin, len(data)):
            following = int(self.table[state, data[at]])
            if following == state and end == at:  # a run within one accepting state
                end = at + 1
                continue
            state = following
            if self.accepts[state]:
                end = at + 1
            elif (self.table[state] == state).all():
                break
        return end
