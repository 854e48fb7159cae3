"""Scanning texts for secrets with one automaton for all rules.

The rules' patterns are compiled together into one deterministic automaton
(subset construction, then minimisation), so a text is read once, byte by byte,
however many rules there are. It tells which rule has a match that ends here. The
rule's own automaton, compiled backwards, then leads to where that match begins,
and the pattern is matched there to read off the exact span.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` finds candidates, of which group ``group`` must have ``least`` characters.

    Patterns consist of literals, sets, greedy repeats and branches over ASCII
    without the question mark, which stands for all other characters in the scan.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The first three kinds are reported on their own; order breaks ties of spans that start together.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class Nfa:
    """Steps of a nondeterministic automaton: by bytes, or free. It reads texts backwards with ``back``."""

    def __init__(self, back: bool) -> None:
        self.back = back
        self.by: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.by.append([]), self.free.append([])
        return len(self.by) - 1

    def add(self, pattern, start: int, any_case: bool = False) -> int:
        """Append a parsed pattern after ``start``; return its last state."""
        for kind, value in reversed(pattern) if self.back else pattern:
            if kind in (op.LITERAL, op.IN):
                chars = _chars(value if kind is op.IN else [(kind, value)], any_case)
                self.by[start].append((chars, end := self.state()))
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, any_case)
                self.free[start].append(end := self.state())
                if most is op.MAXREPEAT:
                    self.free[self.add(inner, end, any_case)].append(end)
                else:
                    for _ in range(most - least):
                        start = self.add(inner, start, any_case)
                        self.free[start].append(end)
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case or bool(value[1] & re.I))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[start].append(own := self.state())
                    self.free[self.add(branch, own, any_case)].append(end)
            else:
                raise ValueError(f"a pattern can't have {kind}")
            start = end
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            new = set(self.free[left.pop()]) - found
            found |= new
            left += new
        return frozenset(found)


def _chars(items: list, any_case: bool) -> frozenset[int]:
    found = set()
    for kind, value in items:
        if kind not in (op.LITERAL, op.RANGE):
            raise ValueError(f"a pattern's set can't have {kind}")
        found |= {value} if kind is op.LITERAL else set(range(value[0], value[1] + 1))
    if max(found) > 127 or ord("?") in found:
        raise ValueError("a pattern is over ASCII without the question mark")
    return frozenset(ord(y) for x in found for y in ((chr(x).lower(), chr(x).upper()) if any_case else chr(x)))


def compile_patterns(patterns: tuple[str, ...], back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Transition array (state x byte) and, for each state, the patterns that match there as a bit mask. State 0 is the start.

    Matches begin anywhere; with ``back``, at the start alone, and are read from their end.
    """
    nfa = Nfa(back)
    root = nfa.state()
    ends = {nfa.add(_parser.parse(p), root): 1 << i for i, p in enumerate(patterns)}
    anywhere = set() if back else {root}
    # Bytes that no pattern tells apart share a column.
    sets = sorted({chars for steps in nfa.by for chars, _ in steps}, key=sorted)
    signature = [tuple(b in chars for chars in sets) for b in range(256)]
    column = {s: i for i, s in enumerate(dict.fromkeys(signature))}
    examples = [signature.index(s) for s in column]
    start = nfa.closure({root})
    number, table = {start: 0}, []
    for states in (todo := [start]):
        line = []
        for b in examples:
            after = nfa.closure({to for s in states for chars, to in nfa.by[s] if b in chars} | anywhere)
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            line.append(number[after])
        table.append(line)
    steps = np.array(table)
    marks = np.array([sum(bit for end, bit in ends.items() if end in states) for states in todo])
    # Minimise: states stay together as long as their marks and the groups of their successors agree.
    group, count = np.unique(marks, return_inverse=True)[1], 0
    while group.max() + 1 > count:
        count = group.max() + 1
        group = np.unique(np.column_stack((group, group[steps])), axis=0, return_inverse=True)[1].reshape(-1)
    order = np.argsort(np.unique(group, return_index=True)[1])  # groups by their first state
    rank = np.argsort(order)
    first = np.unique(group, return_index=True)[1][order]
    return rank[group[steps[first]]][:, [column[s] for s in signature]].astype(np.int32), marks[first]


def linked(steps: np.ndarray, marks: np.ndarray) -> list:
    """The start state. A state is the list of its successors by byte, and after them the numbers of the patterns that match there.

    A state that never leads to a match is None.
    """
    dead = (steps == np.arange(len(steps))[:, None]).all(axis=1) & (marks == 0)
    states = [None if d else [] for d in dead]
    for state, line, mark in zip(states, steps.tolist(), marks.tolist(), strict=True):
        if state is not None:
            state += [states[i] for i in line] + [tuple(i for i in range(mark.bit_length()) if mark >> i & 1)]
    return states[0]


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), linked(*compile_patterns((r.pattern,), back=True))) for r in rules]
        self.start = linked(*compile_patterns(tuple(r.pattern for r in rules)))

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, end exclusive; by start, then in the order of the rules.

        The spans of a rule don't overlap: of two candidates that do, the first counts, even if it is too short.
        """
        text = text or ""
        data = text.encode("ascii", "replace")  # one byte a character
        state, found, done = self.start, [], [0] * len(self.rules)
        for end, byte in enumerate(data, 1):
            state = state[byte]
            for i in state[256]:
                if end > done[i]:
                    rule, match = self.rules[i][0], self.match(i, text, data, done[i], end)
                    done[i] = match.end() if match else len(data)
                    if match and match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found.append((match.start(), i, match.end(), rule.kind))
        return [(kind, start, end) for start, _, end, kind in sorted(found)]

    def match(self, i: int, text: str, data: bytes, first: int, end: int) -> re.Match | None:
        """The next match of rule ``i`` that begins at ``first`` or later, given that one ends at ``end``."""
        _, pattern, state = self.rules[i]
        start = None
        for at in range(end - 1, first - 1, -1):
            state = state[data[at]]
            if state is None:
                break
            if state[256]:
                start = at
        # If the match found begins inside the one before, it doesn't count, and the next one may be anywhere.
        return pattern.search(text, first) if start is None else pattern.match(text, start)


@lru_cache(maxsize=2)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process and set of rules."""
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of ``kind``, ``start``, ``end`` (characters, end exclusive) of all secrets in whole texts; empty for null and empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def found(texts: pd.Series) -> pd.Series:
        scan = scanner(rules)
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in scan.spans(x)] for x in texts], dtype=object)

    return found(text)
