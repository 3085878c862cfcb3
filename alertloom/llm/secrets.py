"""Credentials left in texts, found by one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.llm.automaton import Nfa

SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by one or more characters of the class ``body``.

    Matches of a kind are leftmost, as long as possible, and do not overlap.
    A match whose body has fewer than ``least`` characters is dropped.
    """

    kind: str
    head: str
    body: str
    least: int
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh(p|o|u|s|r)_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox(a|b|p|r|s)-", "[A-Za-z0-9-]", 20),
)


def _linked(rows: list[list[int]]) -> list[list]:
    """Transition arrays that hold the next array itself, so that a step is one look-up."""
    arrays = [[None] * 256 for _ in rows]
    for array, row in zip(arrays, rows):
        array[:] = [arrays[t] for t in row]
    return arrays


class _Anchored:
    """The longest match of one expression from a given byte."""

    def __init__(self, regex: str, any_case: bool) -> None:
        nfa = Nfa()
        nfa.add(regex, 1, any_case)
        rows, accepts = nfa.compile()
        arrays = _linked(rows)
        self.start = arrays[0]
        self.accepting = {id(a) for a, ok in zip(arrays, accepts) if ok}
        self.dead = next((a for a, ok in zip(arrays, accepts) if not ok and all(t is a for t in a)), None)

    def end(self, data: bytes, at: int) -> int:
        """Where the longest match ends, or -1."""
        array, found = self.start, at if id(self.start) in self.accepting else -1
        for k in range(at, len(data)):
            array = array[data[k]]
            if array is self.dead:
                break
            if id(array) in self.accepting:
                found = k + 1
        return found


class Scanner:
    """Finds the secrets of a set of rules.

    One pass over a text's bytes runs all rules at once and says whether any
    can match; its accepting state keeps itself, so the pass has no branches.
    Only texts with a match are searched for its exact place. The pass counts
    characters only for rules without a head: counting for several rules at
    once would multiply the automaton's states.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        nfa = Nfa()
        for rule in rules:
            nfa.add(f"{rule.head}{rule.body}" + ("" if rule.head else f"{{{rule.least},}}"), 1, rule.any_case)
        rows, accepts = nfa.compile(anywhere=True)
        arrays = _linked(rows)
        self.start, self.found = arrays[0], []
        self.found[:] = [self.found] * 256
        hit = {id(a) for a, ok in zip(arrays, accepts) if ok}
        for array in arrays:
            array[:] = [self.found if id(t) in hit else t for t in array]
        self.rules = [(r, _Anchored(f"{r.head}{r.body}+", r.any_case), _Anchored(r.head, r.any_case)) for r in rules]

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end (exclusive, in characters) of each secret, by start, then in the rules' order."""
        data = (text or "").encode("utf-8", "surrogatepass")
        array = self.start
        for byte in data:
            array = array[byte]
        if array is not self.found:
            return []
        spans = []
        for place, (rule, whole, head) in enumerate(self.rules):
            at, size, first = 0, len(data), whole.start
            while at < size:
                end = -1 if first[data[at]] is whole.dead else whole.end(data, at)
                if end < 0:
                    at += 1
                    continue
                if end - head.end(data, at) >= rule.least:
                    spans.append((at, place, end))
                at = end
        chars = _characters(data, {k for at, _, end in spans for k in (at, end)})
        return [(self.rules[place][0].kind, chars[at], chars[end]) for at, place, end in sorted(spans)]


def _characters(data: bytes, places: set[int]) -> dict[int, int]:
    """The number of characters before each of some bytes, counted in one pass."""
    counts, done, count = {}, 0, 0
    for place in sorted(places):
        count += len(data[done:place].decode("utf-8", "surrogatepass"))
        counts[place], done = count, place
    return counts


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process, as compiling takes a second or two."""
    return Scanner(rules)


def redacted(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each secret replaced by its kind in angle brackets; overlapping ones are replaced together."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans found in every whole text; none for a null or empty text."""

    @F.pandas_udf(SPANS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = _scanner(rules)
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t)] for t in texts])

    return docs.select("doc_id", of("text").alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind; other columns and null texts stay as they are."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = _scanner(rules)
        for texts in batches:
            yield pd.Series([redacted(t, scanner.spans(t)) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))
