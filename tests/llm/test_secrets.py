"""The automaton scanner against Python's own expressions. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from alertloom.llm.automaton import Nfa
from alertloom.llm.secrets import RULES, Scanner, find_secrets, redact_secrets

PLAIN = [(r.kind, re.compile(f"(?P<head>{r.head}){r.body}+", re.I | re.A if r.any_case else re.A), r.least) for r in RULES]


def expected(text: str | None) -> list[tuple[str, int, int]]:
    found = [(m.start(), k, kind, m.end()) for k, (kind, regex, least) in enumerate(PLAIN)
             for m in regex.finditer(text or "") if m.end() - m.end("head") >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_plain_expressions():
    rng, scanner = random.Random(3), Scanner()
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABCDEF0123456789",
             "0123456789abcdef0123", "beef", "xyz.+/", "é", "\n", "ghp_", "q" * 36, "xoxb-", "😀", "secretoken"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)] + ["secret=token: abcdefgh", "", None]
    assert sum(bool(expected(t)) for t in texts) > 500
    for text in texts:
        assert scanner.spans(text) == expected(text), text


@pytest.mark.parametrize("regex", ["a(b|c)*d?", "(ab){2,}c", "[a-c]+d|dd", "a?b?c?d"])
def test_automaton_accepts_what_the_expression_matches(regex):
    nfa = Nfa()
    nfa.add(regex, 1)
    rows, accepts = nfa.compile()
    rng = random.Random(1)
    for _ in range(2000):
        text, state = "".join(rng.choices("abcd", k=rng.randrange(7))), 0
        for byte in text.encode():
            state = rows[state][byte]
        assert bool(accepts[state]) == bool(re.fullmatch(regex, text)), text


def test_tables_keep_other_columns_and_odd_rows(spark):
    texts = [None, "", "é token = 'abc123XYZ' end", "plain", "plain", "x " * 50_000 + "AKIA" + "Z" * 16]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    clean = {r.doc_id: (r.text, r.secrets) for r in redact_secrets(docs).collect()}
    assert clean[2] == ("é <assign>' end", "mine") and clean[0] == (None, "mine") and clean[5][0].endswith("x <access>")
    assert find_secrets(docs.limit(0)).count() == 0


def test_a_text_with_very_many_secrets():
    text = "é token=abc123XYZ 😀 " * 20_000
    assert Scanner().spans(text) == expected(text)
