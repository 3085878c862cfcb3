"""Text scores equal a model counted and walked the plain way. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import alertloom.llm.language_model as lm

SCHEMA = "doc_id long, text string, learn boolean"


def plain_model(rows, order, strength):
    """Counts of all n-grams and the probability of a word after others, by the formulas."""
    texts = [[None, *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for _, text, _ in rows]
    counts = Counter(tuple(t[i - n + 1:i + 1]) for t, (_, _, learn) in zip(texts, rows) if learn
                     for i in range(1, len(t)) for n in range(1, min(order, i + 1) + 1))
    total = sum(c for gram, c in counts.items() if len(gram) == 1)
    vocabulary = sum(len(gram) == 1 for gram in counts)

    def p(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (vocabulary + 1))
        return (counts[gram] + strength * p(gram[1:])) / (counts[gram[:-1]] + strength)

    return texts, counts, total, p


def plain_scores(rows, order, strength):
    texts, counts, total, p = plain_model(rows, order, strength)
    return sorted((doc_id if doc_id is not None else -1, len(t) - 1, sum(counts[w,] > 0 for w in t[1:]), total,
                   pytest.approx(sum(math.log10(p((w,))) for w in t[1:])),
                   pytest.approx(sum(math.log10(p(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(1, len(t)))))
                  for (doc_id, _, _), t in zip(rows, texts))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_formulas(spark, monkeypatch, order):
    rng = random.Random(order)
    words = ["the", "The", "cat", "É", "é", "sat", "on", "mat x", "a" * 50]
    rows = [(k, " ".join(rng.choices(words[: 3 + k % 7], k=rng.randrange(30))), k % 5 != 1) for k in range(60)]
    rows += [(None, " tab\tand\nline ", True), (7, None, None), (7, rows[7][1], True), (99, "the cat " * 3000, False), (100, " ", True)]
    monkeypatch.setattr(lm, "PART", 500)  # several parts
    got = lm.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn"), order, 3.0).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == plain_scores(rows, order, 3.0)


def test_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False)], SCHEMA)
    assert [tuple(r) for r in lm.score_texts(docs, F.col("learn")).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert lm.score_texts(docs.limit(0), F.col("learn")).collect() == []


def test_probabilities_add_up_to_one():
    """After any words, the known words, the end and one unknown word share all probability."""
    rows = [(1, "a b a c", True), (2, "b b", True), (3, "a c c b a", True)]
    _, counts, _, p = plain_model(rows, 3, 2.0)
    for words in [(), ("a",), ("b", "a"), (None,), (None, "a"), ("new", "a"), ("c", "new")]:
        assert sum(p((*words, w)) for w in ["a", "b", "c", None, "unknown"]) == pytest.approx(1)
