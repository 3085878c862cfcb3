"""Draws equal those of a plain sort over all rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from alertloom.llm.resampling import bracket, resample

SCHEMA = "doc_id long, text string, rank string"


def plain_draw(rows, target, percent, longest, buckets):
    """Weights, scores and ranks by the formulas, with one sort of everything."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % buckets for r in runs], len(words)

    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    out = []
    for doc_id, text, _ in rows:
        runs, words = features(text)
        weight = math.floor(sum(gain[b] for b in runs) / len(runs)) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([words, -1 if doc_id is None else doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in out if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row.append(rank)
    return sorted((*r[1:5], r[5] if len(r) > 5 else 0) for r in out)


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 60), (1, 100)])
def test_draw_equals_a_full_sort(spark, longest, percent):
    rng = random.Random(longest)
    words = ["alpha", "Beta", "gämma", "7", "delta9", "ε", "-", "x_y"]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(60))), None) for k in range(400)]
    rows += [(None, "alpha " * 25, "a"), (7, None, "b"), (8, "", None), (500, "beta " * 50_000, None)]
    rows += [(600, "alpha beta " * 10, None)] * 30  # one repeated row
    target = ["alpha beta", None, "Beta beta", "ε ε alpha"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=50)
    assert sorted((-1 if r[0] is None else r[0], *r[1:4], r[4] or 0) for r in got.collect()) == plain_draw(rows, target, percent, longest, 50)


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "few words", None)], SCHEMA)
    target = docs.select("text")
    assert [(r.doc_id, r.n_features, r.rank) for r in resample(docs, target).collect()] == [(1, 2, None)]
    assert resample(docs.limit(0), target.limit(0)).collect() == []


@pytest.mark.parametrize("scores", [list(range(5000)), [3] * 5000, [1] * 2500 + [2] * 2500])
def test_bracket_holds_the_end_of_the_draw(spark, scores):
    rows = spark.createDataFrame([(s,) for s in scores], "score long")
    for drawn in (1, 777, 2500, 5000):
        low, high, above = bracket(rows, 5000, drawn, 0.0001)
        last = sorted(scores, reverse=True)[drawn - 1]
        assert low <= last <= high and above == sum(s > high for s in scores) < drawn
