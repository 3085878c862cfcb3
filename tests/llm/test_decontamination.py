"""Benchmark passages against a comparison of every item with every window. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from alertloom.llm.decontamination import find_benchmark_passages


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_halves_in_the_other_order(spark):
    words = [f"w{k}" for k in range(60)]
    around = ["x"] * 50
    table = spark.createDataFrame([(1, " ".join(around + words[30:] + words[:30] + around))], "doc_id long, text string")
    suite = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    (row,) = find_benchmark_passages(table, suite).collect()
    assert (row.start, row.size, round(row.similarity, 2)) == (50, 60, 0.87)


def plain(docs: dict[int, str | None], items: dict[int, str | None]) -> dict[tuple[int, int], float]:
    found = {}
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    for d, text in docs.items():
        for i, item in items.items():
            a, b = split(text), split(item)
            if len(b) < 5:
                continue
            one = shingles(b)
            best = max(sum((shingles(a[s:s + len(b)]) & one).values()) / max(1, sum((shingles(a[s:s + len(b)]) | one).values()))
                       for s in range(max(1, len(a) - len(b) + 1)))
            if best >= 0.8:
                found[d, i] = round(best, 6)
    return found


def test_windows_equal_every_comparison(spark):
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = {i: " ".join(prose(rng.randrange(15, 60))) for i in range(20)} | {90: None, 91: "too short", 92: "a a a a a a a a a a"}
    docs: dict[int, str | None] = {0: None, 1: "", 2: items[3], 3: items[3], 4: "a " * 400}
    for k in range(5, 60):
        passage = items[k % 20].split()
        if k % 3 == 0:  # one changed word, near an end or inside
            passage[rng.randrange(len(passage))] = "changed"
        docs[k] = " ".join(prose(rng.randrange(200)) + passage + prose(rng.randrange(200))).upper().replace(" ", ", ", k % 4)
    for k in range(60, 120):  # moved, inserted and deleted words
        passage, n = items[k % 20].split(), rng.randrange(1, 14)
        if k % 4 == 0:
            passage = passage[n:] + passage[:n]
        elif k % 4 == 1:
            passage.insert(n, "new")
        elif k % 4 == 2:
            del passage[n]
        else:
            passage = passage[n % 3:]  # may be all of the text
        docs[k] = " ".join([*prose(k % 3 * 20), *passage, *prose(k % 5 * 15)])
    swapped = items[7].split()
    docs[120] = " ".join(prose(40) + swapped[len(swapped) // 2:] + swapped[:len(swapped) // 2] + prose(40))
    docs[121] = " ".join(prose(30_000) + items[5].split() + prose(30_000))
    table = spark.createDataFrame([(d, t, 1) for d, t in docs.items()], "doc_id long, text string, item_id int")
    suite = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in find_benchmark_passages(table, suite).collect()}
    assert got == plain(docs, items) and len(got) > 40
    assert find_benchmark_passages(table.limit(0), suite).count() == 0
    assert find_benchmark_passages(table, suite.limit(0)).count() == 0


def test_passages_at_the_similarity_limit(spark):
    rng = random.Random(9)
    items = [[f"w{rng.randrange(10_000)}" for _ in range(58)] for _ in range(500)]
    # six changed words at the end leave a similarity of 48 / 60
    docs = [words[:52] + [f"v{rng.randrange(10_000)}" for _ in range(6)] for words in items]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(docs)], "doc_id long, text string")
    suite = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(table, suite).collect()}
    assert got == {(i, i) for i in range(500)}
