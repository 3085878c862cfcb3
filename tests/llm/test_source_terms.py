"""Source reports equal those of plain dictionaries. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

import alertloom.llm.source_terms as st

SCHEMA = "text string, lang string, source string, term string, count int"


def plain_report(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))

        def gap(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(gap(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items[:most], 1)]
    return sorted(out)


def test_report_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(st, "SLICE", 2000)
    rng = random.Random(1)
    words = ["the", "The", "thermodynamic", "thermodynamics", "thermometer", "é", "É", "épée", "a1b", "x" * 40, "x" * 41, "don't", "zebra", "日本"]
    rows = [(" ".join(rng.choices(words[k % 5:], k=rng.randrange(25))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None]), "t", 1)
            for k in range(300)]
    rows += [(None, "en", "silent", None, None), ("only here", "fr", "lone", None, None), ("the " * 20_000, "en", "a", None, None), ("", "fr", "x", None, None)]
    rows += [("same row again", "de", "b", None, None)] * 12
    got = st.compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs=10, top=4)
    assert sorted(map(tuple, got.collect())) == plain_report(rows, 10, 4)
    assert st.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sorted_pointers_give_runs_of_equal_words():
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 30]))) for _ in range(rng.randrange(40))) for _ in range(50)]
    got = list(zip(*(x.tolist() for x in st.count_terms(pa.array(["skipped", *texts])[1:]))))
    counts, docs = Counter(w for t in texts for w in t.split()), Counter(w for t in texts for w in set(t.split()))
    assert got == [(w, counts[w], docs[w]) for w in sorted(counts)]
