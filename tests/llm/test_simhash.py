"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from alertloom.llm.components import _to_smallest, smallest_reachable
from alertloom.llm.hamming import near_links
from alertloom.llm.simhash import near_duplicates, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    import re
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "ONE Two three", "É é x  y\x0bz w", "a b c " * 400])
def test_fingerprint_of_odd_texts(text):
    assert text_fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("leaf_rows", [12, 4096])
def test_links_equal_all_pairs(spark, leaf_rows):
    rng = random.Random(5)
    seen = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(25):
            seen.add(base)
            base ^= 1 << rng.randrange(64) if rng.random() < 0.5 else (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | 1
    prints = dict(enumerate(seen))
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in prints.items()]
    links = near_links(spark.createDataFrame(rows, "print long, id long"), 2, leaf_rows)
    got = {r.id: r.component for r in smallest_reachable(links).collect()}
    assert {i: got.get(i, i) for i in prints} == components(prints, 2)


def test_groups_of_documents(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(500)}" for _ in range(3000))
    texts = [None, "", "  ", "same text here", "SAME text here", "other", long, long + " end", long, "other"]
    docs = spark.createDataFrame([(9 - i, t, i, 0) for i, t in enumerate(texts)], "doc_id long, text string, print long, id int")
    want = components({9 - i: plain_fingerprint(t) for i, t in enumerate(texts)}, 2)
    got = near_duplicates(docs)
    assert got.columns == ["doc_id", "print", "component_id"]
    assert {r.doc_id: r.component_id for r in got.collect()} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, "alone"), (None, "a b c d"), (5, "a b c d"), (4, "quite other words"), (4, "a b c d"), (3, "quite other words"), (3, "quite other words")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got if r.component_id) == [(0, 3), (3, 3), (3, 3), (4, 3), (4, 3), (5, 3)]
    assert [r.doc_id for r in got if r.component_id is None] == [None]


def test_one_id_with_most_links_is_split(spark):
    links = spark.range(1, 20_001).selectExpr("id", "0L as other").union(spark.range(20_001, 20_100).selectExpr("id", "id - 1"))
    got = smallest_reachable(links)
    assert got.where("component = 0").count() == got.count() == 20_099
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        star = spark.range(1, 20_001).selectExpr("0L as id", "id as other")
        rows = [r["count"] for r in _to_smallest(star).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(rows) < 20_000 / 2
