"""Each stage of the corpus pipeline on small tables. All texts, insults and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(words))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Three toxic documents in ten, two copies, one benchmark passage and one credential."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, prose(i) + (" moron scum idiot" if i % 10 < 3 else "")) for i in range(400)]
    texts += [(500, texts[5][1]), (501, texts[6][1].upper()), (502, f"{prose(502)} {prose(9000, 40)} {prose(503)}"),
              (504, prose(504) + " token=abc123XYZ"), (505, None), (506, "")]
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, None, int(i % 10 < 3)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(9000, 40)), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(stage, spark, docs, tables) -> list:
    got = stage(spark, docs, tables)
    assert sorted(got.columns) == sorted(docs.columns)
    return sorted((r.doc_id for r in got.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert kept(P.drop_toxic, spark, docs, tables) == [r.doc_id for r in docs.orderBy("doc_id").collect() if r.doc_id >= 500 or r.doc_id % 10 >= 3]


def test_one_of_each_group_and_repeated_row_stays(spark, tables):
    docs = documents(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (4, None), (5, ""), (None, prose(7)), (6, prose(6))])
    assert kept(P.drop_near_duplicates, spark, docs, tables) == [1, 3, 4, 6, None]
    assert kept(P.drop_near_duplicates, spark, docs.limit(0), tables) == []


def test_benchmark_passages_go(spark, tables):
    docs = documents(spark, [(1, prose(1)), (2, f"{prose(2)} {prose(9000, 40)}"), (3, None), (None, prose(4)), (5, prose(9000, 15))])
    assert kept(P.drop_benchmark_leaks, spark, docs, tables) == [1, 3, 5, None]


def test_secrets_are_replaced(spark, tables):
    got = P.remove_secrets(spark, documents(spark, [(1, "a token=abc123XYZ b"), (2, None), (3, "plain")]), tables)
    assert {r.doc_id: (r.text, r.n_chars) for r in got.collect()} == {1: ("a <assign> b", 12), 2: (None, None), 3: ("plain", 5)}


def test_all_stages(spark, tables):
    got = P.run(spark, tables)
    clean = {i for i in range(400) if i % 10 >= 3} | {504, 505}
    assert {r.doc_id for r in got.select("doc_id").distinct().collect()} == clean
