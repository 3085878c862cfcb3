"""Recall of the neighbour search against brute force, with ties and unusable vectors."""

from __future__ import annotations

import numpy as np

from alertloom.llm.neighbours import fit_centres, nearest_neighbours, share_to_probe


def test_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    data = centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 32))
    data[:900:3] = data[0]  # one vector repeated
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(data)]
    odd = [(3000, None, 1), (3001, [0.0] * 32, 1), (3002, [float("nan")] * 32, 1), (3100, [None] * 32, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got: dict[int, list] = {}
    for r in sorted(nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(got) == list(range(0, 3000, 50))
    exact, hits = data.astype(np.float32).astype(np.float64), 0
    for query, found in got.items():
        far = np.sqrt(((exact - exact[query])**2).sum(axis=1))
        best = sorted((far[i], i) for i in range(3000) if i != query)[:10]
        assert len(found) == 10 and found == sorted(found) and all(far[i] == s for s, i in found)
        hits += len({i for _, i in best} & {i for _, i in found})
        if query % 3 == 0 and query < 900:
            assert found == best
    assert hits / (10 * len(got)) >= 0.9
    assert nearest_neighbours(table.limit(0), table).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(5, [1.0]), (6, [1.0, 2.0, 3.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table).collect()}
    assert got == {(a, b) for a in range(5) for b in range(5) if a != b}


def test_clear_groups_need_few_lists():
    rng = np.random.default_rng(2)
    grouped = np.repeat(rng.normal(size=(40, 24)) * 10, 50, axis=0) + rng.normal(size=(2000, 24))
    for points, low, high in [(grouped, 0, 0.3), (rng.normal(size=(2000, 24)), 0.3, 1)]:
        centres, own = fit_centres(points, 45)
        assert low < share_to_probe(points, own, centres, 10, 0.97) <= high


def test_small_lists_still_give_k_rows(spark):
    rng = np.random.default_rng(5)
    data = np.r_[rng.normal(size=(3, 8)) + 50, rng.normal(size=(15, 8))]  # the first three are far from all others
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(18), 10)


def test_recall_on_the_embeddings_table(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet")
    rows = table.where("embedding is not null").toPandas()
    ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list()).astype(np.float64)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table).collect()}
    best = set()
    for query, vector in zip(ids, data):
        order = ids[np.lexsort((ids, ((data - vector)**2).sum(axis=1)))]
        best.update((query, i) for i in order[order != query][:10])
    assert len(best & found) / len(best) >= 0.95
