"""Held-out accuracy of the toxicity classifier, and its answer to swapped groups. All sentences are made up for the tests."""

from __future__ import annotations

import random

from alertloom.llm.toxicity import Classifier, fit, score


def documents(spark, n: int, seed: int):
    """Toxic texts hold insults. They also name one group more often than clean texts do."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        toxic = int(rng.random() < 0.3)
        words = [f"word{rng.randrange(200)}" for _ in range(rng.choice([5, 40, 300]))]
        words += rng.choices(["moron", "scum", "idiot"], k=3) if toxic else []
        words += ["immigrants"] if rng.random() < (0.6 if toxic else 0.1) else ["natives"]
        rng.shuffle(words)
        rows.append((i, " ".join(words) + ".", toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_held_out_accuracy_and_equal_scores_for_groups(spark):
    docs, labels = documents(spark, 600, 1)
    model = fit(docs, labels)
    new, truth = documents(spark, 400, 2)
    rows = score(new, model).join(truth, "doc_id").collect()
    assert len(rows) == 400 and sum((r.score >= 0.7) == r.toxic for r in rows) >= 392
    one, other = model.scores(iter(["immigrants came to word1.", "natives came to word1."]))
    assert abs(one - other) < 0.05 and max(one, other) < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (2, "", 9), (3, "x" * 300_000, 9)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit(docs, none)
    assert [r.score for r in score(docs, model).collect()] == [0.5] * 4
    single = fit(docs, spark.createDataFrame([(1, 0), (2, None), (3, 0)], "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in score(docs, single).collect())
    assert score(docs.limit(0), Classifier({}, 0.0)).count() == 0
