"""Totals after any order of signed batches equal a fresh count. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from alertloom.llm.token_totals import commit, counted, deletes, inserts, revisions, totals
from alertloom.llm.tokens import read_definition


def test_batches_add_up_and_repeat_safely(spark, tmp_path):
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    schema = "doc_id long, text string, source string, lang string, tokens int"
    old = spark.createDataFrame([(1, "a b c", "x", "en", 0), (2, None, "x", None, 0), (3, "", None, "en", 0), (4, "a b", "y", "de", 0)], schema)
    new = spark.createDataFrame([(1, "a b c d e", "x", "fr", 0)], schema)
    first, path = counted(old, definition, "v1"), str(tmp_path / "totals")
    commit(path, "load", inserts(first))
    for _ in range(2):
        commit(path, "day-1", deletes(first.where("doc_id = 4")))
        commit(path, "day-2", revisions(first.where("doc_id = 1"), counted(new, definition, "v2")))
    commit(path, "empty", inserts(first.limit(0)))
    got = {tuple(r) for r in totals(spark, path).collect()}
    assert got == {("x", None, "v1", 1, 0), (None, "en", "v1", 1, 0), ("x", "fr", "v2", 1, 5)}
    with pytest.raises(ValueError):
        commit(path, "../other", inserts(first))
