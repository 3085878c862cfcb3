"""Exact round trips of compressed ids, and of token files. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from alertloom.llm.coder import compress, decompress
from alertloom.llm.token_files import read_token_files, write_token_files
from alertloom.llm.tokens import read_definition


@pytest.mark.parametrize("size", [1, 2, 63, 64, 129, 20_000, 300_000])
@pytest.mark.parametrize("kinds", [1, 50, 70_000, 2**32])
def test_blocks_round_trip(size, kinds):
    rng = np.random.default_rng(size)
    ids = (kinds * rng.random(size)**3).astype("<u4")
    block = compress(ids)
    assert np.array_equal(decompress(block), ids)
    # deliberately damaged copy, made for the test
    broken = bytearray(block)
    broken[len(block) // 2] ^= 0x55
    with pytest.raises(ValueError):
        decompress(bytes(broken))


def test_repetitive_ids_shrink():
    ids = np.tile(np.arange(300, dtype="<u4"), 500)
    assert len(compress(ids)) < len(ids) // 4


def test_files_keep_every_document(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "x", "x", "word " * 300_000, *(" ".join(f"W{rng.randrange(99)}," for _ in range(rng.randrange(400))) for _ in range(80))]
    docs = spark.createDataFrame([(i * 3 - 20, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs.repartition(3), read_definition(name), str(tmp_path / "ids"))
    plain, start = Tokenizer.from_file(name), 0
    for row, text in zip(sorted(read_token_files(spark, str(tmp_path / "ids")).collect()), texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert row.ids == ids.tobytes() and row.n_tokens == len(ids) and row.start == start
        start += len(ids)
    write_token_files(docs.limit(0), read_definition(name), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
