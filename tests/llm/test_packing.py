"""Packed sequences hold every token once, in full sequences, near the target shares. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from alertloom.llm.packing import Mixture, cut, pack
from alertloom.llm.tokens import Encoder, read_definition


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(name):
    plain, own, rng = Tokenizer.from_file(path(name)), Encoder(read_definition(path(name))), random.Random(4)
    parts = ["word", "Word's", ",", ".", " ", " ", " ", "\n", "\t", " ", "é", "é", "1234", "😀", "don't", "\x1c", "日本"]
    texts = ["", " ", "a ", " a", "a  b", "a \n b"] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    for text in texts:
        want = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert own.ids(text) == want.tobytes(), repr(text)
    assert own.ids(None) == own.ids("")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("run", [" ", "\n", "a"])
def test_long_runs_of_one_character(name, run):
    text = f"a{run * 1_000_000}b"
    want = np.array([*Tokenizer.from_file(path(name)).encode(text, add_special_tokens=False).ids, 1], "<u4")
    assert Encoder(read_definition(path(name))).ids(text) == want.tobytes()


def test_layout_is_gapless_and_keeps_shares():
    rng = np.random.default_rng(1)
    totals = [200_003, 100_000, 7, 49_990]
    mixture = Mixture(totals, totals, 512)
    source = np.repeat(np.arange(4), totals)
    token = np.concatenate([np.arange(t) for t in totals])
    place = mixture.places(source, token)
    assert sorted(place.tolist()) == list(range(sum(totals)))
    at = np.argsort(place)
    for end in rng.integers(10_000, sum(totals), 50):
        share = np.bincount(source[at[:end]], minlength=4) / end
        assert np.abs(share - np.array(totals) / sum(totals)).max() * end < 3 * 512
    sizes = np.array([1, 600, 5000, 1])
    pieces = cut(mixture, np.zeros(4, int), np.array([0, 1, 601, 5601]), sizes)
    assert pieces.groupby("row")["length"].sum().tolist() == sizes.tolist()


@pytest.mark.parametrize("weights", [[5, 3, 2], [1, 1, 6], [7, 1, 1]])
def test_slots_are_dealt_in_turn(weights):
    totals, quantum = [83, 40, 61], 4
    mixture = Mixture(totals, weights, quantum)
    left, sent, order = list(totals), [0] * 3, []
    while any(left):
        # the source whose next slot is due first by its target share sends it
        source = min((s for s in range(3) if left[s]), key=lambda s: (Fraction(2 * sent[s] + 1, int(mixture.parts[s])), s))
        size = min(quantum, left[source])
        order += [(source, totals[source] - left[source] + k) for k in range(size)]
        left[source] -= size
        sent[source] += 1
    place = mixture.places(np.array([s for s, _ in order]), np.array([t for _, t in order]))
    assert place.tolist() == list(range(sum(totals)))


@pytest.mark.parametrize("weights", [None, {"a": 3.0, "b": 1.0}])
def test_pieces_of_documents(spark, weights):
    rng = random.Random(6)
    texts = [None, "", "x", *(" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([3, 300, 9000]))) for _ in range(60))]
    rows = {i: (t, rng.choice(["a", "a", "b", None])) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, s, 5) for i, (t, s) in rows.items()], "doc_id long, text string, source string, tokens int")
    definition, plain = read_definition(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = sorted(pack(docs.repartition(5), definition, weights).collect(), key=lambda r: (r.doc_id, r.start))
    ids: dict[int, bytes] = {i: b"" for i in rows}
    for r in got:
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        ids[r.doc_id] += r.ids
    for i, (text, _) in rows.items():
        assert ids[i] == np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    end = 0
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.sequence_id * 2048 + r.offset == end and r.offset + r.length <= 2048
        end += r.length
    assert pack(docs.limit(0), definition).count() == 0
