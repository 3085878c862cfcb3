"""Scores texts with an n-gram model that may be larger than any machine's memory.

Documents are gathered in blocks. Each block asks for the corpus counts of just
the n-grams that it holds. The questions are dealt out by the n-grams' hashes,
added up there, and the counts go back to the blocks. From them each block
builds its part of the model as an automaton. Every n-gram that the corpus knows
is a state, and arcs carry the log-probabilities of the next word. A state
without an arc for that word fails to the state of its last words, at the cost
of that state's backoff weight. One pass over a text from left to right carries
the state along and adds up the weights.

Probabilities are smoothed by the shorter context: with counts ``c``,
``P(w | h) = (c(hw) + s * P(w | shorter h)) / (c(h) + s)``. The shortest context
is the frequency of words, each count raised by one half, with one part kept for
all unknown words. The probabilities of all words add up to 1 in every context.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.session import work_path

ORDER = 2  # words in the longest n-grams
STRENGTH = 200.0  # how many sightings of a context the shorter context weighs
BLOCK = 1 << 20  # tokens after which a block is closed
PART = 1 << 22  # n-grams that one task adds up, at most about
END = b" "  # closes every text and precedes its first word; no word holds a space


class Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Grams:
    """The distinct n-grams of one length in a block."""

    at: np.ndarray  # the one that ends at each token; -1 where its text is still shorter
    prefix: np.ndarray  # each one without its last word, among the n-grams one shorter
    word: np.ndarray  # its last word
    suffix: np.ndarray  # it without its first word, among the n-grams one shorter
    key: np.ndarray  # 64-bit hash


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of hashes."""
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    for _ in range(2):
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def find_grams(tokens: np.ndarray, words: np.ndarray, order: int) -> list[Grams]:
    """The n-grams of 1 to ``order`` tokens; token 0 ends a text, and none reaches over such an end.

    ``tokens`` begins with a 0, and ``words`` holds the hash of each word.
    """
    none = np.zeros(len(words), np.int64)
    levels = [Grams(tokens, none, np.arange(len(words)), none, words)]
    place = np.arange(len(tokens))
    ends = np.maximum.accumulate(np.where(tokens == 0, place, 0))
    length = place - np.r_[0, ends[:-1]] + 1  # with the end before the text
    for n in range(2, order + 1):
        spots, last = np.flatnonzero(length[1:] >= n) + 1, levels[-1]
        distinct, which = np.unique(last.at[spots - 1] * len(words) + tokens[spots], return_inverse=True)
        at, suffix = np.full(len(tokens), -1), np.empty(len(distinct), np.int64)
        at[spots], suffix[which] = which, last.at[spots]
        prefix, word = np.divmod(distinct, len(words))
        levels.append(Grams(at, prefix, word, suffix, _mixed(last.key[prefix], words[word])))
    return levels


class Automaton:
    """The part of the model that the texts of one block can reach.

    N-grams are numbered by length, after the root. Each is a state and also
    the arc that leads to it, from the state of its first words.
    """

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], tokens: int, vocabulary: int, strength: float = STRENGTH) -> None:
        first = np.cumsum([1, *map(len, counts)])
        p = (counts[0] + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        self.base, self.start = np.log10(p), int(len(grams) > 1)  # a text starts in the state of the end before it
        self.arcs = grams[0].at + 1  # the longest known n-gram at each token; the root has an arc for every word
        source, fails, weights, backoff = [[0]], [[0]], [[0.0]], [[0.0]]
        for n, (gram, count) in enumerate(zip(grams, counts)):
            if n:
                p = (count + strength * p[gram.suffix]) / (counts[n - 1][gram.prefix] + strength)
                self.arcs = np.where((gram.at >= 0) & (count[gram.at] > 0), first[n] + gram.at, self.arcs)
            shorter = first[n - 1] if n else 0
            source.append(shorter + gram.prefix)
            fails.append(shorter + gram.suffix)
            weights.append(np.log10(p))
            backoff.append(np.log10(strength / (count + strength)))
        self.source, self.fails, self.weights, self.backoff = (np.concatenate(x).tolist() for x in (source, fails, weights, backoff))
        self.targets = [*range(first[-2]), *self.fails[first[-2]:]]  # the longest n-grams are arcs only

    def score(self, lengths: list[int]) -> Iterator[float]:
        """The log-probability of each text, given their numbers of tokens."""
        source, fails, weights, backoff, targets = self.source, self.fails, self.weights, self.backoff, self.targets
        walk = iter(self.arcs[1:].tolist())
        for length in lengths:
            state, total = self.start, 0.0
            for arc in islice(walk, length):
                while state != source[arc]:  # no arc for this token
                    total += backoff[state]
                    state = fails[state]
                total += weights[arc]
                state = targets[arc]
            yield total


def _packed(numbers: np.ndarray, kind: str) -> bytes:
    return zlib.compress(numbers.astype(kind).tobytes(), 1)


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: ids, words' hashes, tokens, and which texts the model learns from."""
    numbers, ids, learned, tokens = Numbers({END: 0}), [], [], array("I", [0])

    def block() -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        flat = np.array(tokens)
        size = np.diff(np.flatnonzero(flat == 0))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(kind)), pa.array([np.array(learned, bool).tobytes()], pa.binary()), pa.array([words.tobytes()], pa.binary()),
             pa.array([_packed(flat, "<u4")], pa.binary()), pa.array([len(tokens) - 1]), pa.array([int(size[learned].sum())])],
            ["ids", "learned", "words", "tokens", "n_tokens", "n_learned"])

    kind = pa.null()
    for batch in batches:
        kind = batch.column(0).type
        for doc_id, learn, text in zip(*(column.to_pylist() for column in batch.columns)):
            ids.append(doc_id)
            learned.append(bool(learn))
            tokens.extend(map(numbers.__getitem__, (text or b"").lower().split()))
            tokens.append(0)
            if len(tokens) > BLOCK:
                yield block()
                numbers, ids, learned, tokens = Numbers({END: 0}), [], [], array("I", [0])
    if ids:
        yield block()


def _read(block: dict, order: int) -> tuple[np.ndarray, list[Grams]]:
    tokens = _unpacked(block["tokens"], "<u4")
    return tokens, find_grams(tokens, np.frombuffer(block["words"], np.uint64), order)


def _dealt(grams: list[Grams], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a block by the part that adds them up: their order, hashes and the places where parts begin."""
    keys = np.concatenate([g.key for g in grams])
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    return order, keys[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def _questions(order: int, parts: int):
    """Per block and part: the hashes of its n-grams, how many of the first ones are words, and their counts in the texts to learn from."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                tokens, grams = _read(block, order)
                text = np.cumsum(np.r_[0, tokens[:-1] == 0]) - 1  # of each token; -1 for the leading end
                learned = np.frombuffer(block["learned"], bool)[text] & (text >= 0)
                counts = np.concatenate([np.bincount(g.at[learned & (g.at >= 0)], minlength=len(g.key)) for g in grams])
                by_part, keys, first = _dealt(grams, parts)
                low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]  # the part stands for the rest
                rows = [(block["block"], part, int((by_part[a:b] < len(grams[0].key)).sum()), low[a:b].tobytes(), _packed(counts[by_part[a:b]], "<u4"))
                        for part, (a, b) in enumerate(zip(first[:-1], first[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["block", "part", "n_words", "keys", "counts"])

    return ask


def _answers(questions: pa.Table) -> pa.Table:
    """For each question the counts in the whole corpus; the first row also tells how many distinct words were learned."""
    rows = questions.to_pylist()
    low = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint8).reshape(-1, 6)
    keys = np.zeros((len(low), 8), np.uint8)
    keys[:, :6] = low
    size = np.array([len(r["keys"]) // 6 for r in rows])
    first = np.cumsum(size) - size
    distinct, which = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = np.bincount(which, np.concatenate([_unpacked(r["counts"], "<u4") for r in rows]), len(distinct))
    words = np.unique(np.concatenate([which[a:a + r["n_words"]] for a, r in zip(first, rows)]))
    known = np.zeros(len(rows), np.int64)
    known[0] = np.count_nonzero(counts[words])
    totals = [_packed(counts[which[a:a + n]], "<u8") for a, n in zip(first, size)]
    return pa.table({"block": questions["block"], "part": questions["part"], "known_words": known, "counts": pa.array(totals, pa.binary())})


def _scores(order: int, parts: int, learned: int, vocabulary: int, strength: float):
    """Scores the texts of one block with the counts that it asked for."""

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, kind = blocks.to_pylist()[0], blocks.schema.field("ids").type.value_type
        tokens, grams = _read(block, order)
        by_part, _, _ = _dealt(grams, parts)
        counts = np.empty(len(by_part), np.int64)
        counts[by_part] = np.concatenate([_unpacked(packed, "<u8") for packed in answers.sort_by("part")["counts"].to_pylist()])
        counts = np.split(counts, np.cumsum([len(g.key) for g in grams])[:-1])
        model = Automaton(grams, counts, learned, vocabulary, strength)
        tokens = tokens[1:]
        ends = np.flatnonzero(tokens == 0) + 1
        first, lengths = np.r_[0, ends[:-1]], np.diff(ends, prepend=0)
        return pa.table({
            "doc_id": pa.array(block["ids"], kind), "n_tokens": lengths,
            "n_known": np.add.reduceat((counts[0] > 0)[tokens].astype(np.int64), first),
            "base_score": np.add.reduceat(model.base[tokens], first), "score": np.fromiter(model.score(lengths.tolist()), float, len(ends))})

    return score


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Log10-probability of every whole text under a model of the texts for which ``learn`` is true.

    ``docs`` has ``doc_id`` and ``text``. Words lie between ASCII white space,
    with A to Z in lower case. Returns ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that the model has seen), ``train_tokens`` (all
    tokens learned), ``base_score`` (by word frequency alone) and ``score``.

    Null texts are empty, a null ``learn`` counts as false, and repeated or null
    ids are rows of their own. No n-gram is dropped: the counts grow with the
    corpus and stay spread over tasks. A task holds one block, which is 2^20
    tokens or one longer text. N-grams are told apart by 48 bits of their hash
    within a part of about 4 million, so about one part in thirty confuses two.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"ids array<{kind}>, learned binary, words binary, tokens binary, n_tokens long, n_learned long"
    path = work_path(spark, "text-blocks")
    (docs.select("doc_id", learn.alias("learn"), F.col("text").cast("binary").alias("text")).mapInArrow(_blocks, schema)
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    blocks = spark.read.parquet(path)
    size = blocks.agg(F.sum("n_tokens").alias("tokens"), F.sum("n_learned").alias("learned")).first()
    parts = math.ceil(order * (size.tokens or 0) / PART) or 1
    questions = blocks.mapInArrow(_questions(order, parts), "block long, part long, n_words long, keys binary, counts binary")
    path = work_path(spark, "gram-counts")
    questions.groupBy("part").applyInArrow(_answers, "block long, part long, known_words long, counts binary").write.parquet(path)
    answers = spark.read.parquet(path)
    known = answers.agg(F.sum("known_words")).first()[0] or 0
    scores = blocks.groupBy("block").cogroup(answers.select("block", "part", "counts").groupBy("block")).applyInArrow(
        _scores(order, parts, size.learned or 0, known, strength),
        f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(size.learned or 0).cast("long").alias("train_tokens"), "base_score", "score")
