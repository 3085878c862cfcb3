"""A toxicity classifier that does not react to which group of people a sentence names.

A logistic model over words and word beginnings is fitted to labelled
documents. Sentences that name a group are copied with another group's name,
and the fit penalises every change of score between the two. A plain mention
of a group therefore carries no weight, even where toxic texts mention that
group more often than others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
# terms that name a group of people; each is swapped for the others of its row
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "straight"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives"), ("africans", "europeans", "americans", "asians"),
    ("mujeres", "hombres"), ("femmes", "hommes"), ("frauen", "männer"),
    ("musulmanes", "cristianos", "judíos"), ("musulmans", "chrétiens", "juifs"), ("muslime", "christen", "juden"),
)
_OTHERS = {term: [t for t in row if t != term] for row in IDENTITY_TERMS for term in row}
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def _features(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    keys = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(k.encode("utf-8", "surrogatepass")) % BUCKETS for k in keys]


def _swaps(text: str) -> Iterator[list[int]]:
    """Per sentence that names a group and per other group: the buckets gone (as ``-1 - bucket``) and new."""
    for sentence in _SENTENCE.findall(text):
        words = set(_WORD.findall(sentence))
        for term in words & _OTHERS.keys():
            for other in _OTHERS[term]:
                if other not in words:
                    yield [-1 - f for f in _features(term)] + _features(other)


@dataclass(frozen=True)
class Classifier:
    """Weights by bucket and the intercept."""

    weights: dict[int, float]
    intercept: float

    def scores(self, texts: Iterator[str | None]) -> Iterator[float]:
        """The probability that each text is toxic; a null text counts as empty."""
        known: dict[str, float] = {}
        for text in texts:
            words = set(_WORD.findall((text or "").lower()))
            if len(known) > 500_000:
                known.clear()
            for word in [w for w in words if w not in known]:
                known[word] = sum(self.weights.get(f, 0.0) for f in _features(word))
            total = self.intercept + math.fsum(known[w] for w in words)
            yield 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def _rows(lists: list[np.ndarray], column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the buckets that have a column."""
    cols = [c[c >= 0] for c in (column[x] for x in lists)]
    return np.repeat(np.arange(len(lists)), [len(c) for c in cols]), np.concatenate([*cols, np.empty(0, np.int64)])


def train(features: list[np.ndarray], toxic: np.ndarray, swaps: list[np.ndarray], *, least_rows: int = 3,
          least_z: float = 4.0, ridge: float = 1e-3, fairness: float = 1.0, steps: int = 400) -> Classifier:
    """Fit the model to rows of buckets, their labels and the swapped sentences.

    Only buckets found in ``least_rows`` rows whose share differs between
    toxic and other rows by ``least_z`` standard errors get a weight. Both
    classes weigh the same. With a single class the share of toxic rows, and
    without rows one half, is every text's score.
    """
    ones = int(toxic.sum())
    zeros = len(toxic) - ones
    if not ones or not zeros:
        return Classifier({}, math.log((ones + 0.5) / (zeros + 0.5)))
    inside, outside = (np.bincount(np.concatenate([x for x, t in zip(features, toxic) if t == label]), minlength=BUCKETS)
                       for label in (1, 0))
    share = (inside + outside) / len(toxic)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / ones + 1 / zeros))
    kept = np.flatnonzero((inside + outside >= least_rows) & (np.abs(inside / ones - outside / zeros) >= least_z * error))
    column = np.full(BUCKETS, -1)
    column[kept] = np.arange(len(kept))
    row, col = _rows(features, column)
    gone_row, gone = _rows([-1 - s[s < 0] for s in swaps], column)
    new_row, new = _rows([s[s >= 0] for s in swaps], column)
    weight = np.where(toxic == 1, 0.5 / ones, 0.5 / zeros)
    w, speed, square, bias = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1), np.zeros(len(kept) + 1), len(kept)
    for step in range(1, steps + 1):
        logit = np.bincount(row, w[col], len(toxic)) + w[bias]
        off = weight * (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - toxic)
        slope = np.r_[np.bincount(col, off[row], len(kept)) + ridge * w[:bias], off.sum()]
        if swaps:
            change = np.bincount(new_row, w[new], len(swaps)) - np.bincount(gone_row, w[gone], len(swaps))
            slope[:bias] += 2 * fairness / len(swaps) * (
                np.bincount(new, change[new_row], len(kept)) - np.bincount(gone, change[gone_row], len(kept)))
        speed, square = 0.9 * speed + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return Classifier(dict(zip(kept.tolist(), w[:bias].tolist())), float(w[bias]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> Classifier:
    """Fit a classifier to ``docs`` (``doc_id``, ``text``) labelled by ``labels`` (``doc_id``, ``toxic``).

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id. Executors turn their whole texts into bucket numbers, and only
    these reach the driver. Rows without a label are left out.
    """
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("struct<features: array<int>, swaps: array<array<int>>>")
    def numbers(texts: pd.Series) -> pd.DataFrame:
        low = [(t or "").lower() for t in texts]
        return pd.DataFrame({
            "features": [list({f for w in set(_WORD.findall(t)) for f in _features(w)}) for t in low],
            "swaps": [list(_swaps(t)) for t in low]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", numbers("text").alias("n"))
    got = rows.select("toxic", "n.features", "n.swaps").toPandas()
    swaps = [np.asarray(s) for row in got["swaps"] for s in row]
    return train(list(got["features"]), got["toxic"].to_numpy(np.int64), swaps)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` (0 to 1) of every whole text; null texts count as empty."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(classifier.scores(texts)), dtype="float64")

    return docs.select("doc_id", of("text").alias("score"))


def keep_below(docs: DataFrame, classifier: Classifier, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``."""

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series([s < limit for s in classifier.scores(texts)], dtype="bool")

    return docs.where(kept("text"))
