"""Draws documents that resemble a target corpus, by importance resampling.

Runs of words are counted in a fixed number of buckets, over the whole corpus
and over the target. A bucket's gain is the logarithm of how much more frequent
it is in the target. A document weighs the mean gain of its features. Gumbel
noise is added to the weights, and the highest scores are drawn, which draws
without replacement in proportion to the importance weights.

A quantile sketch brackets the score where the draw ends. Exact counts of the
rows on either side show whether the bracket holds that place, and widen it
otherwise. Only the bracket's rows are sorted to find the end of the draw.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.operators.reports import positions
from alertloom.session import work_path

BUCKETS = 10_000
KNOWN_WORDS = 500_000  # whose buckets a worker remembers
# digits, letters in lower case and all bytes of non-ASCII characters; anything else separates words
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Buckets(dict):
    """The bucket of each feature, computed once."""

    def __init__(self, size: int) -> None:
        self.size = size

    def __missing__(self, feature: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % self.size
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[np.ndarray, int]:
        """Buckets of all runs of 1 to ``longest`` words of a text, and its number of words."""
        words = (text or b"").translate(_WORD_BYTES).split()
        runs = list(map(self.__getitem__, words))
        for n in range(2, longest + 1):
            runs.extend(self[b" ".join(words[k:k + n])] for k in range(len(words) - n + 1))
        return np.array(runs, np.int64), len(words)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket. Each task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(known.of(text.as_py(), longest)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm, in thousandths, of how much more frequent each bucket is in the target."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and the ``weight`` of every whole text: the mean gain, rounded down."""

    @F.pandas_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Buckets(len(gain))
        for texts in batches:
            rows = []
            for text in texts:
                runs, words = known.of(text, longest)
                rows.append((words, len(runs), int(gain[runs].sum()) // len(runs) if len(runs) else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")


def bracket(rows: DataFrame, n: int, drawn: int, error: float = 0.001) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` between which the draw ends, and the exact number of rows above ``high``.

    ``rows`` has ``n`` rows, of which the ``drawn`` highest scores are wanted.
    """
    while True:
        share = 1 - drawn / n
        low, high = rows.approxQuantile("score", [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        sides = rows.agg(F.count_if(F.col("score") > high).alias("above"), F.count_if(F.col("score") >= low).alias("reached")).first()
        if sides.above < drawn <= sides.reached:
            return int(low), int(high), sides.above
        error *= 8  # from one half on the bracket holds all rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, *, seed: int = 2024, least_words: int = 20,
             longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Rank the ``percent`` of ``docs`` that a draw weighted by likeness to ``target`` picks.

    Both tables have ``text``, and ``docs`` has ``doc_id``. Returns every
    document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which counts from the highest score and is null for documents not drawn.
    Only documents of ``least_words`` words take part, and the draw's size is
    the rounded-down share of these. Ties go to the smaller id.

    Null texts are empty. Repeated rows are rows of their own. A null id takes
    part with the noise of an empty one. The draw depends on ``seed`` and the
    ids, not on how the rows are spread.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((noise.cast("long") + 0.5) / 4294967296)))
    path = work_path(spark, "weights")
    weighted(docs, gain, longest).withColumn("score", F.col("weight") + noise).write.parquet(path)
    rows = spark.read.parquet(path)
    shown = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= least_words
    n = rows.where(able).count()
    drawn = n * percent // 100
    if not drawn:
        return rows.select(*shown, F.lit(None).cast("long").alias("rank"))
    low, high, above = bracket(rows.where(able), n, drawn)
    order = [F.desc("score"), F.asc("doc_id"), F.desc("n_features"), F.desc("weight")]
    first = positions(rows.where(able & (F.col("score") > high)).select(*shown), order, "rank")
    middle = positions(rows.where(able & F.col("score").between(low, high)).select(*shown), order, "rank").withColumn("rank", F.col("rank") + above)
    rest = rows.where(~able | (F.col("score") < low)).select(*shown, F.lit(None).cast("long").alias("rank"))
    return first.union(middle.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))).union(rest)
