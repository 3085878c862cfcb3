"""Shows how the sources of a corpus differ in their choice of words.

Each task sorts pointers to the starts of words, right in the text column's
buffer. Equal words then lie side by side, so a run's length is the word's
count, and its changes of document give the number of documents. Only these
sums are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.session import work_path

SLICE = 1 << 25  # bytes of text whose words are sorted at a time, unless one text is longer
# letters in lower case and all bytes of non-ASCII characters; anything else ends a word
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower())
# keeps the first 0 to 8 bytes of a big-endian number
_KEEP = np.array([0] + [(1 << 64) - (1 << 64 - 8 * n) for n in range(1, 9)], np.uint64)


def sort_pointers(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words at ``start`` by their bytes, and the places in it where a new word begins.

    A multikey sort whose characters are eight bytes wide. Words are split into
    runs by their first eight bytes, and only words that share a run and go on
    are sorted by the next eight. Equal words keep their order. ``text`` ends
    with eight spare bytes.
    """
    wide = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))

    def characters(words: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(length[words] - depth, 0, 8)
        return wide[np.where(left > 0, start[words] + depth, 0)].astype(np.uint64) & _KEEP[left]

    key = characters(np.arange(len(start)), 0)
    order, depth = np.argsort(key, kind="stable"), 8
    key = key[order]
    new = np.r_[True, key[1:] != key[:-1]][:len(order)]
    while True:
        run = np.cumsum(new) - 1
        goes_on = np.flatnonzero(length[order] > depth)
        several = np.bincount(run)[run[goes_on]] > 1
        open_ = np.flatnonzero(np.isin(run, run[goes_on[several]])) if several.any() else []
        if not len(open_):
            return order, np.flatnonzero(new)
        words, runs = order[open_], run[open_]
        key = characters(words, depth)
        sort = np.lexsort((key, runs))
        order[open_], key = words[sort], key[sort]
        new[open_[1:]] |= (runs[1:] != runs[:-1]) | (key[1:] != key[:-1])
        depth += 8


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of a column of texts, their counts and their numbers of documents."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    letters = (data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if data else b"").translate(_LETTERS)
    offsets -= offsets[0]
    text = np.frombuffer(letters + bytes(8), np.uint8)
    inside = text[:len(letters)] > 0
    edge = np.zeros(len(letters) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]][:len(inside)] | edge[:-1]))
    length = np.flatnonzero(inside & (np.r_[~inside[1:], True][:len(inside)] | edge[1:])) + 1 - start
    order, first = sort_pointers(text, start, length)
    doc = (np.searchsorted(offsets, start, side="right") - 1)[order]
    changes = np.r_[True, doc[1:] != doc[:-1]][:len(doc)]
    changes[first] = True
    # the same pointers as text: words alternate with what lies between them
    edges = np.column_stack([start, start + length]).astype(np.int32).ravel()
    words = pa.Array.from_buffers(pa.string(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    docs = np.add.reduceat(changes, first, dtype=np.int64) if len(first) else first
    return words.take(pa.array(2 * order[first])), np.diff(np.r_[first, len(order)]), docs


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each language and source; an empty term tells that the group exists."""
    for batch in batches:
        rows = defaultdict(list)
        for row, group in enumerate(zip(batch["lang"].to_pylist(), batch["source"].to_pylist())):
            rows[group].append(row)
        for group, chosen in rows.items():
            texts = batch["text"].take(pa.array(chosen))
            cuts = np.flatnonzero(np.diff(np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                terms, counts, docs = count_terms(texts[int(a):int(b)])
                lang, source = (pa.repeat(name, len(terms) + 1) for name in group)
                yield pa.RecordBatch.from_arrays(
                    [lang, source, pa.concat_arrays([pa.array([""]), terms]), pa.array(np.r_[0, counts]), pa.array(np.r_[0, docs])],
                    ["lang", "source", "term", "count", "docs"])


def term_counts(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count`` of the terms found in ``least_docs`` documents of a language.

    Each group also has a row with an empty term and a count of 0, even if it has no terms.
    """
    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (text.mapInArrow(_counted, "lang string, source string, term string, count long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    return (counts.withColumn("docs", F.expr("sum(docs) over (partition by lang, term)"))
            .where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of its group's words, in parts of a billion, counted exactly; a language may have no terms."""
    size = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    part = F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), size)
    return part.cast("long") + 1


def _gap(p: Column, q: Column) -> Column:
    """How far two shares are apart: their squared difference over their sum."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read back."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms by which each source stands out.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls read as empty text.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language with its distance,
    farthest first. Part ``term`` has the ``top`` terms that the source uses
    more than its language does. Ties are ranked by item.

    Shares are compared in whole numbers, so results do not depend on the
    order of sums. A source without terms has the smoothed share of each.
    """
    kept = _stored(term_counts(docs, least_docs), "term-counts")
    vocabulary = kept.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    langs = vocabulary.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"), F.sum("all").alias("in_lang"))
    groups = kept.groupBy("lang", "source").agg(F.sum("count").alias("total")).join(langs, "lang")
    groups = _stored(groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = kept.where("term <> ''").join(vocabulary, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all"), F.col("in_lang"), F.col("terms")).alias("q"))
    shares = _stored(shares, "shares")

    # each source against its language
    apart = shares.where("p > q")
    apart = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    # Most sources lack most terms. So a pair starts from the distance of two sources without any terms. Terms of one
    # source are then added by their number per share, and only terms that both have are matched.
    one = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    gap = _gap(F.col("none"), F.col("other_none"))
    pairs = groups.join(other, "lang").where("source <> item")
    start = pairs.select("lang", "source", "item", (F.col("terms") * gap).alias("value"))
    single = one.join(other, "lang").where("source <> item")
    single = single.groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (_gap(F.col("p"), F.col("other_none")) - gap)).alias("value"))
    second = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    both = shares.join(second, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(
        _gap(F.col("p"), F.col("other_p")) - _gap(F.col("p"), F.col("other_none")) - _gap(F.col("none"), F.col("other_p")) + gap).alias("value"))
    turned = [F.col("lang"), F.col("item").alias("source"), F.col("source").alias("item"), F.col("value")]
    sums = start.union(single).union(single.select(*turned)).union(both).union(both.select(*turned))
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.expr("row_number() over (partition by lang, source, part order by value desc, item)"))

    columns = ["lang", "source", "part", "item", "value"]
    return ranked(pairs.withColumn("part", F.lit("pair")).select(*columns)).union(ranked(apart).where(F.col("rank") <= top))
