"""Passages of benchmark items inside training documents, with built-in Spark functions only.

A document is compared with an item over windows as long as the item:

1. Only windows are looked at in which enough places start five words that some
   item of that length also has. No other window can be similar enough.
2. Each window and each item gets a 64-bit SimHash of its words. The bits are
   cut into ``MAX_BITS + 1`` blocks. Two fingerprints at most ``MAX_BITS``
   apart agree on a whole block, so an equality join on blocks finds them all.
   With random words, at most about one in 10,000 windows just at the
   similarity limit lies further apart and is missed; whole copies never are.
3. Candidates are verified by the exact similarity of their five-word
   shingles, weighted by how often each occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
MAX_BITS = 23  # a changed word in a window of 15 moves 7 or 8 bits on average
BROADCAST_ROWS = 1_000_000  # larger tables of shingles or windows are joined by shuffling


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), F.array().cast("array<string>"))


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words of a column."""
    places = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)))
    return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))


def _fingerprint(words: str) -> Column:
    """SimHash of an array column: bit b is set if more than half of the words' hashes have it."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (print, b) -> print | if(
            2 * size(filter(transform({words}, w -> xxhash64(w)), h -> (shiftright(h, b) & 1L) = 1L)) > size({words}),
            shiftleft(1L, b), 0L))""")


def _similarity(one: str, other: str) -> Column:
    """Shared share of two shingle lists: the sum of the smaller counts over the sum of the larger ones."""
    return F.expr(f"""
        aggregate(array_union({one}, {other}), named_struct('less', 0, 'more', 0), (sum, s) -> named_struct(
            'less', sum.less + least(size(filter({one}, x -> x = s)), size(filter({other}, x -> x = s))),
            'more', sum.more + greatest(size(filter({one}, x -> x = s)), size(filter({other}, x -> x = s)))),
            sum -> sum.less / greatest(sum.more, 1))""")


def _dense_starts() -> Column:
    """Starts of the windows of ``size`` words in which enough of the sorted ``places`` lie.

    With a and b shingles, of which m are shared, the similarity is at most
    m / (a + b - m). A text shorter than the item is one window.
    """
    return F.expr(f"""
        flatten(transform(
            array(named_struct('inside', least(n_words, size) - {SHINGLE - 1}, 'need', cast(ceil(
                {SIMILARITY} / (1 + {SIMILARITY}) * (least(n_words, size) + size - {2 * (SHINGLE - 1)}) - 1e-9) as int))),
            w -> flatten(transform(places, (first, i) -> if(
                coalesce(get(places, i + w.need - 1) - first < w.inside, false),
                sequence(
                    greatest(0, get(places, i + w.need - 1) - w.inside + 1),
                    greatest(0, least(first, n_words - size))),
                cast(array() as array<int>))))))""")


def _blocks(rows: DataFrame) -> DataFrame:
    """Each row once per block of its fingerprint ``print``."""
    parts = MAX_BITS + 1
    cuts = [64 * k // parts for k in range(parts + 1)]
    blocks = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
              for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    return rows.select("*", F.explode(F.array(*blocks)).alias("at")).select("*", "at.block", "at.bits").drop("at")


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of the benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document and
    item: ``doc_id``, ``item_id``, the most similar window's first word
    ``start`` and number of words ``size``, its ``similarity`` (0.8 or more)
    and the ``bits`` in which the fingerprints differ. Null texts match
    nothing, nor do items of fewer than five words.
    """
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
             .select("*", F.size("item_words").alias("size"), _shingles("item_words").alias("item_shingles"))
             .where(F.col("size") >= SHINGLE))
    items = cut_lineage(items.select("*", _fingerprint("item_words").alias("print")))
    grams = items.select("item_id", "size", F.explode(F.array_distinct("item_shingles")).alias("shingle")).distinct()
    grams = _broadcast_if_small(grams)

    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    places = words.select("doc_id", F.size("words").alias("n_words"), F.posexplode(_shingles("words")).alias("place", "shingle"))
    hits = places.join(grams, "shingle").groupBy("doc_id", "item_id", "size").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("place")).alias("places"))
    windows = hits.select("doc_id", "size", F.explode(_dense_starts()).alias("start")).distinct()
    windows = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    windows = _broadcast_if_small(cut_lineage(windows))

    # the text is split once, then all its windows are cut out
    cut = F.transform(F.array(words_of(F.col("text"))), lambda words: F.transform("windows", lambda w: F.struct(
        w["start"].alias("start"), w["size"].alias("size"), F.slice(words, w["start"] + 1, w["size"]).alias("words"))))[0]
    held = docs.select("doc_id", "text").join(windows, "doc_id").select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")
    held = cut_lineage(held.select("*", _shingles("words").alias("shingles"), _fingerprint("words").alias("print")))
    pairs = (_blocks(held.select("doc_id", "start", "size", "print"))
             .join(_blocks(items.select("item_id", "size", "print")).withColumnRenamed("print", "item_print"), ["size", "block", "bits"])
             .select("doc_id", "start", "size", "item_id", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))).alias("differ"))
             .where(F.col("differ") <= MAX_BITS).distinct())
    scored = (pairs.join(held.select("doc_id", "start", "size", "shingles"), ["doc_id", "start", "size"])
              .join(items.select("item_id", "size", "item_shingles"), ["item_id", "size"])
              .select("doc_id", "item_id", "start", "size", "differ", _similarity("shingles", "item_shingles").alias("similarity"))
              .where(F.col("similarity") >= SIMILARITY))
    best = F.max_by(F.struct("start", "size", "similarity", "differ"), F.struct("similarity", -F.col("start")))
    return (scored.groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", "b.start", "b.size", "b.similarity", F.col("b.differ").alias("bits")))
