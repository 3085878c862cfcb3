"""SimHash fingerprints of whole texts and groups of near-duplicate documents."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.llm.components import smallest_reachable
from alertloom.llm.hamming import near_links
from alertloom.session import cut_lineage

SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are counted at once


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    ASCII letters are lower-cased and the text is split at ASCII white space.
    Every run of ``shingle`` words is hashed (XXH64, repeats included). A bit
    is set if more than half of the hashes have it. A shorter text counts as
    one shingle. A null or blank text has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    digest, total = xxhash.xxh64_digest, len(words) - width + 1
    counts = np.zeros(64, np.int64)
    spans = zip(starts, ends[width - 1:])
    for first in range(0, total, _CHUNK):
        hashes = b"".join([digest(joined[a:b], SEED) for (a, b), _ in zip(spans, range(min(_CHUNK, total - first)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the ``print`` of every document's whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("print"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` apart.

    Returns ``doc_id``, ``print`` and ``component_id``, the smallest document
    id reachable over such links (the document's own, if it has none). Equal
    fingerprints collapse to one node before any comparison, so a text with
    a million copies costs one node. Other columns of ``docs`` are ignored.

    A row without ``doc_id`` links nothing; it gets the group of its
    fingerprint, or a null one if no row with an id has that fingerprint.
    Rows that repeat an id are one document, whose group all their
    fingerprints join.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    named = prints.where("doc_id is not null")
    nodes = cut_lineage(named.groupBy("print").agg(F.min("doc_id").alias("id")))
    repeated = named.groupBy("doc_id").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a <> b").select("doc_id")
    # a repeated id links the nodes of its fingerprints
    same = named.join(repeated, "doc_id").join(nodes, "print").select(F.col("doc_id").alias("id"), F.col("id").alias("other"))
    groups = smallest_reachable(near_links(nodes, max_bits).union(same))
    nodes = nodes.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(nodes, "print", "left").select("doc_id", "print", "component_id")
