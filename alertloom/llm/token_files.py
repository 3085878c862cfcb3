"""Files of compressed token ids in document order.

A file is a Parquet file, so Spark can write and read it on any store. A row
holds whole documents in ascending order of id: their ids and lengths, and
the token ids in compressed blocks with checksums. ``part`` and ``block``
number the rows in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.coder import BLOCK, compress, decompress
from alertloom.llm.tokens import encoded

_ROW = "part int, block int, tokens long, doc_ids array<long>, lengths array<long>, ids array<binary>"


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write the ids under ``path``.

    An end id closes each document; a null text counts as empty.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, size, docs, held = TaskContext.get().partitionId(), 0, 0, [], []

        def row() -> pd.DataFrame:
            ids = np.concatenate(held)
            packed = [compress(ids[k:k + BLOCK]) for k in range(0, len(ids), BLOCK)]
            return pd.DataFrame([(part, number, len(ids), docs, [len(h) for h in held], packed)],
                                columns=["part", "block", "tokens", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc, ids in zip(batch["doc_id"], encoded(definition, batch["text"])):
                if held and size + len(ids) > BLOCK:
                    yield row()
                    number, size, docs, held = number + 1, 0, [], []
                size += len(ids)
                docs.append(doc)
                held.append(ids)
        if held:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.schema(_ROW).parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate([decompress(b) for b in row.ids])
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part, "block": row.block, "doc_id": row.doc_ids, "before": ends - row.lengths, "n_tokens": row.lengths,
                    "ids": [ids[a:b].tobytes() for a, b in zip(ends - row.lengths, ends)]})

    sizes = files.select("part", "block", "tokens")
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("size"))  # one row per file
    parts = parts.select("part", F.expr("sum(size) over (order by part) - size").alias("part_start"))
    starts = (sizes.select("part", "block", F.expr("sum(tokens) over (partition by part order by block) - tokens").alias("block_start"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first")))
    rows = files.mapInPandas(documents, "part int, block int, doc_id long, before long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "block"]).select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")
