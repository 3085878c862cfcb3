"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring. A document belongs to the next point
clockwise from its own hash. Shards have a capacity, and their capacities add
up to the number of documents. What does not fit continues clockwise to the
next shard with room, so shard sizes differ by one row at most. Most
documents still stay where the ring puts them when the corpus or the number
of shards changes.

Only the number of documents on each arc of the ring is needed to settle the
overflow. The ring's size is fixed, so this small plan is made once, and each
document then finds its shard from its rank within its arc.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINTS = 64  # virtual nodes of each shard


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in order, and the shard of each."""
    nodes = sorted((xxhash.xxh64_intdigest(f"shard {s} point {p}") >> 1, s) for s in range(shards) for p in range(points))
    return np.array([at for at, _ in nodes], np.int64), np.array([s for _, s in nodes])


def fill(arcs: Sequence[int], owners: Sequence[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """How each arc's documents are spread: (arc, first rank, end rank, shard, slot of the first)."""
    total = sum(arcs)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, parts, waiting = [0] * shards, [], []

    def put(arc: int, rank: int, shard: int) -> int:
        end = rank + min(arcs[arc] - rank, room[shard])
        if end > rank:
            parts.append((arc, rank, end, shard, used[shard]))
            room[shard] -= end - rank
            used[shard] += end - rank
        return end

    for arc, count in enumerate(arcs):  # a shard's own documents come first
        if (rank := put(arc, 0, owners[arc])) < count:
            waiting.append((arc, rank))
    for arc, rank in waiting:
        at = arc
        while rank < arcs[arc]:
            at = (at + 1) % len(arcs)
            rank = put(arc, rank, owners[at])
    return parts


def assign_shards(docs: DataFrame, shards: int, points: int = POINTS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its gapless number there.

    ``docs`` should hold few columns beside ``doc_id``, as rows are ranked
    within their arc of the ring. A null id is hashed like a number of its
    own, and rows that repeat an id get a slot each. Columns of ``docs``
    named like the two new ones are replaced. Shards of an empty table are empty.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, hashes.to_numpy()) % len(positions)).astype("int32")

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("doc"), F.xxhash64("doc_id").alias("hash"))
    rows = rows.withColumn("arc", arc_of(F.shiftrightunsigned("hash", 1)))
    counts = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}  # at most one row per virtual node
    plan = fill([counts.get(a, 0) for a in range(len(owners))], owners.tolist(), shards)
    parts = docs.sparkSession.createDataFrame(plan, "arc int, first long, end long, shard int, slot long")
    ranked = rows.withColumn("rank", F.expr("row_number() over (partition by arc order by hash, doc.doc_id) - 1"))
    return ranked.join(F.broadcast(parts), "arc").where("rank >= first and rank < end").select(
        "doc.*", "shard", F.expr("slot + rank - first").alias("slot"))
