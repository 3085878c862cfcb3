"""Links between 64-bit fingerprints that differ in few bits.

The index is a hierarchy of masked bit patterns. Its upper levels are rows
of a Spark table: a node stands for all fingerprints that agree on a mask.
Splitting a node's free bits in ``max_bits + 1`` blocks gives its children:
two fingerprints at most ``max_bits`` apart agree on one block at least, so
they meet in a child. Only nodes with more fingerprints than one task should
hold are split further. Inside a node that is small enough, fingerprints are
sorted by Gray rank, which puts similar ones side by side, and runs of them
share a pattern. A search adds up the differences on the way down and drops
whole runs as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.session import cut_lineage

FANOUT = 16
_PAIRS = 1 << 20  # candidates looked at together


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray code sequence, in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _runs(low: np.ndarray, high: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """AND and OR of the members of each run."""
    return np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)


def _children(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the parents' list and places of all children."""
    parent = np.repeat(np.arange(len(first)), count)
    return parent, first[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count)


def close_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs within ``max_bits`` in each group; both arrays are sorted by group, then Gray rank."""
    # levels, from single fingerprints up to one node for each group: pattern, agreed bits, first child, children
    low, high, of = prints, prints, group
    levels = [(prints, ~np.uint64(0), None, None)]
    while len(levels) == 1 or len(of) > len(np.unique(of)):
        new = np.r_[True, of[1:] != of[:-1]]
        opens = np.maximum.accumulate(np.where(new, np.arange(len(of)), 0))
        starts = np.flatnonzero((np.arange(len(of)) - opens) % FANOUT == 0)
        low, high = _runs(low, high, starts)
        levels.append((low, ~(low ^ high), starts, np.diff(np.r_[starts, len(of)])))
        of = of[starts]
    root = np.searchsorted(of, group)
    for begin in range(0, len(prints), _PAIRS // 64):
        query = np.arange(begin, min(begin + _PAIRS // 64, len(prints)))
        node, known, differ = root[query], np.uint64(0), np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            pattern, agreed, first, count = levels[depth]
            mask = agreed[node] if depth else agreed
            differ = differ + np.bitwise_count((prints[query] ^ pattern[node]) & mask & ~known)
            keep = differ <= max_bits
            query, node, differ, known = query[keep], node[keep], differ[keep], mask[keep] if depth else mask
            if depth:
                parent, node = _children(first[node], count[node])
                query, differ, known = query[parent], differ[parent], known[parent]
        later = node > query
        yield query[later], node[later]


def _joined(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each place the first place that the pairs connect it to."""
    label = np.arange(size)
    for a, b in pairs:
        while (label[a] != label[b]).any():
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], least)
            np.minimum.at(label, label[b], least)
            label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return label


def _leaf_links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ids = batch.column("ids").flatten().to_numpy(zero_copy_only=False)
            group = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            order = np.lexsort((gray_rank(prints), group))
            prints, ids, group = prints[order], ids[order], group[order]
            label = _joined(len(prints), close_pairs(prints, group, max_bits))
            linked = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["id", "other"])

    return links


def _split(mask: int, parts: int) -> list[int]:
    """The mask, each time with one of ``parts`` blocks of its free bits added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [free[len(free) * k // parts:len(free) * (k + 1) // parts] for k in range(parts)]
    return [mask | sum(1 << bit for bit in block) for block in blocks if block]


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def near_links(nodes: DataFrame, max_bits: int = 2, leaf_rows: int = 4096) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``nodes`` has distinct fingerprints ``print`` (long) with an ``id`` each.
    The result has rows ``id``, ``other``. It holds a spanning tree of the
    links inside each lowest node, not every pair, so it stays in proportion
    to the input even where thousands of fingerprints lie close together.
    ``leaf_rows`` bounds what one task compares at a time. It is at least
    ``2 ** max_bits``, so a node that is split has free bits for every block.
    """
    leaf_rows = max(leaf_rows, 2 ** max_bits)
    rows = nodes.select("print", "id", F.lit(0).cast("long").alias("mask"))
    masks, found = [0], None
    while masks:
        children = {mask: _split(mask, max_bits + 1) for mask in masks}
        below = F.create_map(*(F.lit(x) for m, c in children.items() for x in (_signed(m), [_signed(k) for k in c])))
        rows = rows.select("print", "id", F.explode(below[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("pattern", F.col("print").bitwiseAND(F.col("mask")))
        node = ["mask", "pattern"]
        crowded = cut_lineage(rows.groupBy(node).count().where(F.col("count") > leaf_rows).select(node))
        full = not crowded.isEmpty()
        leaves = rows.join(crowded, node, "left_anti") if full else rows
        members = leaves.groupBy(node).agg(F.collect_list(F.struct("print", "id")).alias("m")).where(F.size("m") > 1)
        links = members.select(F.col("m.print").alias("prints"), F.col("m.id").alias("ids")).mapInArrow(
            _leaf_links(max_bits), "id long, other long")
        found = links if found is None else found.union(links)
        rows = rows.join(crowded, node, "left_semi") if full else rows
        masks = [c for group in children.values() for c in group] if full else []
    return found
