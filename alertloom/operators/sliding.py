"""Aggregates of sliding windows over panes that come in order.

``change_spans`` runs inside Spark tasks, on batches of sorted panes. It looks
at all groups of a batch at once, so that many small groups cost no more than
a few large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_SCHEMA = ("rule INT, dims ARRAY<STRING>, m BIGINT, next_m BIGINT, cnt BIGINT, s DOUBLE, mn DOUBLE, mx DOUBLE, "
               "nz BIGINT, nan BIGINT")


@dataclass(frozen=True)
class Layout:
    """How one rule's window lies over panes and ticks."""

    panes: int  # in a window
    step: int  # panes between two ticks
    ticks: int  # in a chunk


def _changed(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the row before it; the first one does."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _running(values: np.ndarray, block: np.ndarray, merge: Callable) -> np.ndarray:
    """``merge`` of all values from the first row of each block to each row, in steps that double their reach."""
    reach = 1
    while reach < len(block) and (same := block[reach:] == block[:-reach]).any():
        longer = np.where(same, merge(values[reach:], values[:-reach]), values[reach:])
        values, reach = np.append(values[:reach], longer), 2 * reach
    return values


def _spans(panes: pa.Table, layouts: list[Layout]) -> pa.RecordBatch:
    rule, chunk, k = (panes[c].to_numpy() for c in ("rule", "chunk", "k"))
    starts = _changed(rule, chunk, panes["label"].combine_chunks().dictionary_encode().indices.to_numpy())
    first, group = np.flatnonzero(starts), np.cumsum(starts) - 1
    L, q, size = np.array([(a.panes, a.step, a.ticks) for a in layouts])[rule].T
    m0 = chunk * size  # ticks and panes count from where the chunk and its first window start
    entered, left = np.maximum((k + q) // q - m0, 0), np.minimum((k + L) // q + 1 - m0, size)
    width = size.max() + 1
    at = np.unique(np.concatenate([group * width + entered, group * width + left]))
    g, m = at // width, at % width
    next_m = np.append(np.where(g[1:] == g[:-1], m[1:], -1), -1)
    reach = (size * q + L).max() + 1
    place = group * reach + k - m0 * q + L
    L_at, q_at, m0_at = L[first][g], q[first][g], m0[first][g]
    lo, hi = (np.searchsorted(place, g * reach + m * q_at + more) for more in (0, L_at))
    filled = (lo < hi) & (next_m >= 0)
    g, m, next_m, lo, hi, L_at, q_at, m0_at = (a[filled] for a in (g, m, next_m, lo, hi, L_at, q_at, m0_at))

    # Panes lie in blocks as long as the window. So a window is the end of one block and the start of the next, or just
    # one block. Both are running aggregates, whose cost does not depend on the window's length.
    block = np.cumsum(_changed(group, k // L))
    opens = (m + m0_at) * q_at - L_at
    in_end = k[lo] // L_at == opens // L_at
    in_start = (k[hi - 1] // L_at == (opens + L_at - 1) // L_at) & (opens % L_at != 0)

    def merged(c: str, merge: Callable) -> np.ndarray:
        values = panes[c].to_numpy()
        end = _running(values[::-1], block[::-1], merge)[::-1][lo]
        start = _running(values, block, merge)[hi - 1]
        return np.where(in_end & in_start, merge(end, start), np.where(in_end, end, start))

    def counted(c: str) -> np.ndarray:
        total = np.append(0, np.cumsum(panes[c].to_numpy()))
        return total[hi] - total[lo]

    with np.errstate(invalid="ignore", over="ignore"):  # infinities of both signs have no sum
        out = [m + m0_at, next_m + m0_at, counted("cnt"), merged("s", np.add), merged("mn", np.fmin), merged("mx", np.fmax),
               counted("nz"), counted("nan")]
    source = pa.array(first[g])
    return pa.RecordBatch.from_arrays(
        [panes[c].combine_chunks().take(source) for c in ("rule", "dims")] + [pa.array(a) for a in out],
        ["rule", "dims", "m", "next_m", "cnt", "s", "mn", "mx", "nz", "nan"])


def change_spans(layouts: list[Layout]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step for ``mapInArrow`` from panes to stretches of ticks with the same panes in their window.

    A group is one (rule, dims, chunk). Its panes must follow each other, by
    ascending ``k``; ``label`` is a text that tells ``dims`` apart. Only the panes
    of a batch and of the group that reaches into the next are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            panes = pa.Table.from_batches([batch])
            if held is not None:
                panes = pa.concat_tables([held, panes])
            if not len(panes):
                continue
            unfinished = [pc.equal(panes[c], panes[c][-1]) for c in ("rule", "chunk", "label")]
            done = len(panes) - pc.sum(pc.and_(pc.and_(*unfinished[:2]), unfinished[2])).as_py()
            held = panes.slice(done)
            if done:
                yield _spans(panes.slice(0, done), layouts)
        if held is not None:
            yield _spans(held, layouts)
    return run
