"""Packing of documents into training sequences that follow a mixture of sources.

Every source is a queue of its documents' tokens, cut into slots of
``quantum`` tokens. Slots are dealt to sequences by deficit round-robin: the
source furthest behind its target share sends the next slot. What a source
lacks in one sequence carries over to the next ones, across partitions too.

The turn of a slot follows from the shares alone, so no task waits for
another: slot k of a source with share p is due at (k + 1/2) / p, and its
place is the number of slots of all sources that are due earlier.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.llm.tokens import encoded
from alertloom.session import work_path

SEQUENCE = 2048
QUANTUM = 512
BROADCAST_ROWS = 1_000_000
_PARTS = 1 << 20  # shares are counted in these parts, so that turns are compared exactly


class Mixture:
    """The place of every queued token, from the sources' token totals and target weights."""

    def __init__(self, totals: list[int], weights: list[float], quantum: int = QUANTUM) -> None:
        self.quantum, size = quantum, sum(weights)
        self.parts = np.array([max(1, round(w / size * _PARTS)) for w in weights], np.int64)
        self.slots = np.array([-(-t // quantum) for t in totals], np.int64)
        last = self._turn(np.arange(len(totals)), self.slots - 1)
        order = np.argsort(last)
        # a source's last slot may be short; all later slots move up
        self.last, self.gaps = last[order], np.r_[0, np.cumsum((self.slots * quantum - totals)[order])]

    def _turn(self, source: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """How many slots are due before the given ones; ties go to the first source."""
        due, own, turn = 2 * slot + 1, self.parts[source], slot.copy()
        for other, (parts, slots) in enumerate(zip(self.parts, self.slots)):
            before = ((due * parts - (other > source)) // own + 1) // 2
            turn += np.where(other == source, 0, np.minimum(before, slots))
        return turn

    def places(self, source: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Places of tokens, given as (source, number in its queue)."""
        turn = self._turn(source, token // self.quantum)
        return turn * self.quantum + token % self.quantum - self.gaps[np.searchsorted(self.last, turn)]


def cut(mixture: Mixture, source: np.ndarray, start: np.ndarray, size: np.ndarray, length: int = SEQUENCE) -> pd.DataFrame:
    """Pieces of documents that lie in queues at ``start``: ``row``, ``start`` in the document, ``length``, ``place``."""
    step = mixture.quantum
    slots = (start + size - 1) // step - start // step + 1
    row = np.repeat(np.arange(len(size)), slots)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(slots) - slots, slots)
    begin = np.maximum((start[row] // step + nth) * step, start[row])
    end = np.minimum((start[row] // step + nth + 1) * step, start[row] + size[row])
    place = mixture.places(source[row], begin)
    # a slot that crosses the end of a sequence is cut there; the quantum is at most a sequence
    head = np.minimum(end - begin, length - place % length)
    whole = head == end - begin
    both = np.repeat(np.arange(len(row)), np.where(whole, 1, 2))
    second = np.r_[False, both[1:] == both[:-1]][:len(both)]
    size = np.where(second, (end - begin - head)[both], head[both])
    begin, place, row = begin[both] + head[both] * second, place[both] + head[both] * second, row[both]
    new = np.r_[True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + size[:-1]) | (place[1:] % length == 0)]
    first = np.flatnonzero(new)
    return pd.DataFrame({"row": row[first], "start": begin[first] - start[row[first]],
                         "length": np.add.reduceat(size, first), "place": place[first]})


def _queued(definition: str):
    """Ids of texts and each document's place in its source's queue, within one task."""

    @F.pandas_udf("struct<queued: long, tokens: long, ids: binary>")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        length: dict[str, int] = defaultdict(int)
        for texts, sources in batches:
            rows = []
            for source, ids in zip(sources, encoded(definition, texts)):
                rows.append((length[source], len(ids), ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()))
                length[source] += len(ids)
            yield pd.DataFrame(rows, columns=["queued", "tokens", "ids"])

    return of


def pack(docs: DataFrame, definition: str, weights: dict[str, float] | None = None, quantum: int = QUANTUM) -> DataFrame:
    """Pieces of all documents, laid out in sequences of 2048 tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``. ``definition`` is the
    tokenizer file's text. ``weights`` gives target shares by source; without
    it each source has its share of all tokens, so all queues end together.
    A source that runs empty leaves its turns to the others. Null texts are
    empty and null sources form one source. No token is dropped or repeated,
    and only the last sequence can be short.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. The documents are encoded
    once and their ids written once; they are never shuffled.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    path = work_path(spark, "tokens")
    (docs.select("doc_id", source.alias("source"), F.spark_partition_id().alias("part"), _queued(definition)("text", source).alias("t"))
     .select("doc_id", "source", "part", "t.*").write.parquet(path))
    tokens = spark.read.parquet(path)
    sizes = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("size"))
    before = F.expr("sum(size) over (partition by source order by part) - size")
    queues = sizes.select("source", "part", before.alias("before"))
    queues = F.broadcast(queues) if sizes.count() <= BROADCAST_ROWS else queues
    totals = {r.source: r.size for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()}
    number = {s: k for k, s in enumerate(totals)}
    mixture = Mixture(list(totals.values()), [(weights or totals).get(s, 0) for s in totals], quantum) if totals else None

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            size = docs["tokens"].to_numpy()
            got = cut(mixture, docs["source"].map(number).to_numpy(), (docs["before"] + docs["queued"]).to_numpy(), size)
            row, start, length = (got[c].to_numpy() for c in ("row", "start", "length"))
            all_ids = [np.frombuffer(b, "<u2" if len(b) == 2 * n else "<u4") for b, n in zip(docs["ids"], size)]
            ids = [all_ids[r][a:a + n].astype("<u4").tobytes() for r, a, n in zip(row, start, length)]
            place = got["place"].to_numpy()
            yield pd.DataFrame({
                "doc_id": docs["doc_id"].to_numpy()[row], "start": start, "length": length, "ids": ids,
                "ids_crc32": [zlib.crc32(b) for b in ids], "doc_tokens": size[row],
                "sequence_id": place // SEQUENCE, "offset": place % SEQUENCE})

    return tokens.join(queues, ["source", "part"]).mapInPandas(
        pieces, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
