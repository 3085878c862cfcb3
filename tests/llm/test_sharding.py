"""Shards are full, gapless and stable."""

from __future__ import annotations

import xxhash

from alertloom.llm.sharding import assign_shards, ring


def test_even_gapless_and_mostly_unmoved(spark):
    docs = spark.range(20_003).selectExpr("id * 7 as doc_id", "id as slot_size")
    got = assign_shards(docs, 7).collect()
    slots: dict[int, list[int]] = {s: [] for s in range(7)}
    for r in got:
        slots[r.shard].append(r.slot)
    assert len({r.doc_id for r in got}) == 20_003 and all(r.slot_size * 7 == r.doc_id for r in got)
    assert {len(s) for s in slots.values()} == {20_003 // 7, 20_003 // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before, after = {r.doc_id: r.shard for r in got}, {r.doc_id: r.shard for r in assign_shards(docs, 8).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(None,), (3,), (4,)], "doc_id long")
    assert sorted(r.shard for r in assign_shards(docs, 40).collect()) == [0, 1, 2]
    assert assign_shards(docs.limit(0), 40).count() == 0


def test_clashing_columns_and_repeated_ids(spark):
    docs = spark.createDataFrame([(i // 2, i, -1, "x", i, i) for i in range(30)],
                                 "doc_id long, rank int, shard int, Slot string, arc int, `a.b` int")
    got = assign_shards(docs, 4)
    assert got.columns == ["doc_id", "rank", "arc", "a.b", "shard", "slot"]
    rows = got.collect()
    assert sorted(r["rank"] for r in rows) == list(range(30)) and all(r["rank"] == r["a.b"] and 0 <= r.shard < 4 for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == 30


def test_equals_a_walk_around_the_ring(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "xxhash64(id) as hash")
    positions, owners = ring(5, 8)
    assert positions[0] == min(xxhash.xxh64_intdigest(f"shard {s} point {p}") >> 1 for s in range(5) for p in range(8))
    arcs: dict[int, list] = {}
    for r in docs.collect():
        place = (r.hash % 2**64) >> 1
        arcs.setdefault(next((n for n, at in enumerate(positions) if at >= place), 0), []).append((r.hash, r.doc_id))
    room, shard = [100] * 5, {}
    for over in (False, True):  # first what fits where it belongs, then the rest, each clockwise to the next free shard
        for arc in sorted(arcs):
            for _, doc in sorted(arcs[arc]):
                at = arc
                while over and doc not in shard and not room[owners[at]]:
                    at = (at + 1) % len(owners)
                if doc not in shard and room[owners[at]]:
                    room[owners[at]] -= 1
                    shard[doc] = owners[at]
    assert {r.doc_id: r.shard for r in assign_shards(docs, 5, 8).collect()} == shard
