"""Reports against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from alertloom.operators import events as E
from alertloom.operators import reports as RP
from tests.builders import events

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_median_and_max_resolution_seconds(spark):
    rnd = random.Random(7)
    alerts, resolved = [], []
    for det, n in [("d-odd", 7), ("d-even", 10), ("d-ties", 6), ("d-none", 3)]:
        for i in range(n):
            raised = T0 + dt.timedelta(seconds=rnd.randint(0, 1000))
            alerts.append((det, raised))
            if det != "d-none":
                secs = 5.5 if det == "d-ties" and i < 4 else rnd.randint(0, 5000) / 7
                resolved.append((det, raised, raised + dt.timedelta(seconds=secs)))
    a = spark.createDataFrame(alerts, "detector_id STRING, raised_at TIMESTAMP")
    r = spark.createDataFrame(resolved, "detector_id STRING, raised_at TIMESTAMP, resolved_at TIMESTAMP")
    got = {x["detector_id"]: x for x in RP.resolution_times(a, r).collect()}
    for det in ["d-odd", "d-even", "d-ties"]:
        secs = [(res - ra).total_seconds() for d, ra, res in resolved if d == det]
        assert abs(got[det]["median_seconds"] - statistics.median(secs)) < 1e-6
        assert abs(got[det]["max_seconds"] - max(secs)) < 1e-6
        assert got[det]["resolved"] == len(secs)
    assert got["d-none"]["resolved"] == 0 and got["d-none"]["median_seconds"] is None


def test_retention_keeps_last_arrivals_of_a_busy_topic(spark):
    rows = [(f"e{i:03d}", "busy" if i % 5 else "quiet", T0 + dt.timedelta(seconds=i % 37), {}) for i in range(300)]
    ev = events(spark, rows)
    got = {(r["topic"], r["event_id"]) for r in E.retain_last_n(ev, 20, spread=4).collect()}
    want = set()
    for topic in ["busy", "quiet"]:
        mine = sorted(((ts, eid) for eid, t, ts, _ in rows if t == topic), reverse=True)[:20]
        want |= {(topic, eid) for _, eid in mine}
    assert got == want


def test_positions_are_gapless_over_many_partitions(spark):
    rows = spark.range(0, 2_000_000, 1, 40).select(F.xxhash64("id").alias("key"), "id", F.col("id").cast("string").alias("name"))
    numbered = RP.positions(rows, [F.col("key").asc(), F.col("id").asc()])
    got = numbered.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert list(got) == [2_000_000, 2_000_000, 1, 2_000_000]
    first = numbered.where("position <= 1000").orderBy("position").select("key").collect()
    assert [r["key"] for r in first] == [r["key"] for r in rows.orderBy("key").limit(1000).collect()]
