"""The alert log: merging batches again, or in another order, gives the same current table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.operators import resolution as RS

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
LOG = "alert_id STRING, alert_kind STRING, detector_id STRING, source STRING, write_seq INT"


def state(spark, batches, resolved):
    log = spark.createDataFrame([r for b in batches for r in b], LOG)
    res = spark.createDataFrame(resolved, "alert_id STRING, resolved_at TIMESTAMP")
    return sorted(tuple(r) for r in RS.alert_log_state(log, res).select(
        "alert_id", "source", "status", F.unix_micros("resolved_at")).collect())


def test_merge_is_idempotent_and_order_free(spark):
    b1 = [("a1", "event", "d", "h1", 1), ("a2", "event", "d", "h2", 1)]
    b2 = [("a2", "event", "d", "h2", 2), ("a3", "window", "w", "eu/x", 2)]
    resolved = [("a2", T0)]
    once = state(spark, [b1, b2], resolved)
    assert once == state(spark, [b2, b1], resolved) == state(spark, [b1, b2, b1, b2], resolved)
    assert [(r[0], r[2]) for r in once] == [("a1", "ACTIVE"), ("a2", "RESOLVED"), ("a3", "ACTIVE")]
