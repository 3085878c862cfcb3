"""Small inline inputs for scenario tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from alertloom.model import EVENT_SCHEMA

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def at(minutes_before: float = 1.0, base: dt.datetime = NOW) -> dt.datetime:
    return base - dt.timedelta(minutes=minutes_before)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Events from (event_id, topic, occurred_at, attributes[, source]) tuples."""
    full = []
    for r in rows:
        eid, topic, ts, attrs = r[:4]
        source = r[4] if len(r) > 4 else "host-1"
        full.append((eid, topic, source, ts, ts, attrs))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def window_rule(**kw) -> dict:
    base = dict(id="wd-test", name="Failure rate", topic="payments", function="PERCENTAGE", fact_field="failed",
                dimensions=["region"], operator="GREATER_THAN", threshold=20.0, window_seconds=300,
                severity="CRITICAL", active=True)
    base.update(kw)
    return base


def event_rule(**kw) -> dict:
    base = dict(id="ed-test", name="Slow", topic="payments", condition="attr_number(attributes, 'duration_ms') > 3000",
                severity="HIGH", carry_fields=["region", "service"], active=True)
    base.update(kw)
    return base


def case_type(**kw) -> dict:
    base = dict(id="ct-test", name="Regional", filter="attr_text(attributes, 'marker') = 'm1'",
                classifier="attr_text(attributes, 'region')", priority="P2", auto_close_policy="ANY",
                auto_close_count=3, auto_close_after_seconds=1800)
    base.update(kw)
    return base
