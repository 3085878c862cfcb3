"""Reports over small made-up tables, read from the folder of one stored job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertloom.functions.evidence import utc_iso
from alertloom.model import (ALERT_ACKS_SCHEMA, CASE_CLOSURES_SCHEMA, CASE_TYPES_SCHEMA, EVENT_RULES_SCHEMA,
                             TELEMETRY_SCHEMA, WINDOW_RULES_SCHEMA)
from alertloom.plans import case_queries as CQ
from alertloom.plans import queries as Q
from alertloom.plans.funnel import job_funnel
from tests.builders import UTC, case_type, event_rule, window_rule

START = dt.datetime(2026, 2, 1, tzinfo=UTC)


def at(hours):
    return START + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Three slow payments in two regions; that in the first region is resolved, and its case closes an hour later."""
    root = str(tmp_path_factory.mktemp("tables"))
    slow = [("a", 1, "eu"), ("b", 2, "us"), ("c", 30, "us")]
    telemetry = [(name, "payments", "h1", at(h), at(h), '{"duration_ms": 5000, "region": "%s"}' % region) for name, h, region in slow]
    rows = {
        "telemetry": (telemetry, TELEMETRY_SCHEMA), "event_rules": ([event_rule(id="slow"), event_rule(id="off", active=False)], EVENT_RULES_SCHEMA),
        "window_rules": ([window_rule(threshold=200.0)], WINDOW_RULES_SCHEMA),
        "case_types": ([case_type(filter="true", auto_close_policy="DURATION", auto_close_after_seconds=3600)], CASE_TYPES_SCHEMA),
        "alert_acks": ([(1, "slow", "a", None, None, at(1.5), "someone", None)], ALERT_ACKS_SCHEMA), "case_closures": ([], CASE_CLOSURES_SCHEMA)}
    for name, (data, schema) in rows.items():
        frame = spark.createDataFrame(data, schema)
        frame.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def job(spark, tables):
    """The folder of a job that kept the alerts and the case history."""
    f = job_funnel(spark, tables, "stored")
    CQ.case_history(spark, tables, f)
    return f.out_dir


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_reports_read_the_stored_job(spark, tables, job):
    written = spark.read.parquet(f"{job}/events").inputFiles()
    feed = CQ.alert_feed(spark, tables, stored=job).orderBy("position")
    assert rows(feed, "position", "event_id", "status") == [(1, "a", "RESOLVED"), (2, "b", "ACTIVE"), (3, "c", "ACTIVE")]
    listed = CQ.case_list(spark, tables, stored=job).orderBy("position")
    assert rows(listed, "position", "classifier", "status", utc_iso(F.col("closed_at")), "alert_count") == [
        (1, "eu", "CLOSED", "2026-02-01T02:00:10Z", 1), (2, "us", "OPEN", None, 2)]
    assert rows(CQ.open_case_queue(spark, tables, stored=job), "position", "classifier", "alert_count") == [(1, "us", 2)]
    assert rows(CQ.close_duration(spark, tables, stored=job).orderBy("classifier"), "classifier", "closes") == [("eu", True), ("us", False)]
    summary = CQ.status_summary(spark, tables, stored=job).first().asDict()
    assert summary == {"consumed_topics": 1, "detectors": 3, "active_detectors": 2, "case_types": 1, "alerts": 3, "active_alerts": 2,
                       "open_cases": 1, "total_cases": 2}
    assert spark.read.parquet(f"{job}/events").inputFiles() == written  # nothing was ingested again


def test_lists_and_counts(spark, tables):
    backlog = rows(CQ.case_backlog_by_day(spark, tables).orderBy("day"), F.col("day").cast("string"), "open_cases")
    assert backlog == [("2026-02-01", 1), ("2026-02-02", 1)]
    counts = rows(CQ.detector_daily_counts(spark, tables).orderBy("day"), F.col("day").cast("string"), "detector_id", "alerts", "distinct_sources")
    assert counts == [("2026-02-01", "slow", 2, 1), ("2026-02-02", "slow", 1, 1)]
    assert sorted(r.event_id for r in Q.all_alerts(spark, tables).collect()) == ["a", "b", "c"]


def test_range_scan_reads_only_its_partitions(spark, tables, tmp_path):
    folder = str(tmp_path)
    Q.ingest_telemetry(spark, tables, folder)
    days = {"start": "2026-02-01T01:30:00Z", "end": "2026-02-01T12:00:00Z"}
    found = Q.scan_time_range(spark, tables, "payments", **days, stored=folder)
    assert sorted(found.columns) == sorted(Q.scan_time_range(spark, tables, "payments", **days).columns)
    assert [r.event_id for r in found.collect()] == ["b"]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = Q.scan_time_range(spark, tables, "payments", **days, stored=folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    wanted = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "= payments" in wanted and ">= 2026-02-01" in wanted and "<= 2026-02-01" in wanted
