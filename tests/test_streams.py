"""Streams equal batch over the same input, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from alertloom.plans import queries as Q
from alertloom.plans import stream_queries as SQ
from alertloom.streaming import detection as SD
from alertloom.model import CASE_TYPES_SCHEMA, EVENT_RULES_SCHEMA, WINDOW_RULES_SCHEMA
from tests.builders import UTC, case_type, event_rule, window_rule
from tests.helpers import same_rows, spark_rows

RULE_TABLES = ["event_rules", "window_rules", "case_types", "rule_edits", "alert_acks", "case_closures",
               "action_defs", "action_replies"]


@pytest.fixture(scope="module")
def landed(spark, small, tmp_path_factory):
    """A copy of the small tables whose telemetry lands as three files in arrival order."""
    root = str(tmp_path_factory.mktemp("landed"))
    for t in RULE_TABLES:
        shutil.copy(os.path.join(small, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    tel = spark.read.parquet(os.path.join(small, "telemetry.parquet"))
    third = tel.select(F.ntile(3).over(Window.orderBy("arrived_at", "event_id"))
                       .alias("part"), *tel.columns)
    landing = os.path.join(root, "telemetry.parquet")
    os.makedirs(landing)
    for p in (1, 2, 3):
        staged = os.path.join(root, f"staged-{p}")
        third.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(staged)
        for name in sorted(os.listdir(staged)):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(staged, name), os.path.join(landing, f"landed-{p}.parquet"))
    return root


def test_event_alert_stream_equals_batch_and_restart_adds_nothing(spark, landed, tmp_path):
    out = str(tmp_path / "ev")
    SD.run_event_alert_stream(spark, landed, out, max_files=1)
    first = spark.read.parquet(f"{out}/alerts").drop("batch")
    SD.run_event_alert_stream(spark, landed, out, max_files=1)
    again = spark.read.parquet(f"{out}/alerts").drop("batch")
    want = Q.event_alerts(spark, landed)
    ok, why = same_rows(spark_rows(again.select(*want.columns)), spark_rows(want))
    assert ok, why
    assert first.count() == again.count() > 0


def test_window_alert_stream_equals_batch_over_several_batches(spark, landed, tmp_path):
    out = str(tmp_path / "win")
    SD.run_window_alert_stream(spark, landed, out, max_files=1, lateness_seconds=60 * 86400)
    SD.flush_windows(spark, landed, out)
    batches = spark.read.parquet(f"{out}/progress").select("batch").distinct().count()
    assert batches >= 3
    got = spark.read.parquet(f"{out}/alerts").drop("batch")
    want = Q.window_alerts(spark, landed)
    ok, why = same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))
    assert ok, why


def test_rule_reload_stream_equals_replay(spark, landed, tmp_path):
    out = str(tmp_path / "reload")
    SD.run_rule_reload_stream(spark, landed, out, max_files=1)  # one landed file for each micro-batch
    want = spark_rows(Q.rules_as_of(spark, landed))
    for _ in range(2):  # a second run changes nothing
        ok, why = same_rows(spark_rows(SQ.stream_rule_reload(spark, landed, out)), want)
        assert ok, why


def test_case_stream_equals_history_over_several_batches(spark, landed, tmp_path):
    from alertloom.plans import case_queries as CQ
    from alertloom.streaming import cases as SC
    ev, win, out = str(tmp_path / "ev"), str(tmp_path / "win"), str(tmp_path / "cases")
    SD.run_event_alert_stream(spark, landed, ev, max_files=1)
    SD.run_window_alert_stream(spark, landed, win, max_files=1, lateness_seconds=None)
    SD.write_alert_changes(spark, landed, win)
    SC.run_case_stream(spark, landed, {"event": f"{ev}/alerts", "window": f"{win}/changes"}, out, max_files=1)
    assert spark.read.parquet(f"{out}/cases").select("batch").distinct().count() >= 2
    SD.write_alert_changes(spark, landed, win)  # a second run changes nothing
    SC.run_case_stream(spark, landed, {"event": f"{ev}/alerts", "window": f"{win}/changes"}, out, max_files=1)
    got = SC.current_cases(spark, out).select(*SQ.CASE_COLUMNS)
    want = CQ.case_history(spark, landed)
    ok, why = same_rows(spark_rows(got), spark_rows(want))
    assert ok, why


def test_late_event_takes_its_alerts_back(spark, tmp_path):
    """Made-up telemetry in two files: the second brings an event that ends the quiet minute the first one showed."""
    from alertloom.model import ALERT_ACKS_SCHEMA, CASE_CLOSURES_SCHEMA, TELEMETRY_SCHEMA
    from alertloom.plans import case_queries as CQ
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    start = dt.datetime(2026, 2, 1, tzinfo=UTC)

    def land(n, *events):
        rows = [(name, "payments", "h", start + dt.timedelta(seconds=at), start + dt.timedelta(seconds=arrived), '{"region": "%s"}' % region)
                for name, at, arrived, region in events]
        staged = f"{root}/staged-{n}"
        spark.createDataFrame(rows, TELEMETRY_SCHEMA).coalesce(1).write.parquet(staged)
        os.makedirs(f"{root}/telemetry.parquet", exist_ok=True)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(f"{staged}/{part}", f"{root}/telemetry.parquet/landed-{n}.parquet")

    quiet = window_rule(function="COUNT", fact_field=None, operator="LESS_THAN", threshold=2.0, window_seconds=60)
    kind = case_type(filter="true", auto_close_policy="DISABLED")
    event_rule_table = spark.createDataFrame([event_rule(condition="false")], EVENT_RULES_SCHEMA)
    for name, table in [("event_rules", event_rule_table), ("window_rules", spark.createDataFrame([quiet], WINDOW_RULES_SCHEMA)),
                        ("case_types", spark.createDataFrame([kind], CASE_TYPES_SCHEMA)),
                        ("alert_acks", spark.createDataFrame([], ALERT_ACKS_SCHEMA)),
                        ("case_closures", spark.createDataFrame([], CASE_CLOSURES_SCHEMA))]:
        table.write.parquet(f"{root}/{name}.parquet")

    land(1, ("a", 5, 6, "eu"), ("b", 205, 206, "us"), ("c", 206, 207, "us"))
    seen = []
    for _ in range(2):
        got, want = spark_rows(SQ.stream_cases(spark, root, out)), spark_rows(CQ.case_history(spark, root))
        ok, why = same_rows(got, want)
        assert ok, why
        seen.append(sorted(zip(got["classifier"], got["alert_count"])))
        if len(seen) == 1:
            land(2, ("late", 6, 3000, "eu"))
    assert [dict(s).get("eu") for s in seen] == [6, None]  # all six alerts are undone, and their case with them
