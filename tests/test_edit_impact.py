"""Alerts gained and lost by each rule edit, and priorities that edits change. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.operators import lifecycle as LC
from alertloom.operators import rules as R
from alertloom.operators import versions as V
from alertloom.operators.edit_impact import edit_impact
from tests.builders import NOW, case_type, event_rule, events, window_rule
from tests.test_versions import edit, us


def test_edits_gain_and_lose_alerts_over_the_whole_history(spark):
    rows = [(f"e{ms}", "payments", NOW, {"duration_ms": str(ms)}) for ms in (50, 500, 5000)]
    count = window_rule(function="COUNT", fact_field=None, dimensions=[], operator="GREATER_OR_EQUAL", threshold=3.0)
    edits = [
        edit(1, "event", "ed-test", 10, expression="attr_number(attributes, 'duration_ms') < 1000"),
        edit(2, "event", "ed-test", 10, expression="attr_number(attributes, 'duration_ms') < 1000"),
        edit(3, "event", "ed-test", 20, active=False), edit(4, "event", "ed-test", 30, active=True, expression="no_such(1)"),
        edit(5, "event", "unknown", 1, active=False),
        edit(6, "window", "wd-test", 5, threshold=4.0), edit(7, "window", "wd-test", 6, threshold=1.0),
        edit(8, "window", "wd-test", 7, threshold=float("nan"))]
    got = {r["edit_id"]: (r["alerts_before"], r["alerts_after"], r["gained"], r["lost"])
           for r in edit_impact(events(spark, rows), [event_rule()], [count], edits).collect()}
    # the three events share each of the 30 ticks whose window of 300 s holds them
    assert got == {1: (1, 2, 2, 1), 2: (2, 2, 0, 0), 3: (2, 0, 0, 2), 4: (0, 0, 0, 0),
                   6: (30, 0, 0, 30), 7: (0, 30, 30, 0), 8: (30, 0, 0, 30)}


def test_no_edits_give_no_rows(spark):
    assert edit_impact(events(spark, []), [event_rule()], [window_rule()], []).collect() == []


def test_a_case_keeps_the_priority_of_its_opening(spark):
    row = case_type(auto_close_policy="DISABLED")
    changes = V.versions([row], [edit(1, "case_type", "ct-test", 10, priority="P1")], "case_type")
    alerts = [("ct-test", key, f"{key}{m}", NOW + dt.timedelta(minutes=m), "Slow") for key, m in
              (("old", 9), ("old", 11), ("new", 10))]
    members = spark.createDataFrame(
        alerts, "case_type_id STRING, classifier STRING, alert_id STRING, raised_at TIMESTAMP, detector_name STRING")
    none = members.select("alert_id", F.col("raised_at").alias("resolved_at")).where("false")
    types, _ = R.compile_case_types(spark, [row])
    cases, _ = LC.history(members, none, None, types, us(NOW + dt.timedelta(hours=1)), versions=changes)
    assert {r["classifier"]: r["priority"] for r in cases.collect()} == {"old": "P2", "new": "P1"}
