"""The alert log over daily runs equals full reruns of every day. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.functions.evidence import utc_day
from alertloom.operators import alerts as A
from alertloom.operators import detect as D
from alertloom.operators import rules as R
from alertloom.operators import windows as W
from alertloom.plans.alert_runs import AlertRuns
from tests.builders import UTC, event_rule, window_rule

START = dt.datetime(2026, 2, 1, tzinfo=UTC)
EVENTS = ("event_id STRING, topic STRING, source STRING, occurred_at TIMESTAMP, arrived_at TIMESTAMP, "
          "attributes MAP<STRING,STRING>")


def event(spark, name, hours, late_hours=0.0, **attributes):
    at = START + dt.timedelta(hours=hours)
    return name, "payments", "h", at, at + dt.timedelta(hours=late_hours), {"region": "eu", **attributes}


def rows(state):
    return {(r.detector_id, r.event_id, r.raised_at): (r.first_run, r.still_raised, r.value, r.sample_size) for r in state.collect()}


def test_late_events_revise_the_log_as_full_reruns_would(spark, tmp_path):
    quiet = window_rule(id="quiet", function="COUNT", fact_field=None, operator="LESS_THAN", threshold=2.0, window_seconds=60)
    slow = window_rule(id="slow", function="SUM", fact_field="ms", operator="GREATER_THAN", threshold=5.0, window_seconds=7200, dimensions=[])
    event_rules, _ = R.compile_event_rules(spark, [event_rule(condition="attr_has(attributes, 'bad')")])
    window_rules, _ = R.compile_window_rules([quiet, slow])
    events = spark.createDataFrame([
        event(spark, "a", 5, ms="3", bad="1"), event(spark, "b", 23.99, ms="4"),  # its windows reach into the next day
        event(spark, "late", 5.001, 48, ms="9", bad="1"),  # makes the first day's quiet minute busy again
        event(spark, "c", 30, ms="6"), event(spark, "d", 75, ms="1"), event(spark, "ahead", 49, -2, ms="7")], EVENTS)
    log = AlertRuns(spark, str(tmp_path / "log"), event_rules, window_rules)

    want = {}
    for day in range(5):
        on = START.date() + dt.timedelta(days=day)
        log.run(events, on)
        seen = events.where(utc_day(F.col("arrived_at")) <= F.lit(on))
        alerts = A.union_alerts(D.event_alerts(seen, event_rules), W.window_alerts(W.window_values(seen, window_rules), window_rules))
        due = (F.col("alert_kind") == "event") | (F.col("raised_at") <= F.lit(START + dt.timedelta(days=day + 1)))
        now = {(r.detector_id, r.event_id, r.raised_at): (r.value, r.sample_size) for r in alerts.where(due).collect()}
        number = (on - dt.date(1970, 1, 1)).days
        want = {k: (first, False, *rest) for k, (first, _, *rest) in want.items()} | {
            k: (want[k][0] if k in want else number, True, *v) for k, v in now.items()}
        assert rows(log.state()) == want
    assert {still for _, still, _, _ in want.values()} == {True, False}
    log.run(events, on)
    assert rows(log.state()) == want
