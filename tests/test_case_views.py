"""Resolution, the gate, explicit closes and case views on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from alertloom.operators import case_views as CV
from alertloom.operators import events as E
from alertloom.operators import lifecycle as LC
from alertloom.operators import resolution as RS
from tests.builders import NOW, at, events

ALERTS = ("alert_kind string, detector_id string, event_id string, raised_at timestamp, dimension_values array<string>, "
          "severity string, source string")
MEMBERS = f"case_type_id string, classifier string, case_seq long, alert_id string, {ALERTS}, resolved_at timestamp"
CASES = ("case_type_id string, classifier string, case_seq long, opened_at timestamp, closed_at timestamp, closed_reason string, "
         "alert_count long")


def alerts(spark):
    return spark.createDataFrame([
        ("event", "d1", "e1", at(10), None, "HIGH", "h1"), ("event", "d1", "e2", at(10), None, "HIGH", "h1"),
        ("window", "d2", None, at(10), ["eu"], "LOW", "eu"), ("window", "d2", None, at(9), ["eu"], "LOW", "eu")], ALERTS)


def acks(spark):
    return spark.createDataFrame([
        ("d1", "e1", None, None, at(5)), ("d1", "e1", None, None, at(4)),  # repeated: the first counts
        ("d1", "e2", None, None, at(11)),  # before the alert was raised
        ("d1", "e9", None, None, at(5)),  # no such alert
        ("d2", None, "eu", at(10), at(3)), ("d2", None, "EU", at(9), at(3))],  # labels match exactly
        "detector_id string, event_id string, group_label string, window_end timestamp, acked_at timestamp")


def test_first_valid_acknowledgement_resolves(spark):
    resolved = RS.resolutions(alerts(spark), acks(spark))
    got = {(r["detector_id"], r["event_id"], r["t"]) for r in resolved.withColumn("t", F.unix_seconds("resolved_at")).collect()}
    assert got == {("d1", "e1", int(at(5).timestamp())), ("d2", None, int(at(3).timestamp()))}
    for now, count in [(at(4), 3), (at(0), 2), (at(20), 0)]:
        assert RS.resolve_all(alerts(spark), resolved, F.lit(now)).count() == count


def test_gate_opens_once_all_members_are_resolved(spark):
    keyed = RS.with_alert_id(alerts(spark)).withColumn("case_type_id", F.lit("t"))
    members = keyed.withColumn("classifier", F.when(F.col("event_id") == "e1", "done").otherwise("open"))
    resolved = RS.resolutions(alerts(spark), acks(spark))
    for now, done in [(at(6), False), (at(5), True)]:
        got = {r["classifier"]: r["all_resolved"] for r in LC.gate(members, resolved, F.lit(now)).collect()}
        assert got == {"done": done, "open": False}


def test_earliest_closure_after_opening_applies(spark):
    cases = spark.createDataFrame([("t", "a", at(10)), ("t", "b", at(10))], "case_type_id string, classifier string, opened_at timestamp")
    closures = spark.createDataFrame([
        (1, "t", "a", at(11), "too early"), (3, "t", "a", at(5), "later id"), (2, "t", "a", at(5), None), (4, "t", "B", at(5), "other case")],
        "closure_id long, case_type_id string, classifier string, closed_at timestamp, reason string")
    assert [(r["classifier"], r["closed_reason"]) for r in LC.close_explicit(cases, closures).collect()] == [("a", None)]


def test_hourly_average_minimum_and_maximum(spark):
    facts = ["4", "NaN-like", None, "-2"]  # unreadable and missing facts count as zero
    ev = events(spark, [(f"e{i}", "payments", NOW, {"x": f} if f else {}) for i, f in enumerate(facts)])
    for function, value in [("AVERAGE", 0.5), ("MIN", -2.0), ("MAX", 4.0)]:
        assert [r["value"] for r in E.hourly(ev, "payments", [], function, "x").collect()] == [value]


def test_scan_keeps_the_start_and_leaves_out_the_end(spark):
    ev = events(spark, [("a", "payments", at(2), {}), ("b", "payments", at(1), {}), ("c", "orders", at(2), {}), ("d", "payments", None, {})])
    assert [r["event_id"] for r in E.scan_time_range(ev, "payments", F.lit(at(2)), F.lit(at(1))).collect()] == ["a"]


def test_classifier_health(spark):
    claimed = spark.createDataFrame([("t1", "a"), ("t1", "a"), ("t1", "b"), ("t1", " "), ("t1", None), ("t2", None)],
                                    "case_type_id string, classifier string")
    ids = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "case_type_id string")
    got = {tuple(r) for r in CV.classifier_health(claimed, ids).collect()}
    assert got == {("t1", 5, 2, 2, 1, 2), ("t2", 1, 1, 0, 0, 0), ("t3", 0, 0, 0, 0, 0)}


def test_cases_that_share_alerts_and_their_timeline(spark):
    def member(case_type, key, seq, number, resolved=None):
        return case_type, key, seq, f"id{number}", "event", "d", f"e{number}", at(10 - number), None, "HIGH", "h", resolved

    members = spark.createDataFrame([
        member("t1", "a", 1, 1, at(6)), member("t1", "a", 1, 2), member("t1", "a", 2, 3), member("t2", "z", 1, 1), member("t2", "z", 1, 2),
        member("t3", "z", 1, 2)], MEMBERS)
    cases = spark.createDataFrame([
        ("t1", "a", 1, at(9), at(7), "fixed", 2), ("t1", "a", 2, at(7), None, None, 1), ("t2", "z", 1, at(9), None, None, 2),
        ("t3", "z", 1, at(8), None, None, 1)], CASES)
    pairs = CV.related_cases(cases, members).select("case_type_id", "other_case_type_id", "alert_count", "other_alert_count", "shared_alerts")
    assert {tuple(r) for r in pairs.collect()} == {("t1", "t2", 2, 2, 2), ("t1", "t3", 2, 1, 1), ("t2", "t3", 2, 1, 1)}
    line = CV.case_timeline(cases, members).where(
        (F.col("case_type_id") == "t1") & (F.unix_seconds("opened_at") == int(at(9).timestamp()))).orderBy("position")
    assert [(r["position"], r["entry"], r["event_id"], r["reason"]) for r in line.collect()] == [
        (1, "alert", "e1", None), (2, "alert", "e2", None), (3, "closure", None, "fixed"), (4, "resolution", "e1", None)]
