"""Correlation and case lifecycle scenarios on small made-up alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.operators import cases as C
from alertloom.operators import lifecycle as LC
from alertloom.operators import resolution as RS
from alertloom.operators import rules as R
from tests.builders import NOW, case_type

ALERTS = ("alert_kind STRING, detector_id STRING, event_id STRING, raised_at TIMESTAMP, "
          "dimension_values ARRAY<STRING>, detector_name STRING, topic STRING, severity STRING, source STRING, "
          "status STRING, attributes MAP<STRING,STRING>")


def alerts(spark, rows):
    """Event alerts from (event_id, severity, attributes[, minutes after NOW]) tuples."""
    out = []
    for r in rows:
        eid, sev, attrs = r[:3]
        t = NOW + dt.timedelta(minutes=r[3] if len(r) > 3 else 0)
        out.append(("event", "ed-x", eid, t, None, "Detector X", "payments", sev, "host", "ACTIVE", attrs))
    return spark.createDataFrame(out, ALERTS)


def keys(spark, rows, *types):
    cts, errors = R.compile_case_types(spark, list(types))
    members = C.fanout(C.classify(alerts(spark, rows), cts))
    cases = C.rollup(members, cts).collect()
    return {(c["case_type_id"], c["classifier"]): c["alert_count"] for c in cases}, errors


def m(region="eu-west", service="checkout", **extra):
    return {"marker": "m1", "region": region, "service": service, **extra}


def test_same_classifier_joins_one_case(spark):
    got, _ = keys(spark, [("a", "HIGH", m()), ("b", "HIGH", m(service="refunds")), ("c", "LOW", m(service="payouts"))],
                  case_type())
    assert got == {("ct-test", "eu-west"): 3}


def test_different_classifiers_open_different_cases(spark):
    got, _ = keys(spark, [("a", "HIGH", m()), ("b", "HIGH", m(region="us-east"))], case_type())
    assert got == {("ct-test", "eu-west"): 1, ("ct-test", "us-east"): 1}


def test_filter_decides_and_several_types_claim(spark):
    critical = case_type(id="ct-crit", filter="severity = 'CRITICAL'", classifier="attr_text(attributes, 'service')")
    got, _ = keys(spark, [("a", "LOW", m()), ("b", "HIGH", m()), ("c", "CRITICAL", m())], critical, case_type())
    assert got == {("ct-crit", "checkout"): 1, ("ct-test", "eu-west"): 3}


def test_blank_or_missing_classifier_joins_no_case(spark):
    by_tenant = case_type(id="ct-tenant", classifier="attr_text(attributes, 'tenant')")
    got, _ = keys(spark, [("a", "HIGH", m())], by_tenant)
    assert got == {}


def test_broken_filter_is_isolated(spark):
    broken = case_type(id="ct-broken", filter="severity =")
    got, errors = keys(spark, [("a", "HIGH", m())], broken, case_type())
    assert got == {("ct-test", "eu-west"): 1}
    assert [(e.rule_id, e.field) for e in errors] == [("ct-broken", "filter")]


def test_text_filter_claims_and_classifiers_match_exactly(spark):
    text = case_type(id="ct-text", filter="'true'", classifier="attr_text(attributes, 'region')")
    rows = [("a", "HIGH", m(region="eu")), ("b", "HIGH", m(region="EU")), ("c", "HIGH", m(region="eu ")),
            ("d", "HIGH", m(region="\t"))]
    got, _ = keys(spark, rows, text)
    assert got == {("ct-text", "eu"): 1, ("ct-text", "EU"): 1, ("ct-text", "eu "): 1}


def _sweep(spark, policy, limit, after, n_alerts, resolved, age):
    cts, _ = R.compile_case_types(spark, [case_type(auto_close_policy=policy, auto_close_count=limit,
                                                    auto_close_after_seconds=after)])
    opened = NOW
    cases = spark.createDataFrame([("ct-test", "eu-west", opened, n_alerts)],
                                  "case_type_id STRING, classifier STRING, opened_at TIMESTAMP, alert_count BIGINT")
    gates = spark.createDataFrame([("ct-test", "eu-west", resolved)],
                                  "case_type_id STRING, classifier STRING, all_resolved BOOLEAN")
    now = F.lit(opened + age).cast("timestamp")
    return LC.sweep(cases, gates, cts, now).first()["closes"]


def test_sweep_policies(spark):
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    assert not _sweep(spark, "ANY", 100, 1, 1, False, day)
    assert _sweep(spark, "COUNT", 3, 99 * 3600, 1, True, dt.timedelta(0))
    assert not _sweep(spark, "COUNT", 2, 99 * 3600, 4, True, dt.timedelta(0))
    assert not _sweep(spark, "COUNT", 2, None, 2, True, day)
    assert not _sweep(spark, "DURATION", 0, 7200, 1, True, 0.5 * hour)
    assert _sweep(spark, "DURATION", 0, 7200, 1, True, 3 * hour)
    assert not _sweep(spark, "DURATION", 0, 7200, 1, True, 2 * hour)
    assert not _sweep(spark, "DURATION", 0, None, 1, True, 30 * day)
    assert not _sweep(spark, "BOTH", 2, 7200, 5, True, 3 * hour)
    assert _sweep(spark, "ANY", 2, 7200, 5, True, 3 * hour)
    assert not _sweep(spark, "DISABLED", 100, 1, 1, True, 30 * day)


def test_closed_case_never_reopens(spark):
    cts, _ = R.compile_case_types(spark, [case_type(auto_close_policy="COUNT", auto_close_count=5,
                                                    auto_close_after_seconds=None)])
    rows = [("a", "HIGH", m(), 0), ("b", "HIGH", m(), 1), ("c", "HIGH", m(), 30)]
    members = RS.with_alert_id(C.fanout(C.classify(alerts(spark, rows), cts)))
    ack_at = NOW + dt.timedelta(minutes=5)
    resolved = members.where(F.col("event_id").isin("a", "b")).select(
        "alert_id", F.lit(ack_at).cast("timestamp").alias("resolved_at"))
    as_of = int((NOW + dt.timedelta(hours=1)).timestamp() * 1_000_000)
    cases, membership = LC.history(members, resolved, None, cts, as_of)
    got = sorted((c["case_seq"], c["alert_count"], c["status"], c["closed_at"]) for c in cases.collect())
    assert [g[:3] for g in got] == [(1, 2, "CLOSED"), (2, 1, "OPEN")]
    assert got[0][3].replace(tzinfo=dt.timezone.utc) == ack_at
    seqs = {r["event_id"]: r["case_seq"] for r in membership.collect()}
    assert seqs == {"a": 1, "b": 1, "c": 2}
