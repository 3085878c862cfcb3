"""Outbound actions: templating, pointer extraction and a fake in-process transport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.operators import actions as X

CASES = ("case_type_id STRING, classifier STRING, case_type_name STRING, priority STRING, "
         "opened_at TIMESTAMP, last_alert_at TIMESTAMP, alert_count BIGINT, detector_names ARRAY<STRING>")


def cases(spark):
    t = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("ct-s", "checkout", "Service", "P1", t, t, 5, ["Failure rate"]),
                                  ("ct-s", "ledger", "Service", "P1", t, t, 0, ["Slow"])], CASES)


def defs(spark, rows):
    return X.compile_actions(spark, rows)


TICKET = dict(id="ticket", name="Open a ticket", method="post", url="https://tickets.invalid/{service}",
              headers={"X-Origin": "test"},
              inputs={"service": "classifier", "alerts": "alert_count", "priority": "priority"},
              body='{"title":"{service} degraded","alerts":{alerts},"priority":"{priority}"}',
              outputs={"ticketId": "/id", "ticketStatus": "/status"}, success_statuses=None)


def test_bind_and_render(spark):
    actions = defs(spark, [TICKET])
    bound = X.bind_inputs(cases(spark), actions)
    req = {r["classifier"]: r for r in X.render(bound, actions).collect()}
    r = req["checkout"]
    assert r["method"] == "POST" and r["url"] == "https://tickets.invalid/checkout"
    assert r["body"] == '{"title":"checkout degraded","alerts":5,"priority":"P1"}'
    assert r["headers"] == {"X-Origin": "test", "Accept": "application/json", "Content-Type": "application/json"}


def test_null_input_prints_null_and_unknown_placeholder_stays(spark):
    a = dict(TICKET, id="n", inputs={"a": "closed_reason"}, body="{a}-{b}", url="u")
    actions = defs(spark, [a])
    bound = X.bind_inputs(cases(spark), actions)
    assert {r["body"] for r in X.render(bound, actions).collect()} == {"null-{b}"}


def test_row_error_fails_binding_only_for_that_case(spark):
    a = dict(TICKET, id="d", inputs={"per": "10 / alert_count"}, body="", url="u")
    actions = defs(spark, [a])
    bound = {r["classifier"]: r["bound"] for r in X.bind_inputs(cases(spark), actions).collect()}
    assert bound == {"checkout": True, "ledger": False}


def test_null_input_binds_beside_an_error_and_errors_inside_functions_count(spark):
    inputs = {"per": "nullif(10 / alert_count, 2)", "safe": "coalesce(10 / alert_count, -1)"}
    actions = defs(spark, [dict(TICKET, id="d", inputs=inputs, body="", url="u")])
    got = {r["classifier"]: (r["bound"], r["inputs"]) for r in X.bind_inputs(cases(spark), actions).collect()}
    assert got == {"checkout": (True, {"per": None, "safe": "2.0"}), "ledger": (False, {})}


def test_pointer_values(spark):
    body = '{"a":null,"o":{"0":"z"},"l":[7],"s~/x":"esc"}'
    df = spark.createDataFrame([(body,)], "b STRING").select(F.try_parse_json("b").alias("v"))
    ptrs = ["/x", "/a", "/o", "/o/0", "/l/0", "/s~0~1x"]
    got = df.select(*[X.pointer_value(F.col("v"), p).alias(str(i)) for i, p in enumerate(ptrs)]).first()
    assert list(got) == [None, "null", "", "z", "7", "esc"]


def test_fake_transport_and_results(spark):
    # made-up endpoint: answers the checkout ticket, fails the other with a transport error
    def call(method, url, headers, body):
        if url.endswith("checkout"):
            return 201, '{"id":"TCK-1001","status":"open"}'
        raise ConnectionError("connect timed out")

    actions = defs(spark, [TICKET])
    bound = X.bind_inputs(cases(spark), actions)
    replies = X.dispatch(X.render(bound, actions), X.CallableTransport(call))
    res = {r["classifier"]: r for r in X.results(bound, replies, actions).collect()}
    ok = res["checkout"]
    assert ok["successful"] and ok["status_code"] == 201
    assert ok["outputs"] == {"ticketId": "TCK-1001", "ticketStatus": "open"}
    assert ok["inputs"] == {"service": "checkout", "alerts": "5", "priority": "P1"}
    bad = res["ledger"]
    assert not bad["successful"] and bad["status_code"] == 0 and bad["outputs"] == {} and bad["failure"]


def test_blank_body_sends_no_content_type_and_other_case_header_stays(spark):
    plain = dict(TICKET, id="plain", body="  ", headers={"content-type": "text/plain"}, url="u/{service}")
    actions = defs(spark, [plain, dict(TICKET, id="json", headers={"content-type": "text/plain"})])
    bound = X.bind_inputs(cases(spark), actions)
    req = {r["action_id"]: r for r in X.render(bound, actions).where("classifier = 'checkout'").collect()}
    assert req["plain"]["body"] is None
    assert req["plain"]["headers"] == {"content-type": "text/plain", "Accept": "application/json"}
    assert req["json"]["headers"] == {"content-type": "text/plain", "Accept": "application/json",
                                      "Content-Type": "application/json"}


def test_rerun_sends_no_request_twice(spark, small, tmp_path):
    from alertloom.plans import action_queries as AQ

    # made-up endpoint that accepts everything
    def call(method, url, headers, body):
        return 200, '{"id": "T-1"}'

    run = AQ.ActionRun(spark, small)
    out = str(tmp_path / "actions")
    first = AQ.run_actions(run, out, X.CallableTransport(call))
    again = AQ.run_actions(run, out, X.CallableTransport(call))
    requests, replies = run.requests().count(), spark.read.parquet(f"{out}/replies")
    assert replies.count() == replies.select(*X.PAIR).distinct().count() == requests
    assert again.count() == first.count() == run.bound().count()


def test_reply_counts_for_the_case_open_when_it_was_sent(spark):
    """Made-up cases of one key that opened at 10 and 12 o'clock, and replies around these times."""
    from alertloom.functions.evidence import utc_iso

    def at(hour):
        return dt.datetime(2026, 2, 1, hour, tzinfo=dt.timezone.utc)

    rows = [("ct", "k", at(10), "done"), ("ct", "k", at(12), None), ("ct", "other", at(10), None)]
    history = spark.createDataFrame(rows, "case_type_id STRING, classifier STRING, opened_at TIMESTAMP, closed_reason STRING")
    failing = dict(TICKET, id="early", inputs={"n": "1 / length(closed_reason)", "id": "case_id"}, body="", url="u")
    actions = defs(spark, [dict(TICKET, inputs={"reason": "closed_reason", "id": "case_id"}), failing])
    sent = [(1, "ticket", "k", 9, 200), (2, "ticket", "k", 13, 500), (3, "ticket", "k", 11, 201), (4, "ticket", "k", 11, 204),
            (5, "ticket", "k", 12, 404), (6, "unknown", "k", 12, 200), (7, "ticket", "K", 11, 200)]
    replies = spark.createDataFrame([(n, action, "ct", key, at(hour), status, None, None) for n, action, key, hour, status in sent],
                                    "reply_id LONG, action_id STRING, case_type_id STRING, classifier STRING, sent_at TIMESTAMP, "
                                    "status_code INT, error STRING, body STRING")
    bound = X.bind_inputs(history, actions, recurring=True)
    got = X.dispatch(X.render(bound, actions), X.RepliesInLifetime(replies, history))
    out = X.results(bound, got, actions).where("action_id = 'ticket'").orderBy("classifier", "opened_at").withColumn("opened", utc_iso(F.col("opened_at")))
    assert [(r.classifier, r.opened, r.successful, r.status_code, r.failure, r.inputs) for r in out.collect()] == [
        ("k", "2026-02-01T10:00:00Z", True, 201, None, {"reason": "done", "id": "ct:k:2026-02-01T10:00:00Z"}),
        ("k", "2026-02-01T12:00:00Z", False, 404, "Unexpected status 404", {"reason": None, "id": "ct:k:2026-02-01T12:00:00Z"}),
        ("other", "2026-02-01T10:00:00Z", False, 0, "no reply", {})]


def test_pointer_to_a_key_outside_ascii(spark):
    doc = spark.createDataFrame([('{"é": {"日": 12.50}}',)], "b STRING").select(F.try_parse_json("b").alias("v"))
    assert doc.select(X.pointer_value(F.col("v"), "/é/日")).first()[0].rstrip("0") == "12.5"
