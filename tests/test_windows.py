"""Trailing-window detection: scenarios, window edges and the coercion rules of facts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from alertloom.operators import rules as R
from alertloom.operators import windows as W
from alertloom.session import register_functions
from alertloom.sources.telemetry import build_events
from tests.builders import NOW, at, events, window_rule



def now_col():
    return F.lit(NOW).cast("timestamp")


def as_of(spark, rows, **rule):
    register_functions(spark)
    rules, errors = R.compile_window_rules([window_rule(**rule)])
    assert not errors
    out = W.window_as_of(events(spark, rows), rules, now_col())
    return {tuple(r["dims"]): (r["value"], r["sample_size"]) for r in out.collect()}


def failing(region, n_failed, n, minutes_before=1.0):
    return [(f"{region}-{i}", "payments", at(minutes_before), {"region": region, "failed": "1" if i < n_failed else "0"})
            for i in range(n)]


def test_one_breaching_group_of_two(spark):
    got = as_of(spark, failing("eu-west", 4, 5) + failing("us-east", 0, 5))
    assert got == {("eu-west",): (80.0, 5)}


def test_every_breaching_group_alerts(spark):
    got = as_of(spark, failing("eu-west", 5, 5) + failing("us-east", 5, 5))
    assert set(got) == {("eu-west",), ("us-east",)}


def test_below_threshold_and_old_and_empty_windows_raise_nothing(spark):
    assert as_of(spark, failing("eu-west", 1, 10)) == {}
    assert as_of(spark, failing("eu-west", 10, 10, minutes_before=30)) == {}
    assert as_of(spark, []) == {}


def test_window_is_half_open(spark):
    rows = [("a", "payments", NOW - dt.timedelta(seconds=300), {"region": "r", "failed": "1"}),
            ("b", "payments", NOW, {"region": "r", "failed": "1"})]
    assert as_of(spark, rows) == {("r",): (100.0, 1)}


def test_breach_fires_on_every_tick(spark):
    register_functions(spark)
    rules, _ = R.compile_window_rules([window_rule()])
    ev = events(spark, [("a", "payments", NOW + dt.timedelta(seconds=3), {"region": "r", "failed": "1"})])
    ticks = W.window_values(ev, rules).collect()
    assert len(ticks) == 30


def test_sliding_equals_as_of_at_each_tick(spark):
    register_functions(spark)
    rows = []
    for i in range(40):
        rows.append((f"e{i}", "payments", NOW + dt.timedelta(seconds=17 * i),
                     {"region": "r" + str(i % 2), "failed": str(i % 3 % 2)}))
    ev = events(spark, rows)
    rules, _ = R.compile_window_rules([window_rule(window_seconds=120)])
    sliding = {(r["m"], tuple(r["dims"])): r["value"] for r in W.window_values(ev, rules).collect()}
    ticks = sorted({m for m, _ in sliding})
    for m in ticks[::7] + [ticks[0] - 1, ticks[-1] + 1]:
        t = W.tick_instant(F.lit(m))
        once = {(m, tuple(r["dims"])): r["value"] for r in W.window_as_of(ev, rules, t).collect()}
        assert once == {k: v for k, v in sliding.items() if k[0] == m}


def test_missing_and_unreadable_facts_read_as_zero(spark):
    rows = [("a", "payments", at(), {"region": "r", "x": "10"}), ("b", "payments", at(), {"region": "r"}),
            ("c", "payments", at(), {"region": "r", "x": "abc"}), ("d", "payments", at(), {"region": "r", "x": " 2 "})]
    expect = {"COUNT": 4.0, "SUM": 12.0, "AVERAGE": 3.0, "MIN": 0.0, "MAX": 10.0, "PERCENTAGE": 50.0}
    for fn, value in expect.items():
        got = as_of(spark, rows, function=fn, fact_field="x", operator="GREATER_OR_EQUAL", threshold=-1.0)
        assert got == {("r",): (value, 4)}, fn


def test_boolean_true_reads_as_zero(spark):
    rows = [(f"a{i}", "payments", at(), {"region": "r", "failed": "true"}) for i in range(3)]
    assert as_of(spark, rows, operator="GREATER_OR_EQUAL", threshold=0.0) == {("r",): (0.0, 3)}


def test_nan_breaches_nothing_and_inf_text_is_zero(spark):
    rows = [("a", "payments", at(), {"region": "r", "x": "1"}), ("b", "payments", at(), {"region": "r", "x": "NaN"})]
    for fn in ["SUM", "AVERAGE", "MIN", "MAX"]:
        assert as_of(spark, rows, function=fn, fact_field="x", operator="GREATER_THAN", threshold=-1e300) == {}
    got = as_of(spark, [("c", "payments", at(), {"region": "r", "x": "inf"})], function="SUM", fact_field="x",
                operator="LESS_OR_EQUAL", threshold=0.0)
    assert got == {("r",): (0.0, 1)}


def test_rounding_of_evidence(spark):
    vals = spark.createDataFrame([(20.004,), (-0.125,), (1.005,), (float("nan"),)], "v DOUBLE")
    got = [r[0] for r in vals.select(W.round_observed(F.col("v"))).collect()]
    assert got[:3] == [20.0, -0.12, 1.0]
    assert math.isnan(got[3])


def test_missing_dimension_forms_empty_group_and_label(spark):
    register_functions(spark)
    rules, _ = R.compile_window_rules([window_rule(dimensions=["region", "service"], function="COUNT",
                                                   fact_field=None, threshold=0.0)])
    ev = events(spark, [("a", "payments", at(), {"failed": "1"})])
    vals = W.window_values(ev, rules)
    alerts = W.window_alerts(vals, rules).collect()
    assert {tuple(a["dimension_values"]) for a in alerts} == {("", "")}
    assert {a["source"] for a in alerts} == {"/"}


def test_rule_health_counts_match_expanded_ticks(spark):
    register_functions(spark)
    rows = [(f"e{i}", "payments", NOW + dt.timedelta(seconds=23 * i), {"region": "r" + str(i % 3), "failed": str(i % 2)})
            for i in range(30)]
    ev = events(spark, rows)
    rules, _ = R.compile_window_rules([window_rule(window_seconds=60)])
    every = W.window_values(ev, rules, breaching_only=False).collect()
    breaching = [r for r in every if r["value"] > 20.0]
    h = W.rule_health(ev, rules).first()
    assert h["group_ticks"] == len(every) and h["breaching_group_ticks"] == len(breaching)
    assert h["groups"] == 3


def test_chunks_of_ticks_leave_results_unchanged(spark):
    register_functions(spark)
    rows = [(f"e{i}", "payments", NOW + dt.timedelta(seconds=(i * i * 37) % 9000), {"region": "r", "x": str(i % 11 - 3)})
            for i in range(150)]
    ev = events(spark, rows)
    rules, _ = R.compile_window_rules([
        window_rule(id=f"{function}-{seconds}", dimensions=[], function=function, fact_field="x", window_seconds=seconds)
        for function, seconds in [("SUM", 120), ("MIN", 45), ("COUNT", 5), ("MAX", 300)]])

    def ticks(chunk_seconds):
        spans = W.window_spans(ev, rules, chunk_seconds=chunk_seconds)
        return {(r["rule"], m): (r["value"], r["cnt"]) for r in spans.collect() for m in range(r["m"], r["next_m"])}

    whole = ticks(10**9)
    assert whole and ticks(600) == whole and ticks(10) == whole
    for rule, m in list(whole)[::97]:  # the plain definition of a window
        r, t = rules[rule], m * 10
        inside = [int(a["x"]) for _, _, at, a in rows if t - r.window_seconds <= at.timestamp() < t]
        expected = {"SUM": sum, "MIN": min, "COUNT": len, "MAX": max}[r.function](inside)
        assert whole[rule, m] == (expected, len(inside))


def test_infinite_facts_count_only_while_in_the_window(spark):
    register_functions(spark)
    facts = ["1", "Infinity", "2", "-Infinity", "3", "1e308", "1e308", "4"]
    ev = events(spark, [(f"e{i}", "payments", NOW + dt.timedelta(seconds=10 * i), {"x": x}) for i, x in enumerate(facts)])
    rules, _ = R.compile_window_rules([window_rule(dimensions=[], function="SUM", fact_field="x", window_seconds=20)])
    got = [r["value"] for r in W.window_values(ev, rules, breaching_only=False).orderBy("m").collect()]
    assert got == [1, math.inf, math.inf, -math.inf, -math.inf, 1e308, math.inf, 1e308, 4]


def test_many_groups_and_batches_give_the_same_windows(spark):
    register_functions(spark)
    rows = [(f"e{i}", "payments", NOW + dt.timedelta(seconds=7 * i), {"region": f"r{i % 5}", "x": str(i % 13)}) for i in range(400)]
    rules, _ = R.compile_window_rules([window_rule(id=f"{f}-{w}", function=f, fact_field="x", window_seconds=w, threshold=3.0)
                                       for f, w in [("SUM", 90), ("MAX", 40), ("AVERAGE", 600)]])
    found = W.window_values(events(spark, rows), rules)
    whole = sorted(found.collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert whole and sorted(found.select("*").collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_group_is_spread_over_tasks(spark):
    register_functions(spark)
    ev = events(spark, [(f"e{i}", "payments", NOW + dt.timedelta(hours=i), {}) for i in range(24 * 30)])
    rules, _ = R.compile_window_rules([window_rule(dimensions=[], function="COUNT", fact_field=None)])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        used = W.window_spans(ev, rules).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert used > 4


def test_window_rules_parse_each_payload_once(spark, capsys):
    register_functions(spark)
    rules, _ = R.compile_window_rules([window_rule(id=f"wd-{i}", dimensions=["region", "service"]) for i in range(3)])
    raw = spark.createDataFrame([("a", "payments", "host-1", at(), at(), '{"region": "r", "failed": 1}')],
                                "event_id STRING, topic STRING, source STRING, occurred_at TIMESTAMP, arrived_at TIMESTAMP, payload STRING")
    ingested, _ = build_events(raw)
    found = W.window_as_of(ingested, rules, now_col())
    capsys.readouterr()
    found.explain("formatted")
    assert capsys.readouterr().out.count("from_json(") <= 2  # the parse itself, and its mention among the step's results
    assert [(r["rule"], r["dims"], r["value"]) for r in found.orderBy("rule").collect()] == [(i, ["r", ""], 100.0) for i in range(3)]
