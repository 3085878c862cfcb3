"""Steps that are costly per row appear once in the plan. All rows are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from alertloom.functions.attributes import attr_number
from alertloom.functions.json_text import with_text_map
from alertloom.operators import cases as C
from alertloom.operators import detect as D
from alertloom.operators import rules as R
from alertloom.operators import windows as W
from alertloom.plans.funnel import Funnel
from alertloom.session import register_functions
from tests.builders import NOW, at, case_type, event_rule, events, window_rule
from tests.test_cases import alerts, m


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_numbers_are_looked_for_once(spark):
    rows = spark.range(2).select("id", F.concat(F.lit('{"ref":"cu_1e50","amount":1.5,"n":'), F.col("id"), F.lit("}")).alias("payload"))
    out = with_text_map(rows, "payload", "attributes")
    assert plan(out).count("RLIKE") == 1
    assert [r.attributes for r in out.orderBy("id").collect()] == [{"ref": "cu_1e50", "amount": "1.5", "n": str(k)} for k in range(2)]


def test_conditions_are_evaluated_once(spark):
    rules, _ = R.compile_event_rules(spark, [event_rule(condition="source = 'only-here'", name="x")])
    found = D.rule_matches(events(spark, [("a", "payments", at(), {}, "only-here"), ("b", "payments", at(), {})]).repartition(2), rules)
    assert plan(found.drop("condition")).count("= only-here") == 1
    assert [r.event_id for r in found.collect()] == ["a"]


def test_case_filters_are_evaluated_once(spark):
    types, _ = R.compile_case_types(spark, [case_type(filter="severity = 'only-here'")])
    claimed = C.classify(alerts(spark, [("a", "only-here", m()), ("b", "HIGH", m())]).repartition(2), types)
    assert plan(claimed).count("= only-here") == 1
    assert [r.event_id for r in claimed.collect()] == ["a"]


def test_merging_a_batch_finds_the_alerts_once(spark):
    types, _ = R.compile_case_types(spark, [case_type()])
    found = alerts(spark, [("a", "HIGH", m()), ("b", "HIGH", m(), 5), ("c", "HIGH", m("us-east")), ("d", "HIGH", m("sa-east"), 5)])
    merged = C.attach_or_open(C.fanout(C.classify(found, types)), types, F.lit(NOW) + F.expr("interval 1 minute"))
    assert "marker" not in plan(merged)
    assert {r.classifier: (r.origin, r.alert_count) for r in merged.collect()} == {
        "eu-west": ("attached", 2), "us-east": ("untouched", 1), "sa-east": ("opened", 1)}


def test_both_kinds_of_alerts_share_the_parsed_payloads(spark, small):
    assert "from_json" not in plan(Funnel(spark, small).alerts)


def longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for ``df``; the JVM compiles none above 8,000."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan generates its code only when it runs
    try:
        code = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code))


def test_window_alerts_of_many_rules_run_as_compiled_code(spark):
    kinds = zip(["COUNT", "SUM", "AVERAGE", "MIN", "MAX", "PERCENTAGE", "COUNT", "SUM"],
                ["GREATER_THAN", "GREATER_OR_EQUAL", "LESS_THAN", "LESS_OR_EQUAL"] * 2)
    rules, _ = R.compile_window_rules([window_rule(id=f"r{n:02}", function=f, operator=o) for n, (f, o) in enumerate(kinds)])
    ev = events(spark, [("a", "payments", at(), {"region": "r", "failed": "1"})])
    assert longest_method(W.window_alerts(W.window_values(ev, rules), rules)) <= 8000


def test_window_alerts_carry_their_dimensions_by_name(spark):
    dimensions = {"none": [], "one": ["region"], "twice": ["region", "host", "region"]}
    rules, _ = R.compile_window_rules([window_rule(id=k, dimensions=d) for k, d in dimensions.items()])
    ev = events(spark, [("a", "payments", at(), {"region": "r", "failed": "1"})])
    found = W.window_alerts(W.window_values(ev, rules), rules).select("detector_id", "attributes", "dimension_values")
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        "none": ({}, []), "one": ({"region": "r"}, ["r"]), "twice": ({"region": "r", "host": ""}, ["r", "", "r"])}


def test_case_types_are_asked_without_pattern_matching(spark):
    types, _ = R.compile_case_types(spark, [case_type(filter="severity = 'HIGH'")])
    claimed = C.classify(alerts(spark, [("a", "HIGH", m()), ("b", "LOW", m())]).repartition(2), types)
    assert "split(" not in plan(claimed)
    assert [(r.event_id, r.classifier) for r in claimed.collect()] == [("a", "eu-west")]


def test_numbers_are_read_with_one_pattern(spark):
    texts = {"\t 12.5\n": 12.5, "\x00-1e2": -100.0, "1d": 0.0, "1 2": 0.0, "\u00a05": 0.0, "": 0.0}
    register_functions(spark)
    read = spark.createDataFrame([({"n": t},) for t in texts], "attributes map<string, string>").repartition(2).select(
        F.col("attributes")["n"], attr_number("attributes", "n"))
    assert "regexp_replace" not in plan(read)
    assert {r[0]: r[1] for r in read.collect()} == texts
