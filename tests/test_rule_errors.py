"""A broken rule, or a rule that fails on one row, leaves all others as they are."""

from __future__ import annotations

from alertloom.operators import cases as C
from alertloom.operators import detect as D
from alertloom.operators import rules as R
from tests.builders import at, case_type, event_rule, events


def matched(spark, conditions: dict[str, str], attributes: list[dict]) -> dict[str, list[str]]:
    rules, _ = R.compile_event_rules(spark, [event_rule(id=k, condition=c) for k, c in conditions.items()])
    rows = events(spark, [(f"e{n}", "payments", at(n), a) for n, a in enumerate(attributes)])
    found = {k: [] for k in conditions}
    for row in D.event_alerts(rows, rules).orderBy("event_id").collect():
        found[row["detector_id"]].append(row["event_id"])
    return found


def test_error_of_one_event_is_no_match_for_it_alone(spark):
    size = "attr_number(attributes, 'size')"
    found = matched(spark, {
        "inside": f"1 / {size} > 0 or {size} = 0", "array": f"element_at(array(7, 8), cast({size} as int)) = 8",
        "pattern": "source rlike attr_text(attributes, 'like')", "good": f"{size} >= 0",
    }, [{"size": "0", "like": "["}, {"size": "2", "like": "host"}])
    assert found == {"inside": ["e1"], "array": ["e1"], "pattern": ["e1"], "good": ["e0", "e1"]}


def test_rules_that_cannot_run_are_reported_and_the_others_run(spark):
    broken = {"aggregate": "count(1) > 0", "list": "explode(array(true))", "pattern": "source rlike '['", "column": "nowhere = 1"}
    rows = [event_rule(id=k, condition=c) for k, c in broken.items()] + [event_rule(id="good", condition="true")]
    rules, errors = R.compile_event_rules(spark, rows)
    assert [r.id for r in rules] == ["good"]
    assert {e.rule_id for e in errors} == set(broken)
    assert matched(spark, broken | {"good": "true"}, [{}]) == dict.fromkeys(broken, []) | {"good": ["e0"]}


def test_case_type_with_a_broken_classifier_still_claims(spark):
    types, errors = R.compile_case_types(spark, [case_type(filter="severity = 'HIGH'", classifier="nowhere")])
    assert [(e.rule_id, e.field) for e in errors] == [("ct-test", "classifier")]
    alerts = spark.createDataFrame([("HIGH",), ("LOW",)], "severity string")
    assert [(r["case_type_id"], r["classifier"]) for r in C.classify(alerts, types).collect()] == [("ct-test", None)]
