"""Rule history: each edit applies from its change time on, and only to later events and ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.operators import detect as D
from alertloom.operators import rules as R
from alertloom.operators import versions as V
from alertloom.operators import windows as W
from alertloom.session import register_functions
from tests.builders import NOW, event_rule, events, window_rule


def us(t: dt.datetime) -> int:
    return int(t.timestamp() * 1_000_000)


def edit(edit_id, kind, rule_id, minutes, **changes):
    row = dict(edit_id=edit_id, rule_kind=kind, rule_id=rule_id, changed_us=us(NOW + dt.timedelta(minutes=minutes)),
               active=None, expression=None, threshold=None, priority=None, auto_close_policy=None)
    row.update(changes)
    return row


def test_versions_merge_repeats_and_ignore_unknown_rules():
    edits = [edit(1, "event", "ed-test", 10, active=False), edit(2, "event", "ed-test", 11, active=False),
             edit(3, "event", "ed-test", 20, expression="true"), edit(4, "event", "nobody", 5, active=True)]
    vs = V.versions([event_rule()], edits, "event")
    assert [(v.row["active"], v.row["condition"][:4]) for v in vs] == [(True, "attr"), (False, "attr"),
                                                                      (False, "true")]
    assert vs[0].valid_to_us == vs[1].valid_from_us == us(NOW + dt.timedelta(minutes=10))


def test_condition_edit_applies_to_later_events_only(spark):
    register_functions(spark)
    edits = [edit(1, "event", "ed-test", 10, expression="attr_number(attributes, 'duration_ms') > 100")]
    rules, errors = V.compile_event_versions(spark, V.versions([event_rule()], edits, "event"))
    assert not errors
    rows = [("early", "payments", NOW + dt.timedelta(minutes=5), {"duration_ms": "500"}),
            ("late", "payments", NOW + dt.timedelta(minutes=15), {"duration_ms": "500"}),
            ("slow", "payments", NOW + dt.timedelta(minutes=1), {"duration_ms": "5000"})]
    got = {r["event_id"] for r in D.rule_matches(events(spark, rows), rules).collect()}
    assert got == {"late", "slow"}


def test_threshold_edit_applies_from_its_tick(spark):
    register_functions(spark)
    base, _ = R.compile_window_rules([window_rule(function="COUNT", fact_field=None, dimensions=[],
                                                  operator="GREATER_OR_EQUAL", threshold=1.0)], only_active=False)
    edits = [edit(1, "window", "wd-test", 2, threshold=5.0)]
    frame = V.window_version_frame(spark, base, V.versions([window_rule(function="COUNT", fact_field=None,
                                                                        dimensions=[], operator="GREATER_OR_EQUAL",
                                                                        threshold=1.0)], edits, "window"), 10)
    ev = events(spark, [("a", "payments", NOW, {})])
    vals = W.versioned_window_values(ev, base, frame).select(
        (F.col("m") * 10 - F.lit(us(NOW) // 1_000_000)).alias("after"), "threshold").collect()
    # the one event counts for 30 ticks; from 2 minutes on the threshold of 5 is not met
    assert sorted(r["after"] for r in vals) == list(range(10, 120, 10))
    assert {r["threshold"] for r in vals} == {1.0}
