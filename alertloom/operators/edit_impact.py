"""What each edit of a rule changes, backtested over the whole history.

An edited rule has a state before its first edit and one after each edit. All
states are tested together, in one pass over the events and one over the
window aggregates. What is counted is not alerts per state but alerts per set
of states that raise them; there are few such sets, and they tell for any two
states which alerts both raise and which only one does.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.model import TICK_SECONDS
from alertloom.operators import detect as D
from alertloom.operators import rules as R
from alertloom.operators import versions as V
from alertloom.operators import windows as W

COUNTS = ["alerts_before", "alerts_after", "gained", "lost"]


def _states(rows: list[dict], edits: list[dict], kind: str, first: int) -> tuple[dict[int, dict], list[tuple]]:
    """Rule rows by state number from ``first`` on, and one step per edit.

    A step is (edit_id, rule_kind, rule_id, changed_us, state before, state after).
    """
    states, steps = {}, []
    by_rule = V.edits_by_rule(edits, kind)
    for row in rows:
        for k, edit in enumerate(by_rule.get(row["id"], [])):
            if k == 0:
                states[first + len(states)] = row
            last = first + len(states) - 1
            states[last + 1] = V.edited(states[last], edit, kind)
            steps.append((edit["edit_id"], kind, row["id"], edit["changed_us"], last, last + 1))
    return states, steps


def _window_sets(events: DataFrame, states: dict[int, dict], tick: int) -> DataFrame:
    """(rules, alerts) as ``detect.matching_sets`` gives them, for states of window rules."""
    base = V.base_window_rules(list({row["id"]: row for row in states.values()}.values()))
    rules = {r.id: r for r in base}
    live = [(n, rules[row["id"]], float(row["threshold"])) for n, row in states.items()
            if row["id"] in rules and row["active"] and V.usable(row["threshold"])]
    if not live:
        return events.sparkSession.createDataFrame([], "rules ARRAY<INT>, alerts BIGINT")
    raised = F.array(*[F.when((F.col("rule") == r.idx) & W.breaches(F.col("value"), r.operator, F.lit(threshold)), F.lit(n))
                       for n, r, threshold in live])
    return W.window_spans(events, base, tick).groupBy(F.array_compact(raised).alias("rules")).agg(
        F.sum(F.col("next_m") - F.col("m")).alias("alerts"))


def edit_impact(events: DataFrame, event_rules: list[dict], window_rules: list[dict], edits: list[dict],
                tick: int = TICK_SECONDS) -> DataFrame:
    """One row per edit of a known event or window rule, with the alerts before and after it, gained and lost.

    Both states run over all events as if each had always held. A state that
    is inactive or cannot run raises nothing.
    """
    spark = events.sparkSession
    of_events, event_steps = _states(event_rules, edits, "event", 0)
    of_windows, window_steps = _states(window_rules, edits, "window", len(of_events))
    steps = spark.createDataFrame(
        event_steps + window_steps,
        "edit_id BIGINT, rule_kind STRING, rule_id STRING, changed_us BIGINT, before INT, after INT")
    compiled = [replace(r, idx=n) for n, row in of_events.items() for r in R.compile_event_rules(spark, [row])[0]]
    sets = D.matching_sets(events, compiled).unionByName(_window_sets(events, of_windows, tick))
    # one row per state and set; both sides have a few rows for each edit
    raised = sets.select(F.explode("rules").alias("state"), "rules", "alerts")
    touched = steps.select("edit_id", "before", "after", F.explode(F.array("before", "after")).alias("state"))
    was, now = (F.array_contains("rules", F.col(c)) for c in ("before", "after"))
    first = F.col("state") == F.when(was, F.col("before")).otherwise(F.col("after"))  # a set with both states counts once
    counts = touched.join(raised, "state").where(first).groupBy("edit_id").agg(*[
        F.sum(F.when(which, F.col("alerts")).otherwise(0)).alias(name)
        for name, which in zip(COUNTS, (was, now, now & ~was, was & ~now))])
    return steps.join(counts, "edit_id", "left").fillna(0, COUNTS).select(
        "edit_id", "rule_kind", "rule_id", F.timestamp_micros("changed_us").alias("changed_at"), *COUNTS)
