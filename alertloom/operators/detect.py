"""Per-event detection: every event tested against every active event rule.

All rules are evaluated in one pass over the events: one projection builds
an array holding a struct for each rule that matches the row, and a second
projection explodes it. One scan serves any number of rules, and the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.model import STR_MAP
from alertloom.operators.rules import EventRule
from alertloom.session import register_functions, strict_expressions, text_or_null

RULE_FIELDS = ["detector_id", "detector_name", "severity", "condition"]


def _carried(rule: EventRule):
    if not rule.carry_fields:
        return F.create_map().cast(STR_MAP)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in rule.carry_fields]),
        F.array(*[F.try_element_at(F.col("attributes"), F.lit(k)) for k in rule.carry_fields]),
    )


def _in_force(rule: EventRule):
    """True where the rule version is in force at the event's time."""
    t = F.unix_micros(F.col("occurred_at"))
    cond = F.lit(True)
    if rule.valid_from_us is not None:
        cond = cond & (t >= F.lit(rule.valid_from_us))
    if rule.valid_to_us is not None:
        cond = cond & (t < F.lit(rule.valid_to_us))
    return cond


def _holds(condition: str):
    """True where a condition is true; false, null and an error of that event are no match."""
    return F.coalesce(text_or_null(F.expr(condition).cast("string")) == "true", F.lit(False))


def rule_matches(events: DataFrame, rules: list[EventRule]) -> DataFrame:
    """(rule, event columns, carried) for every (rule, event) pair that matches.

    A match needs the event's topic to equal the rule's topic exactly and the
    condition to be boolean true; null, false, non-boolean results and row
    errors are no match.
    """
    spark = events.sparkSession
    register_functions(spark)
    live = [r for r in rules if r.boolean]
    cols = ["event_id", "topic", "source", "occurred_at", "attributes"]
    if not live:
        return events.select(F.lit(None).cast("int").alias("rule"), *cols,
                             *[F.lit(None).cast("string").alias(c) for c in RULE_FIELDS],
                             F.lit(None).cast(STR_MAP).alias("carried")).where(F.lit(False))
    topics = sorted({r.topic for r in live})
    with strict_expressions(spark):
        hits = F.array(*[
            F.when((F.col("topic") == F.lit(r.topic)) & _in_force(r) & _holds(r.condition),
                   F.struct(F.lit(r.idx).alias("rule"), F.lit(r.id).alias("detector_id"),
                            F.lit(r.name).alias("detector_name"), F.lit(r.severity).alias("severity"),
                            F.lit(r.condition).alias("condition"), _carried(r).alias("carried")))
            for r in live
        ])
        projected = events.where(F.col("topic").isin(topics)).select(*cols, F.array_compact(hits).alias("hits"))
    # a plain explode would also evaluate every condition a second time, to leave out empty arrays
    return projected.select(*cols, F.explode_outer("hits").alias("h")).where(F.col("h").isNotNull()).select(
        "h.rule", *cols, *[f"h.{c}" for c in RULE_FIELDS], "h.carried")


def matching_sets(events: DataFrame, rules: list[EventRule]) -> DataFrame:
    """(rules, alerts): each set of rule numbers that match the same events, with the number of these events."""
    spark = events.sparkSession
    live = [r for r in rules if r.boolean]
    if not live:
        return spark.createDataFrame([], "rules ARRAY<INT>, alerts BIGINT")
    register_functions(spark)
    with strict_expressions(spark):
        hits = F.array(*[F.when((F.col("topic") == r.topic) & _holds(r.condition), F.lit(r.idx)) for r in live])
        matched = events.where(F.col("topic").isin(sorted({r.topic for r in live}))).select(F.array_compact(hits).alias("rules"))
    return matched.groupBy("rules").agg(F.count(F.lit(1)).alias("alerts"))


def event_alerts(events: DataFrame, rules: list[EventRule]) -> DataFrame:
    """ACTIVE alerts for every match, carrying the rule's chosen attributes."""
    m = rule_matches(events, rules)
    return m.select(
        "detector_id", "event_id", "detector_name", "topic", "severity", "source",
        F.col("occurred_at").alias("raised_at"),
        F.lit("ACTIVE").alias("status"),
        F.col("carried").alias("attributes"),
        "condition",
    )
