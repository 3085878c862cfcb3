"""Named queries over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the input
Parquet tables, and returns a DataFrame. They are the reporting surface of
the library: the same building blocks as the jobs, projected to the
columns a consumer reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.attributes import attr_has, attr_number, attr_text
from alertloom.operators import alerts as A
from alertloom.operators import cases as C
from alertloom.operators import edit_impact as EI
from alertloom.operators import events as E
from alertloom.operators import versions as V
from alertloom.operators import windows as W
from alertloom.operators.rules import compile_event_rules
from alertloom.operators.detect import rule_matches
from alertloom.plans.funnel import EditedFunnel, Funnel, job_funnel, stored_events
from alertloom.session import work_path

UTC = dt.timezone.utc


def ts(text: str) -> F.Column:
    """A TIMESTAMP literal from ISO-8601 UTC text."""
    return F.lit(dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)).cast("timestamp")


# ---- events -----------------------------------------------------------------

def ingest_telemetry(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid, deduplicated events with attributes as a text map.

    The job writes the event table partitioned by topic and event date and
    the quarantine of invalid rows; partitions are overwritten dynamically,
    so a rerun over the same input leaves the table unchanged.
    """
    return Funnel(spark, root, out_dir=out_dir or work_path(spark, "ingest"), event_layout=True).events


def scan_time_range(spark: SparkSession, root: str, topic: str = "payments",
                    start: str = "2026-02-10T00:00:00Z", end: str = "2026-02-11T00:00:00Z",
                    stored: str | None = None) -> DataFrame:
    """Events of one topic with ``start <= occurred_at < end``.

    ``stored`` names the folder that ``ingest_telemetry`` wrote. Then only
    its files of that topic and those days are read, and no raw telemetry.
    """
    events = stored_events(spark, stored) if stored else Funnel(spark, root).events
    return E.scan_time_range(events, topic, ts(start), ts(end))


def topic_gate(spark: SparkSession, root: str) -> DataFrame:
    """Events whose topic some active event or window rule reads."""
    f = Funnel(spark, root)
    topics = E.required_topics(f.event_rule_rows, f.window_rule_rows)
    return E.topic_gate(f.events, topics).select("event_id", "topic", "occurred_at")


def attr_number_query(spark: SparkSession, root: str, key: str = "duration_ms") -> DataFrame:
    """Every event's attribute ``key`` read as a number."""
    return Funnel(spark, root).events.select("event_id", attr_number("attributes", key).alias("value"))


def attr_text_query(spark: SparkSession, root: str, key: str = "region") -> DataFrame:
    """Every event's attribute ``key`` read as text."""
    return Funnel(spark, root).events.select("event_id", attr_text("attributes", key).alias("value"))


def attr_has_query(spark: SparkSession, root: str, key: str = "failed") -> DataFrame:
    """Whether every event carries attribute ``key``."""
    return Funnel(spark, root).events.select("event_id", attr_has("attributes", key).alias("present"))


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid events per exact topic text."""
    return E.topic_counts(Funnel(spark, root).events)


def retain_last_n(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """The last ``n`` arrivals per topic."""
    return E.retain_last_n(Funnel(spark, root).events, n).select("event_id", "topic", "arrived_at")


# ---- per-event detection ----------------------------------------------------

def detect_events(spark: SparkSession, root: str, rule_id: str = "ed-slow-payment") -> DataFrame:
    """Events one event rule matches, whatever its active flag."""
    f = Funnel(spark, root)
    rows = [r for r in f.event_rule_rows if r["id"] == rule_id]
    rules, _ = compile_event_rules(spark, rows, only_active=False)
    return rule_matches(f.events, rules).select("event_id", "occurred_at")


def event_alerts(spark: SparkSession, root: str) -> DataFrame:
    """ACTIVE alerts for every match of an active event rule."""
    return Funnel(spark, root).event_alerts


def detector_fanout(spark: SparkSession, root: str) -> DataFrame:
    """(rule, event) pairs where an active event rule matches the event."""
    f = Funnel(spark, root)
    return f.event_alerts.select("detector_id", "event_id", "topic")


def all_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Event and window alerts of all active rules."""
    return Funnel(spark, root).alerts.select(
        "alert_kind", "detector_id", "event_id", "raised_at", "dimension_values", "detector_name",
        "topic", "severity", "source", "attributes", "observed", "sample_size")


def lookup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Event alerts named by acknowledgements; unknown ids give nothing."""
    f = Funnel(spark, root)
    found = A.lookup_event_alerts(f.event_alerts, f.table("alert_acks"))
    return found.select("detector_id", "event_id", "severity", "source", "raised_at")


def alert_attribute(spark: SparkSession, root: str, key: str = "region") -> DataFrame:
    """Each alert's attribute ``key`` as text."""
    return A.alert_attribute(Funnel(spark, root).alerts, key)


# ---- windows ----------------------------------------------------------------

def window_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Window alerts with evidence for every active window rule at every tick."""
    return Funnel(spark, root).window_alerts.select(*W.WINDOW_ALERT_COLUMNS)


def window_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Breaching groups at every tick with the unrounded aggregate."""
    return Funnel(spark, root).window_alerts.select("detector_id", "raised_at", "dimension_values", "value",
                                                    "sample_size")


def _threshold(spark: SparkSession, root: str, operator: str) -> DataFrame:
    f = Funnel(spark, root)
    rules = W.renumbered(r for r in f.window_rules if r.operator == operator)
    return W.window_alerts(W.window_values(f.events, rules, f.tick), rules, f.tick).select(
        "detector_id", "raised_at", "dimension_values", "value")


def threshold_gt(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of GREATER_THAN rules."""
    return _threshold(spark, root, "GREATER_THAN")


def threshold_ge(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of GREATER_OR_EQUAL rules."""
    return _threshold(spark, root, "GREATER_OR_EQUAL")


def threshold_lt(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of LESS_THAN rules."""
    return _threshold(spark, root, "LESS_THAN")


def threshold_le(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of LESS_OR_EQUAL rules."""
    return _threshold(spark, root, "LESS_OR_EQUAL")


def window_as_of(spark: SparkSession, root: str, now: str = "2026-02-15T12:00:00Z") -> DataFrame:
    """Every active window rule evaluated once, at ``now``."""
    f = Funnel(spark, root)
    at = ts(now)
    vals = W.window_as_of(f.events, f.window_rules, at)
    meta = F.broadcast(W.rule_table(spark, f.window_rules))
    return vals.join(meta, "rule").select(
        "detector_id",
        F.col("dims").alias("dimension_values"),
        W.source_label(F.col("dims"), F.col("topic")).alias("source"),
        W.round_observed(F.col("value")).alias("observed"),
        "sample_size",
        (at - F.make_dt_interval(secs=F.col("window_seconds"))).alias("window_from"),
        at.alias("window_to"),
    )


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Window breaches counting, at each tick, only events already arrived."""
    f = Funnel(spark, root)
    vals = W.late_window_values(f.events, f.window_rules, f.tick)
    meta = F.broadcast(W.rule_table(spark, f.window_rules).select("rule", "detector_id"))
    return vals.join(meta, "rule").select(
        "detector_id", W.tick_instant(F.col("m"), f.tick).alias("raised_at"),
        F.col("dims").alias("dimension_values"), "value", "sample_size")


def round_observed(spark: SparkSession, root: str) -> DataFrame:
    """Window breaches with their rounded evidence value."""
    return Funnel(spark, root).window_alerts.select("detector_id", "raised_at", "dimension_values", "observed")


def source_label(spark: SparkSession, root: str) -> DataFrame:
    """Window breaches with their group label."""
    return Funnel(spark, root).window_alerts.select("detector_id", "raised_at", "dimension_values", "source")


def window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Window breaches with window start and end, also as ISO-8601 UTC text."""
    from alertloom.functions.evidence import utc_iso
    return Funnel(spark, root).window_alerts.select(
        "detector_id", "raised_at", "dimension_values", "window_from", "window_to",
        utc_iso(F.col("window_from")).alias("from_text"), utc_iso(F.col("window_to")).alias("to_text"))


# ---- grouped aggregates -----------------------------------------------------

def group_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Payments events per (region, service) text."""
    return E.group_by_dimensions(Funnel(spark, root).events, "payments", ["region", "service"])


def group_whole_window(spark: SparkSession, root: str) -> DataFrame:
    """Orders events per epoch-aligned hour; empty hours absent."""
    return E.hourly(Funnel(spark, root).events, "orders", [], "COUNT", None).select(
        "window_from", F.col("sample_size").alias("events"))


def _hourly(spark: SparkSession, root: str, function: str, fact: str | None) -> DataFrame:
    return E.hourly(Funnel(spark, root).events, "payments", ["region", "service"], function, fact).select(
        "window_from", "region", "service", "value")


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Payments rows per hour and (region, service)."""
    return _hourly(spark, root, "COUNT", None)


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of amount per hour and (region, service)."""
    return _hourly(spark, root, "SUM", "amount")


def agg_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration per hour and (region, service), missing facts as 0."""
    return _hourly(spark, root, "AVERAGE", "duration_ms")


def agg_min(spark: SparkSession, root: str) -> DataFrame:
    """Least amount per hour and (region, service); NaN wins."""
    return _hourly(spark, root, "MIN", "amount")


def agg_max(spark: SparkSession, root: str) -> DataFrame:
    """Greatest duration per hour and (region, service); NaN wins."""
    return _hourly(spark, root, "MAX", "duration_ms")


def agg_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Share of failed rows per hour and (region, service)."""
    return _hourly(spark, root, "PERCENTAGE", "failed")


# ---- cases ------------------------------------------------------------------

def case_filter(spark: SparkSession, root: str) -> DataFrame:
    """(case type, alert) pairs where the case type's filter claims the alert."""
    return Funnel(spark, root).classified.select("case_type_id", *A.IDENTITY)


def case_classify(spark: SparkSession, root: str) -> DataFrame:
    """Classifier text of every claimed alert."""
    return Funnel(spark, root).classified.select("case_type_id", *A.IDENTITY, "classifier")


def unclassified_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Claimed alerts with a null or blank classifier."""
    return C.unclassified(Funnel(spark, root).classified).select("case_type_id", *A.IDENTITY, "classifier")


def case_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Claimed alerts with their case key."""
    return Funnel(spark, root).members.select("case_type_id", "classifier", *A.IDENTITY)


def case_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One open case per (case type, classifier) over all claimed alerts."""
    return Funnel(spark, root).cases.select(
        "case_type_id", "classifier", "case_type_name", "priority", "opened_at", "last_alert_at",
        "alert_count", "detector_names")


def rule_driven_funnel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: events to alerts to open cases under all active rules.

    Writes, under ``out_dir``: the event table and its quarantine, the
    alert table, the case membership (one row per case key and alert), the
    case table, the rule error report and the unclassified alerts; returns
    the case table.
    """
    f = Funnel(spark, root, out_dir=out_dir or work_path(spark, "funnel"))
    f._written(f.rule_errors, "rule_errors")
    f._written(C.unclassified(f.classified).select("case_type_id", *A.IDENTITY, "classifier"), "unclassified")
    f._written(f.members.select("case_type_id", "classifier", "alert_id"), "membership")
    return f._written(f.cases.select(
        "case_type_id", "classifier", "case_type_name", "priority", "status", "opened_at", "last_alert_at",
        "alert_count", "detector_names"), "cases")


def attach_or_open(spark: SparkSession, root: str, cut: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Merge alerts raised from ``cut`` on into the open cases built before it."""
    f = Funnel(spark, root)
    return C.attach_or_open(f.members, f.case_types, ts(cut)).select(
        "case_type_id", "classifier", "opened_at", "last_alert_at", "alert_count", "origin")



# ---- rule isolation ---------------------------------------------------------

def rule_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Every rule expression that cannot run, whether or not the rule is active.

    Event conditions are analysed over event columns, case filters and
    classifiers over alert columns and action inputs over case columns;
    window rules need a known function and operator and a usable
    threshold. The other rules keep running whatever this reports.
    """
    from alertloom.operators import actions as X
    from alertloom.operators import rules as R
    from alertloom.sources.tables import rule_rows
    f = Funnel(spark, root)
    _, ev_err = R.compile_event_rules(spark, f.event_rule_rows, only_active=False)
    _, win_err = R.compile_window_rules(f.window_rule_rows, only_active=False)
    _, ct_err = R.compile_case_types(spark, f.case_type_rows)
    actions = X.compile_actions(spark, rule_rows(f.table("action_defs")))
    return R.errors_frame(spark, ev_err + win_err + ct_err + X.input_errors(actions))


# ---- replay under rule history -------------------------------------------

AS_OF_COLUMNS = ["alert_kind", "detector_id", "event_id", "raised_at", "dimension_values", "source", "severity",
                 "observed", "threshold"]


def rules_as_of(spark: SparkSession, root: str) -> DataFrame:
    """History replayed under the rule versions in force at each moment."""
    return EditedFunnel(spark, root).alerts.select(*AS_OF_COLUMNS)


def rule_edit_impact(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that each edit of a rule adds and removes, had the rule always been as before or after it."""
    f = job_funnel(spark, root, "edit-impact")
    return EI.edit_impact(f.events, f.event_rule_rows, f.window_rule_rows, V.edit_rows(f.table("rule_edits")), f.tick)


# ---- ingest quality ---------------------------------------------------------

def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected by telemetry ingest, per reason and topic.

    Each row counts the rejected rows and distinct event ids with their
    first and last arrival, so producers of bad payloads can be found.
    """
    return Funnel(spark, root).quarantine.groupBy("reason", "topic").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("event_ids"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))


def window_rule_health(spark: SparkSession, root: str) -> DataFrame:
    """Per active window rule: groups, evaluated group-ticks and the share that breached.

    Helps tune thresholds: a rule breaching at most ticks is noise, one
    never breaching may be set too high.
    """
    f = Funnel(spark, root)
    return W.rule_health(f.events, f.window_rules, f.tick)


# ---- outages ----------------------------------------------------------------
