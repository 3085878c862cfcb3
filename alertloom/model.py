"""Shared vocabulary: enums, defaults and table schemas."""

from __future__ import annotations

import enum

from pyspark.sql import types as T

# Window rules are evaluated at every multiple of this many seconds since the epoch.
TICK_SECONDS = 10
# Open cases are swept for auto-close at every multiple of this many seconds.
SWEEP_SECONDS = 10
# Statuses that count as success when an action definition lists none.
DEFAULT_SUCCESS_STATUSES = (200, 201, 202, 204)


class WindowFunction(str, enum.Enum):
    COUNT = "COUNT"
    SUM = "SUM"
    AVERAGE = "AVERAGE"
    MIN = "MIN"
    MAX = "MAX"
    PERCENTAGE = "PERCENTAGE"


class Operator(str, enum.Enum):
    GREATER_THAN = "GREATER_THAN"
    GREATER_OR_EQUAL = "GREATER_OR_EQUAL"
    LESS_THAN = "LESS_THAN"
    LESS_OR_EQUAL = "LESS_OR_EQUAL"


# Comparison symbol shown in window-alert evidence, per operator.
COMPARISON_SYMBOL = {
    Operator.GREATER_THAN: ">",
    Operator.GREATER_OR_EQUAL: ">=",
    Operator.LESS_THAN: "<",
    Operator.LESS_OR_EQUAL: "<=",
}


class ClosePolicy(str, enum.Enum):
    COUNT = "COUNT"
    DURATION = "DURATION"
    BOTH = "BOTH"
    ANY = "ANY"
    DISABLED = "DISABLED"


STR_MAP = T.MapType(T.StringType(), T.StringType())

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("attributes", STR_MAP),
])

EVENT_RULES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("carry_fields", T.ArrayType(T.StringType())),
    T.StructField("active", T.BooleanType()),
])

WINDOW_RULES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("function", T.StringType()),
    T.StructField("fact_field", T.StringType()),
    T.StructField("dimensions", T.ArrayType(T.StringType())),
    T.StructField("operator", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("window_seconds", T.LongType()),
    T.StructField("severity", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

CASE_TYPES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("auto_close_policy", T.StringType()),
    T.StructField("auto_close_count", T.IntegerType()),
    T.StructField("auto_close_after_seconds", T.LongType()),
])

RULE_EDITS_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("expression", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("priority", T.StringType()),
    T.StructField("auto_close_policy", T.StringType()),
])

ALERT_ACKS_SCHEMA = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("detector_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("group_label", T.StringType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("acked_at", T.TimestampType()),
    T.StructField("acked_by", T.StringType()),
    T.StructField("note", T.StringType()),
])

CASE_CLOSURES_SCHEMA = T.StructType([
    T.StructField("closure_id", T.LongType()),
    T.StructField("case_type_id", T.StringType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("requested_by", T.StringType()),
])

ACTION_DEFS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("headers", STR_MAP),
    T.StructField("inputs", STR_MAP),
    T.StructField("body", T.StringType()),
    T.StructField("outputs", STR_MAP),
    T.StructField("success_statuses", T.ArrayType(T.IntegerType())),
])

ACTION_REPLIES_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("action_id", T.StringType()),
    T.StructField("case_type_id", T.StringType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "event_rules": EVENT_RULES_SCHEMA,
    "window_rules": WINDOW_RULES_SCHEMA,
    "case_types": CASE_TYPES_SCHEMA,
    "rule_edits": RULE_EDITS_SCHEMA,
    "alert_acks": ALERT_ACKS_SCHEMA,
    "case_closures": CASE_CLOSURES_SCHEMA,
    "action_defs": ACTION_DEFS_SCHEMA,
    "action_replies": ACTION_REPLIES_SCHEMA,
}
