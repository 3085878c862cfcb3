"""The alert table: per-event and window alerts in one shape.

An alert is identified by (alert_kind, detector_id, event_id, raised_at,
dimension_values): event alerts by rule and event, window alerts by rule,
tick and group. Both kinds are unioned without deduplication across kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.functions.attributes import attr_text

IDENTITY = ["alert_kind", "detector_id", "event_id", "raised_at", "dimension_values"]

ALERT_COLUMNS = IDENTITY + [
    "detector_name", "topic", "severity", "source", "status", "attributes", "observed", "sample_size",
    "threshold", "value",
]


def from_event_alerts(ea: DataFrame, *more: str) -> DataFrame:
    """Event alerts in the shared shape, with ``more`` of their columns."""
    return ea.select(
        F.lit("event").alias("alert_kind"), "detector_id", "event_id", "raised_at",
        F.lit(None).cast("array<string>").alias("dimension_values"),
        "detector_name", "topic", "severity", "source", "status", "attributes",
        F.lit(None).cast("double").alias("observed"), F.lit(None).cast("long").alias("sample_size"),
        F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("double").alias("value"), *more,
    )


def from_window_alerts(wa: DataFrame, *more: str) -> DataFrame:
    """Window alerts in the shared shape, with ``more`` of their columns."""
    value = F.col("value") if "value" in wa.columns else F.lit(None).cast("double").alias("value")
    return wa.select(
        F.lit("window").alias("alert_kind"), "detector_id", F.lit(None).cast("string").alias("event_id"),
        "raised_at", "dimension_values", "detector_name", "topic", "severity", "source",
        F.lit("ACTIVE").alias("status"), "attributes", "observed", "sample_size", "threshold", value, *more,
    )


def union_alerts(event_alerts: DataFrame, window_alerts: DataFrame) -> DataFrame:
    """All alerts of both kinds, as one frame with ``ALERT_COLUMNS``."""
    return from_event_alerts(event_alerts).unionByName(from_window_alerts(window_alerts))


def alert_attribute(alerts: DataFrame, key: str) -> DataFrame:
    """Each alert's attribute ``key`` as text; missing or null gives ''."""
    return alerts.select(*IDENTITY, attr_text("attributes", key).alias("value"))


def lookup_event_alerts(event_alerts: DataFrame, ids: DataFrame) -> DataFrame:
    """Event alerts named by (detector_id, event_id) pairs; unknown pairs give nothing.

    The id table is reduced to distinct pairs, then used as a semi-join, so
    repeated requests return one row and no alert columns are duplicated.
    """
    wanted = ids.select("detector_id", "event_id").where(F.col("event_id").isNotNull()).distinct()
    return event_alerts.join(wanted, ["detector_id", "event_id"], "left_semi")
