"""Alert resolution from operator acknowledgements, and the alert log.

An acknowledgement names a per-event alert by (detector_id, event_id), or a
window alert by (detector_id, group label, window end). It counts only when
acknowledged at or after the alert was raised; the earliest counting
acknowledgement is the resolution time. Alerts never resolve by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.operators.alerts import IDENTITY


def alert_id(kind: Column, detector_id: Column, event_id: Column, raised_at: Column, dims: Column) -> Column:
    """A stable alert id: SHA-256 of the alert's natural identity."""
    return F.sha2(F.concat_ws(
        "\u001f", kind, detector_id, F.coalesce(event_id, F.lit("")),
        F.unix_micros(raised_at).cast("string"), F.coalesce(F.to_json(dims), F.lit(""))), 256)


def with_alert_id(alerts: DataFrame) -> DataFrame:
    """``alerts`` with their id; stored ids are kept."""
    if "alert_id" in alerts.columns:
        return alerts
    return alerts.withColumn("alert_id", alert_id(F.col("alert_kind"), F.col("detector_id"), F.col("event_id"),
                                                  F.col("raised_at"), F.col("dimension_values")))


def resolutions(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """(alert identity..., alert_id, resolved_at) for every alert with a counting ack.

    Both branches are equi-joins on the naming columns, followed by a
    ``min`` per alert; acknowledgements naming no alert drop out in the join.
    """
    keyed = with_alert_id(alerts).select(*IDENTITY, "alert_id", "source")
    ev = keyed.where(F.col("alert_kind") == "event")
    win = keyed.where(F.col("alert_kind") == "window")
    ev_acks = acks.where(F.col("event_id").isNotNull()).select("detector_id", "event_id", "acked_at")
    win_acks = acks.where(F.col("event_id").isNull() & F.col("group_label").isNotNull()).select(
        "detector_id", F.col("group_label").alias("source"), F.col("window_end").alias("raised_at"), "acked_at")
    ev_res = ev.join(ev_acks, ["detector_id", "event_id"]).where(F.col("acked_at") >= F.col("raised_at"))
    win_res = win.join(win_acks, ["detector_id", "source", "raised_at"]).where(F.col("acked_at") >= F.col("raised_at"))
    cols = [*IDENTITY, "alert_id", "acked_at"]
    both = ev_res.select(*cols).unionByName(win_res.select(*cols))
    return both.groupBy(*IDENTITY, "alert_id").agg(F.min("acked_at").alias("resolved_at"))


def resolve_all(alerts: DataFrame, resolved: DataFrame, now: Column) -> DataFrame:
    """Alerts raised by ``now`` with no resolution at or before ``now``, each resolved at ``now``."""
    done = resolved.where(F.col("resolved_at") <= now).select("alert_id")
    active = with_alert_id(alerts).where(F.col("raised_at") <= now).join(done, "alert_id", "left_anti")
    return active.select(*IDENTITY, "alert_id", now.alias("resolved_at"))


def alert_log_state(log: DataFrame, resolved: DataFrame) -> DataFrame:
    """Current alert table from an append-only log of alert deliveries.

    Deliveries of one alert carry the same content, so the merge keeps one
    row per alert id (``max_by`` on the write sequence makes the choice
    deterministic). Resolutions are merged as a status update.
    """
    latest = log.groupBy("alert_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "alert_id"]),
                                                  F.col("write_seq")).alias("a")).select("alert_id", "a.*")
    res = resolved.select("alert_id", "resolved_at")
    out = latest.join(res, "alert_id", "left")
    return out.withColumn("status", F.when(F.col("resolved_at").isNotNull(), F.lit("RESOLVED"))
                          .otherwise(F.lit("ACTIVE")))
