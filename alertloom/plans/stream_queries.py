"""Streaming jobs as queries: run the stream over all input available now, read its output.

Each function starts the job with an ``availableNow`` trigger, waits for it
to drain the input and returns the table it wrote. Given the same output
folder, a second call resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertloom.operators import windows as W
from alertloom.session import work_path
from alertloom.streaming import detection as SD

EVENT_ALERT_COLUMNS = ["detector_id", "event_id", "detector_name", "topic", "severity", "source", "raised_at",
                       "status", "attributes", "condition"]


def stream_event_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-event alerts from telemetry read as a stream."""
    out_dir = out_dir or work_path(spark, "stream-event-alerts")
    SD.run_event_alert_stream(spark, root, out_dir)
    return spark.read.parquet(f"{out_dir}/alerts").select(*EVENT_ALERT_COLUMNS)


def stream_window_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Final window alerts from telemetry read as a stream, flushed at the end of input."""
    out_dir = out_dir or work_path(spark, "stream-window-alerts")
    SD.run_window_alert_stream(spark, root, out_dir)
    SD.flush_windows(spark, root, out_dir)
    return spark.read.parquet(f"{out_dir}/alerts").select(*W.WINDOW_ALERT_COLUMNS)


def stream_rule_reload(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alerts from a telemetry stream whose rules and edits are re-read every micro-batch."""
    out_dir = out_dir or work_path(spark, "stream-rule-reload")
    SD.run_rule_reload_stream(spark, root, out_dir)
    SD.flush_rule_reload(spark, root, out_dir)
    return spark.read.parquet(f"{out_dir}/alerts").select(*SD.REPLAY_COLUMNS)


CASE_COLUMNS = ["case_type_id", "classifier", "opened_at", "case_type_name", "priority", "status", "last_alert_at",
                "closed_at", "closed_reason", "alert_count", "detector_names"]


def stream_cases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cases maintained from streamed alerts, acknowledgements and closures.

    The detection jobs fill the alert log first; the correlation job then
    reads that log, the acknowledgements and the closures as streams. Window
    alerts reach it as changes, so that a late event can take alerts back.
    """
    from alertloom.streaming import cases as SC
    out_dir = out_dir or work_path(spark, "stream-cases")
    ev_dir, win_dir, case_dir = f"{out_dir}/event-detection", f"{out_dir}/window-detection", f"{out_dir}/cases"
    SD.run_event_alert_stream(spark, root, ev_dir)
    SD.run_window_alert_stream(spark, root, win_dir, lateness_seconds=None)
    SD.write_alert_changes(spark, root, win_dir)
    SC.run_case_stream(spark, root, {"event": f"{ev_dir}/alerts", "window": f"{win_dir}/changes"}, case_dir)
    return SC.current_cases(spark, case_dir).select(*CASE_COLUMNS)
