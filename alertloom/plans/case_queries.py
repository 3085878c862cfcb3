"""Named queries over resolutions, the case lifecycle and operator reports.

Each function takes ``(spark, root)``, where ``root`` holds the input
Parquet tables, and returns a DataFrame. Reports also take ``stored``, the
folder in which an earlier job over the same tables left its results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.operators import case_views as CV
from alertloom.operators import lifecycle as LC
from alertloom.operators import reports as RP
from alertloom.operators import resolution as RS
from alertloom.operators.alerts import IDENTITY
from alertloom.plans.funnel import EditedFunnel, Funnel, job_funnel
from alertloom.plans.queries import ts

KEY = ["case_type_id", "classifier"]


# ---- resolution -------------------------------------------------------------

def resolve_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Resolution time of every alert with a counting acknowledgement."""
    return Funnel(spark, root).resolved.select(*IDENTITY, "resolved_at")


def resolve_all(spark: SparkSession, root: str, now: str = "2026-02-20T00:00:00Z") -> DataFrame:
    """Resolve every alert still active at ``now``; report how many were resolved.

    The new resolutions are appended to the resolution log of the job.
    """
    f = job_funnel(spark, root, "resolve-all")
    RS.resolve_all(f.alerts, f.resolved, ts(now)).write.mode("append").parquet(f"{f.out_dir}/resolutions")
    appended = spark.read.parquet(f"{f.out_dir}/resolutions").where(F.col("resolved_at") == ts(now))
    return appended.agg(F.count(F.lit(1)).alias("resolved_count"))


def alert_log(spark: SparkSession, root: str, f: Funnel | None = None) -> DataFrame:
    """Current state of every alert: one row per identity with its status.

    Alert batches are appended to a log; the current-state table is the log
    merged by alert id, with acknowledgements merged in as status updates.
    Merging the same batch again gives the same table.
    """
    f = f or job_funnel(spark, root, "alert-log")
    log_path = f"{f.out_dir}/alert_log"
    batch = f.keyed_alerts.select("alert_id", *IDENTITY, "source", "severity").withColumn("write_seq", F.lit(0))
    batch.write.mode("append").parquet(log_path)
    state = RS.alert_log_state(spark.read.parquet(log_path), f.resolved)
    state = f._written(state.select("alert_id", "alert_kind", "detector_id", "event_id", "raised_at",
                                    "dimension_values", "source", "severity", "status", "resolved_at"), "alert_state")
    return state.select("alert_kind", "detector_id", "event_id", "raised_at", "dimension_values", "source",
                        "severity", "status", "resolved_at")


def alert_feed(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """All alerts by raise time with their status, numbered for an operator feed."""
    state = alert_log(spark, root, job_funnel(spark, root, "alert-log", stored=stored))
    order = [F.col("raised_at").asc(), F.col("alert_kind").asc(), F.col("detector_id").asc(),
             F.col("event_id").asc_nulls_first(), F.col("source").asc_nulls_first(),
             F.to_json("dimension_values").asc_nulls_first()]
    return RP.positions(state, order).select(
        "position", "alert_kind", "detector_id", "event_id", "raised_at", "dimension_values", "severity", "source",
        "status")


# ---- gate, sweep and closes ---------------------------------------------------

def _cases_with_gate(f: Funnel, now):
    gates = LC.gate(f.keyed_members, f.resolved, now)
    return f.cases.join(gates, KEY, "left")


def all_resolved_gate(spark: SparkSession, root: str, as_of: str = "2026-03-01T00:00:00Z", stored: str | None = None) -> DataFrame:
    """Whether every member alert of each case is resolved by ``as_of``."""
    f = job_funnel(spark, root, "all_resolved_gate", stored=stored)
    return _cases_with_gate(f, ts(as_of)).select(*KEY, F.coalesce("all_resolved", F.lit(False)).alias("all_resolved"))


def _sweep(spark: SparkSession, root: str, now: str, stored: str | None = None) -> DataFrame:
    f = job_funnel(spark, root, "sweep", stored=stored)
    at = ts(now)
    gates = LC.gate(f.keyed_members, f.resolved, at)
    return LC.sweep(f.cases, gates, f.case_types, at)


def sweep_cases(spark: SparkSession, root: str, now: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Cases one auto-close pass at ``now`` closes, with time and reason.

    The job writes the case table after the pass: closed cases get status
    CLOSED, ``closed_at`` and ``closed_reason``; the others stay OPEN.
    """
    f = job_funnel(spark, root, "sweep")
    at = ts(now)
    swept = LC.sweep(f.cases, LC.gate(f.keyed_members, f.resolved, at), f.case_types, at)
    updated = swept.select(
        *KEY, "case_type_name", "priority", "opened_at", "last_alert_at", "alert_count", "detector_names",
        F.when(F.col("closes"), F.lit("CLOSED")).otherwise(F.lit("OPEN")).alias("status"),
        F.when(F.col("closes"), at).alias("closed_at"),
        F.when(F.col("closes"), LC.closed_reason(F.col("alert_count"))).alias("closed_reason"))
    cases = f._written(updated, "cases")
    return cases.where(F.col("status") == "CLOSED").select(*KEY, "closed_at", "closed_reason", "alert_count")


def close_disabled(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Cases a sweep never closes: policy DISABLED or unknown case type."""
    s = _sweep(spark, root, "2026-03-01T00:00:00Z", stored)
    return s.where(F.col("auto_close_policy").isNull() | (F.col("auto_close_policy") == "DISABLED")).select(
        *KEY, F.lit(False).alias("closes"))


def _close_policy(spark: SparkSession, root: str, policy: str, stored: str | None = None) -> DataFrame:
    return _sweep(spark, root, "2026-03-01T00:00:00Z", stored).where(F.col("auto_close_policy") == policy).select(
        *KEY, "closes")


def close_count(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Sweep decisions for COUNT-policy cases."""
    return _close_policy(spark, root, "COUNT", stored)


def close_duration(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Sweep decisions for DURATION-policy cases."""
    return _close_policy(spark, root, "DURATION", stored)


def close_both(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Sweep decisions for BOTH-policy cases."""
    return _close_policy(spark, root, "BOTH", stored)


def close_any(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Sweep decisions for ANY-policy cases."""
    return _close_policy(spark, root, "ANY", stored)


def close_explicit(spark: SparkSession, root: str) -> DataFrame:
    """Cases closed on request, with the earliest applying closure."""
    f = Funnel(spark, root)
    return LC.close_explicit(f.cases, f.table("case_closures"))


# ---- history ----------------------------------------------------------------

HISTORY_COLUMNS = ["case_type_id", "classifier", "opened_at", "case_type_name", "priority", "status",
                   "last_alert_at", "closed_at", "closed_reason", "alert_count", "detector_names"]


def case_history(spark: SparkSession, root: str, f: Funnel | None = None) -> DataFrame:
    """Every case ever opened up to the latest input time, with recurrence and closes.

    The job writes the case table, the membership table and the closure log
    next to the funnel's event and alert tables, and returns the case table.
    """
    f = f or job_funnel(spark, root, "case-history")
    if f.stored:
        try:
            return spark.read.parquet(f"{f.out_dir}/case_history").select(*HISTORY_COLUMNS)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # the earlier job kept no case history
                raise
    cases, membership = f.history()
    cases = f._written(cases.select(*HISTORY_COLUMNS, "case_seq"), "case_history")
    f._written(membership.select(*KEY, "case_seq", "alert_id"), "membership")
    f._written(cases.where(F.col("status") == "CLOSED").select(*KEY, "case_seq", "opened_at", "closed_at",
                                                              "closed_reason"), "closure_log")
    return cases.select(*HISTORY_COLUMNS)


def case_history_edited(spark: SparkSession, root: str) -> DataFrame:
    """The full case history as it ran live, with every rule and case-type edit taking effect at its time."""
    return case_history(spark, root, job_funnel(spark, root, "case-history-edited", EditedFunnel))


def case_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """The case (number and opening time) each claimed alert joined, without explicit closes."""
    cases, members = job_funnel(spark, root, "case-recurrence").history(closures=False)
    opened = cases.select(*KEY, "case_seq", "opened_at")
    return members.join(opened, [*KEY, "case_seq"]).select(
        *KEY, *IDENTITY, F.col("case_seq").cast("long"), "opened_at")


def _history_positions(spark: SparkSession, root: str, open_only: bool, stored: str | None = None) -> DataFrame:
    cases = case_history(spark, root, job_funnel(spark, root, "case-history", stored=stored))
    if open_only:
        cases = cases.where(F.col("status") == "OPEN")
    return RP.positions(cases, [F.col("opened_at").asc(), F.col("case_type_id").asc(), F.col("classifier").asc()])


def open_case_queue(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Open cases, oldest first, numbered as a work queue."""
    return _history_positions(spark, root, True, stored).select(
        "position", *KEY, "opened_at", "priority", "alert_count")


def case_list(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """All cases by opening time, numbered, closure fields only when closed."""
    return _history_positions(spark, root, False, stored).select(
        "position", *KEY, "opened_at", "status", "closed_at", "closed_reason", "alert_count")


# ---- reports ----------------------------------------------------------------

def status_summary(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """One funnel status row."""
    f = job_funnel(spark, root, "status-summary", stored=stored)
    ev, win = f.event_rule_rows, f.window_rule_rows
    topics = {r["topic"] for r in ev + win if r.get("active")}
    # both sides are single-row global aggregates, joined on a constant key
    alerts = alert_log(spark, root, f).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("status") == "ACTIVE").alias("active_alerts")
    ).withColumn("one", F.lit(1))
    cases = case_history(spark, root, f).agg(
        F.count_if(F.col("status") == "OPEN").alias("open_cases"), F.count(F.lit(1)).alias("total_cases")
    ).withColumn("one", F.lit(1))
    return alerts.join(cases, "one").select(
        F.lit(len(topics)).cast("long").alias("consumed_topics"),
        F.lit(len(ev) + len(win)).cast("long").alias("detectors"),
        F.lit(sum(1 for r in ev + win if r.get("active"))).cast("long").alias("active_detectors"),
        F.lit(len(f.case_type_rows)).cast("long").alias("case_types"),
        F.col("alerts").cast("long"), F.col("active_alerts").cast("long"),
        F.col("open_cases").cast("long"), F.col("total_cases").cast("long"))


def alert_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Per detector: raised, resolved, median and max seconds to resolution."""
    f = job_funnel(spark, root, "alert_resolution_times")
    return RP.resolution_times(f.alerts, f.resolved)


def case_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Open cases and daily opens and closes per case type at each day's end."""
    f = job_funnel(spark, root, "case_backlog_by_day")
    cases, _ = f.history()
    last_day = f.events.agg(F.max("occurred_at").alias("t")).select(
        F.date_from_unix_date(F.floor(F.unix_micros("t") / F.lit(86_400_000_000)).cast("int")).alias("d"))
    d = last_day.first()["d"]
    return RP.backlog_by_day(cases, F.lit(d))


def detector_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume per UTC day, detector and severity."""
    return RP.daily_detector_counts(Funnel(spark, root).alerts).select(
        "day", "detector_id", "severity", "alerts", "distinct_sources")


def case_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Which case of the full history (with explicit closes) each claimed alert joined.

    A case is named by its key and opening time, as in the case table.
    """
    cases, members = job_funnel(spark, root, "case-memberships").history()
    opened = cases.select(*KEY, "case_seq", "opened_at")
    return members.join(opened, [*KEY, "case_seq"]).select(*KEY, "opened_at", *IDENTITY)


# ---- case views ---------------------------------------------------------------

def classifier_health(spark: SparkSession, root: str) -> DataFrame:
    """Per case type: claimed and unclassified alerts, cases, cases of one alert and the largest case.

    One giant case means that the classifier groups too coarsely, a case per
    alert that it groups too finely.
    """
    f = job_funnel(spark, root, "classifier-health")
    return CV.classifier_health(f.classified, f.table("case_types").select(F.col("id").alias("case_type_id")))


def related_cases(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of cases of different types that hold the same alerts, so that teams see they share a problem."""
    return CV.related_cases(*job_funnel(spark, root, "related-cases").history())


def case_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each case's alerts, resolutions and closure in time order, for an operator's case view."""
    return CV.case_timeline(*job_funnel(spark, root, "case-timeline").history())
