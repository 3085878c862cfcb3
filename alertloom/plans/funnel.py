"""The funnel as one object: events -> alerts -> cases, built lazily.

``Funnel(spark, root)`` reads the input tables under ``root`` and exposes
each stage as a DataFrame. Stages are built on first use and shared, so a
query that needs alerts and cases plans the event scan once; identical
subplans (the deduplicated events feeding both detectors) are reused by
Spark's exchange reuse.

With ``out_dir`` the funnel is a job: the event table (partitioned by topic
and event date, with its quarantine), the alert table (partitioned by
day) and the case membership are written there once and read back, so
every later stage and report reads the written tables instead of
recomputing detection.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertloom.model import TICK_SECONDS
from alertloom.operators import alerts as A
from alertloom.operators import cases as C
from alertloom.operators import detect as D
from alertloom.operators import lifecycle as LC
from alertloom.operators import resolution as RS
from alertloom.operators import rules as R
from alertloom.operators import versions as V
from alertloom.operators import windows as W
from alertloom.session import register_functions, work_path
from alertloom.sources.tables import read_table, rule_rows
from alertloom.functions.evidence import utc_day
from alertloom.model import EVENT_SCHEMA
from alertloom.sources.telemetry import EVENT_COLUMNS, build_events, write_events

# The written event table: event columns plus its partition columns.
EVENT_PARTITIONED = T.StructType(EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event table that an ingest job left in ``folder``, with its partition column ``event_date``."""
    return spark.read.schema(EVENT_PARTITIONED).parquet(f"{folder}/events").select(*EVENT_COLUMNS, "event_date")


class Funnel:
    def __init__(self, spark: SparkSession, root: str, tick: int = TICK_SECONDS, out_dir: str | None = None,
                 event_layout: bool = False, stored: bool = False):
        self.spark = spark
        self.root = root
        self.tick = tick
        self.out_dir = out_dir
        # True: write the event table in its published layout (partitioned by topic
        # and event date); False: write it as the job's own intermediate, as it comes.
        self.event_layout = event_layout
        # True: tables that an earlier job left in out_dir are read, not written again
        self.stored = stored
        register_functions(spark)

    def _written(self, df: DataFrame, name: str, partition: list[str] | None = None) -> DataFrame:
        """``df`` written under ``out_dir/name`` and read back (unchanged when no folder)."""
        if not self.out_dir:
            return df
        path = f"{self.out_dir}/{name}"
        # the schema is given, as a partitioned table without rows has no file to tell it
        reader = self.spark.read.schema(df.schema)
        if self.stored:
            try:
                return reader.parquet(path).select(*df.columns)
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":  # the earlier job did not need this table
                    raise
        writer = df.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(*partition)
        writer.parquet(path)
        return reader.parquet(path).select(*df.columns)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # ---- events -------------------------------------------------------------
    @cached_property
    def _ingested(self) -> tuple[DataFrame, DataFrame]:
        events, quarantine = build_events(self.table("telemetry"))
        if not self.out_dir:
            return events, quarantine
        ev_path, q_path = f"{self.out_dir}/events", f"{self.out_dir}/quarantine"
        if not self.event_layout:
            return self._written(events, "events"), self._written(quarantine, "quarantine")
        write_events(events, quarantine, ev_path, q_path)
        return stored_events(self.spark, self.out_dir).drop("event_date"), self.spark.read.parquet(q_path)

    @property
    def events(self) -> DataFrame:
        return self._ingested[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._ingested[1]

    def keep_events(self) -> None:
        """Store the events once, for stages that read them more than once."""
        if self.out_dir:  # a job has written them
            return
        events, quarantine = self._ingested
        path = work_path(self.spark, "events")
        events.write.parquet(path)
        self._ingested = self.spark.read.schema(events.schema).parquet(path), quarantine

    # ---- rules --------------------------------------------------------------
    @cached_property
    def event_rule_rows(self) -> list[dict]:
        return rule_rows(self.table("event_rules"))

    @cached_property
    def window_rule_rows(self) -> list[dict]:
        return rule_rows(self.table("window_rules"))

    @cached_property
    def case_type_rows(self) -> list[dict]:
        return rule_rows(self.table("case_types"))

    @cached_property
    def _event_rules(self):
        return R.compile_event_rules(self.spark, self.event_rule_rows)

    @cached_property
    def _window_rules(self):
        return R.compile_window_rules(self.window_rule_rows)

    @cached_property
    def _case_types(self):
        return R.compile_case_types(self.spark, self.case_type_rows)

    @property
    def event_rules(self) -> list[R.EventRule]:
        return self._event_rules[0]

    @property
    def window_rules(self) -> list[R.WindowRule]:
        return self._window_rules[0]

    @property
    def case_types(self) -> list[R.CaseType]:
        return self._case_types[0]

    @cached_property
    def rule_errors(self) -> DataFrame:
        errors = self._event_rules[1] + self._window_rules[1] + self._case_types[1]
        return R.errors_frame(self.spark, errors)

    # ---- alerts -------------------------------------------------------------
    @cached_property
    def event_alerts(self) -> DataFrame:
        return D.event_alerts(self.events, self.event_rules)

    @cached_property
    def window_values(self) -> DataFrame:
        return W.window_values(self.events, self.window_rules, self.tick)

    @cached_property
    def window_alerts(self) -> DataFrame:
        return W.window_alerts(self.window_values, self.window_rules, self.tick)

    @cached_property
    def alerts(self) -> DataFrame:
        self.keep_events()  # otherwise each kind of alert would parse all payloads again
        alerts = A.union_alerts(self.event_alerts, self.window_alerts)
        if not self.out_dir:
            return alerts
        keyed = RS.with_alert_id(alerts).withColumn("alert_day", utc_day(F.col("raised_at")))
        return self._written(keyed, "alerts", ["alert_day"]).drop("alert_day")

    # ---- cases --------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        classified = C.classify(self.alerts, self.case_types)
        if not self.out_dir:
            return classified
        # claimed alerts keep what correlation, resolution and history read; the
        # attribute map and window evidence stay in the alert table
        keep = ["ct", "case_type_id", "classifier", *A.IDENTITY, "alert_id", "detector_name", "topic", "severity",
                "source", "status"]
        return self._written(RS.with_alert_id(classified).select(*keep), "classified")

    @cached_property
    def members(self) -> DataFrame:
        return C.fanout(self.classified)

    @cached_property
    def cases(self) -> DataFrame:
        """Open cases, one per (case_type_id, classifier), nothing closed."""
        return C.rollup(self.members, self.case_types).withColumn("status", F.lit("OPEN"))

    def latest_input_time(self) -> DataFrame:
        """One row, ``as_of``: the latest event, acknowledgement or closure time."""
        ev = self.events.agg(F.max("occurred_at").alias("t"))
        ack = self.table("alert_acks").agg(F.max("acked_at").alias("t"))
        clo = self.table("case_closures").agg(F.max("closed_at").alias("t"))
        return ev.unionByName(ack).unionByName(clo).agg(F.max("t").alias("as_of"))

    # ---- resolution and lifecycle ----------------------------------------
    @cached_property
    def keyed_alerts(self) -> DataFrame:
        return RS.with_alert_id(self.alerts)

    @cached_property
    def resolved(self) -> DataFrame:
        return RS.resolutions(self.alerts, self.table("alert_acks"))

    @cached_property
    def keyed_members(self) -> DataFrame:
        return RS.with_alert_id(self.members)

    def as_of_micros(self) -> int:
        """Latest input time in epoch micros (one small aggregate)."""
        row = self.latest_input_time().select(F.unix_micros("as_of").alias("u")).first()
        return int(row["u"])

    def history(self, as_of: int | None = None, closures: bool = True):
        as_of = self.as_of_micros() if as_of is None else as_of
        clo = self.table("case_closures") if closures else None
        return LC.history(self.keyed_members, self.resolved, clo, self.case_types, as_of, versions=self.case_type_versions)

    @property
    def case_type_versions(self) -> list[V.Version] | None:
        """The case types over time; None where they are taken as they are now."""
        return None


class EditedFunnel(Funnel):
    """The funnel as it ran live: every rule and case-type edit takes effect at its time."""

    @cached_property
    def edits(self) -> list[dict]:
        return V.edit_rows(self.table("rule_edits"))

    @cached_property
    def event_alerts(self) -> DataFrame:
        rules, _ = V.compile_event_versions(self.spark, V.versions(self.event_rule_rows, self.edits, "event"))
        return D.event_alerts(self.events, rules)

    @cached_property
    def window_values(self) -> DataFrame:
        versions = V.versions(self.window_rule_rows, self.edits, "window")
        frame = V.window_version_frame(self.spark, self.window_rules, versions, self.tick)
        return W.versioned_window_values(self.events, self.window_rules, frame, self.tick)

    @cached_property
    def window_rules(self) -> list[R.WindowRule]:
        return V.base_window_rules(self.window_rule_rows)

    @property
    def case_type_versions(self) -> list[V.Version]:
        return V.versions(self.case_type_rows, self.edits, "case_type")


def job_funnel(spark: SparkSession, root: str, name: str, kind: type[Funnel] = Funnel, stored: str | None = None) -> Funnel:
    """A funnel that writes its stages to a fresh folder under the shared checkpoint folder.

    ``stored`` names the folder of an earlier job over the same tables. Its
    events, alerts and cases are then read instead of computed again.
    """
    return kind(spark, root, out_dir=stored or work_path(spark, name), stored=stored is not None)
