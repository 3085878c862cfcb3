"""A daily alert job whose log outlives its runs.

Each run sees the events that have arrived by the end of its day. Late events
change windows of earlier days, so a run settles anew the days that its new
events can touch, besides its own. For those days it merges what it raises into
the log by alert identity. All other days stay as the last run that settled them
left them, so a run costs as much as the days it touches, not the whole history.

The log is a folder with one part per run. A part holds every alert of the days
that its run settled, and for each such day one row without an alert. The state
of a day is that of the latest part with such a row. A part is written in one
job and replaces an earlier attempt, so a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.evidence import utc_day
from alertloom.model import TICK_SECONDS
from alertloom.operators import alerts as A
from alertloom.operators import detect as D
from alertloom.operators import resolution as RS
from alertloom.operators import rules as R
from alertloom.operators import windows as W
from alertloom.plans.funnel import Funnel
from alertloom.session import register_functions, work_path
from alertloom.streaming.detection import read_batches, write_batch

DAY_SECONDS = 86_400
EPOCH = dt.date(1970, 1, 1)
_ROW = [*A.IDENTITY, "source", "severity", "value", "sample_size"]


def _day_number(at) -> F.Column:
    return F.unix_date(utc_day(at))


class AlertRuns:
    """The alert log under ``path`` and the rules that fill it."""

    def __init__(self, spark: SparkSession, path: str, event_rules: list[R.EventRule], window_rules: list[R.WindowRule],
                 tick: int = TICK_SECONDS):
        self.spark, self.path, self.tick = register_functions(spark), path, tick
        self.event_rules, self.window_rules = event_rules, window_rules
        self.longest = max((r.window_seconds for r in window_rules), default=0)

    def state(self, before: int | None = None) -> DataFrame | None:
        """Every logged alert with ``first_run``, ``last_run`` and ``still_raised``; None before the first run."""
        log = read_batches(self.spark, self.path, before)
        if log is None:
            return None
        settled = log.where("alert_id is null").groupBy("day").agg(F.max("batch").alias("batch"))
        return log.where("alert_id is not null").join(settled, ["day", "batch"]).drop("batch")

    def _raised(self, events: DataFrame, day: int, settled: list[int]) -> DataFrame:
        """Alerts of the day's new events, and window alerts at the settled days' ticks up to the end of the day."""
        new = events.where(_day_number(F.col("arrived_at")) == day)
        reach = range(self.longest // DAY_SECONDS + 2)  # days after an event in which a window may still hold it
        near = events.where(_day_number(F.col("occurred_at")).isin(sorted({d - k for d in settled for k in reach})))
        ticks = W.window_values(near, self.window_rules, self.tick).where(F.col("m") * self.tick <= (day + 1) * DAY_SECONDS)
        alerts = A.union_alerts(D.event_alerts(new, self.event_rules), W.window_alerts(ticks, self.window_rules, self.tick))
        return RS.with_alert_id(alerts).select("alert_id", *_ROW, _day_number(F.col("raised_at")).alias("day")).where(F.col("day").isin(settled))

    def run(self, events: DataFrame, on: dt.date) -> None:
        """Merge the alerts of the run ``on`` one day into the log.

        ``events`` holds at least all events that arrived up to then; later
        ones are ignored. Runs go in the order of their days.
        """
        day = (on - EPOCH).days
        events = events.where(_day_number(F.col("arrived_at")) <= day)
        first = F.col("occurred_at")
        touched = events.where(_day_number(F.col("arrived_at")) == day).select(F.explode(F.sequence(
            _day_number(first), _day_number(first + F.make_dt_interval(secs=F.lit(self.longest + self.tick))))).alias("day")).distinct()
        settled = sorted({day, day + 1, *(r.day for r in touched.collect())})  # the last tick is the next midnight
        rows = self._raised(events, day, settled).withColumns({"first_run": F.lit(day), "last_run": F.lit(day)})
        before = self.state(day)
        if before is not None:
            rows = rows.unionByName(before.where(F.col("day").isin(settled)).drop("still_raised"))
        merged = rows.groupBy("alert_id").agg(
            F.max_by(F.struct("day", *_ROW), "last_run").alias("a"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))
        # an event never leaves the input again, so its alerts stay
        merged = merged.select("alert_id", "a.*", "first_run", "last_run", ((F.col("a.alert_kind") == "event") | (F.col("last_run") == day)).alias("still_raised"))
        marks = self.spark.createDataFrame([(d,) for d in settled], "day int")
        write_batch(merged.unionByName(marks, allowMissingColumns=True), self.path, day)


def alert_log_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The alert log after one run for each day on which telemetry arrived, from the first such day to the last.

    ``first_run`` is the first run that raised the alert. ``value`` and
    ``sample_size`` come from the last one that did. ``still_raised`` is false
    where late events have undone the alert since.
    """
    out_dir = out_dir or work_path(spark, "alert-runs")
    f = Funnel(spark, root)
    stored = f.events.withColumn("arrived_day", utc_day(F.col("arrived_at")))
    path = work_path(spark, "arrived-events")
    stored.write.partitionBy("arrived_day").parquet(path)
    events = spark.read.schema(stored.schema).parquet(path)
    log = AlertRuns(spark, out_dir, f.event_rules, f.window_rules)
    span = f.table("telemetry").agg(*(utc_day(how("arrived_at")).alias(name) for how, name in [(F.min, "first"), (F.max, "last")])).first()
    for day in range((span.last - span.first).days + 1 if span.first else 0):
        on = span.first + dt.timedelta(days=day)
        log.run(events.where(F.col("arrived_day") <= on), on)
    columns = [*A.IDENTITY, F.date_from_unix_date("first_run").alias("first_run"), "still_raised", "value", "sample_size"]
    state = log.state()
    if state is None:  # no telemetry at all
        state = log._raised(events, 0, [0]).withColumns({"first_run": F.lit(0), "still_raised": F.lit(True)}).where(F.lit(False))
    resolved = RS.resolutions(state, f.table("alert_acks")).select("alert_id", "resolved_at")
    return state.join(resolved, "alert_id", "left").select(
        *columns, F.when(F.col("resolved_at").isNull(), "ACTIVE").otherwise("RESOLVED").alias("status"), "resolved_at")
