"""Continuous detection: telemetry read as a stream, alerts appended to a log.

Both jobs read telemetry as a file stream with its declared schema and do
their work in ``foreachBatch``, because rules are data: the batch operators
(validation, deduplication, per-event rules, pane-based windows) are
reused on each micro-batch, and every write goes to a folder keyed by the
micro-batch id. A batch that is replayed after a failure overwrites its own
folder with the same rows, and the checkpoint records which batches are
done, so a restart resumes without loss or repeats.

Layout under the job's folder::

    checkpoint/            streaming checkpoint
    quarantine/batch=N/    invalid rows of batch N with their reason
    events/batch=N/        events first seen in batch N (deduplicated by event_id)
    alerts/batch=N/        alerts raised by batch N
    progress/batch=N/      last final window tick after batch N (window job)
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.model import TELEMETRY_SCHEMA, TICK_SECONDS
from alertloom.operators import detect as D
from alertloom.operators import events as E
from alertloom.operators import rules as R
from alertloom.operators import windows as W
from alertloom.sources.tables import read_table, rule_rows, table_path
from alertloom.sources.telemetry import EVENT_COLUMNS, classify_rows, dedupe_events

MICROS = 1_000_000
# Window alerts alone: events later than this (event time behind the latest event
# seen) may miss the window ticks that were already final when they arrived.
DEFAULT_LATENESS_SECONDS = 6 * 3600


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over one Parquet file, or over a folder tree that keeps receiving files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def telemetry_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Telemetry as a file stream with the declared schema.

    ``root/telemetry.parquet`` may be one file or a folder of landed files.
    All topics are read: copies of one event id may carry different topic
    spellings, and de-duplication must see every copy to keep the one that
    arrived first. The topic gate applies to the de-duplicated events.
    """
    return file_stream(spark, table_path(root, "telemetry"), TELEMETRY_SCHEMA, max_files)


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written by micro-batches (all, or those before ``before``); None if none yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def new_events(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Validate a raw micro-batch, quarantine bad rows, keep first-seen valid events.

    Within the batch the copy that arrived first wins, as in the batch
    ingest; across batches an event id already stored is dropped, so a
    redelivery arriving days later raises nothing again.
    """
    spark = batch.sparkSession
    rows = classify_rows(batch)
    write_batch(rows.where(F.col("reason").isNotNull()).select(
        "event_id", "topic", "source", "occurred_at", "arrived_at", "payload", "reason"),
        f"{out_dir}/quarantine", batch_id)
    fresh = dedupe_events(rows.where(F.col("reason").isNull()).drop("reason"))
    seen = read_batches(spark, f"{out_dir}/events", batch_id)
    if seen is not None:
        # Probe the stored ids with this batch's ids first: while a batch's ids
        # are under the broadcast threshold, the store is only scanned, not shuffled.
        ids = fresh.select("event_id")
        repeats = seen.select("event_id").join(ids, "event_id", "left_semi")
        fresh = fresh.join(repeats, "event_id", "left_anti")
    write_batch(fresh.select(*EVENT_COLUMNS), f"{out_dir}/events", batch_id)
    return spark.read.parquet(f"{out_dir}/events/batch={batch_id}")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---- per-event alerts ------------------------------------------------------------

def run_event_alert_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> None:
    """Process all telemetry available now; rerunning resumes from the checkpoint."""
    rules, _ = R.compile_event_rules(spark, rule_rows(read_table(spark, root, "event_rules")))
    topics = sorted({r.topic for r in rules})

    def process(batch: DataFrame, batch_id: int) -> None:
        events = E.topic_gate(new_events(batch, out_dir, batch_id), topics)
        write_batch(D.event_alerts(events, rules), f"{out_dir}/alerts", batch_id)

    stream = telemetry_stream(spark, root, max_files)
    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")


# ---- window alerts ---------------------------------------------------------------

def _final_tick(spark: SparkSession, out_dir: str, batch_id: int) -> int | None:
    prog = read_batches(spark, f"{out_dir}/progress", batch_id)
    if prog is None:
        return None
    row = prog.agg(F.max("done_m").alias("m")).first()
    return None if row["m"] is None else int(row["m"])


def window_alerts_for_ticks(events: DataFrame, rules: list[R.WindowRule], lo_m: int, hi_m: int,
                            tick: int = TICK_SECONDS) -> DataFrame:
    """Window alerts at ticks ``lo_m <= m < hi_m`` from the stored events."""
    return W.window_alerts(W.window_values_between(events, rules, lo_m, hi_m, tick), rules, tick).select(*W.WINDOW_ALERT_COLUMNS)


def _first_tick(events: DataFrame, tick: int) -> int | None:
    row = events.agg(F.min(F.unix_micros("occurred_at")).alias("t")).first()
    return None if row["t"] is None else row["t"] // (tick * MICROS) + 1


def run_window_alert_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None,
                            lateness_seconds: int | None = DEFAULT_LATENESS_SECONDS, tick: int = TICK_SECONDS) -> None:
    """Append window alerts for ticks that became final in each micro-batch.

    A tick ``t`` is final once the latest event time seen, less the allowed
    lateness, has passed it. ``progress`` records the last final tick. With
    no limit (None) any tick may still change, so none is final before
    ``flush_windows``, and no late event is missed.
    """
    rules, _ = R.compile_window_rules(rule_rows(read_table(spark, root, "window_rules")))
    topics = sorted({r.topic for r in rules})

    def process(batch: DataFrame, batch_id: int) -> None:
        new_events(batch, out_dir, batch_id)
        if not rules or lateness_seconds is None:
            return
        stored = E.topic_gate(read_batches(spark, f"{out_dir}/events", batch_id + 1), topics)
        done = _final_tick(spark, out_dir, batch_id)
        latest = stored.agg(F.max(F.unix_micros("occurred_at")).alias("t")).first()["t"]
        lo = done + 1 if done is not None else _first_tick(stored, tick)
        if latest is None or lo is None:
            return
        due = (latest - lateness_seconds * MICROS) // (tick * MICROS)
        hi = max(lo, due + 1)
        write_batch(window_alerts_for_ticks(stored, rules, lo, hi, tick), f"{out_dir}/alerts", batch_id)
        write_batch(spark.createDataFrame([(hi - 1,)], "done_m BIGINT"), f"{out_dir}/progress", batch_id)

    stream = telemetry_stream(spark, root, max_files)
    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")


FLUSH_BATCH = 2_000_000_000


def flush_windows(spark: SparkSession, root: str, out_dir: str, tick: int = TICK_SECONDS) -> None:
    """End of input: make every remaining tick final and write its alerts.

    Ticks run up to the last one whose window can still hold a stored event.
    The alerts replace those of an earlier flush. Without new events since
    then nothing is written, so readers of the alert log see no new file.
    """
    rules, _ = R.compile_window_rules(rule_rows(read_table(spark, root, "window_rules")))
    stored = read_batches(spark, f"{out_dir}/events", FLUSH_BATCH)
    if not rules or stored is None:
        return
    last = stored.agg(F.max("batch").alias("b")).first()["b"]
    flushed = read_batches(spark, f"{out_dir}/flushed")
    if last is None or flushed is not None and flushed.first()["last_batch"] == last:
        return
    stored = E.topic_gate(stored, sorted({r.topic for r in rules}))
    done = _final_tick(spark, out_dir, FLUSH_BATCH)
    lo = done + 1 if done is not None else _first_tick(stored, tick)
    latest = stored.agg(F.max(F.unix_micros("occurred_at")).alias("t")).first()["t"]
    if latest is None or lo is None:
        return
    longest = max(r.window_seconds for r in rules)
    hi = (latest + longest * MICROS) // (tick * MICROS) + 2
    if lo < hi:
        write_batch(window_alerts_for_ticks(stored, rules, lo, hi, tick), f"{out_dir}/alerts", FLUSH_BATCH)
        write_batch(spark.createDataFrame([(hi - 1,)], "done_m BIGINT"), f"{out_dir}/progress", FLUSH_BATCH)
    write_batch(spark.createDataFrame([(last,)], "last_batch BIGINT"), f"{out_dir}/flushed", FLUSH_BATCH)


def write_alert_changes(spark: SparkSession, root: str, out_dir: str, tick: int = TICK_SECONDS) -> None:
    """Bring the window alerts of all stored events up to date, as changes to what was written before.

    ``changes/batch=N`` holds the alerts that the events up to micro-batch N
    raise for the first time, and with ``withdrawn`` true those that late
    events have undone. Only ticks whose windows can hold events newer than
    the last call are looked at. Without new events nothing is written.
    """
    rules, _ = R.compile_window_rules(rule_rows(read_table(spark, root, "window_rules")))
    stored = read_batches(spark, f"{out_dir}/events")
    if not rules or stored is None:
        return
    done = read_batches(spark, f"{out_dir}/settled")
    done = -1 if done is None else done.agg(F.max("batch")).first()[0]
    at = F.unix_micros("occurred_at")
    new = stored.where(F.col("batch") > done).agg(F.max("batch").alias("last"), F.min(at).alias("lo"), F.max(at).alias("hi")).first()
    if new.last is None:
        return
    lo = new.lo // (tick * MICROS) + 1
    hi = (new.hi + max(r.window_seconds for r in rules) * MICROS) // (tick * MICROS) + 2
    stored = E.topic_gate(stored.drop("batch"), sorted({r.topic for r in rules}))
    now = window_alerts_for_ticks(stored, rules, lo, hi, tick).withColumn("withdrawn", F.lit(False))
    before = read_batches(spark, f"{out_dir}/changes", new.last)
    if before is not None:
        alert = ["detector_id", "raised_at", "dimension_values"]
        looked_at = F.col("raised_at").between(W.tick_instant(F.lit(lo), tick), W.tick_instant(F.lit(hi - 1), tick))
        latest = F.max_by(F.struct(*(c for c in now.columns if c not in alert)), "batch")
        standing = before.where(looked_at).groupBy(*alert).agg(latest.alias("a")).select(*alert, "a.*").where(~F.col("withdrawn"))
        gone = standing.join(now, alert, "left_anti").withColumn("withdrawn", F.lit(True))
        now = now.join(standing, alert, "left_anti").unionByName(gone)
    write_batch(now.withColumn("change", F.lit(new.last)), f"{out_dir}/changes", new.last)
    write_batch(spark.createDataFrame([(new.last,)], "last_batch BIGINT"), f"{out_dir}/settled", new.last)


# ---- rules reloaded between micro-batches ---------------------------------------------

def _versioned_rules(spark: SparkSession, root: str, tick: int):
    """Event rule versions, base window rules and their version frame, read afresh."""
    from alertloom.operators import versions as V
    edits = V.edit_rows(read_table(spark, root, "rule_edits"))
    ev_rows = rule_rows(read_table(spark, root, "event_rules"))
    win_rows = rule_rows(read_table(spark, root, "window_rules"))
    ev_rules, _ = V.compile_event_versions(spark, V.versions(ev_rows, edits, "event"))
    base = V.base_window_rules(win_rows)
    frame = V.window_version_frame(spark, base, V.versions(win_rows, edits, "window"), tick)
    topics = sorted({r["topic"] for r in ev_rows + win_rows if r.get("topic")})
    return ev_rules, base, frame, topics


REPLAY_COLUMNS = ["alert_kind", "detector_id", "event_id", "raised_at", "dimension_values", "source", "severity",
                  "observed", "threshold"]


def _event_replay_alerts(events: DataFrame, ev_rules) -> DataFrame:
    return D.rule_matches(events, ev_rules).select(
        F.lit("event").alias("alert_kind"), "detector_id", "event_id", F.col("occurred_at").alias("raised_at"),
        F.lit(None).cast("array<string>").alias("dimension_values"), "source", "severity",
        F.lit(None).cast("double").alias("observed"), F.lit(None).cast("double").alias("threshold"))


def _window_replay_alerts(events: DataFrame, base, frame: DataFrame, lo_m: int, hi_m: int, tick: int) -> DataFrame:
    spark = events.sparkSession
    longest = max(r.window_seconds for r in base)
    start = F.timestamp_micros(F.lit(lo_m * tick * MICROS - longest * MICROS))
    end = F.timestamp_micros(F.lit(hi_m * tick * MICROS))
    sliced = events.where((F.col("occurred_at") >= start) & (F.col("occurred_at") < end))
    clipped = frame.select("rule", "threshold", F.greatest("m_lo", F.lit(lo_m)).alias("m_lo"),
                           F.least("m_hi", F.lit(hi_m)).alias("m_hi")).where(F.col("m_lo") < F.col("m_hi"))
    vals = W.versioned_window_values(sliced, base, clipped, tick)
    meta = F.broadcast(W.rule_table(spark, base).select("rule", "detector_id", "topic", "severity"))
    return vals.join(meta, "rule").select(
        F.lit("window").alias("alert_kind"), "detector_id", F.lit(None).cast("string").alias("event_id"),
        W.tick_instant(F.col("m"), tick).alias("raised_at"), F.col("dims").alias("dimension_values"),
        W.source_label(F.col("dims"), F.col("topic")).alias("source"), "severity",
        W.round_observed(F.col("value")).alias("observed"), "threshold")


def run_rule_reload_stream(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None,
                           tick: int = TICK_SECONDS) -> None:
    """Event alerts under the rule versions in force, with rule tables re-read every micro-batch.

    Each event uses the version in force at its time. However late an event
    arrives, it counts in every window it belongs to. So the window alerts
    are written by ``flush_rule_reload`` once the available input is read.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        ev_rules, _, _, topics = _versioned_rules(spark, root, tick)
        events = E.topic_gate(new_events(batch, out_dir, batch_id), topics)
        write_batch(_event_replay_alerts(events, ev_rules), f"{out_dir}/alerts", batch_id)

    stream = telemetry_stream(spark, root, max_files)
    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")


def flush_rule_reload(spark: SparkSession, root: str, out_dir: str, tick: int = TICK_SECONDS) -> None:
    """End of input for the reloading job: window alerts over all stored events, in place of those of the last flush."""
    _, base, frame, topics = _versioned_rules(spark, root, tick)
    stored = read_batches(spark, f"{out_dir}/events", FLUSH_BATCH)
    if not base or stored is None:
        return
    stored = E.topic_gate(stored, topics)
    lo = _first_tick(stored, tick)
    latest = stored.agg(F.max(F.unix_micros("occurred_at")).alias("t")).first()["t"]
    if latest is None or lo is None:
        return
    longest = max(r.window_seconds for r in base)
    hi = (latest + longest * MICROS) // (tick * MICROS) + 2
    if lo < hi:
        write_batch(_window_replay_alerts(stored, base, frame, lo, hi, tick), f"{out_dir}/alerts", FLUSH_BATCH)
