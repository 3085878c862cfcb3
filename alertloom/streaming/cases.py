"""Continuous correlation: cases opened, grown and closed as inputs stream in.

One streaming query reads three file streams (the alert log written by the
detection jobs, operator acknowledgements and explicit closures), brings
them to one envelope and handles each micro-batch in ``foreachBatch``:

1. New alerts, and those that late events have undone, are classified by
   every case type; the resulting member changes, acknowledgements and
   closures are appended under ``batch=N``.
2. The affected case keys are those of new members, of members named by
   new acknowledgements, of new closures, and every key with an open case,
   since a sweep may close it as time advances.
3. The case history of just those keys is recomputed from their stored
   members, resolutions and closures, up to the latest input time seen,
   and written under ``cases/batch=N`` and ``membership/batch=N``.

The current case table holds, per key, the rows of the latest batch that
recomputed it, which can be none where all its alerts were undone. Writes are keyed by batch id, so a replayed batch replaces
its own output and a restart repeats no case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertloom.model import ALERT_ACKS_SCHEMA, CASE_CLOSURES_SCHEMA, TELEMETRY_SCHEMA
from alertloom.operators import alerts as A
from alertloom.operators import cases as C
from alertloom.operators import lifecycle as LC
from alertloom.operators import resolution as RS
from alertloom.operators import rules as R
from alertloom.sources.tables import read_table, rule_rows, table_path
from alertloom.sources.telemetry import classify_rows
from alertloom.streaming.detection import _run, file_stream, read_batches, write_batch

KEY = ["case_type_id", "classifier"]


def _envelope(kind: str, src: DataFrame, types: dict) -> DataFrame:
    """One stream's rows in the shared shape (kind, alert, ack, closure, at)."""
    cols = []
    for name in ["alert", "ack", "closure"]:
        if name == kind:
            cols.append(F.struct(*[F.col(c) for c in src.columns]).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    at = F.col("occurred_at") if kind == "time" else F.lit(None).cast("timestamp")
    return src.select(F.lit(kind).alias("kind"), *cols, at.alias("at"))


def current_cases(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """Per case key, the case rows of the latest batch that recomputed it."""
    cases = read_batches(spark, f"{out_dir}/cases", before)
    if cases is None:
        return None
    latest = read_batches(spark, f"{out_dir}/keys", before).groupBy(*KEY).agg(F.max("batch").alias("batch"))
    return cases.join(latest, [*KEY, "batch"])


def current_members(changes: DataFrame) -> DataFrame:
    """The claimed alerts that stand after all changes; a delivery repeated by a later batch counts once."""
    member = ["case_type_id", "alert_id"]
    rest = [c for c in changes.columns if c not in (*member, "batch")]
    latest = changes.groupBy(*member).agg(F.max_by(F.struct(*rest), F.struct("change", "batch")).alias("m"))
    return latest.select(*member, "m.*").where(~F.col("withdrawn")).drop("withdrawn", "change")


def run_case_stream(spark: SparkSession, root: str, alert_dirs: dict[str, str], out_dir: str,
                    max_files: int | None = None) -> None:
    """Maintain the case and membership tables from streamed alerts, acks and closures.

    ``alert_dirs`` maps 'event' and/or 'window' to folders of the detection
    jobs: the event alert log and the changes of window alerts. The telemetry stream supplies the latest event time,
    which with acknowledgement and closure times drives the sweeps.
    """
    case_types, _ = R.compile_case_types(spark, rule_rows(read_table(spark, root, "case_types")))
    streams = []
    alert_schema = None
    for kind, d in sorted(alert_dirs.items()):
        schema = T.StructType([f for f in spark.read.parquet(d).schema.fields if f.name != "batch"])
        s = file_stream(spark, d, schema, max_files)
        if kind == "event":  # an event stays, and so do its alerts
            s = s.withColumns({"withdrawn": F.lit(False), "change": F.lit(0).cast("long")})
        shape = A.from_event_alerts if kind == "event" else A.from_window_alerts
        streams.append(shape(s, "withdrawn", "change"))
        alert_schema = streams[-1].schema
    types = {"alert": alert_schema, "ack": ALERT_ACKS_SCHEMA, "closure": CASE_CLOSURES_SCHEMA}
    acks = file_stream(spark, table_path(root, "alert_acks"), ALERT_ACKS_SCHEMA, max_files)
    closures = file_stream(spark, table_path(root, "case_closures"), CASE_CLOSURES_SCHEMA, max_files)
    # event time of every valid telemetry row, whatever its topic: the clock of the sweeps
    clock = classify_rows(file_stream(spark, table_path(root, "telemetry"), TELEMETRY_SCHEMA, max_files)).where(
        F.col("reason").isNull()).select("occurred_at")
    parts = [_envelope("alert", s, types) for s in streams]
    parts += [_envelope("ack", acks, types), _envelope("closure", closures, types), _envelope("time", clock, types)]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)

    def latest_time(batch_id: int) -> int | None:
        times = []
        for name, col in [("times", "t"), ("acks", "acked_at"), ("closures", "closed_at")]:
            df = read_batches(spark, f"{out_dir}/{name}", batch_id + 1)
            if df is not None:
                times.append(df.agg(F.max(col).alias("t")))
        if not times:
            return None
        u = times[0]
        for t in times[1:]:
            u = u.unionByName(t)
        row = u.agg(F.unix_micros(F.max("t")).alias("u")).first()
        return None if row["u"] is None else int(row["u"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_alerts = batch.where(F.col("kind") == "alert").select("alert.*")
        new_members = RS.with_alert_id(C.fanout(C.classify(new_alerts, case_types)))
        write_batch(new_members, f"{out_dir}/members", batch_id)
        write_batch(batch.where(F.col("kind") == "ack").select("ack.*"), f"{out_dir}/acks", batch_id)
        write_batch(batch.where(F.col("kind") == "closure").select("closure.*"), f"{out_dir}/closures", batch_id)
        write_batch(batch.where(F.col("kind") == "time").agg(F.max("at").alias("t")), f"{out_dir}/times", batch_id)
        batch.unpersist()

        changes = read_batches(spark, f"{out_dir}/members", batch_id + 1)
        members = current_members(changes)
        acks_all = read_batches(spark, f"{out_dir}/acks", batch_id + 1).drop("batch")
        clo_all = read_batches(spark, f"{out_dir}/closures", batch_id + 1).drop("batch")
        new_acks = spark.read.parquet(f"{out_dir}/acks/batch={batch_id}")
        new_clo = spark.read.parquet(f"{out_dir}/closures/batch={batch_id}")
        fresh = spark.read.parquet(f"{out_dir}/members/batch={batch_id}")

        touched = fresh.select(*KEY)
        named = RS.resolutions(members, new_acks).select(*A.IDENTITY)
        touched = touched.unionByName(members.join(named, A.IDENTITY, "left_semi").select(*KEY))
        touched = touched.unionByName(new_clo.select(*KEY))
        current = current_cases(spark, out_dir, batch_id)
        if current is not None:
            touched = touched.unionByName(current.where(F.col("status") == "OPEN").select(*KEY))
        # alerts can be read ahead of the clock; they count once it has passed them
        before = latest_time(batch_id - 1)
        ahead = members if before is None else members.where(F.unix_micros("raised_at") > before)
        as_of = latest_time(batch_id)
        if as_of is None:
            return
        write_batch(touched.unionByName(ahead.select(*KEY)).distinct(), f"{out_dir}/keys", batch_id)
        keys = spark.read.parquet(f"{out_dir}/keys/batch={batch_id}")
        mem = members.join(keys, KEY, "left_semi")
        resolved = RS.resolutions(mem.dropDuplicates(["alert_id"]), acks_all)
        clo = clo_all.join(keys, KEY, "left_semi")
        cases, membership = LC.history(mem, resolved, clo, case_types, as_of)
        write_batch(cases, f"{out_dir}/cases", batch_id)
        write_batch(membership.select(*KEY, "case_seq", "alert_id"), f"{out_dir}/membership", batch_id)

    _run(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")
