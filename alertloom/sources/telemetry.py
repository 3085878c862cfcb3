"""Telemetry ingest: validate, quarantine, drop redeliveries, build events.

Raw telemetry carries a JSON payload. A row is valid when ``occurred_at`` is
set and the payload is one JSON object. Valid rows become events whose
attributes are a text map: strings as they are, numbers as their JSON text,
booleans as 'true'/'false', objects and arrays as compact JSON, JSON null
as a present key with a null value, and the last of duplicate keys wins.
Redelivered copies share an ``event_id``; the valid copy that arrived first
(then the smallest payload text) is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.evidence import utc_day
from alertloom.functions.json_text import one_document, with_text_map
from alertloom.session import allow_repeated_keys
from alertloom.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "topic", "source", "occurred_at", "arrived_at", "attributes"]


def is_object(payload: Column) -> Column:
    """Whether the payload is one standard JSON object; keys may repeat."""
    return payload.rlike(r"^\s*\{") & one_document(payload)


def classify_rows(raw: DataFrame) -> DataFrame:
    """Raw telemetry with a quarantine ``reason`` (null when valid)."""
    reason = (
        F.when(F.col("occurred_at").isNull(), F.lit("missing occurred_at"))
        .when(F.col("payload").isNull(), F.lit("missing payload"))
        .when(~is_object(F.col("payload")), F.lit("payload is not one JSON object"))
    )
    allow_repeated_keys(raw.sparkSession)
    return raw.select("*", reason.alias("reason"))


def dedupe_events(valid: DataFrame) -> DataFrame:
    """One event per event_id: the valid copy that arrived first, then smallest payload.

    Only the raw columns cross the shuffle on event_id; ``min_by`` is a
    declarative aggregate, so exact copies collapse in the map-side partial
    aggregation and a hot producer id does not pile its copies onto one
    reducer. The attribute map is built afterwards, once per event.
    """
    row = F.struct("topic", "source", "occurred_at", "arrived_at", "payload")
    order = F.struct(F.col("arrived_at"), F.col("payload"))
    first = valid.groupBy("event_id").agg(F.min_by(row, order).alias("e")).select("event_id", "e.*")
    return with_text_map(first, "payload", "attributes")


def build_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from raw telemetry rows.

    Quarantine holds every invalid row with its reason; events hold one row
    per distinct event_id among valid rows.
    """
    rows = classify_rows(raw)
    valid = rows.where(F.col("reason").isNull()).select("event_id", "topic", "source", "occurred_at", "arrived_at",
                                                       "payload")
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        "event_id", "topic", "source", "occurred_at", "arrived_at", "payload", "reason"
    )
    return dedupe_events(valid), quarantine


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, valid events read from the telemetry table under ``root``."""
    events, _ = build_events(read_table(spark, root, "telemetry"))
    return events


def write_events(events: DataFrame, quarantine: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Write events partitioned by topic and UTC event date, plus the quarantine.

    Partition overwrite is dynamic, so rerunning over the same input replaces
    exactly the partitions it produces and leaves the table unchanged.
    """
    spark = events.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            events.withColumn("event_date", utc_day(F.col("occurred_at")))
            .hint("rebalance", "topic", "event_date")  # a busy topic's day is spread over several files
            .write.mode("overwrite")
            .partitionBy("topic", "event_date")
            .parquet(events_path)
        )
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def ingest_job(spark: SparkSession, root: str, events_path: str, quarantine_path: str) -> DataFrame:
    """Run the ingest job and return the written event table."""
    events, quarantine = build_events(read_table(spark, root, "telemetry"))
    write_events(events, quarantine, events_path, quarantine_path)
    return spark.read.parquet(events_path).select(*EVENT_COLUMNS)
