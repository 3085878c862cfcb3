"""Event-table operators: range scans, topic gating, retention and grouping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertloom.functions.attributes import attr_number, attr_text
from alertloom.functions.evidence import utc_day
from alertloom.session import register_functions

HOUR_MICROS = 3_600_000_000


def scan_time_range(events: DataFrame, topic: str, start: Column, end: Column) -> DataFrame:
    """One topic's events in ``[start, end)``; exact topic match.

    On the stored event table, which is partitioned by topic and UTC date
    (``event_date``), only the folders of that topic and those days are read.
    """
    found = events.where((F.col("topic") == F.lit(topic)) & (F.col("occurred_at") >= start)
                         & (F.col("occurred_at") < end))
    if "event_date" not in events.columns:
        return found
    return found.where(F.col("event_date").between(utc_day(start), utc_day(end))).drop("event_date")


def required_topics(event_rule_rows: list[dict], window_rule_rows: list[dict]) -> list[str]:
    """Distinct topics of all active rules of both kinds."""
    return sorted({r["topic"] for r in event_rule_rows + window_rule_rows if r.get("active") and r.get("topic")})


def topic_gate(events: DataFrame, topics: list[str]) -> DataFrame:
    """Events whose topic is exactly one of ``topics``.

    The topic list comes from the rule tables and is a handful of names, so
    an ``IN`` predicate is used rather than a join.
    """
    if not topics:
        return events.where(F.lit(False))
    return events.where(F.col("topic").isin(topics))


def topic_counts(events: DataFrame) -> DataFrame:
    """Events per exact topic text."""
    return events.groupBy("topic").agg(F.count(F.lit(1)).alias("events"))


def retain_last_n(events: DataFrame, n: int, spread: int = 64) -> DataFrame:
    """The last ``n`` arrivals per topic (arrived_at, then event_id, descending).

    Two rounds of top-n keep a busy topic off a single task: events are
    first ranked within (topic, bucket of event_id), keeping the top ``n``
    of each of ``spread`` buckets, then the survivors (at most
    ``spread * n`` per topic) are ranked per topic. The overall top ``n``
    of a topic are always among the top ``n`` of their buckets, so the
    result is exact.
    """
    order = [F.col("arrived_at").desc(), F.col("event_id").desc()]
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(spread))
    first = Window.partitionBy("topic", "_bucket").orderBy(*order)
    kept = (events.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") <= n).drop("_rn", "_bucket"))
    final = Window.partitionBy("topic").orderBy(*order)
    return kept.withColumn("_rn", F.row_number().over(final)).where(F.col("_rn") <= n).drop("_rn")


def group_by_dimensions(events: DataFrame, topic: str, dimensions: list[str]) -> DataFrame:
    """Row count per distinct dimension text of one topic's events."""
    register_functions(events.sparkSession)
    dims = [attr_text("attributes", d).alias(d) for d in dimensions]
    return (events.where(F.col("topic") == F.lit(topic)).select(*dims)
            .groupBy(*dimensions).agg(F.count(F.lit(1)).alias("events")))


def hourly(events: DataFrame, topic: str, dimensions: list[str], function: str, fact: str | None) -> DataFrame:
    """One window function per epoch-aligned hour and dimension group.

    Functions follow the window-rule definitions: a missing or unreadable
    fact is 0, NaN propagates through SUM, AVERAGE, MIN and MAX, and
    PERCENTAGE counts non-zero facts (NaN included) over all rows.
    """
    register_functions(events.sparkSession)
    x = F.lit(0.0) if fact is None else attr_number("attributes", fact)
    hour = F.floor(F.unix_micros("occurred_at") / F.lit(HOUR_MICROS)).cast("long")
    dims = [attr_text("attributes", d).alias(d) for d in dimensions]
    base = events.where((F.col("topic") == F.lit(topic)) & F.col("occurred_at").isNotNull()).select(
        hour.alias("h"), *dims, x.alias("x"))
    agg = base.groupBy("h", *dimensions).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("x").alias("s"), F.min("x").alias("mn"), F.max("x").alias("mx"),
        F.count_if(F.col("x") != F.lit(0.0)).alias("nz"), F.count_if(F.isnan("x")).alias("nan"))
    cnt = F.col("cnt").cast("double")
    value = {
        "COUNT": cnt,
        "SUM": F.col("s"),
        "AVERAGE": F.col("s") / cnt,
        "MIN": F.when(F.col("nan") > 0, F.lit(float("nan"))).otherwise(F.col("mn")),
        "MAX": F.when(F.col("nan") > 0, F.lit(float("nan"))).otherwise(F.col("mx")),
        "PERCENTAGE": F.col("nz").cast("double") * F.lit(100.0) / cnt,
    }[function]
    return agg.select(
        F.timestamp_micros(F.col("h") * F.lit(HOUR_MICROS)).alias("window_from"), *dimensions,
        value.alias("value"), F.col("cnt").alias("sample_size"))
