"""Operator reports: feeds, queues, backlog, detector statistics and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertloom.functions.evidence import utc_day
from alertloom.session import work_path


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving them to one task.

    The frame is range-partitioned and sorted by ``order``, and written once
    with each row's partition and place there. Range bounds come from a sample,
    so computing them a second time could deal rows out differently. A
    per-partition offset (one count per partition, a tiny table) is then
    added. ``order`` must be a total order.
    """
    path = work_path(df.sparkSession, "sorted")
    # the id's upper 31 bits are the partition, the lower 33 the row's place in it
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).write.parquet(path)
    local = df.sparkSession.read.parquet(path).select(
        *df.columns, F.shiftright("_at", 33).alias("_pid"),
        (F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local"))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")


def resolution_times(alerts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per detector: alerts, resolved alerts, median and max seconds to resolve.

    The median is exact (mean of the two middle values for an even count)
    and no detector's durations are gathered or sorted in one task:

    1. Durations are counted per whole second (a partial aggregate); a
       running count over those seconds, bounded by the span of durations
       rather than by the number of alerts, finds the second holding each
       middle rank and the rank's offset within it.
    2. Only durations in those seconds are counted per distinct value, and
       a running count within each such second finds the middle values.
    """
    total = alerts.groupBy("detector_id").agg(F.count(F.lit(1)).alias("alerts"))
    secs = (F.unix_micros("resolved_at") - F.unix_micros("raised_at")) / F.lit(1_000_000.0)
    d = resolved.select("detector_id", secs.alias("s"), F.floor(secs).alias("b"))
    n = d.groupBy("detector_id").agg(F.count(F.lit(1)).alias("resolved"), F.max("s").alias("max_seconds"))
    per_bucket = d.groupBy("detector_id", "b").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("detector_id").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = per_bucket.withColumn("hi", F.sum("c").over(w)).withColumn("lo", F.col("hi") - F.col("c") + 1).join(
        n.select("detector_id", "resolved"), "detector_id")
    ranks = buckets.select("detector_id", "b", "lo", "hi",
                           F.explode(F.array(F.floor((F.col("resolved") + 1) / 2).cast("long"),
                                             F.ceil((F.col("resolved") + 1) / 2).cast("long"))).alias("k"))
    # (detector, bucket, rank within bucket) for each middle rank
    wanted = ranks.where((F.col("lo") <= F.col("k")) & (F.col("k") <= F.col("hi"))).select(
        "detector_id", "b", "k", (F.col("k") - F.col("lo") + 1).alias("r"))
    in_wanted = d.join(wanted.select("detector_id", "b").distinct(), ["detector_id", "b"], "left_semi")
    per_value = in_wanted.groupBy("detector_id", "b", "s").agg(F.count(F.lit(1)).alias("c"))
    wv = Window.partitionBy("detector_id", "b").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    values = per_value.withColumn("hi", F.sum("c").over(wv)).withColumn("lo", F.col("hi") - F.col("c") + 1)
    picked = values.join(wanted, ["detector_id", "b"]).where(
        (F.col("lo") <= F.col("r")) & (F.col("r") <= F.col("hi")))
    mids = picked.groupBy("detector_id").agg(
        (F.sum("s") / F.count(F.lit(1))).alias("median_seconds"))
    return (total.join(n, "detector_id", "left").join(mids, "detector_id", "left").select(
        "detector_id", "alerts", F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"),
        "median_seconds", "max_seconds"))


def daily_detector_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct non-null sources per UTC day, detector and severity."""
    return alerts.groupBy(utc_day(F.col("raised_at")).alias("day"), "detector_id", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("source").alias("distinct_sources"))


def backlog_by_day(cases: DataFrame, last_day: Column) -> DataFrame:
    """Open cases at the end of each UTC day per case type, with daily opens and closes.

    Open at the end of day d = opened through d minus closed through d, so
    the report is two small daily counts and a running sum per case type;
    the day grid per case type runs from its first opening to ``last_day``.
    """
    opened = cases.groupBy("case_type_id", utc_day(F.col("opened_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("opened"))
    closed = cases.where(F.col("closed_at").isNotNull()).groupBy(
        "case_type_id", utc_day(F.col("closed_at")).alias("day")).agg(F.count(F.lit(1)).alias("closed"))
    first = cases.groupBy("case_type_id").agg(F.min(utc_day(F.col("opened_at"))).alias("first_day"))
    grid = first.select("case_type_id", F.explode(F.sequence("first_day", F.greatest("first_day", last_day)))
                        .alias("day"))
    g = grid.join(opened, ["case_type_id", "day"], "left").join(closed, ["case_type_id", "day"], "left").fillna(
        0, ["opened", "closed"])
    w = Window.partitionBy("case_type_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("open_cases", (F.sum("opened").over(w) - F.sum("closed").over(w)).cast("long"))
    return g.where((F.col("open_cases") != 0) | (F.col("opened") != 0) | (F.col("closed") != 0)).select(
        "day", "case_type_id", "open_cases", F.col("opened").cast("long"), F.col("closed").cast("long"))
