"""Correlation: case types claim and classify alerts; claimed alerts fold into cases.

Every alert is offered to every case type in one projection (an array of
per-type structs, exploded in a second projection). A case type claims an
alert when its filter holds; its classifier, evaluated only on claimed
alerts, gives the case key text. Alerts whose classifier is null or blank
are reported and join no case of that type. The case table is one
aggregate on (case_type_id, classifier); partial aggregation keeps a hot
key from landing on a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.operators.alerts import IDENTITY
from alertloom.operators.rules import CaseType, claims
from alertloom.session import cut_lineage, register_functions, strict_expressions, text_or_null

# Java's notion of white space (Character.isWhitespace): no-break spaces excluded.
BLANK = r"^\p{javaWhitespace}*$"


def case_type_table(spark, case_types: list[CaseType]) -> DataFrame:
    """Compiled case types as a small frame keyed by number (one row per type)."""
    rows = [(c.idx, c.id, c.name, c.priority, c.auto_close_policy, c.auto_close_count, c.auto_close_after_seconds)
            for c in case_types]
    return spark.createDataFrame(rows, "ct INT, id STRING, name STRING, priority STRING, auto_close_policy STRING, "
                                       "auto_close_count INT, auto_close_after_seconds BIGINT")


def is_blank(classifier: Column) -> Column:
    return classifier.isNull() | classifier.rlike(BLANK)


def _text(expression: str) -> Column:
    """An expression's value as text; null where it is null or fails for that alert."""
    return text_or_null(F.expr(expression).cast("string"))


def classify(alerts: DataFrame, case_types: list[CaseType]) -> DataFrame:
    """(ct, case_type_id, classifier, alert columns...) per claimed (case type, alert).

    ``classifier`` is the classifier's value as text, null when it is null
    or fails for that alert.
    """
    spark = alerts.sparkSession
    register_functions(spark)
    cols = alerts.columns
    if not case_types:
        return alerts.select(F.lit(None).cast("int").alias("ct"), F.lit(None).cast("string").alias("case_type_id"),
                             F.lit(None).cast("string").alias("classifier"), *cols).where(F.lit(False))
    with strict_expressions(spark):
        offers = F.array(*[
            F.when(claims(_text(ct.filter), ct.filter_type),
                   F.struct(F.lit(ct.idx).alias("ct"), F.lit(ct.id).alias("case_type_id"),
                            _text(ct.classifier).alias("classifier")))
            for ct in case_types
        ])
        projected = alerts.select(*cols, F.array_compact(offers).alias("offers"))
    # a plain explode would also evaluate every filter and classifier a second time, to leave out empty arrays
    exploded = projected.select(*cols, F.explode_outer("offers").alias("o")).where(F.col("o").isNotNull())
    return exploded.select(
        F.col("o.ct").alias("ct"),
        F.col("o.case_type_id").alias("case_type_id"),
        F.col("o.classifier").alias("classifier"),
        *cols,
    )


def fanout(classified: DataFrame) -> DataFrame:
    """Claimed alerts with a usable case key (classifier neither null nor blank)."""
    return classified.where(~is_blank(F.col("classifier")))


def unclassified(classified: DataFrame) -> DataFrame:
    """Claimed alerts whose classifier is null or blank."""
    return classified.where(is_blank(F.col("classifier")))


def rollup(members: DataFrame, case_types: list[CaseType], keys: tuple[str, ...] = ()) -> DataFrame:
    """One case row per (case type, classifier[, extra keys]) over its member alerts.

    Members are unique alerts per key, so ``count`` is the distinct member
    count; detector names are a sorted distinct set, bounded by the number
    of rules.
    """
    group = ["ct", "case_type_id", "classifier", *keys]
    agg = members.groupBy(*group).agg(
        F.min("raised_at").alias("opened_at"),
        F.max("raised_at").alias("last_alert_at"),
        F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_set("detector_name")).alias("detector_names"),
    )
    if not case_types:
        return agg.select(*group[1:], F.lit(None).cast("string").alias("case_type_name"),
                          F.lit(None).cast("string").alias("priority"), "opened_at", "last_alert_at",
                          "alert_count", "detector_names", "ct")
    meta = F.broadcast(case_type_table(members.sparkSession, case_types).select(
        "ct", F.col("name").alias("case_type_name"), "priority"))
    return agg.join(meta, "ct").select(
        "case_type_id", "classifier", *keys, "case_type_name", "priority",
        "opened_at", "last_alert_at", "alert_count", "detector_names", "ct",
    )


def member_columns() -> list[str]:
    return ["case_type_id", "classifier", *IDENTITY]


def merge_batch(open_cases: DataFrame, batch: DataFrame) -> DataFrame:
    """Attach a batch of claimed alerts to open cases, opening cases for new keys.

    The batch is folded per key already (``rollup``), so the merge is a
    join of two tables with one row per case key, never of alerts. ``origin``
    tells whether each resulting case was untouched, attached to or opened.
    """
    key = ["case_type_id", "classifier"]
    old = open_cases.select(*key, *[F.col(c).alias(f"o_{c}") for c in
                                   ["ct", "case_type_name", "priority", "opened_at", "last_alert_at",
                                    "alert_count", "detector_names"]])
    new = batch.select(*key, *[F.col(c).alias(f"n_{c}") for c in
                               ["ct", "case_type_name", "priority", "opened_at", "last_alert_at",
                                "alert_count", "detector_names"]])
    j = old.join(new, key, "full_outer")
    both = F.col("o_alert_count").isNotNull() & F.col("n_alert_count").isNotNull()
    return j.select(
        *key,
        F.coalesce("o_case_type_name", "n_case_type_name").alias("case_type_name"),
        F.coalesce("o_priority", "n_priority").alias("priority"),
        F.coalesce(F.least("o_opened_at", "n_opened_at"), "o_opened_at", "n_opened_at").alias("opened_at"),
        F.coalesce(F.greatest("o_last_alert_at", "n_last_alert_at"), "o_last_alert_at",
                   "n_last_alert_at").alias("last_alert_at"),
        (F.coalesce("o_alert_count", F.lit(0)) + F.coalesce("n_alert_count", F.lit(0))).alias("alert_count"),
        F.when(both, F.array_sort(F.array_union("o_detector_names", "n_detector_names")))
        .otherwise(F.coalesce("o_detector_names", "n_detector_names")).alias("detector_names"),
        F.when(F.col("n_alert_count").isNull(), F.lit("untouched"))
        .when(F.col("o_alert_count").isNull(), F.lit("opened"))
        .otherwise(F.lit("attached")).alias("origin"),
        F.coalesce("o_ct", "n_ct").alias("ct"),
    )


def attach_or_open(members: DataFrame, case_types: list[CaseType], cut: Column) -> DataFrame:
    """Cases from alerts raised before ``cut``, merged with the batch raised from ``cut`` on.

    Both parts are folded in one pass and kept, so that the alerts are found only once.
    """
    parts = cut_lineage(rollup(members.withColumn("in_batch", F.col("raised_at") >= cut), case_types, ("in_batch",)))
    return merge_batch(parts.where(~F.col("in_batch")), parts.where("in_batch"))
