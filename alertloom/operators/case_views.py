"""Views of cases for the people who work on them and on the case types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.operators.alerts import IDENTITY
from alertloom.operators.cases import is_blank
from alertloom.operators.reports import positions

CASE = ["case_type_id", "classifier", "case_seq"]


def classifier_health(classified: DataFrame, case_type_ids: DataFrame) -> DataFrame:
    """Per case type, how its classifier spreads the claimed alerts over cases.

    ``case_type_ids`` has every ``case_type_id``; types that claim nothing get zeros.
    """
    keys = classified.groupBy("case_type_id", "classifier").agg(F.count("*").alias("n"), F.first(is_blank(F.col("classifier"))).alias("blank"))
    in_case = F.when(~F.col("blank"), F.col("n"))
    types = keys.groupBy("case_type_id").agg(
        F.sum("n").alias("claimed_alerts"), F.sum(F.when(F.col("blank"), F.col("n"))).alias("unclassified_alerts"),
        F.count(in_case).alias("cases"), F.count_if(in_case == 1).alias("single_alert_cases"), F.max(in_case).alias("largest_case_alerts"))
    return case_type_ids.join(types, "case_type_id", "left").fillna(0)


def related_cases(cases: DataFrame, membership: DataFrame) -> DataFrame:
    """Pairs of cases that share alerts, with the number shared.

    An alert is in one case per case type at most, so its list of cases is
    short. Alerts with the same list are counted first and only then paired.
    """
    lists = membership.groupBy("alert_id").agg(F.array_sort(F.collect_set(F.struct(*CASE))).alias("held"))
    lists = lists.where(F.size("held") > 1).groupBy("held").agg(F.count("*").alias("n"))
    pair = F.explode(F.expr("""flatten(transform(held, (one, i) ->
        transform(slice(held, i + 2, size(held)), other -> struct(one, other))))"""))
    pairs = lists.select("n", pair.alias("pair")).select("n", "pair.one", "pair.other").groupBy("one", "other").agg(
        F.sum("n").alias("shared_alerts"))
    known = cases.select(F.struct(*CASE).alias("one"), "case_type_id", "classifier", "opened_at", "alert_count")
    others = known.select(F.col("one").alias("other"), *(F.col(c).alias(f"other_{c}") for c in known.columns[1:]))
    return pairs.join(known, "one").join(others, "other").select(
        "case_type_id", "classifier", "opened_at", "other_case_type_id", "other_classifier", "other_opened_at",
        "alert_count", "other_alert_count", "shared_alerts")


def case_timeline(cases: DataFrame, membership: DataFrame) -> DataFrame:
    """Alerts, resolutions and the closure of every case, numbered in time order.

    ``membership`` has ``resolved_at``, null for open alerts. All entries are
    numbered in one distributed sort and each case's first number is taken
    off, so a case with a large part of all alerts is not sorted in one task.
    """
    alert = [*IDENTITY, "severity", "source"]

    def entry(step: int, name: str, at: str):
        return F.struct(F.lit(step).alias("step"), F.lit(name).alias("entry"), F.col(at).alias("entry_at"))

    resolution = F.when(F.col("resolved_at").isNotNull(), entry(1, "resolution", "resolved_at"))
    entries = membership.select(*CASE, *alert, F.explode(F.array_compact(F.array(entry(0, "alert", "raised_at"), resolution))).alias("e"))
    entries = entries.select(*CASE, *alert, "e.*", F.lit(None).cast("string").alias("reason"))
    closures = cases.where("closed_at is not null").select(
        *CASE, entry(2, "closure", "closed_at").alias("e"), F.col("closed_reason").alias("reason")).select(*CASE, "e.*", "reason")
    order = [*CASE, "entry_at", "step", "alert_kind", "detector_id", "raised_at", "event_id", "dimension_values"]
    numbered = positions(entries.unionByName(closures, allowMissingColumns=True), [F.col(c).asc() for c in order], "at")
    first = numbered.groupBy(*CASE).agg((F.min("at") - 1).alias("before"))
    return numbered.join(first.join(cases.select(*CASE, "opened_at"), CASE), CASE).select(
        "case_type_id", "classifier", "opened_at", (F.col("at") - F.col("before")).alias("position"), "entry", "entry_at", *alert, "reason")
