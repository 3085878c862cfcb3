"""Laws that hold between queries, checked on the small tables with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from alertloom.plans import case_queries as CQ
from alertloom.plans import queries as Q
from tests.helpers import same_rows, spark_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_ingest_keeps_one_valid_row_per_event(spark, odd):
    ev = Q.ingest_telemetry(spark, odd)
    assert ev.count() == ev.select("event_id").distinct().count()
    assert ev.where(F.col("occurred_at").isNull() | F.col("attributes").isNull()).count() == 0


def test_merging_a_batch_into_open_cases_equals_one_rollup(spark, odd):
    merged = Q.attach_or_open(spark, odd).drop("origin")
    rolled = Q.case_rollup(spark, odd).select(*merged.columns)
    ok, why = same_rows(spark_rows(merged), spark_rows(rolled))
    assert ok, why


def test_alerts_before_a_close_never_join_a_later_case(spark, odd):
    rec = CQ.case_recurrence(spark, odd)
    w = Window.partitionBy("case_type_id", "classifier").orderBy("raised_at", "case_seq")
    backwards = rec.withColumn("prev", F.lag("case_seq").over(w)).where(F.col("case_seq") < F.col("prev"))
    assert backwards.count() == 0
    assert rec.where(F.col("case_seq") > 1).count() > 0


def test_flagship_cases_equal_rollup_and_keys_are_unique(spark, odd):
    cases = Q.rule_driven_funnel(spark, odd)
    assert cases.count() == cases.select("case_type_id", "classifier").distinct().count()
    rolled = Q.case_rollup(spark, odd)
    ok, why = same_rows(spark_rows(cases.drop("status")), spark_rows(rolled.select(*cases.drop("status").columns)))
    assert ok, why


def test_memberships_count_each_case_alerts(spark, odd):
    members = CQ.case_memberships(spark, odd).groupBy("case_type_id", "classifier", "opened_at").count()
    cases = CQ.case_history(spark, odd).select("case_type_id", "classifier", "opened_at", "alert_count")
    joined = cases.join(members, ["case_type_id", "classifier", "opened_at"], "full_outer")
    assert joined.where(F.col("count").isNull() | (F.col("count") != F.col("alert_count"))).count() == 0
