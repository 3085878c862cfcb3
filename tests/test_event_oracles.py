"""Event-level queries against plain SQL statements of the same results, on sf0.01."""

from __future__ import annotations

import pytest

from alertloom.plans import event_sql as S
from alertloom.plans import queries as Q
from tests.helpers import duck, duck_rows, same_rows, spark_rows

CASES = [
    (Q.topic_counts, S.TOPIC_COUNTS),
    (Q.topic_gate, S.TOPIC_GATE),
    (Q.attr_text_query, S.ATTR_TEXT_REGION),
    (Q.attr_has_query, S.ATTR_HAS_FAILED),
    (Q.attr_number_query, S.ATTR_NUMBER_DURATION),
    (Q.group_by_dimensions, S.GROUP_BY_REGION_SERVICE),
    (Q.group_whole_window, S.ORDERS_PER_HOUR),
    (Q.agg_count, S.PAYMENTS_PER_HOUR_COUNT),
    (Q.agg_sum, S.PAYMENTS_PER_HOUR_SUM_AMOUNT),
    (Q.agg_percentage, S.PAYMENTS_PER_HOUR_FAILED_SHARE),
    (Q.retain_last_n, S.LAST_ARRIVALS_PER_TOPIC),
    (Q.detect_events, S.SLOW_PAYMENTS),
    (Q.quarantine_report, S.QUARANTINE_BY_REASON),
    (Q.window_sliding, S.WINDOW_BREACHES_EVERY_TICK),
    (Q.window_as_of, S.WINDOW_BREACHES_AT_NOON_FEB_15),
    (Q.threshold_gt, S.WINDOW_BREACHES_GREATER_THAN),
    (Q.threshold_ge, S.WINDOW_BREACHES_GREATER_OR_EQUAL),
    (Q.threshold_lt, S.WINDOW_BREACHES_LESS_THAN),
    (Q.threshold_le, S.WINDOW_BREACHES_LESS_OR_EQUAL),
    (Q.round_observed, S.WINDOW_BREACHES_ROUNDED),
    (Q.source_label, S.WINDOW_BREACHES_LABELLED),
    (Q.window_bounds, S.WINDOW_BREACH_BOUNDS),
    (Q.late_events, S.WINDOW_BREACHES_AS_ARRIVED),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, medium, query, sql):
    got = spark_rows(query(spark, medium))
    want = duck_rows(duck(medium), sql)
    assert len(want) > 0
    ok, why = same_rows(got, want)
    assert ok, why
