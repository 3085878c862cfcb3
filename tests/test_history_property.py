"""Case history against a naive replay that visits every 10-second sweep in turn.

Scenarios are random but seeded: a few case keys per closing policy, alerts
spread over an hour, some resolved (never before they were raised), some
explicit closures. The naive replay walks every instant in order (alerts,
then closures, then the sweep) and is the definition the fold must match.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from alertloom.operators import lifecycle as LC
from alertloom.operators import rules as R
from alertloom.operators import versions as V
from tests.builders import case_type

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 1, tzinfo=UTC)
SWEEP_US = 10_000_000
POLICIES = [("ct-count", "COUNT", 3, None), ("ct-dur", "DURATION", None, 600), ("ct-both", "BOTH", 4, 300),
            ("ct-any", "ANY", 2, 900), ("ct-off", "DISABLED", 100, 1), ("ct-null", "COUNT", None, None)]


def us(t: dt.datetime) -> int:
    return int(t.timestamp() * 1_000_000)


def scenario(seed: int):
    rnd = random.Random(seed)
    alerts, resolved, closures = [], [], []
    n = 0
    for ct, *_ in POLICIES:
        for key in range(3):
            cls = f"k{key}"
            for _ in range(rnd.randint(1, 9)):
                n += 1
                raised = T0 + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 3600), rnd.randint(0, 360) * 10]))
                aid = f"a{n}"
                alerts.append((ct, cls, aid, raised))
                if rnd.random() < 0.8:
                    resolved.append((aid, raised + dt.timedelta(seconds=rnd.choice([0, rnd.randint(0, 1800)]))))
            if rnd.random() < 0.3:
                closures.append((len(closures) + 1, ct, cls, T0 + dt.timedelta(seconds=rnd.randint(0, 3600)), "manual"))
    return alerts, resolved, closures


def naive(alerts, resolved, closures, as_of_us, edits=()):
    """Replay every alert, closure and sweep instant per key; return the cases.

    ``edits`` are (case type, time, new policy), in time order.
    """
    limits = {ct: (p, c, a) for ct, p, c, a in POLICIES}
    res = {aid: us(t) for aid, t in resolved}
    out = []
    keys = sorted({(ct, cls) for ct, cls, _, _ in alerts})
    for ct, cls in keys:
        mine = sorted((us(t), aid) for c, k, aid, t in alerts if (c, k) == (ct, cls) and us(t) <= as_of_us)
        clos = sorted((us(t), cid, reason) for cid, c, k, t, reason in closures if (c, k) == (ct, cls)
                      and us(t) <= as_of_us)
        if not mine:
            continue
        steps = [(t, 0, aid) for t, aid in mine] + [(t, 1, (cid, r)) for t, cid, r in clos]
        first = mine[0][0]
        s = -(-first // SWEEP_US) * SWEEP_US
        while s <= as_of_us:
            steps.append((s, 2, None))
            s += SWEEP_US
        steps.sort(key=lambda x: (x[0], x[1]))
        case = None
        for t, kind, payload in steps:
            if kind == 0:
                if case is None:
                    case = {"opened": t, "members": [], "closed": None, "reason": None}
                    out.append((ct, cls, case))
                case["members"].append(payload)
            elif case is not None and case["closed"] is None:
                if kind == 1:
                    case["closed"], case["reason"] = t, payload[1]
                    case = None
                    continue
                p, limit, after = limits[ct]
                p = ([p] + [new for c, at, new in edits if c == ct and at <= t])[-1]
                done = all(m in res and res[m] <= t for m in case["members"])
                quiet = limit is not None and len(case["members"]) < limit
                old = after is not None and case["opened"] + after * 1_000_000 < t
                ok = {"COUNT": quiet, "DURATION": old, "BOTH": quiet and old, "ANY": quiet or old}.get(p, False)
                if done and ok:
                    case["closed"] = t
                    case["reason"] = f"all {len(case['members'])} alert(s) resolved; policy satisfied"
                    case = None
    return sorted((ct, cls, c["opened"], c["closed"], c["reason"], len(c["members"])) for ct, cls, c in out)


# policies that change during the hour, once exactly at a sweep and once between two
EDITS = [("ct-count", us(T0) + 900_000_000, "DISABLED"), ("ct-off", us(T0) + 1_203_000_000, "ANY"),
         ("ct-any", us(T0) + 1_500_000_000, "DURATION"), ("ct-count", us(T0) + 1_800_000_000, "COUNT")]


@pytest.mark.parametrize("edits", [[], EDITS], ids=["as given", "edited"])
def test_history_matches_naive_replay(spark, edits):
    rows = [case_type(id=ct, auto_close_policy=p, auto_close_count=c, auto_close_after_seconds=a) for ct, p, c, a in POLICIES]
    log = [dict(edit_id=n, rule_kind="case_type", rule_id=ct, changed_us=at, auto_close_policy=p)
           for n, (ct, at, p) in enumerate(edits)]
    versions = V.versions(rows, log, "case_type") if edits else None
    cts, _ = R.compile_case_types(spark, rows)
    for seed in range(4):
        alerts, resolved, closures = scenario(seed)
        as_of = us(T0 + dt.timedelta(seconds=3000))
        members = spark.createDataFrame(
            [(ct, cls, aid, t, "Detector") for ct, cls, aid, t in alerts],
            "case_type_id STRING, classifier STRING, alert_id STRING, raised_at TIMESTAMP, detector_name STRING")
        res = spark.createDataFrame(resolved, "alert_id STRING, resolved_at TIMESTAMP")
        clo = spark.createDataFrame(closures, "closure_id BIGINT, case_type_id STRING, classifier STRING, "
                                              "closed_at TIMESTAMP, reason STRING")
        cases, _ = LC.history(members, res, clo, cts, as_of, versions=versions)
        got = sorted((r["case_type_id"], r["classifier"], r["o"], r["c"], r["closed_reason"], r["alert_count"])
                     for r in cases.select("*", F.unix_micros("opened_at").alias("o"),
                                           F.unix_micros("closed_at").alias("c")).collect())
        assert got == naive(alerts, resolved, closures, as_of, edits), f"seed {seed}"
