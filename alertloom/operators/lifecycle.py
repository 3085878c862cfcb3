"""Case lifecycle: auto-close sweeps, explicit closes and full case history.

A sweep at time ``now`` closes an open case when its type exists, its policy
is not DISABLED, every member alert is resolved by ``now`` and the policy
holds: COUNT needs ``alert_count < auto_close_count``; DURATION needs
``opened_at + auto_close_after < now``; BOTH needs both; ANY either. A null
limit never satisfies its condition.

Case history replays that over time. Sweeps run at every multiple of the
sweep interval, explicit closures close the open case of their key at their
time, a closed case never reopens and the next alert for its key opens a new
case. At one instant the order is alerts, resolutions, closures, sweep.

The replay is sequential per case key, but only at sweep granularity: all
alerts of a key within one sweep interval (and between the same explicit
closures) enter together, so they are first aggregated into one row per
(key, interval) with a partial aggregate. The per-key fold in
``applyInPandas`` therefore sees at most one row per sweep interval plus one
per closure, however many alerts a hot key receives.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.model import SWEEP_SECONDS
from alertloom.operators.cases import case_type_table
from alertloom.operators.rules import CaseType
from alertloom.operators.versions import FAR, Version
from alertloom.session import cut_lineage, work_path

MICROS = 1_000_000


def gate(members: DataFrame, resolved: DataFrame, as_of: Column) -> DataFrame:
    """(case_type_id, classifier, all_resolved) for each case key.

    A member with no resolution at or before ``as_of`` keeps the gate shut.
    """
    res = resolved.select("alert_id", "resolved_at")
    j = members.join(res, "alert_id", "left")
    ok = F.coalesce(F.col("resolved_at") <= as_of, F.lit(False))
    return j.groupBy("case_type_id", "classifier").agg(F.bool_and(ok).alias("all_resolved"))


def policy_decision(cases: DataFrame, now: Column) -> DataFrame:
    """Adds ``quiet``, ``old`` and ``policy_ok`` for each case row.

    Needs ``alert_count``, ``opened_at``, ``auto_close_policy``,
    ``auto_close_count`` and ``auto_close_after_seconds``.
    """
    quiet = F.coalesce(F.col("alert_count") < F.col("auto_close_count"), F.lit(False))
    old = F.coalesce(F.col("opened_at") + F.make_dt_interval(secs=F.col("auto_close_after_seconds")) < now,
                     F.lit(False))
    pol = F.col("auto_close_policy")
    ok = (F.when(pol == "COUNT", quiet).when(pol == "DURATION", old).when(pol == "BOTH", quiet & old)
          .when(pol == "ANY", quiet | old).otherwise(F.lit(False)))
    return cases.withColumn("quiet", quiet).withColumn("old", old).withColumn("policy_ok", F.coalesce(ok, F.lit(False)))


def with_policy(cases: DataFrame, case_types: list[CaseType]) -> DataFrame:
    """Joins each case to its type's closing policy (left join: unknown types get nulls)."""
    meta = F.broadcast(case_type_table(cases.sparkSession, case_types).select(
        F.col("id").alias("case_type_id"), "auto_close_policy", "auto_close_count", "auto_close_after_seconds"))
    return cases.join(meta, "case_type_id", "left")


def closed_reason(alert_count: Column) -> Column:
    return F.format_string("all %d alert(s) resolved; policy satisfied", alert_count)


def sweep(cases: DataFrame, gates: DataFrame, case_types: list[CaseType], now: Column) -> DataFrame:
    """Every open case with its sweep decision ``closes`` at ``now``."""
    c = with_policy(cases, case_types).join(gates, ["case_type_id", "classifier"], "left")
    c = policy_decision(c, now)
    return c.withColumn("closes", F.coalesce(F.col("all_resolved"), F.lit(False)) & F.col("policy_ok"))


def close_explicit(cases: DataFrame, closures: DataFrame) -> DataFrame:
    """The applying closure of each case: same key, at or after opening, earliest first."""
    c = cases.select("case_type_id", "classifier", "opened_at")
    j = c.join(closures.select("case_type_id", "classifier", "closed_at", "closure_id", "reason"),
               ["case_type_id", "classifier"]).where(F.col("closed_at") >= F.col("opened_at"))
    pick = F.min_by(F.struct("closed_at", F.col("reason").alias("closed_reason")), F.struct("closed_at", "closure_id"))
    return j.groupBy("case_type_id", "classifier").agg(pick.alias("c")).select(
        "case_type_id", "classifier", "c.closed_at", "c.closed_reason")


# ---- history ---------------------------------------------------------------

FOLD_SCHEMA = ("row_kind STRING, case_type_id STRING, classifier STRING, slot BIGINT, epoch INT, case_seq BIGINT, "
               "opened_us BIGINT, closed_us BIGINT, closed_reason STRING")


def _policy_close_time(policy, limit, after_us, o, n, r, s_us):
    """Earliest sweep instant (micros) at which the open case closes, or None."""
    if r is None or policy not in ("COUNT", "DURATION", "BOTH", "ANY"):
        return None
    t_res = -(-r // s_us) * s_us
    quiet = limit is not None and n < limit
    t_old = None if after_us is None else ((o + after_us) // s_us + 1) * s_us
    if policy == "COUNT":
        return t_res if quiet else None
    if policy == "DURATION":
        return None if t_old is None else max(t_res, t_old)
    if policy == "BOTH":
        return max(t_res, t_old) if quiet and t_old is not None else None
    if quiet:
        return t_res
    return None if t_old is None else max(t_res, t_old)


def _close_time(policies: list[tuple], opened: int, count: int, resolved: int | None, sweep_us: int):
    """Earliest sweep instant at which the policy then in force closes the case, or None.

    ``policies`` has (from, to, policy, count limit, age limit in micros) in time order.
    """
    for start, end, policy, limit, after_us in policies:
        t = _policy_close_time(policy, limit, after_us, opened, count, resolved, sweep_us)
        if t is not None:
            t = max(t, -(-start // sweep_us) * sweep_us)
            if t < end:
                return t
    return None


def _make_fold(policies: dict[str, list[tuple]], sweep_us: int, as_of_us: int):
    def fold(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        ct_id, classifier = key
        rows = pdf.sort_values(["t", "order"], kind="mergesort").itertuples(index=False)
        out = []
        seq = 0
        state = None  # [opened_us, n, r or None]

        def emit_close(t, reason):
            out.append(("case", ct_id, classifier, None, None, seq, state[0], t, reason))

        def try_auto(before):
            nonlocal state
            if state is None:
                return
            t = _close_time(policies.get(ct_id, []), *state, sweep_us)
            if t is not None and t <= as_of_us and (before is None or t < before):
                emit_close(t, f"all {state[1]} alert(s) resolved; policy satisfied")
                state = None

        for r in rows:
            if r.kind == "unit":
                try_auto(r.t)
                if state is None:
                    seq += 1
                    state = [r.t, 0, 0]
                state[1] += int(r.n)
                state[2] = None if (state[2] is None or r.unresolved) else max(state[2], int(r.r))
                out.append(("unit", ct_id, classifier, int(r.slot), int(r.epoch), seq, None, None, None))
            else:
                try_auto(r.t)
                if state is not None:
                    emit_close(int(r.t), r.reason)
                    state = None
        try_auto(None)
        if state is not None:
            out.append(("case", ct_id, classifier, None, None, seq, state[0], None, None))
        return pd.DataFrame(out, columns=["row_kind", "case_type_id", "classifier", "slot", "epoch", "case_seq",
                                          "opened_us", "closed_us", "closed_reason"])
    return fold


def history(members: DataFrame, resolved: DataFrame, closures: DataFrame | None, case_types: list[CaseType],
            as_of: int, sweep_seconds: int = SWEEP_SECONDS,
            versions: list[Version] | None = None) -> tuple[DataFrame, DataFrame]:
    """(cases, membership) of the full case history up to ``as_of`` (epoch micros).

    ``members`` are claimed, classified alerts with ``alert_id``;
    ``resolved`` has (alert_id, resolved_at); ``closures`` has
    (closure_id, case_type_id, classifier, closed_at, reason) or is None.
    Cases carry ``case_seq`` (1, 2, ... per key by opening time). The
    membership keeps the members' columns and has ``resolved_at``.

    ``versions`` are the case types over time, where they were edited: a case
    keeps the priority in force when it opened, and each sweep uses the policy
    in force at its instant. Without them ``case_types`` hold throughout.
    """
    spark = members.sparkSession
    s_us = sweep_seconds * MICROS
    as_of_lit = F.timestamp_micros(F.lit(as_of))
    m = members.where(F.col("raised_at") <= as_of_lit)
    res = resolved.where(F.col("resolved_at") <= as_of_lit).select("alert_id", "resolved_at")
    m = m.join(res, "alert_id", "left")
    t = F.unix_micros("raised_at")
    m = m.withColumn("slot", F.ceil(t / F.lit(s_us)).cast("long"))
    key = ["case_type_id", "classifier"]
    if closures is not None:
        clo = closures.where(F.col("closed_at") <= as_of_lit).select(*key, "closure_id", "closed_at", "reason")
        slots = clo.groupBy(*key, F.ceil(F.unix_micros("closed_at") / F.lit(s_us)).cast("long").alias("slot")).agg(
            F.collect_list("closed_at").alias("closed_in_slot"))
        m = m.join(slots, [*key, "slot"], "left").withColumn(
            "epoch", F.coalesce(F.size(F.filter("closed_in_slot", lambda c: c < F.col("raised_at"))), F.lit(0)))
    else:
        clo = None
        m = m.withColumn("epoch", F.lit(0))
    # written once, as the units, the membership and the roll-up all read it
    path = work_path(spark, "case-members")
    m.drop("closed_in_slot").write.parquet(path)
    m = spark.read.schema(m.drop("closed_in_slot").schema).parquet(path)
    units = m.groupBy(*key, "slot", "epoch").agg(
        F.min(t).alias("t"), F.count(F.lit(1)).alias("n"),
        F.max(F.col("resolved_at").isNull()).alias("unresolved"),
        F.max(F.unix_micros("resolved_at")).alias("r"))
    unit_rows = units.select(*key, F.lit("unit").alias("kind"), "t", F.lit(0).alias("order"), "slot", "epoch", "n",
                             "unresolved", "r", F.lit(None).cast("string").alias("reason"))
    rows = unit_rows
    if clo is not None:
        # closures only matter for keys that have alerts
        live = units.select(*key).distinct()
        clo_rows = clo.join(live, key, "left_semi").select(
            *key, F.lit("closure").alias("kind"), F.unix_micros("closed_at").alias("t"), F.lit(1).alias("order"),
            F.lit(None).cast("long").alias("slot"), F.lit(None).cast("int").alias("epoch"),
            F.lit(None).cast("long").alias("n"), F.lit(None).cast("boolean").alias("unresolved"),
            F.lit(None).cast("long").alias("r"), "reason")
        rows = rows.unionByName(clo_rows)
    known = {c.id for c in case_types}
    periods = [(v.row, -FAR if v.valid_from_us is None else v.valid_from_us, FAR if v.valid_to_us is None else v.valid_to_us)
               for v in versions or [Version(vars(c), None, None) for c in case_types] if v.row["id"] in known]
    policies: dict[str, list[tuple]] = {}
    for row, start, end in periods:
        after = row["auto_close_after_seconds"]
        policies.setdefault(row["id"], []).append(
            (start, end, row["auto_close_policy"], row["auto_close_count"], None if after is None else int(after) * MICROS))
    # ship this module's code with the task so executors need no install
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folded = rows.groupBy(*key).applyInPandas(_make_fold(policies, s_us, as_of), FOLD_SCHEMA)
    folded = cut_lineage(folded)
    assign = folded.where(F.col("row_kind") == "unit").select(*key, "slot", "epoch", "case_seq")
    membership = m.join(assign, [*key, "slot", "epoch"])
    case_rows = folded.where(F.col("row_kind") == "case").select(
        *key, "case_seq", F.timestamp_micros("opened_us").alias("opened_at"),
        F.timestamp_micros("closed_us").alias("closed_at"), "closed_reason")
    agg = membership.groupBy(*key, "case_seq").agg(
        F.max("raised_at").alias("last_alert_at"), F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_set("detector_name")).alias("detector_names"))
    meta = F.broadcast(spark.createDataFrame(
        [(row["id"], row["name"], row["priority"], start, end) for row, start, end in periods],
        "id STRING, case_type_name STRING, priority STRING, start BIGINT, end BIGINT"))
    opened = F.unix_micros("opened_at")
    in_force = (F.col("case_type_id") == F.col("id")) & (opened >= F.col("start")) & (opened < F.col("end"))
    cases = case_rows.join(agg, [*key, "case_seq"]).join(meta, in_force, "left").drop("id", "start", "end").withColumn(
        "status", F.when(F.col("closed_at").isNull(), F.lit("OPEN")).otherwise(F.lit("CLOSED")))
    return cases, membership
