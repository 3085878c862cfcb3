"""Rule history: the version of each rule in force at any moment.

A rule starts as its row in the rule table. Each later edit of the same
kind and id, taken in (changed_at, edit_id) order, yields a new version
from its ``changed_at`` on; a null field in an edit leaves the value
unchanged. Edits naming no known rule are ignored, and a repeated edit
gives a version equal to the last one, which is merged away.

Versions are plain rule rows with a validity range ``[from, to)`` in epoch
microseconds (None for an open end). Event rules use the version in force
at the event's ``occurred_at``; window rules the version in force at each
tick.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edit field -> rule field it replaces, per rule kind.
EDITABLE = {
    "event": {"active": "active", "expression": "condition"},
    "window": {"active": "active", "threshold": "threshold"},
    "case_type": {"priority": "priority", "auto_close_policy": "auto_close_policy"},
}


@dataclass
class Version:
    row: dict
    valid_from_us: int | None
    valid_to_us: int | None


def edit_rows(edits: DataFrame) -> list[dict]:
    """Rule edits collected with ``changed_at`` as epoch micros (``changed_us``).

    The edit table is configuration: a few rows per changed rule.
    """
    return [r.asDict(recursive=True) for r in
            edits.select("*", F.unix_micros("changed_at").alias("changed_us")).drop("changed_at").collect()]


def usable(threshold: float | None) -> bool:
    """Whether a window rule can run with this threshold."""
    return threshold is not None and not math.isnan(threshold)


def edits_by_rule(edits: list[dict], kind: str) -> dict[str, list[dict]]:
    """The edits of each rule of ``kind``, in the order in which they apply."""
    by_rule: dict[str, list[dict]] = {}
    for e in sorted(edits, key=lambda e: (e["changed_us"], e["edit_id"])):
        if e.get("rule_kind") == kind:
            by_rule.setdefault(e["rule_id"], []).append(e)
    return by_rule


def edited(row: dict, edit: dict, kind: str) -> dict:
    """The rule row after an edit; null fields of the edit change nothing."""
    return {**row, **{dst: edit[src] for src, dst in EDITABLE[kind].items() if edit.get(src) is not None}}


def versions(rows: list[dict], edits: list[dict], kind: str) -> list[Version]:
    """Every version of every rule of ``kind``, in id and time order."""
    by_rule = edits_by_rule(edits, kind)
    out = []
    for row in sorted(rows, key=lambda r: r["id"]):
        current = dict(row)
        start = None
        for e in by_rule.get(row["id"], []):
            nxt = edited(current, e, kind)
            if nxt == current:
                continue
            out.append(Version(current, start, e["changed_us"]))
            current, start = nxt, e["changed_us"]
        out.append(Version(current, start, None))
    return out


def compile_event_versions(spark, rule_versions: list[Version]):
    """Active event rule versions as ``EventRule`` objects with validity ranges.

    Returns (rules, errors); a version whose condition cannot be analysed
    is reported once per rule and field text and raises nothing.
    """
    from alertloom.operators.rules import EVENT_RULE_COLUMNS, EventRule, RuleError, analyse
    from alertloom.session import register_functions
    from pyspark.sql import types as T
    register_functions(spark)
    out, errors, seen = [], [], set()
    for v in rule_versions:
        r = v.row
        if not r.get("active"):
            continue
        dtype, err = analyse(spark, EVENT_RULE_COLUMNS, r.get("condition"))
        if err is not None:
            if (r["id"], r.get("condition")) not in seen:
                seen.add((r["id"], r.get("condition")))
                errors.append(RuleError("event", r["id"], "condition", err))
            continue
        carry = list(dict.fromkeys(r.get("carry_fields") or []))
        out.append(EventRule(len(out), r["id"], r["name"], r["topic"], r["condition"], r["severity"], carry,
                             True, isinstance(dtype, T.BooleanType), v.valid_from_us, v.valid_to_us))
    return out, errors


FAR = 1 << 62


def base_window_rules(rows: list[dict]) -> list:
    """Compiled window rules whose threshold and activity come from their versions."""
    from alertloom.operators.rules import compile_window_rules
    return compile_window_rules([{**r, "threshold": 0.0} for r in rows], only_active=False)[0]


def window_version_frame(spark, base_rules, rule_versions: list[Version], tick_seconds: int) -> DataFrame:
    """(rule, threshold, m_lo, m_hi): active window rule versions by tick range.

    ``rule`` is the compiled base rule's number; ticks ``m`` with
    ``m_lo <= m < m_hi`` are those whose instant ``m * tick`` falls in the
    version's validity range.
    """
    tick_us = tick_seconds * 1_000_000
    idx = {r.id: r.idx for r in base_rules}
    rows = []
    for v in rule_versions:
        r = v.row
        if r["id"] not in idx or not r.get("active") or not usable(r.get("threshold")):
            continue
        lo = -FAR if v.valid_from_us is None else -(-v.valid_from_us // tick_us)
        hi = FAR if v.valid_to_us is None else -(-v.valid_to_us // tick_us)
        if lo < hi:
            rows.append((idx[r["id"]], float(r["threshold"]), lo, hi))
    return spark.createDataFrame(rows, "rule INT, threshold DOUBLE, m_lo BIGINT, m_hi BIGINT")
