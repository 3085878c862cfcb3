"""Trailing-window detection over event time.

A window rule is evaluated at every tick ``t`` (a multiple of ``tick``
seconds since the epoch) over the events of its topic with
``t - window <= occurred_at < t``, grouped by the text of its dimensions.
A group whose aggregate breaches the threshold raises one alert per tick;
empty windows and absent groups raise nothing.

Plan, for all rules at once:

1. One scan fans each event out to the rules of its topic (``rule_hits``).
2. Events are pre-aggregated into panes of ``gcd(window, tick)`` seconds per
   (rule, group): count, sum, min, max, non-zero count and NaN count. This
   is a partial aggregate, so a hot group collapses map-side, and the pane
   table is bounded by groups x time span / pane, not by event volume.
3. The ticks are cut into chunks of a day or more. A pane goes to every chunk
   in which some window holds it, at most two, so one group's history is
   spread over many tasks.
4. The window's contents only change when a pane enters or leaves it. The
   aggregates at these ticks are put together from two running aggregates,
   for all groups of a batch of sorted panes at once (``sliding``).
5. Only intervals that breach are expanded into one row per tick: the
   output rows themselves.

``window_as_of`` evaluates one instant directly, and ``late_window_values``
replays what a live system saw, counting an event only once it arrived.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window, WindowSpec

from alertloom.functions.attributes import attr_number, attr_text
from alertloom.functions.evidence import round_observed, source_label
from alertloom.model import COMPARISON_SYMBOL, STR_MAP, TICK_SECONDS, Operator
from alertloom.operators import sliding
from alertloom.operators.rules import WindowRule
from alertloom.operators.sliding import SPAN_SCHEMA, Layout, change_spans
from alertloom.session import register_functions

MICROS = 1_000_000
CHUNK_SECONDS = 86_400  # least length of the stretches of ticks that one task evaluates for a group


def _lookup(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _by_kind(rules: list[WindowRule], rule: Column, kind: str, of_kind: Callable[[str], Column]) -> Column:
    """``of_kind`` of the rule's function or operator, with one branch for all rules that share it.

    Spark compiles these columns together with the steps around them. With a
    branch for every rule the JVM finds that code too long to compile and
    interprets it, which is many times slower for every row.
    """
    out = F
    for k in sorted({getattr(r, kind) for r in rules}):
        out = out.when(rule.isin([r.idx for r in rules if getattr(r, kind) == k]), of_kind(k))
    return out


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _per(*keys: str) -> WindowSpec:
    """A window per ``keys``, sorted by their hash first: comparing numbers is much faster than comparing dimension texts."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def pane_seconds(rule: WindowRule, tick: int) -> int:
    return math.gcd(rule.window_seconds, tick)


def renumbered(rules: Iterable[WindowRule]) -> list[WindowRule]:
    """A selection of rules, numbered from 0 as the functions here expect."""
    return [replace(r, idx=k) for k, r in enumerate(rules)]


def pane_ticks(rules: list[WindowRule], tick: int = TICK_SECONDS) -> tuple[Column, Column]:
    """The first tick whose window holds pane ``k`` of ``rule``, and the first tick after it that no longer does."""
    L = _lookup([r.window_seconds // pane_seconds(r, tick) for r in rules], F.col("rule")).cast("long")
    q = _lookup([tick // pane_seconds(r, tick) for r in rules], F.col("rule")).cast("long")
    return F.floor((F.col("k") + q) / q).cast("long"), F.floor((F.col("k") + L) / q).cast("long") + 1


def rule_hits(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS) -> DataFrame:
    """(rule, dims, x, k, occurred_at, arrived_at) per (rule, event on its topic).

    ``dims`` holds the dimension texts in declared order ('' when missing),
    ``x`` the fact as a number, ``k`` the pane index of the event.
    """
    register_functions(events.sparkSession)
    topics = sorted({r.topic for r in rules})
    items = []
    for r in rules:
        dims = F.array(*[attr_text("attributes", d) for d in r.dimensions]) if r.dimensions else F.array().cast("array<string>")
        fact = F.lit(0.0) if r.function == "COUNT" or r.fact_field is None else attr_number("attributes", r.fact_field)
        p_us = pane_seconds(r, tick) * MICROS
        pane = _floor_div(F.unix_micros("occurred_at"), p_us)
        items.append(F.when(F.col("topic") == F.lit(r.topic),
                            F.struct(F.lit(r.idx).alias("rule"), dims.alias("dims"), fact.cast("double").alias("x"),
                                     pane.alias("k"))))
    projected = (
        events.where(F.col("topic").isin(topics) & F.col("occurred_at").isNotNull())
        .select("occurred_at", "arrived_at", F.array(*items).alias("hits"))
    )
    # A plain explode makes Spark test the hits for emptiness before the payloads are parsed, for which it parses
    # them anew for every attribute of every rule. So rules on other topics give a null, dropped afterwards.
    exploded = projected.select("occurred_at", "arrived_at", F.explode_outer("hits").alias("h")).where(F.col("h").isNotNull())
    return exploded.select(
        "h.rule", "h.dims", "h.x", "h.k", "occurred_at", "arrived_at")


MEASURES = ["cnt", "s", "mn", "mx", "nz", "nan"]


def _measures(x: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("cnt"),
        F.sum(x).alias("s"),
        F.min(x).alias("mn"),
        F.max(x).alias("mx"),
        F.count_if(x != F.lit(0.0)).alias("nz"),
        F.count_if(F.isnan(x)).alias("nan"),
    ]


def _merge_measures() -> list[Column]:
    return [
        F.sum("cnt").alias("cnt"),
        F.sum("s").alias("s"),
        F.min("mn").alias("mn"),
        F.max("mx").alias("mx"),
        F.sum("nz").alias("nz"),
        F.sum("nan").alias("nan"),
    ]


def aggregate_value(rules: list[WindowRule], rule: Column) -> Column:
    """The rule's function over merged measures; a missing fact counts as 0."""
    cnt = F.col("cnt").cast("double")
    by_function = {
        "COUNT": cnt,
        "SUM": F.col("s"),
        "AVERAGE": F.col("s") / cnt,
        "MIN": F.when(F.col("nan") > 0, F.lit(float("nan"))).otherwise(F.col("mn")),
        "MAX": F.when(F.col("nan") > 0, F.lit(float("nan"))).otherwise(F.col("mx")),
        # multiply before dividing
        "PERCENTAGE": F.col("nz").cast("double") * F.lit(100.0) / cnt,
    }
    return _by_kind(rules, rule, "function", by_function.__getitem__)


def breaches(value: Column, operator: str, threshold: Column) -> Column:
    """Threshold test; NaN breaches nothing, infinities compare normally."""
    return ~F.isnan(value) & _beyond(value, operator, threshold)


def _beyond(value: Column, operator: str, threshold: Column) -> Column:
    op = Operator(operator)
    if op is Operator.GREATER_THAN:
        return value > threshold
    if op is Operator.GREATER_OR_EQUAL:
        return value >= threshold
    if op is Operator.LESS_THAN:
        return value < threshold
    return value <= threshold


def _breach(rules: list[WindowRule], rule: Column, value: Column, threshold: Column | None = None) -> Column:
    """Whether the value breaches its rule's threshold, or the given one."""
    threshold = _lookup([r.threshold for r in rules], rule) if threshold is None else threshold
    beyond = _by_kind(rules, rule, "operator", lambda operator: _beyond(value, operator, threshold))
    return F.coalesce(~F.isnan(value) & beyond, F.lit(False))


def chunk_ticks(rule: WindowRule, tick: int, chunk_seconds: int) -> int:
    """Ticks in one chunk: never shorter than four windows, so that few panes lie in two chunks."""
    return -(-max(chunk_seconds, 4 * rule.window_seconds) // tick)


def window_spans(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """(rule, dims, m, next_m, measures..., value): the aggregate over ticks [m, next_m).

    One row per stretch of ticks over which a group's window contents do
    not change and are not empty; the threshold is not applied yet. A
    stretch also ends where a chunk of ticks ends.
    """
    hits = rule_hits(events, rules, tick)
    panes = hits.groupBy("rule", "dims", "k").agg(*_measures(F.col("x")))

    m_in, m_out = pane_ticks(rules, tick)
    size = _lookup([chunk_ticks(r, tick, chunk_seconds) for r in rules], F.col("rule")).cast("long")
    chunks = F.array_distinct(F.array(F.floor(m_in / size), F.floor((m_out - 1) / size)))
    group = ["rule", "dims", "chunk"]
    in_order = (
        panes.where(m_in < m_out).select("rule", "dims", F.explode(chunks).alias("chunk"), "k", *MEASURES)
        .repartition(*group).sortWithinPartitions(F.xxhash64(*group), *group, "k")  # numbers are compared much faster than texts
        .withColumn("label", F.to_json("dims"))
    )
    layouts = [Layout(r.window_seconds // pane_seconds(r, tick), tick // pane_seconds(r, tick), chunk_ticks(r, tick, chunk_seconds))
               for r in rules]
    # ship the module's code with the task so executors need no install
    cloudpickle.register_pickle_by_value(sliding)
    return in_order.mapInArrow(change_spans(layouts), SPAN_SCHEMA).withColumn("value", aggregate_value(rules, F.col("rule")))


def breaching_spans(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS) -> DataFrame:
    """The rows of ``window_spans`` whose value breaches their rule's threshold."""
    return window_spans(events, rules, tick).where(_breach(rules, F.col("rule"), F.col("value")))


def window_values(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS,
                  breaching_only: bool = True) -> DataFrame:
    """(rule, dims, m, value, sample_size) for every breaching (rule, tick m, group).

    The tick instant is ``m * tick`` seconds since the epoch. With
    ``breaching_only=False`` every tick with a non-empty window is returned.
    """
    if not rules:
        return events.sparkSession.createDataFrame(
            [], "rule INT, dims ARRAY<STRING>, m BIGINT, value DOUBLE, sample_size BIGINT")
    spans = (breaching_spans if breaching_only else window_spans)(events, rules, tick)
    return spans.select(
        "rule", "dims", F.explode(F.sequence(F.col("m"), F.col("next_m") - 1)).alias("m"),
        "value", F.col("cnt").alias("sample_size"))


def window_values_between(events: DataFrame, rules: list[WindowRule], lo_m: int, hi_m: int, tick: int = TICK_SECONDS) -> DataFrame:
    """The rows of ``window_values`` at ticks ``lo_m <= m < hi_m``.

    Only events that lie in those ticks' windows are read.
    """
    longest = max((r.window_seconds for r in rules), default=0)
    start = F.timestamp_micros(F.lit((lo_m * tick - longest) * MICROS))
    end = F.timestamp_micros(F.lit(hi_m * tick * MICROS))
    sliced = events.where((F.col("occurred_at") >= start) & (F.col("occurred_at") < end))
    if not rules:
        return window_values(sliced, rules, tick)
    a, b = F.greatest(F.col("m"), F.lit(lo_m)), F.least(F.col("next_m"), F.lit(hi_m))
    return breaching_spans(sliced, rules, tick).where(a < b).select(
        "rule", "dims", F.explode(F.sequence(a, b - 1)).alias("m"), "value", F.col("cnt").alias("sample_size"))


def versioned_window_values(events: DataFrame, rules: list[WindowRule], versions: DataFrame,
                            tick: int = TICK_SECONDS) -> DataFrame:
    """Breaching (rule, dims, m, value, sample_size, threshold) under rule versions.

    ``versions`` has one row per active rule version: ``rule``,
    ``threshold`` and the tick range ``[m_lo, m_hi)`` over which it is in
    force. Spans are computed once per rule, since versions differ only in
    threshold and activity, then cut to each version's ticks.
    """
    if not rules:
        return events.sparkSession.createDataFrame(
            [], "rule INT, dims ARRAY<STRING>, m BIGINT, value DOUBLE, sample_size BIGINT, threshold DOUBLE")
    spans = window_spans(events, rules, tick)
    # one row per rule version: a configuration-sized table, safe to broadcast
    j = spans.join(F.broadcast(versions), "rule")
    lo = F.greatest(F.col("m"), F.col("m_lo"))
    hi = F.least(F.col("next_m"), F.col("m_hi"))
    kept = j.where((lo < hi) & _breach(rules, F.col("rule"), F.col("value"), F.col("threshold")))
    return kept.select("rule", "dims", F.explode(F.sequence(lo, hi - 1)).alias("m"), "value",
                       F.col("cnt").alias("sample_size"), "threshold")


def late_window_values(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS) -> DataFrame:
    """Breaching (rule, dims, m, value, sample_size) counting only arrived events.

    At tick ``m`` an event counts when it lies in the window and arrived at
    or before the tick. Events are pre-aggregated by the ticks [enter, leave)
    at which they count. These stretches are cut into blocks of ticks whose
    length is a power of two and that start at a multiple of it. So a tick
    lies in one block of each length, and its aggregate merges those few
    blocks. Only ticks at which events enter or leave are looked at.
    """
    if not rules:
        return events.sparkSession.createDataFrame(
            [], "rule INT, dims ARRAY<STRING>, m BIGINT, value DOUBLE, sample_size BIGINT")
    hits = rule_hits(events, rules, tick)
    rix = F.col("rule")
    m_in, m_out = pane_ticks(rules, tick)
    arrived_tick = F.ceil(F.unix_micros("arrived_at") / F.lit(tick * MICROS)).cast("long")
    units = (
        hits.select("rule", "dims", "x", F.greatest(m_in, arrived_tick).alias("enter"), m_out.alias("leave"))
        .where(F.col("enter") < F.col("leave"))
        .groupBy("rule", "dims", "enter", "leave")
        .agg(*_measures(F.col("x")))
    )
    # a window of n ticks needs blocks of up to n ticks
    levels = [(r.window_seconds // tick + 1).bit_length() for r in rules]
    cuts = []
    for j in range(max(levels)):
        lo, hi = f"((enter + {2 ** j - 1}) div {2 ** j})", f"(leave div {2 ** j})"
        cuts += [f"if({lo} < {hi} and {lo} % 2 = 1, named_struct('level', {j}, 'block', {lo}), null)",
                 f"if({lo} < {hi} and {hi} % 2 = 1, named_struct('level', {j}, 'block', {hi} - 1), null)"]
    blocks = (
        units.select("rule", "dims", F.explode(F.expr(f"array({', '.join(cuts)})")).alias("b"), *MEASURES)
        .where(F.col("b").isNotNull())
        .groupBy("rule", "dims", "b.level", "b.block").agg(*_merge_measures())
    )
    changes = units.select("rule", "dims", F.explode(F.array("enter", "leave")).alias("m")).distinct()
    looked_up = changes.withColumn("level", F.explode(F.sequence(F.lit(0), _lookup(levels, rix) - 1))).withColumn(
        "block", F.expr("shiftright(m, level)"))
    at_change = looked_up.join(blocks, ["rule", "dims", "level", "block"], "left").groupBy("rule", "dims", "m").agg(*_merge_measures())
    spans = at_change.withColumn("next_m", F.lead("m").over(_per("rule", "dims").orderBy("m"))).where("cnt > 0")
    out = spans.withColumn("value", aggregate_value(rules, rix)).where(_breach(rules, rix, F.col("value")))
    return out.select("rule", "dims", F.explode(F.sequence(F.col("m"), F.col("next_m") - 1)).alias("m"), "value",
                      F.col("cnt").alias("sample_size"))


def window_as_of(events: DataFrame, rules: list[WindowRule], now: Column) -> DataFrame:
    """Breaching (rule, dims, value, sample_size) for the one instant ``now``."""
    if not rules:
        return events.sparkSession.createDataFrame(
            [], "rule INT, dims ARRAY<STRING>, value DOUBLE, sample_size BIGINT")
    longest = F.make_dt_interval(secs=F.lit(max(r.window_seconds for r in rules)))
    hits = rule_hits(events.where((F.col("occurred_at") >= now - longest) & (F.col("occurred_at") < now)), rules)
    rix = F.col("rule")
    w = _lookup([r.window_seconds for r in rules], rix).cast("long")
    start = now - F.make_dt_interval(secs=w)
    groups = (
        hits.where((F.col("occurred_at") >= start) & (F.col("occurred_at") < now))
        .groupBy("rule", "dims").agg(*_measures(F.col("x")))
    )
    value = aggregate_value(rules, rix)
    out = groups.withColumn("value", value).where(_breach(rules, rix, F.col("value")))
    return out.select("rule", "dims", "value", F.col("cnt").alias("sample_size"))


def tick_instant(m: Column, tick: int = TICK_SECONDS) -> Column:
    return F.timestamp_micros(m.cast("long") * F.lit(tick * MICROS).cast("long"))


def _attributes(rules: list[WindowRule], rix: Column) -> Column:
    """The dimensions by name, of which one may be named twice."""
    keys = {r.idx: list(dict.fromkeys(r.dimensions)) for r in rules}
    values = F
    for r in rules:
        if len(keys[r.idx]) < len(r.dimensions):
            first = [r.dimensions.index(key) for key in keys[r.idx]]
            values = values.when(rix == r.idx, F.array(*[F.col("dimension_values")[i] for i in first]))
    values = F.col("dimension_values") if values is F else values.otherwise(F.col("dimension_values"))
    names = F.element_at(F.array(*[F.array(*[F.lit(key) for key in keys[r.idx]]).cast("array<string>") for r in rules]), rix + 1)
    return F.map_from_arrays(names, values).cast(STR_MAP)


def rule_table(spark, rules: list[WindowRule]) -> DataFrame:
    """The compiled window rules as a small frame keyed by rule number."""
    rows = [(r.idx, r.id, r.name, r.topic, r.severity, r.threshold, COMPARISON_SYMBOL[Operator(r.operator)],
             r.function, r.fact_field, r.window_seconds) for r in rules]
    return spark.createDataFrame(rows, "rule INT, detector_id STRING, detector_name STRING, topic STRING, "
                                       "severity STRING, threshold DOUBLE, comparison STRING, function STRING, "
                                       "fact_field STRING, window_seconds BIGINT")


def window_alerts(values: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS) -> DataFrame:
    """Full window alerts with evidence from ``window_values`` output.

    Rule metadata is joined from the compiled rule list, which was collected
    from the rule table and has one row per rule, so broadcasting it is safe.
    """
    rix = F.col("rule")
    meta = rule_table(values.sparkSession, rules)
    # values found under rule versions have their version's threshold
    meta = F.broadcast(meta.drop("threshold") if "threshold" in values.columns else meta)
    raised = tick_instant(F.col("m"), tick)
    out = values.join(meta, "rule").select(
        "rule", "detector_id",
        raised.alias("raised_at"),
        F.col("dims").alias("dimension_values"),
        "detector_name", "topic", "severity",
        source_label(F.col("dims"), F.col("topic")).alias("source"),
        round_observed(F.col("value")).alias("observed"),
        "value", "threshold", "comparison", "sample_size",
        (raised - F.make_dt_interval(secs=F.col("window_seconds"))).alias("window_from"),
        raised.alias("window_to"),
        "function", "fact_field",
    )
    if not rules:
        return out.withColumn("attributes", F.lit(None).cast(STR_MAP))
    return out.withColumn("attributes", _attributes(rules, rix))


WINDOW_ALERT_COLUMNS = [
    "detector_id", "raised_at", "dimension_values", "detector_name", "topic", "severity", "source",
    "observed", "threshold", "comparison", "sample_size", "window_from", "window_to", "function",
    "fact_field", "attributes",
]


def rule_health(events: DataFrame, rules: list[WindowRule], tick: int = TICK_SECONDS) -> DataFrame:
    """Per window rule: groups seen, group-ticks evaluated and how many breached.

    A group-tick is one (group, tick) with a non-empty window. Counts come
    from the spans of unchanged window contents (``next_m - m`` ticks each),
    so no tick is ever expanded into a row; rules with no events get zeros.
    """
    spark = events.sparkSession
    meta = F.broadcast(rule_table(spark, rules).select("rule", "detector_id", "function", "comparison",
                                                       "threshold", "window_seconds"))
    if not rules:
        return meta.select("detector_id", F.lit(0).cast("long").alias("groups"),
                           F.lit(0).cast("long").alias("group_ticks"),
                           F.lit(0).cast("long").alias("breaching_group_ticks"),
                           F.lit(None).cast("double").alias("breaching_percent"))
    spans = window_spans(events, rules, tick)
    ticks = (F.col("next_m") - F.col("m")).cast("long")
    breach = _breach(rules, F.col("rule"), F.col("value"))
    per_rule = spans.groupBy("rule").agg(
        F.count_distinct("dims").alias("groups"), F.sum(ticks).alias("group_ticks"),
        F.sum(F.when(breach, ticks).otherwise(F.lit(0))).alias("breaching_group_ticks"))
    out = meta.join(per_rule, "rule", "left").fillna(0, ["groups", "group_ticks", "breaching_group_ticks"])
    share = F.when(F.col("group_ticks") > 0,
                   F.col("breaching_group_ticks") * F.lit(100.0) / F.col("group_ticks"))
    return out.select("detector_id", "function", "comparison", "threshold", "window_seconds",
                      F.col("groups").cast("long"), F.col("group_ticks").cast("long"),
                      F.col("breaching_group_ticks").cast("long"), share.alias("breaching_percent"))
