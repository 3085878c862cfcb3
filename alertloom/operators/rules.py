"""Rule compilation and isolation.

Rules are rows of small configuration tables holding Spark SQL text. Each
expression is analysed on its own against an empty frame with the columns
it may read, so a broken rule is reported and skipped while the other rules
keep running. An error of a single row is no match for that row (see
``tried``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, IllegalArgumentException, ParseException, PySparkException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertloom.model import STR_MAP, ClosePolicy, Operator, WindowFunction
from alertloom.session import register_functions, strict_expressions, tried

EVENT_RULE_COLUMNS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("attributes", STR_MAP),
])

ALERT_RULE_COLUMNS = T.StructType([
    T.StructField("detector_id", T.StringType()),
    T.StructField("detector_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("raised_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("attributes", STR_MAP),
])

CASE_RULE_COLUMNS = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("case_type_id", T.StringType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("case_type_name", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("last_alert_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("closed_reason", T.StringType()),
    T.StructField("alert_count", T.LongType()),
    T.StructField("detector_names", T.ArrayType(T.StringType())),
])

RULE_ERROR_SCHEMA = "rule_kind STRING, rule_id STRING, field STRING, error STRING"

# Errors that mean an expression cannot run: it does not parse, or it names
# unknown columns or functions, or its argument types do not fit.
RULE_ERRORS = (AnalysisException, ParseException, IllegalArgumentException, SparkRuntimeException)


@dataclass
class RuleError:
    rule_kind: str
    rule_id: str
    field: str
    error: str


def _probe(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row with ``schema``: texts are ``0``, all else is null. Spark evaluates it without a job."""
    row = spark.sql("select * from values ('0') as probe(text)")
    return row.select(*[(F.col("text") if f.dataType == T.StringType() else F.lit(None).cast(f.dataType)).alias(f.name)
                        for f in schema.fields])


def analyse(spark: SparkSession, schema: T.StructType, text: str | None) -> tuple[T.DataType | None, str | None]:
    """Result type of ``text`` over ``schema``, or the analysis error."""
    if text is None:
        return None, "expression is null"
    probe = _probe(spark, schema)
    try:
        with strict_expressions(spark):
            value = probe.select(F.expr(text).alias("v"))
            dtype = value.schema["v"].dataType
            # as rules are used: beside other columns, which rules out aggregates and generators
            probe.select("*", tried(F.expr(text).cast("string"))).schema
    except RULE_ERRORS as e:
        return None, str(e)
    try:
        value.collect()
    except PySparkException as e:  # a wrong pattern can run for no row; other errors depend on the row
        if "PATTERN" in (e.getCondition() or ""):
            return None, str(e)
    return dtype, None


@dataclass
class EventRule:
    idx: int
    id: str
    name: str
    topic: str
    condition: str
    severity: str
    carry_fields: list[str]
    active: bool
    boolean: bool = True
    # Validity of this rule version by event time, in epoch micros: [from, to).
    valid_from_us: int | None = None
    valid_to_us: int | None = None


@dataclass
class WindowRule:
    idx: int
    id: str
    name: str
    topic: str
    function: str
    fact_field: str | None
    dimensions: list[str]
    operator: str
    threshold: float
    window_seconds: int
    severity: str
    active: bool


@dataclass
class CaseType:
    idx: int
    id: str
    name: str
    filter: str
    classifier: str
    priority: str
    auto_close_policy: str
    auto_close_count: int | None
    auto_close_after_seconds: int | None
    filter_type: T.DataType | None = None


@dataclass
class Compiled:
    event_rules: list[EventRule] = field(default_factory=list)
    window_rules: list[WindowRule] = field(default_factory=list)
    case_types: list[CaseType] = field(default_factory=list)
    errors: list[RuleError] = field(default_factory=list)


def compile_event_rules(spark: SparkSession, rows: list[dict], only_active: bool = True) -> tuple[list[EventRule], list[RuleError]]:
    """Event rules whose condition analyses; the rest become errors.

    A condition of a non-boolean type (such as text) is valid but never
    matches, so it is kept with ``boolean=False``.
    """
    register_functions(spark)
    ok, errors = [], []
    for r in sorted(rows, key=lambda r: r["id"]):
        if only_active and not r.get("active"):
            continue
        dtype, err = analyse(spark, EVENT_RULE_COLUMNS, r.get("condition"))
        if err is not None:
            errors.append(RuleError("event", r["id"], "condition", err))
            continue
        carry = list(dict.fromkeys(r.get("carry_fields") or []))
        ok.append(EventRule(len(ok), r["id"], r["name"], r["topic"], r["condition"], r["severity"],
                            carry, bool(r.get("active")), isinstance(dtype, T.BooleanType)))
    return ok, errors


def compile_window_rules(rows: list[dict], only_active: bool = True) -> tuple[list[WindowRule], list[RuleError]]:
    """Window rules with a known function and operator, a usable threshold and window."""
    ok, errors = [], []
    functions = {f.value for f in WindowFunction}
    operators = {o.value for o in Operator}
    for r in sorted(rows, key=lambda r: r["id"]):
        if only_active and not r.get("active"):
            continue
        problems = []
        if r.get("function") not in functions:
            problems.append(("function", f"unknown function {r.get('function')!r}"))
        if r.get("operator") not in operators:
            problems.append(("operator", f"unknown operator {r.get('operator')!r}"))
        t = r.get("threshold")
        if t is None or (isinstance(t, float) and math.isnan(t)):
            problems.append(("threshold", "threshold is null or NaN"))
        w = r.get("window_seconds")
        if w is None or w <= 0:
            problems.append(("window_seconds", "window must be a positive number of seconds"))
        if problems:
            errors.extend(RuleError("window", r["id"], f, e) for f, e in problems)
            continue
        ok.append(WindowRule(len(ok), r["id"], r["name"], r["topic"], r["function"], r.get("fact_field"),
                             list(r.get("dimensions") or []), r["operator"], float(t), int(w),
                             r["severity"], bool(r.get("active"))))
    return ok, errors


def compile_case_types(spark: SparkSession, rows: list[dict]) -> tuple[list[CaseType], list[RuleError]]:
    """Case types whose filter analyses over alert columns.

    One with a broken classifier still claims alerts, which then stay unclassified.
    """
    register_functions(spark)
    ok, errors = [], []
    for r in sorted(rows, key=lambda r: r["id"]):
        ftype, ferr = analyse(spark, ALERT_RULE_COLUMNS, r.get("filter"))
        _, cerr = analyse(spark, ALERT_RULE_COLUMNS, r.get("classifier"))
        if ferr:
            errors.append(RuleError("case_type", r["id"], "filter", ferr))
        if cerr:
            errors.append(RuleError("case_type", r["id"], "classifier", cerr))
        if ferr:
            continue
        classifier = "cast(null as string)" if cerr else r["classifier"]
        ok.append(CaseType(len(ok), r["id"], r["name"], r["filter"], classifier, r["priority"],
                           r["auto_close_policy"], r.get("auto_close_count"), r.get("auto_close_after_seconds"),
                           ftype))
    return ok, errors


def compile_action_inputs(spark: SparkSession, rows: list[dict]) -> list[RuleError]:
    """Errors of action input expressions analysed over case columns."""
    register_functions(spark)
    errors = []
    for r in sorted(rows, key=lambda r: r["id"]):
        for name, text in sorted((r.get("inputs") or {}).items()):
            _, err = analyse(spark, CASE_RULE_COLUMNS, text)
            if err:
                errors.append(RuleError("action", r["id"], f"inputs.{name}", err))
    return errors


def claims(filter_col: Column, filter_type: T.DataType | None) -> Column:
    """Whether a case filter's value, given as text, claims the alert.

    Boolean true claims. Text claims when, stripped of characters at or
    below U+0020 and lower-cased, it is 'true', 'on', 'yes' or '1'. Other
    types, null and false do not claim.
    """
    if isinstance(filter_type, T.BooleanType):
        return F.coalesce(filter_col == "true", F.lit(False))
    if isinstance(filter_type, T.StringType):
        t = F.lower(F.regexp_replace(filter_col, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
        return F.coalesce(t.isin("true", "on", "yes", "1"), F.lit(False))
    return F.lit(False)


def errors_frame(spark: SparkSession, errors: list[RuleError]) -> DataFrame:
    return spark.createDataFrame([(e.rule_kind, e.rule_id, e.field, e.error) for e in errors], RULE_ERROR_SCHEMA)


def valid_policies() -> set[str]:
    return {p.value for p in ClosePolicy}
