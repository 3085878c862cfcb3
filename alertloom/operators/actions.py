"""Outbound actions on cases: bind inputs, render requests, dispatch, assess, extract.

An action definition is a row of a small configuration table: an HTTP
method, URL and body templates with ``{name}`` placeholders, static
headers, named input expressions (Spark SQL over case columns), named
outputs (JSON Pointers into the reply body) and the statuses that count as
success. Every step is a DataFrame over (action, case) pairs:

1. ``bind_inputs`` evaluates every action's inputs on every case in one
   projection. A failing input fails that action on that case.
2. ``render`` fills the templates and builds the header map.
3. ``dispatch`` hands persisted requests to a transport: the recorded
   reply table (an aggregate and a join) or a callable run on executors.
4. ``results`` assesses replies by status and extracts outputs with the
   variant JSON functions, all JVM-side.

Definitions hold a handful of rows and do not grow with the data, so they
are collected once and turned into column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertloom.functions.evidence import utc_iso
from alertloom.functions.json_text import one_document
from alertloom.model import DEFAULT_SUCCESS_STATUSES, STR_MAP
from alertloom.operators.rules import CASE_RULE_COLUMNS, RuleError, analyse
from alertloom.session import allow_repeated_keys, register_functions, strict_expressions, tried, value_of

KEY = ["case_type_id", "classifier"]
PAIR = ["action_id", *KEY]


def pair(rows: DataFrame) -> list[str]:
    """The columns that name an (action, case): with the opening time where a case key can recur."""
    return [*PAIR, "opened_at"] if "opened_at" in rows.columns else PAIR


def _empty_map() -> Column:
    return F.create_map().cast(STR_MAP)


@dataclass
class Input:
    name: str
    text: str
    dtype: T.DataType | None
    error: str | None


@dataclass
class ActionDef:
    id: str
    name: str
    method: str
    url: str
    body: str | None
    headers: dict[str, str]
    inputs: list[Input]
    outputs: list[tuple[str, str]]
    success_statuses: list[int] = field(default_factory=list)

    @property
    def analysable(self) -> bool:
        return all(i.error is None for i in self.inputs)

    @property
    def statuses(self) -> list[int]:
        return list(self.success_statuses) or list(DEFAULT_SUCCESS_STATUSES)


def case_columns(cases: DataFrame, recurring: bool = False) -> DataFrame:
    """The columns action inputs may read, from the case table.

    ``case_id`` is ``case_type_id || ':' || classifier``, and for recurring
    cases also ``':' || opened_at``. Closure fields are kept when present,
    else null.
    """
    have = set(cases.columns)
    cols = []
    for f in CASE_RULE_COLUMNS.fields:
        if f.name == "case_id":
            opened = [utc_iso(F.col("opened_at"))] if recurring else []
            cols.append(F.concat_ws(":", *KEY, *opened).alias("case_id"))
        elif f.name == "status" and "status" not in have:
            cols.append(F.lit("OPEN").alias("status"))
        elif f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cases.select(*cols)


def compile_actions(spark: SparkSession, rows: list[dict]) -> list[ActionDef]:
    """Action definitions with every input analysed over the case columns."""
    register_functions(spark)
    out = []
    for r in sorted(rows, key=lambda r: r["id"]):
        inputs = []
        for name, text in (r.get("inputs") or {}).items():
            dtype, err = analyse(spark, CASE_RULE_COLUMNS, text)
            inputs.append(Input(name, text, dtype, err))
        out.append(ActionDef(
            r["id"], r["name"], r.get("method") or "", r.get("url") or "", r.get("body"),
            dict(r.get("headers") or {}), inputs, list((r.get("outputs") or {}).items()),
            [int(s) for s in (r.get("success_statuses") or [])]))
    return out


def input_errors(actions: list[ActionDef]) -> list[RuleError]:
    """Analysis errors of action inputs, in the shape of the rule error report."""
    return [RuleError("action", a.id, f"inputs.{i.name}", i.error)
            for a in actions for i in a.inputs if i.error is not None]


def as_text(value: Column, dtype: T.DataType) -> Column:
    """An input value as text: timestamps as ISO-8601 UTC, nested values as JSON."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return utc_iso(value.cast("timestamp"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(value)
    return value.cast("string")


def bind_inputs(cases: DataFrame, actions: list[ActionDef], recurring: bool = False) -> DataFrame:
    """(action_id, case_type_id, classifier, bound, inputs) for every (action, case).

    An input that fails for a case leaves the action unbound there; a null
    input stays null. With ``recurring`` several cases may share a key, and
    ``opened_at`` tells them apart.
    """
    spark = cases.sparkSession
    register_functions(spark)
    frame = case_columns(cases, recurring)
    key = [*KEY, "opened_at"] if recurring else KEY
    if not actions:
        return frame.select(F.lit(None).cast("string").alias("action_id"), *key, F.lit(False).alias("bound"),
                            _empty_map().alias("inputs")).where(F.lit(False))
    items = []
    with strict_expressions(spark):
        for a in actions:
            if not a.analysable:
                items.append(F.struct(F.lit(a.id).alias("action_id"), F.lit(False).alias("bound"),
                                      _empty_map().alias("inputs")))
                continue
            values = [tried(as_text(F.expr(i.text), i.dtype)) for i in a.inputs]
            bound = F.forall(F.array(*values), lambda v: v.isNotNull()) if values else F.lit(True)
            if a.inputs:
                m = F.map_from_arrays(F.array(*[F.lit(i.name) for i in a.inputs]),
                                      F.array(*[value_of(v) for v in values]))
            else:
                m = _empty_map()
            items.append(F.struct(F.lit(a.id).alias("action_id"), bound.alias("bound"),
                                  F.when(bound, m).otherwise(_empty_map()).alias("inputs")))
        projected = frame.select(*key, F.array_compact(F.array(*items)).alias("a"))
    return projected.select(*key, F.explode("a").alias("a")).select("a.action_id", *key, "a.bound", "a.inputs")


def _by_action(actions: list[ActionDef], make: Callable[[ActionDef], Column]) -> Column:
    out = None
    for a in actions:
        c = make(a)
        out = F.when(F.col("action_id") == F.lit(a.id), c) if out is None else out.when(
            F.col("action_id") == F.lit(a.id), c)
    return out


def _fill(template: Column, a: ActionDef) -> Column:
    """Replace each ``{name}`` in turn, literally, by the input text or 'null'."""
    out = template
    for i in a.inputs:
        out = F.replace(out, F.lit("{" + i.name + "}"), F.coalesce(F.col("inputs")[i.name], F.lit("null")))
    return out


def render(bound: DataFrame, actions: list[ActionDef]) -> DataFrame:
    """Requests (action_id, case key, method, url, body, headers) for bound pairs.

    A blank body is sent as null. Headers are the static ones plus
    ``Accept: application/json`` and, when a body is sent,
    ``Content-Type: application/json``; a static header of exactly the same
    name keeps its value.
    """
    ok, named = bound.where("bound"), pair(bound)
    if not actions:
        return ok.select(*named, *[F.lit(None).cast("string").alias(c) for c in ["method", "url", "body"]],
                         _empty_map().alias("headers"))
    body = _by_action(actions, lambda a: _fill(F.lit(a.body).cast("string"), a))
    sent = F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(body)
    static = _by_action(actions, lambda a: F.create_map(*[F.lit(x) for kv in a.headers.items() for x in kv])
                        .cast(STR_MAP))
    staged = ok.select(*named, "inputs",
                       _by_action(actions, lambda a: F.lit(a.method.upper())).alias("method"),
                       _by_action(actions, lambda a: _fill(F.lit(a.url), a)).alias("url"),
                       sent.alias("body"), static.alias("static"))
    added = F.map_concat(F.create_map(F.lit("Accept"), F.lit("application/json")),
                         F.when(F.col("body").isNotNull(),
                                F.create_map(F.lit("Content-Type"), F.lit("application/json")))
                         .otherwise(_empty_map()))
    extra = F.map_filter(added, lambda k, v: ~F.array_contains(F.map_keys("static"), k))
    return staged.select(*named, "method", "url", "body", F.map_concat("static", extra).alias("headers"))


# ---- transports -----------------------------------------------------------------

REPLY_SCHEMA = "action_id STRING, case_type_id STRING, classifier STRING, status_code INT, body STRING, " \
               "transport_error STRING"


def first_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each request's earliest reply, or its transport error.

    Replies are reduced per (action, case) with a partial ``min_by``
    aggregate before they meet the requests, so the join is between two
    tables with one row per key.
    """
    named = pair(requests)
    first = replies.groupBy(*named).agg(F.min_by(F.struct("status_code", "error", "body"), F.struct("sent_at", "reply_id")).alias("r"))
    j = requests.select(*named).join(first, named, "left")
    failed = F.col("r").isNull() | F.col("r.status_code").isNull()
    return j.select(
        *named,
        F.when(failed, F.lit(None)).otherwise(F.col("r.status_code")).cast("int").alias("status_code"),
        F.when(failed, F.lit(None)).otherwise(F.col("r.body")).cast("string").alias("body"),
        F.when(F.col("r").isNull(), F.lit("no reply"))
        .when(F.col("r.status_code").isNull(), F.coalesce(F.col("r.error"), F.lit("transport error")))
        .cast("string").alias("transport_error"),
    )


class RecordedReplies:
    """The endpoint's recorded answers: the earliest reply per request key."""

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def send(self, requests: DataFrame) -> DataFrame:
        return first_replies(requests, self.replies)


class RepliesInLifetime:
    """The recorded answers for cases that recur: each case's earliest reply from its opening to the next one's.

    Replies and openings of a key are put in one order of time, so a reply
    meets the case open at that moment without a range join.
    """

    def __init__(self, replies: DataFrame, cases: DataFrame):
        self.replies, self.cases = replies, cases

    def _dated(self) -> DataFrame:
        """Each reply with the opening time of its case; none precedes the first case of its key."""
        reply = F.struct("action_id", "sent_at", "reply_id", "status_code", "error", "body")
        sent = self.replies.select(*KEY, F.col("sent_at").alias("at"), F.lit(1).alias("order"), reply.alias("reply"), F.lit(None).cast("timestamp").alias("opened"))
        opened = self.cases.select(*KEY, F.col("opened_at").alias("at"), F.lit(0).alias("order"), F.col("opened_at").alias("opened"))
        rows = sent.join(self.cases.select(*KEY).distinct(), KEY, "left_semi").unionByName(opened, allowMissingColumns=True)
        case = F.last("opened", ignorenulls=True).over(Window.partitionBy(*KEY).orderBy("at", "order").rowsBetween(Window.unboundedPreceding, 0))
        return rows.withColumn("opened_at", case).where("reply is not null and opened_at is not null").select(*KEY, "opened_at", "reply.*")

    def send(self, requests: DataFrame) -> DataFrame:
        return first_replies(requests, self._dated())


class CallableTransport:
    """Sends each request with ``call(method, url, headers, body) -> (status, body)``.

    The callable runs in Python workers on the executors, one Arrow batch
    of requests at a time; an exception becomes a transport error row.
    There is no retry: a failed send is reported, not repeated.
    """

    def __init__(self, call: Callable[[str, str, dict, str | None], tuple[int, str | None]]):
        self.call = call

    def send(self, requests: DataFrame) -> DataFrame:
        call = self.call

        def run(batches):
            for pdf in batches:
                status, body, error = [], [], []
                for row in pdf.itertuples(index=False):
                    try:
                        s, b = call(row.method, row.url, dict(row.headers or {}), row.body)
                        status.append(int(s))
                        body.append(b)
                        error.append(None)
                    except Exception as e:  # transport failures are data, not job errors
                        status.append(None)
                        body.append(None)
                        error.append(f"{type(e).__name__}: {e}")
                yield pd.DataFrame({"action_id": pdf["action_id"], "case_type_id": pdf["case_type_id"],
                                    "classifier": pdf["classifier"],
                                    "status_code": pd.array(status, dtype="Int32"),
                                    "body": body, "transport_error": error})

        return requests.select(*PAIR, "method", "url", "headers", "body").mapInPandas(run, REPLY_SCHEMA)


def dispatch(requests: DataFrame, transport) -> DataFrame:
    """One reply row per request from ``transport``."""
    return transport.send(requests)


# ---- results and outputs ----------------------------------------------------------

def _segments(pointer: str) -> list[str] | None:
    if pointer == "":
        return []
    if not pointer.startswith("/"):
        return None
    return [s.replace("~1", "/").replace("~0", "~") for s in pointer[1:].split("/")]


def _key_path(seg: str) -> str:
    return "$[" + json.dumps(seg, ensure_ascii=False).replace("'", "\\'") + "]"


def pointer_value(doc: Column, pointer: str) -> Column:
    """Text of the value at a JSON Pointer in a variant document.

    Missing gives null, JSON null the text 'null', a string its text, a
    number or boolean its JSON text, an object or array ''. A segment of
    digits indexes an array, and names a key of an object.
    """
    segs = _segments(pointer)
    if segs is None:
        return F.lit(None).cast("string")
    cur = doc
    for seg in segs:
        by_key = F.try_variant_get(cur, F.lit(_key_path(seg)), "variant")
        if seg.isdigit() and (seg == "0" or not seg.startswith("0")):
            by_index = F.try_variant_get(cur, F.lit(f"$[{int(seg)}]"), "variant")
            cur = F.when(F.schema_of_variant(cur).startswith("ARRAY"), by_index).otherwise(by_key)
        else:
            cur = by_key
    kind = F.schema_of_variant(cur)
    return (F.when(cur.isNull(), F.lit(None).cast("string"))
            .when(F.is_variant_null(cur), F.lit("null"))
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
            .when(kind == "STRING", F.try_variant_get(cur, F.lit("$"), "string"))
            .otherwise(F.to_json(cur)))


def reply_document(body: Column) -> Column:
    """A reply body as a variant; null unless it is exactly one JSON document."""
    return F.when(one_document(body) & ~body.rlike(r"^\s*$"), F.try_parse_json(body))


def extract_outputs(doc: Column, actions: list[ActionDef]) -> Column:
    """Map of output name to pointer value; empty without outputs or a JSON body."""

    def for_action(a: ActionDef) -> Column:
        if not a.outputs:
            return _empty_map()
        m = F.map_from_arrays(F.array(*[F.lit(n) for n, _ in a.outputs]),
                              F.array(*[pointer_value(doc, p) for _, p in a.outputs]))
        return F.when(doc.isNull(), _empty_map()).otherwise(m)

    return F.coalesce(_by_action(actions, for_action), _empty_map())


def results(bound: DataFrame, replies: DataFrame, actions: list[ActionDef]) -> DataFrame:
    """One result per (action, case): success, status, inputs, outputs and failure.

    A listed status succeeds and carries outputs. Another status keeps the
    inputs, has no outputs and fails with 'Unexpected status N'. A
    transport error or a failed binding has status 0 and empty maps.
    """
    spark = bound.sparkSession
    names = spark.createDataFrame([(a.id, a.name) for a in actions] or [("", "")],
                                  "action_id STRING, action_name STRING")
    named = pair(bound)
    allow_repeated_keys(spark)
    # each body is parsed once, into its own column
    j = bound.join(replies, named, "left").withColumn("doc", reply_document(F.col("body")))
    listed = F.coalesce(_by_action(actions, lambda a: F.col("status_code").isin(a.statuses)), F.lit(False))
    ok = F.col("bound") & F.col("transport_error").isNull() & F.col("status_code").isNotNull()
    success = ok & listed
    failure = (F.when(~F.col("bound"), F.lit("input binding failed"))
               .when(F.col("transport_error").isNotNull(), F.col("transport_error"))
               .when(F.col("status_code").isNull(), F.lit("no reply"))
               .when(~listed, F.format_string("Unexpected status %d", F.col("status_code"))))
    out = j.select(
        *named, success.alias("successful"),
        F.when(ok, F.col("status_code")).otherwise(F.lit(0)).cast("int").alias("status_code"),
        F.when(ok, F.col("inputs")).otherwise(_empty_map()).alias("inputs"),
        F.when(success, extract_outputs(F.col("doc"), actions)).otherwise(_empty_map()).alias("outputs"),
        F.when(success, F.lit(None).cast("string")).otherwise(failure).alias("failure"),
    )
    return out.join(F.broadcast(names), "action_id", "left").select(
        *named, "action_name", "successful", "status_code", "inputs", "outputs", "failure")
