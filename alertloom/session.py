"""Session helpers: rule functions, errors of single rows and lineage cuts."""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.functions.attributes import SQL_FUNCTIONS

_ANSI = "spark.sql.ansi.enabled"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def register_functions(spark: SparkSession) -> SparkSession:
    """Register attr_number, attr_text and attr_has as session SQL functions.

    Rules are Spark SQL text that call these functions; Catalyst inlines
    them, so they stay inside whole-stage code generation.
    """
    for ddl in SQL_FUNCTIONS:
        spark.sql(ddl)
    _exclude_rule(spark, _ALIAS_RULE)
    return spark


# Catalyst's RemoveRedundantAliases turns a resolved plan unresolved when one
# projection inlines several calls of the same SQL function inside structs
# that are later exploded (every case type classifying by attr_text does
# this). Leaving that cosmetic rule out keeps such plans valid.
_ALIAS_RULE = "org.apache.spark.sql.catalyst.optimizer.RemoveRedundantAliases"


def _exclude_rule(spark: SparkSession, rule: str) -> None:
    key = "spark.sql.optimizer.excludedRules"
    current = [r for r in (spark.conf.get(key, "") or "").split(",") if r.strip()]
    if rule not in current:
        spark.conf.set(key, ",".join(current + [rule]))


@contextlib.contextmanager
def _built_with(spark: SparkSession, setting: str, value: str, default: str):
    old = spark.conf.get(setting, default)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, old)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON parsing accept objects that repeat a key; the last one counts.

    The setting stays on: Spark reads it again for each copy of a frame that
    it plans, for example where a union reads the same events twice.
    """
    spark.conf.set(_REPEATED_KEYS, "true")


def strict_expressions(spark: SparkSession):
    """Build frames with ANSI mode on, so that a row error in a rule is an error and not a null inside it.

    Rule text is parsed when the frame is built, so the frame's ``select``
    belongs inside this context.
    """
    return _built_with(spark, _ANSI, "true", "true")


def text_or_null(text: Column) -> Column:
    """The text; null where it is null and where the row makes it fail.

    The conversion to bytes and back is what turns an error into a null. Put
    these columns inside ``array_compact``: Spark computes parts that several
    columns share ahead of them, where an error would stop the job, but it
    does not look for such parts inside functions with a lambda.
    """
    # always true, but unknown to the optimizer: what may not be evaluated is not computed ahead
    return F.when(F.spark_partition_id() >= 0, F.try_to_binary(text, F.lit("utf-8")).cast("string"))


def tried(text: Column) -> Column:
    """``v`` and the text; ``n`` where it is null; null where the row makes it fail. Used like ``text_or_null``."""
    return text_or_null(F.coalesce(F.concat(F.lit("v"), text), F.lit("n")))


def value_of(attempt: Column) -> Column:
    """The text inside a ``tried`` column; null for nulls and errors."""
    return F.get(F.split(attempt, "^v", 2), F.lit(1))  # names the attempt once, so that it is made once


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, where it survives the loss of executors.

    A cluster session without that folder is an error, as in ``work_path``:
    a loop over growing plans would repeat all earlier steps in each round.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_path(spark, "checkpoints").rsplit("/", 1)[0])
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str | None:
    """A fresh folder under the shared checkpoint folder for job output."""
    d = shared_dir(spark)
    if not d:
        return None
    return f"{d.rstrip('/')}/alertloom-{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder under the shared checkpoint folder in which a job over the tables of ``root`` keeps what it has done."""
    base = work_path(spark, name).rsplit("/", 1)[0]
    return f"{base}/alertloom-{name}-of-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables a job writes (requests, logs, checkpoints).

    It lies under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``). Only a local-mode session without that
    setting gets a folder of its own on this machine; a cluster session
    without it is an error, since executors could not share the files.
    """
    path = scratch_path(spark, name)
    if path is not None:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="alertloom-")
    spark.sparkContext.setCheckpointDir(base)
    return f"{base}/alertloom-{name}-{uuid.uuid4().hex[:12]}"
