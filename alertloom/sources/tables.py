"""Readers for the funnel's input tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from alertloom.model import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema.

    A declared schema keeps reads stable when files drift and lets the
    Parquet reader prune columns and push filters without inference.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def rule_rows(df: DataFrame) -> list[dict]:
    """Collect a rule or definition table to the driver as plain dicts.

    Only small configuration tables go through here (rules, case types,
    action definitions, rule edits); they hold one row per configured
    object and do not grow with the event volume.
    """
    return [r.asDict(recursive=True) for r in df.collect()]
