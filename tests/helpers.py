"""Comparison helpers: Spark results against DuckDB statements or against each other."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["telemetry", "event_rules", "window_rules", "case_types", "rule_edits", "alert_acks", "case_closures",
          "action_defs", "action_replies"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def spark_rows(df: DataFrame) -> pd.DataFrame:
    """Rows as pandas with timestamps as UTC epoch micros and nested values as JSON."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype.startswith("timestamp"):
            cols.append(F.unix_micros(F.col(name)).alias(name))
        elif dtype.startswith(("map", "array", "struct")):
            cols.append(F.to_json(F.col(name)).alias(name))
        elif dtype == "date":
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols).toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, dtype in zip(rel.columns, rel.dtypes):
        t = str(dtype).upper()
        if t.startswith("TIMESTAMP"):
            cols.append(f'epoch_us("{name}") AS "{name}"')
        elif t == "DATE":
            cols.append(f'CAST("{name}" AS VARCHAR) AS "{name}"')
        elif t.endswith("[]") or t.startswith(("MAP", "STRUCT")):
            cols.append(f'CAST(to_json("{name}") AS VARCHAR) AS "{name}"')
        else:
            cols.append(f'"{name}"')
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<nan>" if isinstance(v, float) else None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    return v


def same_rows(a: pd.DataFrame, b: pd.DataFrame) -> tuple[bool, str]:
    """Compare as multisets of rows, floats to 6 decimals, NaN equal to NaN."""
    if list(a.columns) != list(b.columns):
        return False, f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra = sorted((tuple(_norm(v) for v in r) for r in a.itertuples(index=False)), key=repr)
    rb = sorted((tuple(_norm(v) for v in r) for r in b.itertuples(index=False)), key=repr)
    if ra == rb:
        return True, ""
    sa, sb = set(ra), set(rb)
    return False, f"{len(ra)} vs {len(rb)} rows; only left: {list(sa - sb)[:3]}; only right: {list(sb - sa)[:3]}"
