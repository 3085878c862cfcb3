"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.tokens import encoded

KEY = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def counted(docs: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``tokens`` of every whole text; a null text has none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(ids) - 1 for ids in encoded(definition, texts)], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))


def inserts(rows: DataFrame) -> DataFrame:
    """Changes that add counted documents."""
    return rows.select(*KEY, F.lit(1).alias("sign"), "tokens")


def deletes(rows: DataFrame) -> DataFrame:
    """Changes that take back counted documents, with the counts under which they were added."""
    return rows.select(*KEY, F.lit(-1).alias("sign"), "tokens")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, source, language or tokenizer version is new: the old count out, the new one in."""
    return deletes(before).unionByName(inserts(after))


def commit(path: str, batch: str, changes: DataFrame) -> None:
    """Add a batch of changes to the totals under ``path``.

    The batch is summed by group and kept under its own name. Committing it
    again, after a failure or by mistake, replaces it and counts nothing
    twice. Groups of any size are summed before the shuffle.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError("a batch name has letters, digits, dots, dashes and underscores only")
    sums = changes.groupBy(*KEY).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each group over all batches; groups without documents are left out. Nulls form groups."""
    rows = spark.read.schema(_TOTALS).parquet(path)
    return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
