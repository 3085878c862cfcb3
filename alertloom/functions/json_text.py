"""Exact reading of JSON text: one whole document, numbers as they were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertloom.model import STR_MAP

# JSON whose numbers Spark's reader prints as they are written. It changes trailing zeros, exponents, long and very
# small fractions and -0. Strings are skipped whole, so one pass over the text is enough.
_AS_WRITTEN = (r'^(?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
               r'|(?!-0(?![0-9.]))-?+(?:[0-9]++(?!\.)|[0-9]{1,7}+\.(?!000)[0-9]{0,7}[1-9])(?![0-9.eE+-]))*+$')
# The next number outside of strings, after all that lies between it and the last one.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = "\ue000"  # a private-use character: begins the text of a number that travels as a string


def one_document(text: Column) -> Column:
    """Whether the text is exactly one JSON document, with nothing after it.

    Spark's strict parser stops at the end of the first document. So the text
    must also be the only element when it is put into an array. A text that
    closes this array early hides what follows, but then it also hides an
    element added behind it. Call ``allow_repeated_keys`` first to
    allow objects that repeat a key.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    open_ended = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    return F.coalesce(F.try_parse_json(text).isNotNull() & alone & open_ended, F.lit(False))


def _last_wins(entries: Column) -> Column:
    """A map from (key, value) entries; of repeated keys the last wins."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys) + 1), e["key"])))


def with_text_map(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the column ``text``, JSON objects, replaced by ``name``, a map of texts.

    Strings are as they are, numbers as written, nested values compact JSON,
    and of repeated keys the last wins.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2"')
    others = [c for c in rows.columns if c != text]
    # each step is a projection of its own, so that it is computed once
    rows = rows.select(*rows.columns, (~F.col(text).rlike(_AS_WRITTEN)).alias("_marked"))
    rows = rows.select(*others, "_marked", F.from_json(F.when(F.col("_marked"), marked).otherwise(F.col(text)), STR_MAP).alias("_map"))
    as_written = F.transform_values("_map", lambda k, v: F.when(v.startswith(_MARK), F.substr(v, F.lit(2))).when(
        F.contains(v, F.lit(_MARK)), F.regexp_replace(v, f'"{_MARK}([^"]*)"', "$1")).otherwise(v))
    rows = rows.select(*others, F.when(F.col("_marked"), as_written).otherwise(F.col("_map")).alias("_map"))
    keys = F.map_keys("_map")
    return rows.select(*others, F.when(F.size(keys) != F.size(F.array_distinct(keys)), _last_wins(F.map_entries("_map")))
                       .otherwise(F.col("_map")).alias(name))
