"""Attribute accessors shared by rules and library code.

Events and alerts carry their attributes as MAP<STRING, STRING>. Rules read
them through three functions, registered as session SQL functions so that
rule text such as ``attr_number(attributes, 'duration_ms') > 3000`` runs
JVM-side:

* ``attr_number(m, k)``: the value as a double. The text is stripped of
  leading and trailing characters at or below U+0020 and must then be a
  decimal literal (optional sign, digits with an optional point, optional
  exponent) or one of NaN, Infinity, +Infinity, -Infinity in exact case.
  Anything else, a missing key and a null value all read as 0.
* ``attr_text(m, k)``: the value as stored; missing or null gives ''.
* ``attr_has(m, k)``: whether the key is present, even with a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number spellings, with any characters from U+0000 to U+0020 at both ends. The cast ignores these too.
NUMBER_LITERAL = (r"^[\\x00-\\x20]*+(?:NaN|[+-]?Infinity|[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?)"
                  r"[\\x00-\\x20]*+$")

SQL_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION attr_text(attributes MAP<STRING, STRING>, k STRING)
RETURNS STRING RETURN coalesce(try_element_at(attributes, k), '')""",
    """CREATE OR REPLACE TEMPORARY FUNCTION attr_has(attributes MAP<STRING, STRING>, k STRING)
RETURNS BOOLEAN RETURN coalesce(map_contains_key(attributes, k), false)""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION attr_number_text(s STRING)
RETURNS DOUBLE RETURN coalesce(CASE WHEN s RLIKE '{NUMBER_LITERAL}' THEN try_cast(s AS DOUBLE) END, 0D)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION attr_number(attributes MAP<STRING, STRING>, k STRING)
RETURNS DOUBLE RETURN attr_number_text(try_element_at(attributes, k))""",
]


def _key(key: str) -> str:
    return "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"


def attr_number(attributes: str, key: str) -> Column:
    """Column reading ``key`` of map column ``attributes`` as a number."""
    return F.expr(f"attr_number(`{attributes}`, {_key(key)})")


def attr_text(attributes: str, key: str) -> Column:
    """Column reading ``key`` of map column ``attributes`` as text."""
    return F.expr(f"attr_text(`{attributes}`, {_key(key)})")


def attr_has(attributes: str, key: str) -> Column:
    """Column telling whether map column ``attributes`` holds ``key``."""
    return F.expr(f"attr_has(`{attributes}`, {_key(key)})")


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal."""
    return _key(text)
