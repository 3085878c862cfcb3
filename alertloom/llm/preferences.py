"""Training records from pairs of a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"), turn.text, F.lit("<|end|>\n"))


def _completion(side: str) -> tuple[Column, Column]:
    """Text of one side after the prompt, and the character spans of it that are to be learnt."""
    turns = f"filter(transform(rest, t -> t.{side}), t -> t is not null)"
    header = "length(t.role) + 5"  # of "<|role|>" and the line break
    spans = f"""aggregate({turns}, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>)),
        (sum, t) -> named_struct(
            'at', sum.at + {header} + length(t.text) + 8,
            'spans', if(t.role = 'assistant', array_append(sum.spans, named_struct(
                'start', sum.at + {header}, 'end', sum.at + {header} + length(t.text) + 7)), sum.spans)),
        sum -> sum.spans)"""
    return F.array_join(F.transform(F.expr(turns), _rendered), ""), F.expr(spans)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One record per pair of conversations.

    ``turns`` has ``pair_id``, ``chosen`` (boolean: which side the row
    belongs to), ``turn``, ``role`` and ``text``. The longest run of first
    turns with the same role and text on both sides becomes ``prompt`` and is
    rendered once. ``chosen`` and ``rejected`` hold the turns after it. Their
    masks list the spans (start, end exclusive, in characters) to learn from:
    what the assistant says, with its end mark.

    A null text is empty and a null role is ``user``. Exact copies of a row
    count once; differing rows of one turn all stay, ordered by role and text.
    Sides that are equal, or one that only goes on
    where the other stops, give an empty completion with an empty mask.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = turns.groupBy("pair_id", "turn").agg(
        F.sort_array(F.collect_set(F.when(F.col("chosen"), said))).alias("chosen"),
        F.sort_array(F.collect_set(F.when(~F.col("chosen"), said))).alias("rejected"))
    both = both.select("pair_id", "turn", F.arrays_zip("chosen", "rejected").alias("said"))
    pairs = both.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "said"))).alias("turns"))
    pairs = pairs.select("pair_id", F.flatten("turns.said").alias("turns"))
    differ = F.array_position(F.transform("turns", lambda t: t.chosen.eqNullSafe(t.rejected)), False)
    pairs = pairs.select("pair_id", "turns", F.when(differ > 0, differ - 1).otherwise(F.size("turns")).cast("int").alias("same"))
    pairs = pairs.select("pair_id", "same", F.slice("turns", F.lit(1), F.col("same")).alias("shared"),
                         F.expr("slice(turns, same + 1, size(turns))").alias("rest"))
    (chosen, chosen_mask), (rejected, rejected_mask) = _completion("chosen"), _completion("rejected")
    return pairs.select(
        "pair_id", F.col("same").alias("prompt_turns"), F.array_join(F.transform("shared", lambda t: _rendered(t.chosen)), "").alias("prompt"),
        chosen.alias("chosen"), chosen_mask.alias("chosen_mask"), rejected.alias("rejected"), rejected_mask.alias("rejected_mask"))
