"""Preference records against plain Python. All chat turns are made up for the tests."""

from __future__ import annotations

from alertloom.llm.preferences import format_preferences


def say(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}<|end|>\n"


def test_prompt_once_and_masked_completions(spark):
    pairs = {
        1: ([("user", "hi"), ("assistant", "é yes"), ("user", "more"), ("assistant", "ok")], [("user", "hi"), ("assistant", "no")]),
        2: ([("user", "same")], [("user", "same")]),
        3: ([("user", "a"), ("assistant", "b")], [("user", "a")]),
        4: ([(None, None), ("assistant", "x" * 50_000)], [("user", ""), ("assistant", "")]),
        5: ([("system", "s")], []),
    }
    rows = [(p, side == 0, t, r, x, 1) for p, both in pairs.items() for side, turns in enumerate(both) for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:3], "pair_id long, chosen boolean, turn long, role string, text string, same int")
    got = {r.pair_id: r for r in format_preferences(turns).collect()}
    assert len(got) == 5
    for p, both in pairs.items():
        one, two = ([(r or "user", x or "") for r, x in side] for side in both)
        same = next((k for k, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))
        record = got[p]
        assert record.prompt == "".join(say(*t) for t in one[:same]) and record.prompt_turns == same
        for side, text, mask in ((one, record.chosen, record.chosen_mask), (two, record.rejected, record.rejected_mask)):
            assert text == "".join(say(*t) for t in side[same:])
            assert [text[m.start:m.end] for m in mask] == [f"{x}<|end|>" for r, x in side[same:] if r == "assistant"]
    assert format_preferences(turns.limit(0)).count() == 0


def test_differing_rows_of_one_turn_all_stay(spark):
    rows = [(True, 0, "user", "b"), (True, 0, "user", "a"), (True, 0, "user", "a"), (True, 1, "assistant", "x"), (True, 1, "assistant", "y"),
            (False, 0, "user", "a"), (False, 0, "user", "b"), (False, 1, "assistant", "x")]
    turns = spark.createDataFrame([(1, *r) for r in rows], "pair_id long, chosen boolean, turn long, role string, text string")
    [record] = format_preferences(turns).collect()
    assert record.prompt == say("user", "a") + say("user", "b") + say("assistant", "x") and record.prompt_turns == 3
    assert record.chosen == say("assistant", "y") and record.rejected == ""
