"""Payloads and reply bodies are read exactly as written. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from alertloom.model import TELEMETRY_SCHEMA
from alertloom.operators import actions as X
from alertloom.sources.telemetry import build_events
from tests.test_actions import TICKET, cases, defs

GOOD = {
    '{"a":12.50,"b":1e3,"c":-0,"d":123456789.5}': {"a": "12.50", "b": "1e3", "c": "-0", "d": "123456789.5"},
    ' {"a":1,"a":2.0, "a":true} ': {"a": "true"},
    '{"n":{"x":[1.50, "1.50"],"x":2},"s":"say \\"1.50\\", {1.0}","t":0.00001}': {
        "n": '{"x":[1.50,"1.50"],"x":2}', "s": 'say "1.50", {1.0}', "t": "0.00001"},
    '{"a":null,"e":"","long":"' + "x\\\\" * 20_000 + '","z":1.0}': {"a": None, "e": "", "long": "x\\" * 20_000, "z": "1.0"},
    '{}': {},
}
BAD = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1}} x', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "5", "", "{'a':1}",
       '{"a":NaN}', '{"a":01}', '{"a":1', None]


def test_payloads(spark):
    now = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(str(k), "t", None, now, now, p) for k, p in enumerate([*GOOD, *BAD])]
    events, quarantine = build_events(spark.createDataFrame(rows, TELEMETRY_SCHEMA))
    assert {int(r.event_id): r.attributes for r in events.collect()} == dict(enumerate(GOOD.values()))
    assert {int(r.event_id) - len(GOOD) for r in quarantine.collect()} == set(range(len(BAD)))


def test_reply_bodies(spark):
    actions = defs(spark, [dict(TICKET, outputs={"id": "/é/id"})])
    bound = X.bind_inputs(cases(spark), actions).where("classifier = 'checkout'")
    for body, outputs in [('{"é":{"id":"x"}}', {"id": "x"}), ('{"é":{"id":1,"id":2}}', {"id": "2"}), ('{"é":{"id":"x"}} junk', {}),
                          ("[]", {"id": None}), ("  ", {}), (None, {})]:
        reply = bound.select(*X.PAIR, F.lit(200).alias("status_code"), F.lit(body).cast("string").alias("body"), F.lit(None).cast("string").alias("transport_error"))
        result = X.results(bound, reply, actions).first()
        assert result.successful and result.outputs == outputs, body


def test_repeated_keys_count_in_every_copy_of_the_events(spark):
    now = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    events, _ = build_events(spark.createDataFrame([("1", "t", None, now, now, '{"a":1,"a":2}')], TELEMETRY_SCHEMA))
    assert [r.attributes for r in events.unionByName(events).collect()] == [{"a": "2"}] * 2
