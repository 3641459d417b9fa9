"""Decoding queue bodies and encoding events back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from clicklake.functions.eventtime import parse_event_time
from clicklake.schemas import EVENT_COLUMNS
from clicklake.sources import json_codec
from tests.rows import silver, silver_row


def _decode(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_seq bigint, body string")
    return {r.msg_seq: r for r in json_codec.decode_messages(df).collect()}


def test_decode_is_permissive_per_field(spark):
    # Made-up message bodies, including deliberately broken ones.
    bodies = [
        '{"event_id": "a", "quantity": "two", "amount": 12.5, "schema_version": 3, "trace": {"x": 1}}',
        '{"event_id": "b", "items": [{"product_id": "P_1", "qty": 2}], "EVENT_TYPE": "search"}',
        '{"event_id": "c", "event_type": "purch',
        '[{"event_id": "d"}]',
        '',
        '{"event_id": " spaced ", "search_term": "caf\\u00e9 ü", "cart_value": "NaN", "quantity": 3}',
    ]
    got = _decode(spark, bodies)
    assert got[0].event_id == "a" and got[0].quantity is None and got[0].amount == 12.5
    assert got[0].corrupt_record is None
    assert json.loads(got[1].items) == [{"product_id": "P_1", "qty": 2}] and got[1].event_type is None
    for i in (2, 3, 4):
        assert got[i].corrupt_record == bodies[i]
        assert all(got[i][c] is None for c in EVENT_COLUMNS)
    assert got[5].event_id == " spaced " and got[5].search_term == "café ü"
    assert got[5].cart_value is None and got[5].quantity == 3


def test_encode_writes_all_fields_and_round_trips(spark):
    rows = [silver_row(event_id="a", quantity=2, amount=1234.56, search_term="  Ünï 😀 ", items='[{"q": 1}]'),
            silver_row(event_id="b")]
    df = silver(spark, rows)
    encoded = [json.loads(r.value) for r in json_codec.encode_events(df).collect()]
    for doc in encoded:
        assert list(doc) == EVENT_COLUMNS
    back = {d["event_id"]: d for d in encoded}
    assert back["a"]["quantity"] == 2 and back["a"]["amount"] == 1234.56
    assert back["a"]["search_term"] == "  Ünï 😀 " and back["a"]["items"] == '[{"q": 1}]'
    assert back["b"]["order_id"] is None and "order_id" in back["b"]
    decoded = json_codec.decode_messages(
        json_codec.encode_events(df).selectExpr("0L AS msg_seq", "value AS body"), keep=())
    assert sorted(tuple(r[c] for c in EVENT_COLUMNS) for r in decoded.collect()) == sorted(
        tuple(r[c] for c in EVENT_COLUMNS) for r in df.collect())


def test_bodies_that_are_not_exactly_one_object_are_kept(spark):
    # Made-up broken bodies.
    bodies = ['{"event_id":"a\tb"}', '{"event_id":"a"} x', '{"event_id":"a"}{"event_id":"b"}', "{'event_id':'a'}",
              '{"event_id":"a"},{"event_id":"b"}', '[{"event_id":"a"}]', "", '{"event_id":"a"}],[{"event_id":"b"}',
              '{"event_id":"a"}},{"event_id":"b"', '{"event_id":"a"},"value":{"event_id":"b"}']
    rows = json_codec.decode(spark.createDataFrame(list(enumerate(bodies)), "msg_seq long, body string")).collect()
    assert [(r.event_id, r.corrupt_record) for r in sorted(rows, key=lambda r: r.msg_seq)] == [(None, body) for body in bodies]


def test_times_are_whole_iso_date_times(spark):
    texts = {"2026-09-01T10:00:00Z": 0, "2026-09-01T10:00Z": 0, "2026-09-01T15:00+05:00": 0, "2026-09-01T10:00:00.5Z": 500000,
             "2026-09-01T10:00:00Z\n": None, "2026-09-01T10Z": None, "2026-09-01T10:00": None, "2026-09-01T10:00.5Z": None}
    times = spark.createDataFrame([(text,) for text in texts], "event_time string")
    found = times.select("event_time", F.unix_micros(parse_event_time("event_time")) - F.unix_micros(F.lit("2026-09-01T10:00:00Z").cast("timestamp")))
    assert dict(map(tuple, found.collect())) == texts
