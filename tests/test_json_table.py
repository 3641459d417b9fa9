"""json_decode over a whole message table against Python's JSON parser."""

from __future__ import annotations

import json
import math
import os

import pytest

from clicklake.plans import table_queries
from clicklake.schemas import EVENT_FIELDS
from pyspark.sql.types import DoubleType, IntegerType


def _expected(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, dict):
        return {name: None for name, _ in EVENT_FIELDS}, body
    out = {}
    for name, dtype in EVENT_FIELDS:
        v = doc.get(name)
        if v is None:
            out[name] = None
        elif isinstance(dtype, IntegerType):
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out[name] = v if ok else None
        elif isinstance(dtype, DoubleType):
            ok = isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
            out[name] = float(v) if ok else None
        elif isinstance(v, str):
            out[name] = v
        elif isinstance(v, (dict, list)):
            out[name] = ("json", v)
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        else:
            out[name] = json.dumps(v)
    return out, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_decode_matches_python_parser(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    decoded = {r.msg_seq: r for r in table_queries.json_decode(spark, root).collect()}
    bodies = {r.msg_seq: r.body for r in spark.read.parquet(f"{root}/event_messages.parquet").collect()}
    assert set(decoded) == set(bodies)
    for seq, body in bodies.items():
        fields, corrupt = _expected(body)
        row = decoded[seq]
        assert row.corrupt_record == corrupt, seq
        for name, _ in EVENT_FIELDS:
            want = fields[name]
            got = row[name]
            if isinstance(want, tuple):
                assert json.loads(got) == want[1], (seq, name)
            else:
                assert got == want, (seq, name, got, want)


def test_json_encode_round_trips_whole_silver_table(spark, sf01):
    from clicklake.schemas import EVENT_COLUMNS
    from clicklake.sources import json_codec
    silver = spark.read.parquet(f"{sf01}/silver_events.parquet")
    encoded = table_queries.json_encode(spark, sf01)
    assert encoded.columns == ["value"] and encoded.count() == silver.count()
    back = json_codec.decode_messages(encoded.withColumnRenamed("value", "body"), keep=())
    original = silver.select(*EVENT_COLUMNS)
    assert back.select(*EVENT_COLUMNS).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*EVENT_COLUMNS)).count() == 0
    keys = {tuple(json.loads(r.value)) for r in encoded.limit(50).collect()}
    assert keys == {tuple(EVENT_COLUMNS)}
