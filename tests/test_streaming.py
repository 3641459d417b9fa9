"""Streaming jobs over small landing folders written by the tests (made-up messages and events)."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from clicklake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from clicklake.streaming import ingest, silver
from tests.rows import bronze_row, ts


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def _message(seq, event_id, delivered):
    body = json.dumps({"event_id": event_id, "event_type": "product_view", "event_time": "2026-09-01T10:00:00Z"})
    return {"msg_seq": seq, "delivered_at": delivered, "redelivered": False, "body": body}


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out, chk = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/chk"
    _land(spark, [_message(1, "a", ts("2026-09-01T10:00:01")), _message(2, "b", ts("2026-09-01T23:59:59"))],
          MESSAGE_SCHEMA, landing)
    _land(spark, [_message(3, "a", ts("2026-09-02T00:00:01"))], MESSAGE_SCHEMA, landing)
    q = ingest.start_bronze_ingest(ingest.message_stream(spark, landing, 1), out, chk, trigger_seconds=0.1)
    q.processAllAvailable()
    q.stop()
    _land(spark, [_message(4, "c", ts("2026-09-02T01:00:00")), {"msg_seq": 5, "delivered_at": ts(
        "2026-09-02T01:00:01"), "redelivered": True, "body": '{"event_id": "tr'}], MESSAGE_SCHEMA, landing)
    q = ingest.start_bronze_ingest(ingest.message_stream(spark, landing, 1), out, chk, trigger_seconds=0.1)
    q.processAllAvailable()
    q.stop()
    ingest.drain_backlog(ingest.message_stream(spark, landing, 1), out, chk)
    got = spark.read.parquet(out)
    assert sorted(r.msg_seq for r in got.collect()) == [1, 2, 3, 4, 5]
    by_seq = {r.msg_seq: r for r in got.collect()}
    assert (by_seq[3].event_date, by_seq[3].event_hour) == (dt.date(2026, 9, 2), 0)
    assert by_seq[5].corrupt_record == '{"event_id": "tr' and by_seq[5].event_id is None


def test_first_deliveries_drop_repeats_within_the_horizon(spark, scratch):
    landing = f"{scratch}/bronze-landing"
    t0 = ts("2026-09-01T10:00:05")
    copies = [t0, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=25), t0 + dt.timedelta(hours=26)]
    _land(spark, [bronze_row(event_id="x", ingest_time=t) for t in copies[:2]], BRONZE_SCHEMA, landing)
    _land(spark, [bronze_row(event_id="x", ingest_time=t) for t in copies[2:]]
          + [bronze_row(event_id="y", event_type="Purchase")], BRONZE_SCHEMA, landing)
    stream = spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    q = silver.start_silver_dedup(stream, f"{scratch}/silver", f"{scratch}/chk", trigger_seconds=0.1)
    q.processAllAvailable()
    q.stop()
    got = sorted(r.ingest_time for r in spark.read.parquet(f"{scratch}/silver").collect())
    assert got == [copies[0].replace(tzinfo=None), copies[2].replace(tzinfo=None)]


def test_hourly_counts_leave_out_late_events_and_emit_closed_hours(spark, scratch):
    landing, schema = f"{scratch}/count-landing", "event_type string, event_time_ts timestamp, ingest_time timestamp"

    def event(at, ingested, kind="product_view"):
        return {"event_type": kind, "event_time_ts": ts(f"2026-09-{at}"), "ingest_time": ts(f"2026-09-{ingested}")}

    # One event is dated four days ahead of its arrival; one arrives over three hours late.
    _land(spark, [event("01T10:05:00", "01T10:05:05"), event("01T10:10:00", "01T10:10:05", "search"),
                  event("05T10:00:00", "01T10:15:00"), event("01T10:20:00", "01T14:00:00")], schema, landing)
    _land(spark, [event("01T10:30:00", "01T13:00:00")], schema, landing)
    _land(spark, [event("05T10:20:00", "05T10:20:05")], schema, landing)
    _land(spark, [event("09T00:00:00", "09T00:00:05")], schema, landing)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = silver.start_hourly_counts(stream, f"{scratch}/counts", f"{scratch}/chk", trigger_seconds=0.1)
    q.processAllAvailable()
    day1, day5 = dt.datetime(2026, 9, 1, 10), dt.datetime(2026, 9, 5, 10)
    expected = {(day1, "product_view"): 2, (day1, "search"): 1, (day5, "product_view"): 2}
    got, deadline = {}, time.time() + 60
    while got != expected and time.time() < deadline:
        time.sleep(0.2)
        got = {(r.hour_start, r.event_type): r.events for r in silver.read_hourly_counts(spark, f"{scratch}/counts").collect()}
    q.stop()
    assert got == expected
