"""Validation, quarantine, deduplication and late-event filing on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clicklake.operators import cleaning
from tests.rows import bronze, bronze_row, ts


def test_validation_rules_and_reasons(spark):
    rows = [
        bronze_row(event_id="ok"),
        bronze_row(event_id="", event_type="search"),                       # empty id passes
        bronze_row(event_id=None),                                           # null id
        bronze_row(event_id="k1", event_type="Purchase"),                    # wrong case
        bronze_row(event_id="k2", event_type=" add_to_cart"),                # stray space
        bronze_row(event_id="k3", event_type=None),
        bronze_row(event_id="t1", event_time="not-a-time", ingest_time=ts("2026-09-01T10:00:00")),
        bronze_row(event_id="t2", event_time="1790000000", ingest_time=ts("2026-09-01T10:00:00")),
        bronze_row(event_id="t3", event_time=None, ingest_time=ts("2026-09-01T10:00:00")),
        bronze_row(event_id="t4", event_time="2026-09-01T15:00:00+05:00", ingest_time=ts("2026-09-01T10:00:01")),
        bronze_row(event_id=None, event_type="bogus", event_time="bad", ingest_time=ts("2026-09-01T10:00:00")),
    ]
    df = bronze(spark, rows)
    valid = {r.event_id: r.event_time_ts for r in cleaning.valid_events(df).collect()}
    assert set(valid) == {"ok", "", "t4"}
    assert valid["t4"] == dt.datetime(2026, 9, 1, 10, 0)           # +05:00 read as UTC (session zone UTC)
    reasons = {(r.event_id, r.reason) for r in cleaning.quarantine(df).collect()}
    assert reasons == {(None, "null_event_id"), ("k1", "bad_event_type"), ("k2", "bad_event_type"),
                       ("k3", "bad_event_type"), ("t1", "bad_event_time"), ("t2", "bad_event_time"),
                       ("t3", "bad_event_time")}


def test_earliest_delivery_keeps_first_ingest_and_is_idempotent(spark):
    df = bronze(spark, [
        bronze_row(event_id="a", ingest_time=ts("2026-09-01T10:00:09"), city="late"),
        bronze_row(event_id="a", ingest_time=ts("2026-09-01T10:00:05"), city="early"),
        bronze_row(event_id="a", ingest_time=ts("2026-09-01T10:00:05"), city="early"),
        bronze_row(event_id="b"),
    ])
    once = cleaning.earliest_delivery(df)
    assert {(r.event_id, r.city) for r in once.collect()} == {("a", "early"), ("b", None)}
    assert once.count() == 2
    assert cleaning.earliest_delivery(once).count() == 2


def test_dedup_plan_limits_each_key_before_the_shuffle(spark):
    df = bronze(spark, [bronze_row(event_id="a")])
    plan = cleaning.earliest_delivery(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_late_event_policies_at_midnight(spark):
    # Event at 23:59:58, ingested 5 seconds later in the next day's hour 0.
    row = bronze_row(event_id="m", event_time="2026-09-01T23:59:58Z", ingest_time=ts("2026-09-02T00:00:03"))
    valid = cleaning.valid_events(bronze(spark, [row]))
    assert cleaning.keep_event_hour(valid, "2026-09-01", 23, "drop").count() == 0
    assert cleaning.keep_event_hour(valid, "2026-09-01", 23, "reassign").count() == 1
    hours = cleaning.ingest_hours_to_read("2026-09-01", 23, "reassign", 3)
    assert hours[0] == (dt.date(2026, 9, 1), 22) and (dt.date(2026, 9, 2), 0) in hours
    assert len(hours) == 5


def test_reassign_window_bounds(spark):
    # Ingest from one hour before the event hour to three hours after it is accepted.
    rows = [bronze_row(event_id=f"x{i}", event_time="2026-09-01T10:30:00Z", ingest_time=t) for i, t in enumerate([
        ts("2026-09-01T08:59:59"), ts("2026-09-01T09:00:00"), ts("2026-09-01T13:59:59"), ts("2026-09-01T14:00:00")])]
    kept = cleaning.keep_event_hour(cleaning.valid_events(bronze(spark, rows)), "2026-09-01", 10)
    assert sorted(r.event_id for r in kept.collect()) == ["x1", "x2"]


def test_constraint_audit_counts_every_rule(spark):
    from tests.rows import silver, silver_row
    df = silver(spark, [
        silver_row(event_id="a", event_type="purchase", order_id=None, amount=None, currency=None),
        silver_row(event_id="a", session_id=None),
        silver_row(event_id="b", user_id=None),
    ]).withColumns({"event_date": F.lit("2026-09-01"), "event_hour": F.lit("10")})
    got = {(r.scope, r.rule, r.column_name): r.violations for r in cleaning.constraint_audit(df).collect()}
    assert len(got) == 13
    assert got[("all", "unique", "event_id")] == 1
    assert got[("all", "not_null", "session_id")] == 1
    assert got[("all", "not_null", "user_id")] == 1
    assert got[("purchase", "not_null", "order_id")] == 1
    assert got[("purchase", "not_null", "user_id")] == 0
    assert got[("all", "not_null", "event_id")] == 0


def test_processing_latency_truncates_to_seconds_and_may_be_negative(spark):
    from tests.rows import silver, silver_row
    df = silver(spark, [
        silver_row(event_id="a", ingest_time=ts("2026-09-01T10:00:05.900000")),
        silver_row(event_id="b", ingest_time=ts("2026-09-01T09:58:00.500000")),
    ])
    got = {r.event_id: r.processing_latency_seconds for r in cleaning.processing_latency(df).collect()}
    assert got == {"a": 5, "b": -120}


def test_ingest_stamp_and_ensure_timestamps(spark, scratch):
    from clicklake.sources import json_codec, lake
    from tests.rows import silver, silver_row
    raw = bronze(spark, [bronze_row(event_id="a")]).drop("ingest_time", "event_date", "event_hour")
    stamped = cleaning.ingest_stamp(raw, F.lit(ts("2026-09-02T00:30:00")))
    [r] = stamped.collect()
    assert (r.event_date, r.event_hour) == (dt.date(2026, 9, 2), 0)
    now = cleaning.ingest_stamp(raw).first()
    assert now.ingest_time is not None
    lake.append_bronze(stamped, f"{scratch}/bronze")
    assert lake.read_bronze(spark, f"{scratch}/bronze").count() == 1
    with_ts = cleaning.ensure_timestamps(stamped)
    assert {"event_time_ts", "ingest_time_ts"} <= set(with_ts.columns)
    s = silver(spark, [silver_row(event_id="b")])
    assert cleaning.ensure_timestamps(s.withColumn("ingest_time_ts", F.lit(None))).columns.count("event_time_ts") == 1
    json_codec.write_messages(s, f"{scratch}/messages")
    assert spark.read.text(f"{scratch}/messages").count() == 1
