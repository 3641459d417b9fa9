"""Taking in ingest days: late events of any age once, reruns, stopped runs, and gold in step."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clicklake.operators import cleaning, facts
from clicklake.plans import gold_reports, late_events
from tests.rows import bronze, bronze_row, products, ts, users


def _delivery(event_id, event_time, ingest, **kw):
    return bronze_row(event_id=event_id, event_time=event_time + "Z", ingest_time=ts(ingest), **kw)


ROWS = [
    _delivery("e1", "2026-09-01T10:00:00", "2026-09-01T10:00:05"), _delivery("e1", "2026-09-01T10:00:00", "2026-09-01T10:05:00"),
    _delivery("e2", "2026-09-01T11:00:00", "2026-09-01T11:00:05", event_type="purchase", amount=5.0),
    _delivery("e3", "2026-09-02T09:00:00", "2026-09-02T09:00:05"), _delivery("bad", "2026-09-02T09:00:00", "2026-09-02T09:00:05", event_type="x"),
    # Months late, a repeat of an old event under another time, and two deliveries at one time.
    _delivery("e4", "2026-06-01T10:30:00", "2026-09-03T08:00:00"), _delivery("e1", "2026-09-03T07:00:00", "2026-09-03T08:00:00"),
    _delivery("e5", "2026-09-01T10:45:00", "2026-09-03T08:00:00"), _delivery("e5", "2026-09-01T10:40:00", "2026-09-03T08:00:00"),
]


@pytest.fixture()
def tables(spark):
    return bronze(spark, ROWS), users(spark, [{"user_id": "U_1"}]), products(spark, [])


def _silver(spark, root):
    return sorted((r.event_id, r.event_time, str(r.event_date), r.event_hour) for r in late_events.silver_of(spark, root).collect())


def _files(root):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(root) for name in names}


WHOLE = [("e1", "2026-09-01T10:00:00Z", "2026-09-01", 10), ("e2", "2026-09-01T11:00:00Z", "2026-09-01", 11),
         ("e3", "2026-09-02T09:00:00Z", "2026-09-02", 9), ("e4", "2026-06-01T10:30:00Z", "2026-06-01", 10),
         ("e5", "2026-09-01T10:40:00Z", "2026-09-01", 10)]


def test_every_day_in_order_leaves_each_event_once(spark, tables, scratch):
    added = [late_events.refresh(spark, *tables, scratch, f"2026-09-0{day}").count() for day in (1, 2, 3, 4)]
    assert added == [2, 1, 2, 0] and _silver(spark, scratch) == WHOLE
    gold = gold_reports.gold_table(spark, f"{scratch}/gold", "facts_events")
    wanted = facts.facts_events(late_events.silver_of(spark, scratch), *tables[1:])
    assert sorted(map(repr, gold.select(wanted.columns).collect())) == sorted(map(repr, wanted.collect()))
    assert gold_reports.gold_table(spark, f"{scratch}/gold", "facts_purchases").count() == 1
    sessions = gold_reports.gold_table(spark, f"{scratch}/gold", "facts_user_sessions")
    assert {(str(r.event_date), r.event_count) for r in sessions.collect()} == {("2026-09-01", 3), ("2026-09-02", 1), ("2026-06-01", 1)}


def test_a_new_lake_takes_in_earlier_days_first_and_a_rerun_changes_nothing(spark, tables, scratch):
    added = late_events.refresh(spark, *tables, scratch, "2026-09-03")
    assert {r.event_id for r in added.collect()} == {"e4", "e5"} and _silver(spark, scratch) == WHOLE
    before = _files(scratch)
    assert late_events.refresh(spark, *tables, scratch, "2026-09-03").count() == 0
    assert _files(scratch) == before


def test_other_hours_keep_their_files_and_a_stopped_run_is_completed(spark, tables, scratch):
    late_events.refresh(spark, *tables, scratch, "2026-09-02")
    before = _files(f"{scratch}/silver")
    # The run stops after writing silver, before gold and the index.
    valid = cleaning.valid_events(tables[0].where("event_date = '2026-09-03'"))
    assert late_events.take_in(spark, valid, scratch, "2026-09-03", "ingest_time", "event_time_ts").count() == 2
    assert {name: changed for name, changed in _files(f"{scratch}/silver").items() if name in before and "SUCCESS" not in name} == {
        name: changed for name, changed in before.items() if "SUCCESS" not in name}
    assert late_events.refresh(spark, *tables, scratch, "2026-09-03").count() == 2
    assert _silver(spark, scratch) == WHOLE and dt.date(2026, 6, 1) in {
        r.event_date for r in gold_reports.gold_table(spark, f"{scratch}/gold", "facts_events").collect()}


def test_deliveries_that_reach_bronze_after_a_run_are_added_by_another(spark, tables, scratch):
    late_events.refresh(spark, *tables, scratch, "2026-09-03")
    more = tables[0].unionAll(bronze(spark, [_delivery("e6", "2026-09-02T09:30:00", "2026-09-03T23:00:00")]))
    assert [r.event_id for r in late_events.refresh(spark, more, *tables[1:], scratch, "2026-09-03").collect()] == ["e6"]
    assert len(_silver(spark, scratch)) == 6
