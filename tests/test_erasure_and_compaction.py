"""Erasure of users from all layers, and merging of small bronze files (made-up rows for the tests)."""

from __future__ import annotations

import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklake.plans import compaction, erasure
from clicklake.schemas import BRONZE_COLUMNS
from clicklake.sources import lake, releases
from tests.rows import bronze, bronze_row, users


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _stop(*_):
    raise RuntimeError("stopped")


def test_erased_users_leave_all_tables_at_once(spark, scratch, monkeypatch):
    def event(day, user, **kw):
        return bronze_row(event_time=f"2026-09-0{day}T10:00:00Z", user_id=user, **kw)

    held = {"app_users": users(spark, [{"user_id": u} for u in ("U_1", "U_2", "u_1")]),
            "bronze_events": bronze(spark, [event(1, "U_1"), event(1, "U_1"), event(1, None), event(2, "U_2"), event(2, "u_1"), event(3, "U_1")])}
    erasure.publish(spark, held, scratch)
    schemas = {name: erasure.with_date(rows).schema for name, rows in held.items()}
    gone = spark.createDataFrame([("U_1",), ("U_1",), ("U_unknown",), (None,)], "user_id string")

    def now():
        return {name: _rows(releases.read(spark, scratch, name, schema).select(*held[name].columns)) for name, schema in schemas.items()}

    before = now()
    assert before == {name: _rows(rows) for name, rows in held.items()}
    with monkeypatch.context() as patch:
        patch.setattr(releases, "switch", _stop)
        with pytest.raises(RuntimeError):
            erasure.erase_users(spark, scratch, schemas, gone)
    assert now() == before
    report = {(r.table_name, str(r.event_date)): (r.rows_removed, r.rows_left) for r in erasure.erase_users(spark, scratch, schemas, gone).collect()}
    assert report == {("app_users", "None"): (1, 2), ("bronze_events", "2026-09-01"): (2, 1), ("bronze_events", "2026-09-03"): (1, 0)}
    assert now() == {name: _rows(rows.where("user_id is null or user_id <> 'U_1'")) for name, rows in held.items()}
    kept = releases.manifest(spark, scratch, 2).where("event_date = '2026-09-02'").first()
    assert kept.release == 1 and releases.latest(spark, scratch) == 2
    assert erasure.superseded(spark, scratch).count() == 3
    assert erasure.erase_users(spark, scratch, schemas, gone).count() == 0 and releases.latest(spark, scratch) == 2


def test_merged_hours_hold_the_same_rows_in_fewer_files(spark, scratch):
    ingest, merged = f"{scratch}/ingest", f"{scratch}/merged"

    def land(*hours):
        lake.append_bronze(bronze(spark, [bronze_row(event_time=f"2026-09-01T{h:02d}:00:00Z", city="x" * 300) for h in hours]).coalesce(1), ingest)

    def files():
        return {(r.path, r.hour) for r in compaction.live_files(spark, ingest, merged).collect()}

    for hours in ((1, 1, 2), (1, 2), (1, 3)):
        land(*hours)
    whole, first = _rows(lake.read_bronze(spark, ingest).select(*BRONZE_COLUMNS)), files()
    assert compaction.merge_hours(spark, ingest, merged) == 1
    # As a run leaves it that stopped before its list of replaced files was complete.
    pathlib.Path(f"{merged}/manifests/release=1/_SUCCESS").unlink()
    assert files() == first and _rows(compaction.read(spark, ingest, merged)) == whole
    assert compaction.merge_hours(spark, ingest, merged) == 1
    after = files()
    assert Counter(hour[-1] for _, hour in after) == {"1": 1, "2": 1, "3": 1} and len(after & first) == 1
    assert _rows(compaction.read(spark, ingest, merged)) == whole
    assert compaction.merge_hours(spark, ingest, merged) == 0 and files() == after
    land(2, 4)
    whole = _rows(lake.read_bronze(spark, ingest).select(*BRONZE_COLUMNS))
    assert _rows(compaction.read(spark, ingest, merged)) == whole
    assert compaction.merge_hours(spark, ingest, merged) == 1 and len(files()) == 4
    assert _rows(compaction.read(spark, ingest, merged)) == whole


def test_large_hours_keep_as_many_files_as_their_size_needs(spark, scratch):
    rows = spark.range(4000).select(F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.lit("2026-09-01").cast("date").alias("event_date"),
                                    F.lit(0).alias("event_hour"))
    whole = bronze(spark, []).unionByName(rows, allowMissingColumns=True)
    whole.repartition(12).write.partitionBy("event_date", "event_hour").parquet(f"{scratch}/ingest")
    target = 100_000
    assert compaction.merge_hours(spark, f"{scratch}/ingest", f"{scratch}/merged", target) >= 1
    found = compaction.live_files(spark, f"{scratch}/ingest", f"{scratch}/merged").agg(F.count("*"), F.sum("length")).first()
    assert 1 < found[0] <= -(-found[1] // target)
    assert compaction.merge_hours(spark, f"{scratch}/ingest", f"{scratch}/merged", target) == 0
    assert compaction.read(spark, f"{scratch}/ingest", f"{scratch}/merged").select("event_id").distinct().count() == 4000
