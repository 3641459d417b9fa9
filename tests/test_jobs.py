"""Silver and gold jobs: partition ownership, reruns, clearing, catalog and seeding."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clicklake.operators import facts, reports
from clicklake.plans import jobs, table_queries
from clicklake.schemas import USER_SCHEMA
from clicklake.sources import dimension_store, lake
from tests.rows import bronze, bronze_row, products, silver, silver_row, ts, users


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_hour_job_rerun_clear_and_neighbours(spark, scratch):
    root = f"{scratch}/silver"
    rows = [bronze_row(event_id="h0", event_time="2026-09-01T00:10:00Z"),
            bronze_row(event_id="h5", event_time="2026-09-01T05:10:00Z"),
            bronze_row(event_id="h5", event_time="2026-09-01T05:10:00Z", ingest_time=ts("2026-09-01T05:20:00"))]
    b = bronze(spark, rows)
    first = jobs.silver_hour_job(spark, b, root, "2026-09-01", 0).collect()
    five = jobs.silver_hour_job(spark, b, root, "2026-09-01", 5).collect()
    assert [r.event_id for r in first] == ["h0"]
    assert len(five) == 1 and five[0].ingest_time == dt.datetime(2026, 9, 1, 5, 10, 5)
    again = jobs.silver_hour_job(spark, b, root, "2026-09-01", 5)
    assert _rows(again) == sorted(tuple(r) for r in five)
    emptied = jobs.silver_hour_job(spark, b.where(F.col("event_id") != "h5"), root, "2026-09-01", 5)
    assert emptied.count() == 0
    table = lake.read_silver(spark, root)
    assert [r.event_id for r in table.collect()] == ["h0"]


def test_gold_day_job_owns_one_day_and_hour_job_skips_day_sessions(spark, scratch):
    gold = f"{scratch}/gold"
    u, p = users(spark, [{"user_id": "U_1"}]), products(spark, [{"product_id": "P_1"}])
    rows = [silver_row(event_id="d1", event_time="2026-09-01T10:00:00Z"),
            silver_row(event_id="d2", event_time="2026-09-02T11:00:00Z", event_type="purchase", amount=3.0)]
    s = silver(spark, rows).withColumns({"event_date": F.to_date("event_time_ts").cast("string"),
                                         "event_hour": F.lpad(F.hour("event_time_ts").cast("string"), 2, "0")})
    jobs.gold_day_job(spark, s, u, p, gold, "2026-09-01")
    day2 = _rows(jobs.gold_day_job(spark, s, u, p, gold, "2026-09-02"))
    assert [r[0] for r in day2] == ["d2"]
    rerun = jobs.gold_day_job(spark, s, u, p, gold, "2026-09-02")
    assert _rows(rerun) == day2
    events = spark.read.parquet(f"{gold}/facts_events")
    assert sorted(r.event_id for r in events.collect()) == ["d1", "d2"]
    assert spark.read.parquet(f"{gold}/facts_user_sessions").count() == 2
    jobs.gold_day_job(spark, s.where("event_id != 'd2'"), u, p, gold, "2026-09-02")
    assert [r.event_id for r in spark.read.parquet(f"{gold}/facts_events").collect()] == ["d1"]
    hour_gold = f"{scratch}/gold-hour"
    out = jobs.gold_hour_job(spark, s, u, p, hour_gold, "2026-09-02", 11)
    assert [r.event_id for r in out.collect()] == ["d2"]
    assert not os.path.exists(f"{hour_gold}/facts_user_sessions")
    assert spark.read.parquet(f"{hour_gold}/facts_purchases").count() == 1


def test_day_backfill_rebuilds_range_and_clears_stale_partitions(spark, scratch):
    u, p = users(spark, [{"user_id": "U_1"}]), products(spark, [{"product_id": "P_1"}])
    rows = [bronze_row(event_id="a", event_time="2026-09-01T10:00:00Z"),
            bronze_row(event_id="b", event_time="2026-09-02T23:59:58Z", ingest_time=ts("2026-09-03T00:00:03")),
            bronze_row(event_id="c", event_time="2026-09-03T08:00:00Z")]
    b = bronze(spark, rows)
    out = jobs.day_backfill(spark, b, u, p, f"{scratch}/silver", f"{scratch}/gold", "2026-09-01", "2026-09-02")
    assert sorted(r.event_id for r in out.collect()) == ["a", "b"]
    assert [r.event_hour for r in out.where("event_id = 'b'").collect()] == [23]
    shrunk = b.where("event_id != 'a'")
    again = jobs.day_backfill(spark, shrunk, u, p, f"{scratch}/silver", f"{scratch}/gold", "2026-09-01",
                              "2026-09-02")
    assert [r.event_id for r in again.collect()] == ["b"]
    assert [r.event_id for r in spark.read.parquet(f"{scratch}/gold/facts_events").collect()] == ["b"]
    with pytest.raises(ValueError):
        jobs.day_backfill(spark, b, u, p, f"{scratch}/silver", f"{scratch}/gold", "2026-09-02", "2026-09-01")


def test_catalog_registers_all_gold_tables(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in
              table_queries.gold_catalog_register(spark, sf001, gold_root=f"{scratch}/gold").collect()}
    assert counts["analytics.facts_events"] == table_queries.facts_events(spark, sf001).count()
    assert counts["analytics.facts_user_sessions"] == table_queries.facts_user_sessions(spark, sf001).count()
    assert spark.sql("SHOW TABLES IN analytics").count() >= 4


def test_dimension_seed_is_insert_only_and_idempotent(spark, sf001, scratch):
    first = table_queries.user_dimension_seed(spark, sf001, out_root=f"{scratch}/users")
    n = first.count()
    second = table_queries.user_dimension_seed(spark, sf001, out_root=f"{scratch}/users")
    assert second.count() == n
    existing = spark.read.parquet(f"{sf001}/app_users.parquet")
    assert existing.exceptAll(second.select(*existing.columns)).count() == 0
    assert second.select("user_id").distinct().count() == n


def test_dimension_seed_rejects_nulls_and_half_written_tables(spark, scratch):
    users = spark.createDataFrame([("u1", "PK")], "user_id string, country string")
    batch = spark.createDataFrame([(1, "u2", None)], "seed_seq long, user_id string, country string")
    with pytest.raises(Exception, match="must not be null"):
        dimension_store.seed_table(spark, users, batch, f"{scratch}/nulls", "user_id", users.schema)
    os.makedirs(f"{scratch}/cut")
    with pytest.raises(ValueError, match="cut short"):
        dimension_store.seed_table(spark, users, batch, f"{scratch}/cut", "user_id", users.schema)


def test_registration_never_drops_a_managed_table(spark, sf001, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    spark.sql("CREATE TABLE kept.facts_events USING parquet AS SELECT 1 AS x")
    with pytest.raises(ValueError, match="holds its own data"):
        table_queries.gold_catalog_register(spark, sf001, f"{scratch}/gold", database="kept")
    assert spark.table("kept.facts_events").count() == 1
    spark.sql("DROP TABLE kept.facts_events")


def test_a_date_or_an_hour_alone_is_refused(spark, sf001):
    for query in (table_queries.bronze_hour_scan, table_queries.silver_hour_job, table_queries.gold_hour_job):
        with pytest.raises(ValueError, match="both"):
            query(spark, sf001, date="2026-11-01")


def test_gold_of_a_day_leaves_out_events_first_delivered_on_another_day(spark, sf001, scratch):
    silver = spark.read.parquet(f"{sf001}/silver_events.parquet")
    days = [r[0] for r in silver.select("event_date").distinct().orderBy("event_date").limit(2).collect()]
    one = silver.where(F.col("event_date") == days[0]).limit(1)
    # Made up for the test: the event comes again a day later under another event time.
    again = one.withColumns({
        "event_date": F.lit(days[1]),
        **{c: F.col(c) + F.expr("INTERVAL 1 DAY") for c in ("event_time_ts", "ingest_time", "ingest_time_ts")}})
    both = silver.unionByName(again)
    users, products = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("app_users", "app_products"))
    whole = facts.facts_events(both, users, products)
    for day in days:
        built = jobs.gold_day_job(spark, both, users, products, f"{scratch}/gold", day)
        wanted = whole.where(F.col("event_date") == F.lit(day).cast("date"))
        assert sorted(r[0] for r in built.select("event_id").collect()) == sorted(r[0] for r in wanted.select("event_id").collect())


def test_active_users_count_on_every_date_of_a_repeated_event(spark):
    silver = spark.createDataFrame([("e1", "2026-09-01", "u1", 1), ("e1", "2026-09-02", "u2", 2)],
                                   "event_id string, event_date string, user_id string, ingest_time int")
    rows = reports.approx_daily_active_users(silver, silver.where("ingest_time = 1")).orderBy("event_date").collect()
    assert [tuple(r) for r in rows] == [("2026-09-01", 1, 1), ("2026-09-02", 1, 0)]


def test_catalog_reregistration_points_at_the_new_folder_only(spark, sf001, scratch):
    first = {r.table_name: r.row_count for r in
             table_queries.gold_catalog_register(spark, sf001, gold_root=f"{scratch}/gold-a").collect()}
    second = {r.table_name: r.row_count for r in
              table_queries.gold_catalog_register(spark, sf001, gold_root=f"{scratch}/gold-b").collect()}
    assert first == second
    assert spark.read.parquet(f"{scratch}/gold-a/facts_events").count() == first["analytics.facts_events"]


def test_day_backfill_leaves_days_outside_the_range_untouched(spark, scratch):
    u, p = users(spark, [{"user_id": "U_1"}]), products(spark, [{"product_id": "P_1"}])
    silver_root, gold_root = f"{scratch}/silver", f"{scratch}/gold"
    first = bronze(spark, [bronze_row(event_id="old", event_time="2026-09-05T10:00:00Z"),
                           bronze_row(event_id="in", event_time="2026-09-01T10:00:00Z")])
    jobs.day_backfill(spark, first, u, p, silver_root, gold_root, "2026-09-01", "2026-09-05")
    second = bronze(spark, [bronze_row(event_id="new", event_time="2026-09-01T11:00:00Z")])
    jobs.day_backfill(spark, second, u, p, silver_root, gold_root, "2026-09-01", "2026-09-01")
    assert sorted(r.event_id for r in lake.read_silver(spark, silver_root).collect()) == ["new", "old"]
    gold_events = spark.read.parquet(f"{gold_root}/facts_events")
    assert sorted(r.event_id for r in gold_events.collect()) == ["new", "old"]
    assert spark.read.parquet(f"{gold_root}/facts_user_sessions").count() == 2


def test_new_dimension_rows_are_written_in_batches_of_declared_types(spark, scratch):
    known = users(spark, [{"user_id": "U_0"}]).withColumn("is_active", F.col("is_active").cast("string"))
    incoming = users(spark, [{"user_id": f"U_{i}"} for i in range(25)]).withColumn("seed_seq", F.monotonically_increasing_id()).coalesce(1)
    for expected in (25, 25):
        table = dimension_store.seed_table(spark, known, incoming, scratch + "/users", "user_id", USER_SCHEMA, batch_size=10)
        assert table.count() == expected and [f.dataType for f in table.schema] == [f.dataType for f in USER_SCHEMA]
    sizes = [r[0] for r in table.groupBy(F.input_file_name()).count().select("count").collect()]
    assert max(sizes) <= 10 and sum(sizes) == 25
    wrong = incoming.withColumns({"user_id": F.lit("U_new"), "is_active": F.lit("perhaps")})
    with pytest.raises(Exception, match="is_active of a dimension must hold a boolean"):
        dimension_store.seed_table(spark, known, wrong, scratch + "/users", "user_id", USER_SCHEMA)
