"""Sketch-based queries against their exact counterparts on the medium tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklake.operators import facts
from clicklake.plans import table_queries
from tests.rows import silver, silver_row


def test_session_products_sketch_within_tolerance(spark, sf01):
    exact = table_queries.facts_user_sessions_hourly(spark, sf01)
    approx = table_queries.session_products_approx(spark, sf01)
    keys = ["event_date", "event_hour", "session_id", "user_id", "user_signup_channel", "user_country",
            "device_type"]
    joined = exact.alias("e").join(approx.alias("a"), [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])
    assert joined.count() == exact.count() == approx.count()
    off = joined.where(F.abs(F.col("e.unique_products_viewed") - F.col("a.unique_products_viewed"))
                       > F.greatest(F.lit(1.0), F.col("e.unique_products_viewed") * 0.05))
    assert off.count() == 0
    assert joined.where(F.col("e.event_count") != F.col("a.event_count")).count() == 0


def test_short_sessions_keep_small_sketches_that_count_exactly(spark):
    one = facts.session_events(silver(spark, [silver_row(event_id="a")]))
    products = F.when(F.col("id") % 121 > 0, F.concat(F.lit("P_"), "id")).otherwise(F.when(F.col("id") > 0, ""))
    rows = one.drop("session_id", "product_id").crossJoin(spark.range(121 * 100).select(
        F.floor(F.col("id") / 121).cast("string").alias("session_id"), products.alias("product_id")))
    found = facts.sessions_hourly(rows.withColumns({"user_signup_channel": F.lit("ads"), "user_country": F.lit("PK")}), exact=False)
    assert {r.session_id: r.unique_products_viewed for r in found.collect()} == {str(i): 121 if i else 120 for i in range(100)}


def test_daily_active_users_within_five_percent(spark, sf01):
    approx = table_queries.approx_daily_active_users(spark, sf01)
    silver = spark.read.parquet(f"{sf01}/silver_events.parquet")
    exact = silver.groupBy("event_date").agg(F.count_distinct("user_id").alias("n"),
                                             F.count_distinct("event_id").alias("ev"))
    joined = approx.join(exact, "event_date")
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("active_users") - F.col("n")) > F.col("n") * 0.05).count() == 0
    assert joined.where(F.col("events") != F.col("ev")).count() == 0


def test_duration_quantiles_rank_error_within_one_percent(spark, sf01):
    sessions = table_queries.facts_user_sessions(spark, sf01).select(
        "event_date", F.col("session_duration_minutes").cast("double").alias("d"))
    q = table_queries.approx_session_duration_quantiles(spark, sf01)
    per_day = {r.event_date: (r.sessions, r.p50_duration_min, r.p90_duration_min) for r in q.collect()}
    values = {}
    for r in sessions.collect():
        values.setdefault(r.event_date, []).append(r.d)
    assert set(per_day) == set(values)
    for day, ds in values.items():
        ds.sort()
        n, p50, p90 = per_day[day]
        assert n == len(ds)
        for p, got in ((0.5, p50), (0.9, p90)):
            assert got in ds
            lo = sum(1 for v in ds if v < got)
            hi = sum(1 for v in ds if v <= got)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, p)
