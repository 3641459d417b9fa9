"""Session facts, enrichment and report semantics on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clicklake.functions.numeric import percent_rate, rounded_mean
from clicklake.operators import dimensions, facts, reports, views
from tests.rows import products, silver, silver_row, ts, users


def _facts(spark, rows, user_rows=None, product_rows=None):
    u = users(spark, user_rows or [{"user_id": "U_1"}])
    p = products(spark, product_rows or [{"product_id": "P_1"}])
    return facts.facts_events(silver(spark, rows), u, p)


def test_session_split_by_hour_and_device_versus_declared_grain(spark):
    rows = [
        silver_row(event_id="e1", event_time="2026-09-01T10:58:00Z", device_type="web"),
        silver_row(event_id="e2", event_time="2026-09-01T10:59:00Z", device_type="ios"),
        silver_row(event_id="e3", event_time="2026-09-01T11:01:00Z", device_type="web"),
        silver_row(event_id="e4", event_time="2026-09-01T11:02:00Z", device_type="ios", event_type="purchase",
                   amount=10.0, product_id="P_1"),
    ]
    fe = _facts(spark, rows)
    assert facts.sessions_hourly(fe).count() == 4
    [s] = facts.sessions(fe).collect()
    assert (s.event_count, s.event_hour, s.device_type, s.purchase_count) == (4, 10, "web", 1)
    assert s.session_duration_minutes == Decimal("4.00") and s.conversion_rate == Decimal("0.2500")
    assert s.unique_products_viewed == 1


def test_session_without_amounts_has_zero_counters_and_null_money(spark):
    fe = _facts(spark, [silver_row(event_id="e1", event_type="search")])
    [h] = facts.sessions_hourly(fe).collect()
    assert (h.product_views, h.add_to_cart_count, h.purchase_count) == (0, 0, 0)
    assert h.max_purchase_amount is None and h.total_purchase_amount is None


def test_first_event_ties_broken_by_event_id(spark):
    rows = [silver_row(event_id="b", device_type="ios"), silver_row(event_id="a", device_type="android")]
    [s] = facts.sessions(_facts(spark, rows)).collect()
    assert s.device_type == "android"


def test_enrichment_keeps_unknown_null_and_inactive_keys(spark):
    rows = [silver_row(event_id="e1", user_id="U_1", product_id="P_1"),
            silver_row(event_id="e2", user_id="U_missing", product_id=None),
            silver_row(event_id="e3", user_id=None, product_id="P_missing")]
    fe = _facts(spark, rows, [{"user_id": "U_1", "is_active": False}], [{"product_id": "P_1", "is_active": False}])
    got = {r.event_id: r for r in fe.collect()}
    assert fe.count() == 3
    assert got["e1"].user_is_active is False and got["e1"].product_category == "cat"
    assert got["e2"].user_country is None and got["e3"].product_brand is None


def test_insert_if_absent(spark):
    existing = users(spark, [{"user_id": "U_1", "city": "old"}])
    incoming = users(spark, [{"user_id": "U_1", "city": "new"}, {"user_id": "U_2", "city": "first"},
                             {"user_id": "U_2", "city": "second"}]).withColumn(
        "seed_seq", F.when(F.col("city") == "second", 3).when(F.col("city") == "first", 2).otherwise(1))
    new = dimensions.insert_if_absent(existing, incoming, "user_id")
    assert [(r.user_id, r.city) for r in new.collect()] == [("U_2", "first")]
    again = dimensions.insert_if_absent(existing.unionByName(new), incoming, "user_id")
    assert again.count() == 0


def test_trailing_window_is_inclusive_with_no_upper_bound(spark):
    df = spark.createDataFrame([(dt.date(2026, 10, 1),), (dt.date(2026, 9, 30),), (dt.date(2026, 11, 1),)],
                               "event_date date")
    kept = reports.trailing_window(df, "2026-10-31", 30).collect()
    assert sorted(r.event_date for r in kept) == [dt.date(2026, 10, 1), dt.date(2026, 11, 1)]


def _purchases(spark, amounts, product="P_1"):
    rows = [silver_row(event_id=f"p{i}", event_type="purchase", amount=a, product_id=product, order_id=f"O{i}")
            for i, a in enumerate(amounts)]
    return facts.facts_purchases(_facts(spark, rows))


def test_mean_order_skips_nulls_but_daily_average_divides_by_all(spark):
    pu = _purchases(spark, [10.0, None])
    [r] = reports.revenue_by_category_brand(pu, "2026-09-01").collect()
    assert r.avg_order_value == 10.0 and r.purchase_count == 2
    [d] = reports.daily_revenue(pu, "2026-09-01").collect()
    assert d.avg_order_value == 5.0


def test_top_k_ties_broken_by_key_and_null_group_competes(spark):
    rows = [silver_row(event_id=f"p{i}", event_type="purchase", amount=5.0, product_id=pid)
            for i, pid in enumerate(["P_3", "P_1", "P_2", None])]
    pu = facts.facts_purchases(_facts(spark, rows)).withColumn("event_date", F.lit(dt.date(2026, 9, 1)))
    got = [r.product_id for r in reports.top_products(pu, products(spark, [{"product_id": "P_1"}]),
                                                      "2026-09-01", 30, 3).collect()]
    assert got == ["P_1", "P_2", "P_3"]


def test_rates_round_half_up_exactly_and_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(201, 20000), (1, 32), (5, 0), (1, 3)], "a bigint, b bigint")
    got = [r.r for r in df.select(percent_rate("a", "b").alias("r")).collect()]
    assert got == [1.01, 3.13, None, 33.33]
    money = spark.createDataFrame([(Decimal("2.01"), 200), (Decimal("0.05"), 2)], "t decimal(22,2), n bigint")
    assert [float(r.m) for r in money.select(rounded_mean("t", "n", 2).alias("m")).collect()] == [0.01, 0.03]


def test_customer_tiers(spark):
    hist = spark.createDataFrame(
        [(f"U{n}", n, Decimal(10 * n), 10.0, Decimal("10.00")) for n in (1, 2, 4, 5, 9, 10)],
        "user_id string, total_purchases bigint, total_spent decimal(22,2), avg_order_value double, "
        "avg_order_value_exact decimal(14,2)")
    got = [(r.customer_segment, r.customer_count) for r in reports.customer_segments(hist).collect()]
    assert got == [("High Value (10+)", 1), ("Medium Value (5-9)", 2), ("Low Value (2-4)", 2),
                   ("One-Time Buyer", 1)]


def test_product_dashboard_needs_more_than_ten_views(spark):
    perf = spark.createDataFrame([("A", 10, Decimal("5")), ("B", 11, Decimal("1"))],
                                 "product_id string, total_views bigint, total_revenue decimal(22,2)")
    perf = perf.withColumns({"product_category": F.lit("c"), "product_brand": F.lit("b"),
                             "unique_viewers": F.lit(1), "total_add_to_cart": F.lit(0), "total_purchases": F.lit(0)})
    assert [r.product_id for r in reports.product_dashboard(perf).collect()] == ["B"]


def test_geo_counts_distinct_orders_and_sums_both_amounts(spark):
    rows = [silver_row(event_id="a", event_type="purchase", order_id="O1", amount=10.0, country="PK"),
            silver_row(event_id="b", event_type="purchase", order_id="O1", amount=5.0, country="PK"),
            silver_row(event_id="c", country="pk"), silver_row(event_id="d", country=None)]
    got = {r.country: r for r in reports.geo_performance(facts.measured_events(silver(spark, rows))).collect()}
    assert set(got) == {"PK", "pk"}
    assert got["PK"].purchase_count == 1 and got["PK"].total_revenue == Decimal("15.00")
    assert got["PK"].revenue_per_customer == 15.0


def test_session_quality_median_interpolates(spark):
    sess = spark.createDataFrame(
        [(dt.date(2026, 9, 1), Decimal(m), 1, 0) for m in ("1.00", "2.00", "4.00", "9.00")],
        "event_date date, session_duration_minutes decimal(10,2), event_count bigint, purchase_count bigint")
    [r] = reports.session_quality(sess, "2026-09-01").collect()
    assert r.median_duration_min == 3.0 and r.avg_duration_purchase_sessions is None
    assert r.session_conversion_rate == 0.0


def test_cart_abandonment_zero_denominator(spark):
    sess = spark.createDataFrame([(dt.date(2026, 9, 1), 0, 0)],
                                 "event_date date, add_to_cart_count bigint, purchase_count bigint")
    [r] = reports.cart_abandonment(sess, "2026-09-01").collect()
    assert r.cart_abandonment_rate is None


def test_user_history_null_buyer_is_one_row(spark):
    rows = [silver_row(event_id="a", event_type="purchase", user_id=None, amount=1.0),
            silver_row(event_id="b", event_type="purchase", user_id=None, amount=2.0)]
    hist = views.user_purchase_history(facts.facts_purchases(_facts(spark, rows)))
    [r] = hist.collect()
    assert r.user_id is None and r.total_purchases == 2 and r.avg_order_value == 1.5
