"""Reports over written gold tables: equal to those from silver, with the attributes and partitions they should use."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicklake.operators import facts
from clicklake.plans import gold_reports, jobs, table_queries
from clicklake.sources import tables
from tests.rows import silver, silver_row, users


@pytest.fixture(scope="module")
def gold_root(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("gold"))
    jobs.build_gold(spark, tables.silver_events(spark, sf001), tables.app_users(spark, sf001),
                    tables.app_products(spark, sf001), root, F.lit(True))
    return root


@pytest.fixture(scope="module")
def gold(spark, gold_root):
    return [gold_reports.gold_table(spark, gold_root, name) for name in ("facts_events", "facts_purchases", "facts_user_sessions")]


@pytest.fixture(scope="module")
def from_gold(gold):
    events, purchases, sessions = gold
    as_of = events.agg(F.max("event_date")).first()[0]
    shared = gold_reports.summaries(events, purchases)
    views = {"user_purchase_history": shared["buyers"].drop("avg_order_value_exact"), "product_performance": shared["products"],
             "channel_performance": gold_reports.views.channel_performance(shared["activity"])}
    return gold_reports.business_reports(purchases, sessions, shared, as_of) | views


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", [*gold_reports.REPORT_KEYS, "user_purchase_history", "product_performance", "channel_performance"])
def test_gold_report_equals_silver_report(spark, sf001, from_gold, name):
    from_silver = getattr(table_queries, name)(spark, sf001)
    assert from_gold[name].columns == from_silver.columns
    assert _rows(from_gold[name]) == _rows(from_silver)


def test_windows_read_only_their_partitions(gold, from_gold):
    for name in ("revenue_by_category_brand", "daily_revenue", "top_products", "session_conversion", "session_quality", "cart_abandonment"):
        plan = from_gold[name]._jdf.queryExecution().executedPlan().toString()
        filters = [line.split("]")[0] for line in plan.split("PartitionFilters: ")[1:]]
        assert filters and all("event_date" in line and ">= 2026-" in line for line in filters), name


def test_every_number_is_listed_and_every_report_written(spark, gold, scratch):
    found = gold_reports.write_reports(*gold, scratch).toPandas()
    assert found["report"].nunique() == 16 and not found.duplicated(["report", "key_1", "key_2", "measure"]).any()
    for name, keys in gold_reports.REPORT_KEYS.items():
        table = spark.read.parquet(f"{scratch}/{name}").toPandas()
        own = found[found["report"] == name]
        numbers = own["measure"].unique()
        assert len(own) == len(table) * len(numbers) and not set(keys) & set(numbers)
        for number in numbers:
            assert own.loc[own["measure"] == number, "value"].sum() == pytest.approx(float(table[number].astype(float).sum()))


def test_attributes_are_those_of_the_rows(spark):
    """A user who moved counts where each event was, and as a buyer where the latest purchase was."""
    rows = [silver_row(event_id=f"e{i}", event_type="purchase", event_time=f"2026-09-0{i + 1}T10:00:00Z", user_id="U_1", product_id="P_1",
                       order_id=f"O_{i}", amount=10.0 * (i + 1), session_id=f"S_{i}") for i in range(3)]
    changing = F.when(F.col("event_id") == "e2", "new").otherwise("old")
    events = facts.facts_events(silver(spark, rows), users(spark, [{"user_id": "U_1"}]), spark.createDataFrame(
        [], "product_id string, category string, brand string, price decimal(10,2), currency string, inventory_status string, is_active boolean"))
    events = events.withColumns({"user_signup_channel": changing, "product_category": changing, "user_country": changing})
    purchases = facts.facts_purchases(events)
    shared = gold_reports.summaries(events, purchases)
    found = gold_reports.business_reports(purchases, facts.sessions(events), shared, dt.date(2026, 9, 3))
    assert {r.user_signup_channel: (r.unique_users, r.total_revenue) for r in found["channel_efficiency"].collect()} == {
        "old": (1, Decimal(30)), "new": (1, Decimal(30))}
    assert [(r.user_signup_channel, r.total_channel_revenue) for r in found["channel_lifetime_value"].collect()] == [("new", Decimal(60))]
    assert [(r.user_country, r.total_purchases) for r in found["top_customers"].collect()] == [("new", 3)]
    assert [(r.product_category, r.total_purchases) for r in found["category_performance"].collect()] == [("new", 3)]
    assert [(r.product_category, r.purchase_count) for r in found["top_products"].collect()] == [("new", 3)]
    assert {r.product_category: r.total_revenue for r in found["revenue_by_category_brand"].collect()} == {"old": Decimal(30), "new": Decimal(30)}
