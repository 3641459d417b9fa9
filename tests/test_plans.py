"""Physical plan shape: pruning reaches the scans, reports stay on the JVM, top-k has no global sort."""

from __future__ import annotations

import pytest

from clicklake.operators import cleaning
from clicklake.plans import table_queries
from clicklake.sources import lake
from tests.rows import bronze, bronze_row, ts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def partitioned_bronze(spark, scratch):
    rows = [bronze_row(event_id=f"e{h}", event_time=f"2026-09-01T{h:02d}:10:00Z") for h in range(6)]
    bronze(spark, rows).write.partitionBy("event_date", "event_hour").parquet(f"{scratch}/bronze")
    return lake.read_bronze(spark, f"{scratch}/bronze")


def test_hour_scan_prunes_partitions(partitioned_bronze):
    df = lake.bronze_hour_scan(partitioned_bronze, "2026-09-01", 3)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "event_hour" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.event_id for r in df.collect()] == ["e3"]


def test_silver_hour_reads_only_the_late_event_window(partitioned_bronze):
    hours = cleaning.ingest_hours_to_read("2026-09-01", 2, "reassign", 1)
    df = partitioned_bronze.where(cleaning.ingest_partition_filter(hours))
    assert sorted(r.event_id for r in df.collect()) == ["e1", "e2", "e3"]
    assert "PartitionFilters" in _plan(df)


@pytest.mark.parametrize("name", ["revenue_by_category_brand", "channel_funnel", "session_quality", "geo_performance",
                                  "facts_events", "customer_segments", "product_dashboard", "cart_abandonment"])
def test_reports_have_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(table_queries, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_top_k_uses_a_bounded_sort(spark, sf001):
    plan = table_queries.top_customers(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(table_queries.device_performance(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "user_agent" not in schema and "search_term" not in schema
