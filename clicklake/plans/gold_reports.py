"""All business reports from the written gold tables.

Gold is deduplicated and enriched, so a report run repeats none of that work.
Event facts are read once and reduced to user and session activity, from which
every report on users, channels, devices and countries is made; buyers and
products are summed up once for the reports that share them.  Windowed reports
on purchases and sessions read only the partitions of their window.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clicklake.operators import reports, views
from clicklake.session import configure, fresh_folder
from clicklake.sources import lake, tables

#: Key columns of each report; its other numeric columns are measures.
REPORT_KEYS = {
    "revenue_by_category_brand": ("product_category", "product_brand"),
    "daily_revenue": ("event_date",),
    "top_products": ("product_id",),
    "customer_segments": ("customer_segment",),
    "channel_lifetime_value": ("user_signup_channel",),
    "top_customers": ("user_id",),
    "session_conversion": ("event_date",),
    "session_quality": ("event_date",),
    "cart_abandonment": ("event_date",),
    "channel_funnel": ("user_signup_channel",),
    "product_dashboard": ("product_id",),
    "category_performance": ("product_category",),
    "channel_daily": ("event_date", "user_signup_channel"),
    "channel_efficiency": ("user_signup_channel",),
    "device_performance": ("device_type",),
    "geo_performance": ("country",),
}
_ACTIVITY_KEYS = ("event_date", "user_signup_channel", "device_type", "country")


def gold_table(spark: SparkSession, gold_root: str, name: str) -> DataFrame:
    """One written gold table (partition columns discovered from its folders)."""
    configure(spark)
    df = lake.read_partitioned(spark, f"{gold_root.rstrip('/')}/{name}")
    if df is None:
        raise FileNotFoundError(f"gold table {name} has not been written under {gold_root}")
    return df


def summaries(events: DataFrame, purchases: DataFrame) -> dict[str, DataFrame]:
    """What several reports share: user and session activity, buyers, and products."""
    return {
        "activity": views.activity(events, *_ACTIVITY_KEYS),
        "buyers": views.user_purchase_history(purchases),
        "products": views.product_performance(events),
    }


def business_reports(purchases: DataFrame, sessions: DataFrame, shared: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The sixteen reports by name, with all their columns; ``as_of`` is the last day of the windows."""
    activity, buyers, products = shared["activity"], shared["buyers"], shared["products"]
    return {
        "revenue_by_category_brand": reports.revenue_by_category_brand(purchases, as_of),
        "daily_revenue": reports.daily_revenue(purchases, as_of),
        "top_products": reports.top_products(purchases, None, as_of),
        "customer_segments": reports.customer_segments(buyers),
        "channel_lifetime_value": reports.channel_lifetime_value(buyers),
        "top_customers": reports.top_customers(buyers),
        "session_conversion": reports.session_conversion(sessions, as_of),
        "session_quality": reports.session_quality(sessions, as_of),
        "cart_abandonment": reports.cart_abandonment(sessions, as_of),
        "channel_funnel": reports.channel_funnel(activity, None, as_of),
        "product_dashboard": reports.product_dashboard(products),
        "category_performance": reports.category_performance(products),
        "channel_daily": reports.channel_daily(views.channel_performance(activity), as_of),
        "channel_efficiency": reports.channel_efficiency(activity, None, as_of),
        "device_performance": reports.device_performance(activity),
        "geo_performance": reports.geo_performance(activity),
    }


def measures(report: DataFrame, name: str) -> DataFrame:
    """A report in long form: a row per report row and numeric column outside the key."""
    keys = [F.col(key).cast("string") for key in REPORT_KEYS[name]]
    numbers = [field.name for field in report.schema if isinstance(field.dataType, NumericType) and field.name not in REPORT_KEYS[name]]
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    second = keys[1] if len(keys) > 1 else F.lit(None).cast("string")
    return report.select(F.lit(name).alias("report"), keys[0].alias("key_1"), second.alias("key_2"), F.inline(cells))


def write_reports(events: DataFrame, purchases: DataFrame, sessions: DataFrame, out_root: str, as_of=None) -> DataFrame:
    """Write every report as a table of its own under ``out_root`` and return them all in long form.

    ``as_of`` defaults to the latest ``event_date`` of ``events``.  It becomes a literal in every
    plan, so that windows prune partitions.  Shared summaries are written once, beside the reports.
    """
    spark = configure(events.sparkSession)
    if as_of is None:
        as_of = events.agg(F.max("event_date")).first()[0]

    def written(table: DataFrame, name: str) -> DataFrame:
        folder = f"{out_root.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(folder)
        return spark.read.schema(table.schema).parquet(folder)

    shared = {name: written(table, f"summaries/{name}") for name, table in summaries(events, purchases).items()}
    found = business_reports(purchases, sessions, shared, as_of)
    return functools.reduce(DataFrame.unionAll, [measures(written(report, name), name) for name, report in found.items()])


def reports_over_gold(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """All sixteen business reports from the published gold tables beside the source tables."""
    events, purchases, sessions = (tables.gold_facts(spark, root, name) for name in (
        "facts_events", "facts_purchases", "facts_user_sessions"))
    return write_reports(events, purchases, sessions, out_root or fresh_folder(spark, "reports"), as_of)
