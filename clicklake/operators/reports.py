"""Business reports over the gold facts and views.

Windowed reports keep rows dated on or after ``as_of - days`` with no upper
bound.  ``as_of`` may be a date, an ISO date string or a Column; ``None`` means
the latest event date in the input, computed inside the same plan as a scalar
subquery, so reports over a historical extract are not empty.  Reports that take
a dimension work without it on rows that carry its attributes, as gold facts do.  Rates are
``100 * a / b`` rounded half-up to 2 places and null on a zero denominator;
money stays decimal until the final rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions.numeric import mean_as_double, percent_rate, rounded_mean
from clicklake.operators.dimensions import product_attributes, user_attributes
from clicklake.operators.views import activity

MONEY_SUM = "decimal(22,2)"

# Value tiers by number of purchases, highest first, with their labels.
SEGMENTS = [
    (10, "High Value (10+)"),
    (5, "Medium Value (5-9)"),
    (2, "Low Value (2-4)"),
    (0, "One-Time Buyer"),
]


def as_of_column(df: DataFrame, as_of, date_col: str = "event_date") -> Column:
    """``as_of`` as a date Column; ``None`` is the latest ``date_col`` in ``df``."""
    if as_of is None:
        return df.select(F.max(date_col)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.date, dt.datetime)):
        return F.lit(as_of if not isinstance(as_of, dt.datetime) else as_of.date())
    return F.to_date(F.lit(str(as_of)))


def trailing_window(df: DataFrame, as_of=None, days: int = 30, date_col: str = "event_date") -> DataFrame:
    """Rows with ``date_col >= as_of - days``; inclusive, with no upper bound."""
    start = F.date_sub(as_of_column(df, as_of, date_col), int(days))
    return df.where(F.col(date_col) >= start)


def revenue_by_category_brand(purchases: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Purchases, revenue, mean order and customers per product category and brand."""
    recent = trailing_window(purchases, as_of, days)
    agg = recent.groupBy("product_category", "product_brand").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("purchase_amount").alias("total_revenue"),
        F.count("purchase_amount").alias("_amounts"),
        F.count_distinct("user_id").alias("unique_customers"),
    )
    return agg.select(
        "product_category", "product_brand", F.col("purchase_count").cast("bigint"),
        F.col("total_revenue").cast(MONEY_SUM),
        mean_as_double("total_revenue", "_amounts").alias("avg_order_value"),
        F.col("unique_customers").cast("bigint"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def daily_revenue(purchases: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Daily revenue, purchases and purchasers; the mean order divides by all purchases, null amounts included."""
    recent = trailing_window(purchases, as_of, days)
    agg = recent.groupBy("event_date").agg(
        F.sum("purchase_amount").alias("daily_revenue"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("unique_purchasers"),
    )
    return agg.select(
        "event_date", F.col("daily_revenue").cast(MONEY_SUM), F.col("purchase_count").cast("bigint"),
        F.col("unique_purchasers").cast("bigint"),
        mean_as_double("daily_revenue", "purchase_count").alias("avg_order_value"),
    ).orderBy(F.col("event_date").desc())


def top_products(purchases: DataFrame, products: DataFrame | None, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue; purchases without a product compete as one null group.

    The top-k runs on per-product totals before the catalogue join, so the join
    sees only ``k`` rows.  Without ``products``, a product's latest purchase tells its attributes.
    """
    recent = trailing_window(purchases, as_of, days)
    known = ["product_category", "product_brand"]
    latest = F.max_by(F.struct(*known), F.struct("purchase_timestamp", "purchase_event_id")).alias("_known") if products is None else None
    agg = recent.groupBy("product_id").agg(
        *([latest] if products is None else []),
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("purchase_amount").alias("total_revenue"),
        F.count("purchase_amount").alias("_amounts"),
    )
    top = agg.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(int(k))
    told = top.select("*", "_known.*") if products is None else top.join(product_attributes(products, known), "product_id", "left")
    return told.select(
        "product_id", "product_category", "product_brand", F.col("purchase_count").cast("bigint"),
        F.col("total_revenue").cast(MONEY_SUM),
        mean_as_double("total_revenue", "_amounts").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def _users_by_channel(events: DataFrame, users: DataFrame | None) -> DataFrame:
    """One row per user and signup channel with the user's activity."""
    own = ["user_signup_channel"] if users is None else []
    rows = activity(events, *own).groupBy("user_id", *own).agg(
        F.sum("events").alias("events"),
        (F.sum("views") > 0).alias("viewed"),
        (F.sum("carts") > 0).alias("carted"),
        (F.sum("purchases") > 0).alias("purchased"),
        F.sum("revenue").alias("revenue"),
    )
    return rows if users is None else rows.join(user_attributes(users, ["user_signup_channel"]), on="user_id", how="left")


def channel_funnel(events: DataFrame, users: DataFrame | None, as_of=None, days: int = 30) -> DataFrame:
    """Distinct users who viewed, carted and bought, per signup channel; steps are independent sets.

    Events collapse to one row per user before the user join, so distinct user
    counts become plain conditional counts.
    """
    users_rows = _users_by_channel(trailing_window(events, as_of, days), users)
    has_user = F.col("user_id").isNotNull()
    agg = users_rows.groupBy("user_signup_channel").agg(
        F.count("user_id").alias("unique_users"),
        F.count_if(has_user & F.col("viewed")).alias("viewed_products"),
        F.count_if(has_user & F.col("carted")).alias("added_to_cart"),
        F.count_if(has_user & F.col("purchased")).alias("made_purchase"),
    )
    return agg.select(
        "user_signup_channel", F.col("unique_users").cast("bigint"), F.col("viewed_products").cast("bigint"),
        F.col("added_to_cart").cast("bigint"), F.col("made_purchase").cast("bigint"),
        percent_rate("added_to_cart", "viewed_products").alias("view_to_cart_rate"),
        percent_rate("made_purchase", "added_to_cart").alias("cart_to_purchase_rate"),
    ).orderBy(F.col("unique_users").desc())


def channel_efficiency(events: DataFrame, users: DataFrame | None, as_of=None, days: int = 30) -> DataFrame:
    """Per signup channel: events, users, buyers, user conversion, revenue and revenue per buyer."""
    users_rows = _users_by_channel(trailing_window(events, as_of, days), users)
    has_user = F.col("user_id").isNotNull()
    agg = users_rows.groupBy("user_signup_channel").agg(
        F.sum("events").alias("total_events"),
        F.count("user_id").alias("unique_users"),
        F.count_if(has_user & F.col("purchased")).alias("purchasers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )
    return agg.select(
        "user_signup_channel", F.col("total_events").cast("bigint"), F.col("unique_users").cast("bigint"),
        F.col("purchasers").cast("bigint"),
        percent_rate("purchasers", "unique_users").alias("user_conversion_rate"),
        "total_revenue",
        rounded_mean("total_revenue", "purchasers", 2).cast("double").alias("revenue_per_buyer"),
    ).orderBy(F.col("total_revenue").desc())


def session_conversion(session_facts: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily sessions, sessions with a purchase, conversion rates, mean duration and depth."""
    recent = trailing_window(session_facts, as_of, days)
    agg = recent.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("purchase_count") > 0).alias("sessions_with_purchase"),
        F.sum("conversion_rate").alias("_rate_sum"), F.count("conversion_rate").alias("_rate_n"),
        F.sum("session_duration_minutes").alias("_dur_sum"), F.count("session_duration_minutes").alias("_dur_n"),
        F.sum("event_count").alias("_ev_sum"),
    )
    return agg.select(
        "event_date", F.col("total_sessions").cast("bigint"), F.col("sessions_with_purchase").cast("bigint"),
        percent_rate("sessions_with_purchase", "total_sessions").alias("session_conversion_rate"),
        mean_as_double("_rate_sum", "_rate_n").alias("avg_session_conversion_rate"),
        mean_as_double("_dur_sum", "_dur_n").alias("avg_session_duration_min"),
        mean_as_double("_ev_sum", "total_sessions").alias("avg_events_per_session"),
    ).orderBy(F.col("event_date").desc())


def _segment(total_purchases: Column) -> Column:
    expr = None
    for floor, label in SEGMENTS:
        expr = F.when(total_purchases >= floor, F.lit(label)) if expr is None else expr.when(
            total_purchases >= floor, F.lit(label))
    return expr.otherwise(F.lit(SEGMENTS[-1][1]))


def _segment_rank(segment: Column) -> Column:
    expr = None
    for rank, (_, label) in enumerate(SEGMENTS):
        expr = F.when(segment == label, F.lit(rank)) if expr is None else expr.when(segment == label, F.lit(rank))
    return expr


def customer_segments(history: DataFrame) -> DataFrame:
    """Buyers per value tier with size, spend range, mean spend and mean order, highest tier first."""
    tiered = history.withColumn("customer_segment", _segment(F.col("total_purchases")))
    agg = tiered.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_spent").alias("_spent"), F.count("total_spent").alias("_spent_n"),
        F.min("total_spent").alias("min_spend"), F.max("total_spent").alias("max_spend"),
        F.sum("avg_order_value_exact").alias("_aov"), F.count("avg_order_value_exact").alias("_aov_n"),
    )
    return agg.select(
        "customer_segment", F.col("customer_count").cast("bigint"),
        rounded_mean("_spent", "_spent_n", 2).cast("double").alias("avg_customer_spend"),
        F.col("min_spend").cast(MONEY_SUM), F.col("max_spend").cast(MONEY_SUM),
        rounded_mean("_aov", "_aov_n", 2).cast("double").alias("avg_order_value"),
    ).orderBy(_segment_rank(F.col("customer_segment")))


def channel_lifetime_value(history: DataFrame) -> DataFrame:
    """Per signup channel: buyers, revenue, mean spend, mean purchases and mean order (2 places)."""
    agg = history.groupBy("user_signup_channel").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_spent").alias("_spent"), F.count("total_spent").alias("_spent_n"),
        F.sum("total_purchases").alias("_purchases"),
        F.sum("avg_order_value_exact").alias("_aov"), F.count("avg_order_value_exact").alias("_aov_n"),
    )
    return agg.select(
        "user_signup_channel", F.col("customer_count").cast("bigint"),
        F.round(F.col("_spent"), 2).cast(MONEY_SUM).alias("total_channel_revenue"),
        rounded_mean("_spent", "_spent_n", 2).cast("double").alias("avg_customer_clv"),
        rounded_mean(F.col("_purchases").cast("decimal(20,0)"), "customer_count", 2).cast("double").alias(
            "avg_purchases_per_customer"),
        rounded_mean("_aov", "_aov_n", 2).cast("double").alias("avg_order_value"),
    ).orderBy(F.col("total_channel_revenue").desc_nulls_last())


def top_customers(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` buyers with the highest spend; ties by ``user_id``; a null buyer competes like any other."""
    return history.orderBy(F.col("total_spent").desc_nulls_last(), F.col("user_id").asc_nulls_last()).limit(
        int(k)).select(
        "user_id", "user_country", "user_signup_channel", "total_purchases", "total_spent", "avg_order_value",
        "last_purchase_date", "categories_purchased",
    )


def product_dashboard(performance: DataFrame, min_views: int = 10, k: int = 20) -> DataFrame:
    """Top ``k`` products by revenue among those with more than ``min_views`` views, with view rates."""
    top = performance.where(F.col("total_views") > int(min_views)).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(int(k))
    return top.select(
        "product_category", "product_brand", "product_id", "unique_viewers", "total_views", "total_add_to_cart",
        "total_purchases",
        percent_rate("total_purchases", "total_views").alias("view_to_purchase_rate"),
        percent_rate("total_add_to_cart", "total_views").alias("view_to_cart_rate"),
        "total_revenue",
    )


def category_performance(performance: DataFrame) -> DataFrame:
    """Per category: products, summed per-product viewers, views, purchases, revenue and purchase rate."""
    agg = performance.groupBy("product_category").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sum("unique_viewers").alias("total_viewers"),
        F.sum("total_views").alias("total_views"),
        F.sum("total_purchases").alias("total_purchases"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return agg.select(
        "product_category", F.col("product_count").cast("bigint"), F.col("total_viewers").cast("bigint"),
        F.col("total_views").cast("bigint"), F.col("total_purchases").cast("bigint"),
        F.col("total_revenue").cast(MONEY_SUM),
        percent_rate("total_purchases", "total_views").alias("purchase_rate"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def channel_daily(channel_perf: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """The daily channel view over the window, with mean order value and purchase events per session."""
    recent = trailing_window(channel_perf, as_of, days)
    return recent.select(
        "event_date", "user_signup_channel", "total_sessions", "unique_users", "total_events",
        F.col("total_revenue").alias("revenue"), "purchase_count",
        rounded_mean("total_revenue", "purchase_count", 2).cast("double").alias("avg_order_value"),
        percent_rate("purchase_count", "total_sessions").alias("session_conversion_rate"),
    ).orderBy(F.col("event_date").desc(), F.col("revenue").desc())


def device_performance(events: DataFrame) -> DataFrame:
    """All-time events, users, sessions, buyers, conversion and revenue per recorded device type."""
    agg = activity(events, "device_type").groupBy("device_type").agg(
        F.sum("events").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("purchasers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )
    return agg.select(
        "device_type", F.col("event_count").cast("bigint"), F.col("unique_users").cast("bigint"),
        F.col("session_count").cast("bigint"), F.col("purchasers").cast("bigint"),
        percent_rate("purchasers", "unique_users").alias("user_conversion_rate"), "total_revenue",
    ).orderBy(F.col("total_revenue").desc())


def geo_performance(events: DataFrame) -> DataFrame:
    """All-time activity, distinct orders and revenue per event country (as recorded; nulls left out)."""
    agg = activity(events.where(F.col("country").isNotNull()), "country").groupBy("country").agg(
        F.sum("events").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("session_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("order_id").alias("purchase_count"),
        F.count_distinct(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("_buyers"),
    )
    return agg.select(
        "country", F.col("total_events").cast("bigint"), F.col("unique_users").cast("bigint"),
        F.col("session_count").cast("bigint"), "total_revenue", F.col("purchase_count").cast("bigint"),
        rounded_mean("total_revenue", "_buyers", 2).cast("double").alias("revenue_per_customer"),
    ).orderBy(F.col("total_revenue").desc())


def session_quality(session_facts: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily session depth and duration, the interpolated median duration and purchase-session figures.

    The median is taken over durations in whole hundredths of a minute, which is
    exact and keeps the per-day frequency map small.
    """
    recent = trailing_window(session_facts, as_of, days)
    dur = F.col("session_duration_minutes")
    bought = F.col("purchase_count") > 0
    agg = recent.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("event_count").alias("_ev_sum"),
        F.sum(dur).alias("_dur_sum"), F.count(dur).alias("_dur_n"),
        F.percentile((dur * 100).cast("bigint"), F.lit(0.5)).alias("_median_hundredths"),
        F.sum(F.when(bought, dur)).alias("_pdur_sum"), F.count(F.when(bought, dur)).alias("_pdur_n"),
        F.count_if(bought).alias("purchase_sessions"),
    )
    return agg.select(
        "event_date", F.col("session_count").cast("bigint"),
        mean_as_double("_ev_sum", "session_count").alias("avg_events_per_session"),
        mean_as_double("_dur_sum", "_dur_n").alias("avg_session_duration_min"),
        (F.col("_median_hundredths") / F.lit(100.0)).alias("median_duration_min"),
        mean_as_double("_pdur_sum", "_pdur_n").alias("avg_duration_purchase_sessions"),
        F.col("purchase_sessions").cast("bigint"),
        percent_rate("purchase_sessions", "session_count").alias("session_conversion_rate"),
    ).orderBy(F.col("event_date").desc())


def cart_abandonment(session_facts: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily sessions that added to cart without buying versus sessions that bought, and the abandonment rate."""
    recent = trailing_window(session_facts, as_of, days)
    agg = recent.groupBy("event_date").agg(
        F.count_if((F.col("add_to_cart_count") > 0) & (F.col("purchase_count") == 0)).alias("abandoned_carts"),
        F.count_if(F.col("purchase_count") > 0).alias("completed_purchases"),
    )
    return agg.select(
        "event_date", F.col("abandoned_carts").cast("bigint"), F.col("completed_purchases").cast("bigint"),
        percent_rate("abandoned_carts", F.col("abandoned_carts") + F.col("completed_purchases")).alias(
            "cart_abandonment_rate"),
    ).orderBy(F.col("event_date").desc())


def approx_session_duration_quantiles(session_facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per day: exact session count and the median and 90th percentile duration, each a real duration
    whose rank is within ``1/accuracy`` of the exact rank (a mergeable quantile sketch, no interpolation)."""
    dur = F.col("session_duration_minutes").cast("double")
    agg = session_facts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(dur, [0.5, 0.9], int(accuracy)).alias("_q"),
    )
    return agg.select(
        "event_date", F.col("sessions").cast("bigint"),
        F.col("_q")[0].alias("p50_duration_min"), F.col("_q")[1].alias("p90_duration_min"),
    )


def daily_revenue_reconciliation(events_facts: DataFrame, purchase_facts: DataFrame,
                                 session_facts: DataFrame) -> DataFrame:
    """Per event date: purchase revenue from the event, purchase and session facts, and whether all agree."""
    zero = F.lit(0).cast(MONEY_SUM)
    ev = events_facts.groupBy("event_date").agg(
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), zero).alias("events_revenue"))
    pu = purchase_facts.groupBy("event_date").agg(F.sum("purchase_amount").alias("purchases_revenue"))
    se = session_facts.groupBy("event_date").agg(F.sum("total_purchase_amount").alias("sessions_revenue"))
    joined = ev.join(pu, "event_date", "left").join(se, "event_date", "left")
    out = joined.select(
        "event_date",
        F.col("events_revenue").cast(MONEY_SUM).alias("events_revenue"),
        F.coalesce(F.col("purchases_revenue"), zero).cast(MONEY_SUM).alias("purchases_revenue"),
        F.coalesce(F.col("sessions_revenue"), zero).cast(MONEY_SUM).alias("sessions_revenue"),
    )
    return out.withColumn(
        "agree",
        (F.col("events_revenue") == F.col("purchases_revenue")) & (F.col("purchases_revenue") == F.col(
            "sessions_revenue")),
    )


def repeated_order_audit(events: DataFrame) -> DataFrame:
    """Orders carried by two or more distinct purchase events, with their users, amount and time span."""
    purchases = events.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    agg = purchases.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
        F.min("event_time_ts").alias("first_time"),
        F.max("event_time_ts").alias("last_time"),
    )
    return agg.where(F.col("purchase_events") >= 2).select(
        "order_id", F.col("purchase_events").cast("bigint"), F.col("users").cast("bigint"), "total_amount",
        "first_time", "last_time",
    )


def approx_daily_active_users(silver: DataFrame, events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event date: an estimate of distinct active users (HyperLogLog++) and the exact event count.

    Users are taken from all ``silver`` rows, since a repeated delivery still shows an active
    user; ``events`` holds one row per event, and a date without any counts 0.
    """
    users = silver.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    counts = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    return users.join(counts, "event_date", "left").select(
        "event_date", F.col("active_users").cast("bigint"), F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
