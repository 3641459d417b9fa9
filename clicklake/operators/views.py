"""The three reporting views: per buyer, per product, and per day and channel.

Each aggregates at the grain its key determines and joins dimension attributes
only after aggregating, so the join sees one row per key instead of one per
event.  Without a dimension, attributes are those that the rows carry, as gold
facts do; where a view has one row per key, the key's latest row tells them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions.numeric import rounded_mean
from clicklake.operators.dimensions import enrich_users, product_attributes, user_attributes

MONEY_SUM = "decimal(22,2)"


def user_purchase_history(purchases: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per buyer (``user_id``; a null id is one buyer): purchases, spend, average order, last date, categories.

    ``purchases`` has the ``facts_purchases`` shape.  ``avg_order_value`` is the
    mean of non-null amounts rounded half-up to cents; the exact decimal is kept
    in ``avg_order_value_exact`` for the tier and channel reports that average it.
    With ``users``, purchases need no user attributes: they are joined to the buyers.
    """
    known = ["user_country", "user_signup_channel"]
    latest = F.max_by(F.struct(*known), F.struct("purchase_timestamp", "purchase_event_id")).alias("_known") if users is None else None
    agg = purchases.groupBy("user_id").agg(
        *([latest] if users is None else []),
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("purchase_amount").alias("total_spent"),
        F.count("purchase_amount").alias("_amounts"),
        F.max("event_date").alias("last_purchase_date"),
        F.count_distinct("product_category").alias("categories_purchased"),
    )
    agg = agg.select("*", "_known.*") if users is None else enrich_users(agg, users, known)
    aov = rounded_mean("total_spent", "_amounts", 2)
    return agg.select(
        "user_id", "user_country", "user_signup_channel",
        F.col("total_purchases").cast("bigint"),
        F.col("total_spent").cast(MONEY_SUM),
        aov.cast("double").alias("avg_order_value"),
        "last_purchase_date",
        F.col("categories_purchased").cast("bigint"),
        aov.cast("decimal(14,2)").alias("avg_order_value_exact"),
    )


def product_performance(events: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per product: distinct viewers, views, cart adds, purchases and revenue, then its category and brand.

    ``events`` are distinct events with ``product_id``, ``user_id``,
    ``event_type`` and a decimal ``amount``; without ``products`` also with the
    product's attributes, ``event_timestamp`` and ``event_id``.
    """
    kind = F.col("event_type")
    known = ["product_category", "product_brand"]
    latest = F.max_by(F.struct(*known), F.struct("event_timestamp", "event_id")).alias("_known") if products is None else None
    agg = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        *([latest] if products is None else []),
        F.count_distinct(F.when(kind == "product_view", F.col("user_id"))).alias("unique_viewers"),
        F.count_if(kind == "product_view").alias("total_views"),
        F.count_if(kind == "add_to_cart").alias("total_add_to_cart"),
        F.count_if(kind == "purchase").alias("total_purchases"),
        F.coalesce(F.sum(F.when(kind == "purchase", F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(
            "total_revenue"),
    )
    told = agg.select("*", "_known.*") if products is None else agg.join(product_attributes(products, known), "product_id", "left")
    return told.select(
        "product_id", "product_category", "product_brand",
        F.col("unique_viewers").cast("bigint"), F.col("total_views").cast("bigint"),
        F.col("total_add_to_cart").cast("bigint"), F.col("total_purchases").cast("bigint"), "total_revenue",
    )


def activity(events: DataFrame, *keys: str) -> DataFrame:
    """Events reduced to one row per user, session and value of ``keys``, and one per order besides.

    Counts events of each kind and sums purchase ``revenue``.  Distinct users, sessions and orders
    of any coarser group can be counted from these rows, which are far fewer than events.
    A table that is already reduced is returned as it is.
    """
    if "carts" in events.columns:
        return events
    kind = F.col("event_type")
    order = [F.when(kind == "purchase", F.col("order_id")).alias("order_id")] if "order_id" in events.columns else []
    return events.groupBy("user_id", "session_id", *order, *keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(kind == "product_view").alias("views"),
        F.count_if(kind == "add_to_cart").alias("carts"),
        F.count_if(kind == "purchase").alias("purchases"),
        F.sum(F.when(kind == "purchase", F.col("amount"))).alias("revenue"),
    )


def channel_performance(events: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per event date and signup channel: sessions, users, events, revenue and purchase events.

    Events are first reduced to their activity, which is the grain the user join
    needs, and the two distinct counts run on those rows.
    """
    rows = activity(events, "event_date", *(["user_signup_channel"] if users is None else []))
    if users is not None:
        rows = rows.join(user_attributes(users, ["user_signup_channel"]), on="user_id", how="left")
    agg = rows.groupBy("event_date", "user_signup_channel").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("events").alias("total_events"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.sum("purchases").alias("purchase_count"),
    )
    return agg.select(
        "event_date", "user_signup_channel", F.col("total_sessions").cast("bigint"),
        F.col("unique_users").cast("bigint"), F.col("total_events").cast("bigint"), "total_revenue",
        F.col("purchase_count").cast("bigint"),
    )
