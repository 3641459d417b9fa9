"""Gold fact tables: events, purchases and sessions.

``distinct_events`` is the common input: one row per ``event_id`` (earliest
ingest), re-keyed on UTC event date and hour.  ``facts_events`` enriches it;
the purchase and session facts are derived from the ``facts_events`` shape, so
a job can write ``facts_events`` once and build the rest from the written table
instead of repeating the deduplication and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType, TimestampType

from clicklake.functions.numeric import half_up_ratio, money
from clicklake.operators.cleaning import earliest_delivery, with_event_partitions
from clicklake.operators.dimensions import enrich
from clicklake.schemas import CART_MONEY, EVENT_COLUMNS, MONEY, PRICE

_TEXT, _WHOLE, _TIME = StringType(), IntegerType(), TimestampType()
#: The columns of ``facts_events`` and their types.
FACTS_EVENTS_SCHEMA = StructType([StructField(name, dtype) for dtype, names in [
    (_TEXT, "event_id event_type"), (_TIME, "event_timestamp ingest_timestamp"), (DateType(), "event_date"), (_WHOLE, "event_hour"),
    (_TEXT, "user_id user_country user_city user_signup_channel user_device_preference"), (_TIME, "user_created_at"),
    (BooleanType(), "user_is_active"), (_TEXT, "product_id product_category product_brand"), (PRICE, "product_price"),
    (_TEXT, "product_currency product_inventory_status session_id device_type ip country city"), (_WHOLE, "quantity"),
    (CART_MONEY, "cart_value"), (_WHOLE, "cart_item_count"), (_TEXT, "order_id"), (MONEY, "amount"),
    (_TEXT, "currency payment_method search_term"), (_WHOLE, "results_count processing_latency_seconds"),
] for name in names.split()])

SESSION_HOURLY_KEYS = ["event_date", "event_hour", "session_id", "user_id", "user_signup_channel", "user_country",
                       "device_type"]
SESSION_KEYS = ["event_date", "session_id", "user_id"]
_USER_COLUMNS = ("user_signup_channel", "user_country")
SESSION_FIRST_EVENT = ["event_hour", "user_signup_channel", "user_country", "device_type"]

# Base-two logarithm of the size of the distinct-product sketch (standard error below 1%) in session_products_approx.
SESSION_SKETCH_SIZE = 14


def distinct_events(silver: DataFrame) -> DataFrame:
    """Silver deduplicated to one row per event, with event date and hour taken from ``event_time_ts``."""
    cols = EVENT_COLUMNS + ["ingest_time", "event_time_ts"]
    return with_event_partitions(earliest_delivery(silver.select(*cols)))


def enriched_events(silver: DataFrame, users: DataFrame | None, products: DataFrame | None) -> DataFrame:
    """Distinct events with user and product attributes (the enrichment view)."""
    return enrich(distinct_events(silver), users, products)


def facts_events_from_enriched(enriched: DataFrame) -> DataFrame:
    """The ``facts_events`` columns: typed money, event and ingest timestamps and processing latency."""
    latency = F.unix_seconds("ingest_time") - F.unix_seconds("event_time_ts")
    return enriched.select(
        "event_id", "event_type",
        F.col("event_time_ts").alias("event_timestamp"),
        F.col("ingest_time").alias("ingest_timestamp"),
        "event_date", "event_hour", "user_id", "user_country", "user_city", "user_signup_channel",
        "user_device_preference", "user_created_at", "user_is_active", "product_id", "product_category",
        "product_brand", "product_price", "product_currency", "product_inventory_status", "session_id",
        "device_type", "ip", "country", "city", "quantity",
        money("cart_value", CART_MONEY).alias("cart_value"),
        "cart_item_count", "order_id",
        money("amount", MONEY).alias("amount"),
        "currency", "payment_method", "search_term", "results_count",
        latency.try_cast("int").alias("processing_latency_seconds"),
    )


def facts_events(silver: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One enriched fact row per distinct event."""
    return facts_events_from_enriched(enriched_events(silver, users, products))


def facts_purchases(events_facts: DataFrame) -> DataFrame:
    """One fact row per distinct purchase event, from rows shaped like ``facts_events``."""
    return events_facts.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_event_id"), "event_date", "event_hour",
        F.col("event_timestamp").alias("purchase_timestamp"), "order_id", "user_id", "user_signup_channel",
        "user_country", "product_id", "product_category", "product_brand",
        F.col("amount").alias("purchase_amount"), "currency", "payment_method", "session_id", "device_type",
        "user_device_preference",
        F.col("event_date").alias("purchase_date"), F.col("event_hour").alias("purchase_hour"),
    )


def _session_measures(distinct_products: Column) -> list[Column]:
    kind = F.col("event_type")
    return [
        F.count(F.lit(1)).alias("event_count"),
        distinct_products.alias("unique_products_viewed"),
        F.count_if(kind == "product_view").alias("product_views"),
        F.count_if(kind == "add_to_cart").alias("add_to_cart_count"),
        F.count_if(kind == "purchase").alias("purchase_count"),
        F.max("amount").alias("max_purchase_amount"),
        F.sum("amount").try_cast(MONEY).alias("total_purchase_amount"),
        F.min("event_timestamp").alias("session_start_time"),
        F.max("event_timestamp").alias("session_end_time"),
    ]


def _session_measure_types(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "event_count": F.col("event_count").cast("bigint"),
        "unique_products_viewed": F.col("unique_products_viewed").cast("bigint"),
        "product_views": F.col("product_views").cast("bigint"),
        "add_to_cart_count": F.col("add_to_cart_count").cast("bigint"),
        "purchase_count": F.col("purchase_count").cast("bigint"),
    })


def _with_users(sessions_: DataFrame, users: DataFrame | None, columns: list[str]) -> DataFrame:
    """Attach channel and country to aggregated sessions, in the declared column order."""
    if users is None:
        return sessions_
    joined = enrich(sessions_, users, None, user_columns=list(_USER_COLUMNS))
    return joined.select(*columns, *[c for c in sessions_.columns if c not in columns])


def sessions_hourly(events_facts: DataFrame, exact: bool = True, users: DataFrame | None = None) -> DataFrame:
    """Session activity at the written grain (date, hour, session, user, channel, user country, device).

    With ``users``, events need no user attributes: they are joined to the sessions, which are
    far fewer, so a busy account's events are not brought together for the join.

    Null key values form their own groups.  With ``exact=False`` the distinct
    product count is a HyperLogLog estimate, which needs no second shuffle.  Its
    sketch grows with the products of a session, so millions of short sessions stay small.
    """
    # A sketch skips empty text, so it gets hashes.
    product = F.when(F.col("product_id").isNotNull(), F.xxhash64("product_id"))
    distinct_products = (F.count_distinct("product_id") if exact
                         else F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(product, SESSION_SKETCH_SIZE)), F.lit(0)))
    keys = [c for c in SESSION_HOURLY_KEYS if users is None or c not in _USER_COLUMNS]
    out = events_facts.groupBy(*keys).agg(*_session_measures(distinct_products))
    return _with_users(_session_measure_types(out), users, SESSION_HOURLY_KEYS)


def sessions(events_facts: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Session facts at the declared grain (date, session, user) with duration and conversion rate.

    Hour, device, channel and user country come from the session's first event
    by (event time, event id).  ``users`` works as in ``sessions_hourly``.
    """
    told = [c for c in SESSION_FIRST_EVENT if users is None or c not in _USER_COLUMNS]
    first = F.min_by(F.struct(*told), F.struct("event_timestamp", "event_id"))
    agg = events_facts.groupBy(*SESSION_KEYS).agg(
        first.alias("_first"), *_session_measures(F.count_distinct("product_id"))
    )
    seconds = F.unix_seconds("session_end_time") - F.unix_seconds("session_start_time")
    out = agg.select(
        *SESSION_KEYS,
        *[F.col(f"_first.{c}").alias(c) for c in told],
        "event_count", "unique_products_viewed", "product_views", "add_to_cart_count", "purchase_count",
        "max_purchase_amount", "total_purchase_amount", "session_start_time", "session_end_time",
        half_up_ratio(seconds, F.lit(60), 2).try_cast("decimal(10,2)").alias("session_duration_minutes"),
        half_up_ratio("purchase_count", "event_count", 4).try_cast("decimal(5,4)").alias("conversion_rate"),
    )
    return _with_users(_session_measure_types(out), users, SESSION_KEYS + SESSION_FIRST_EVENT)


def measured_events(silver: DataFrame) -> DataFrame:
    """Distinct events with ``amount`` as a 2-place decimal, for reports that need no dimension."""
    return distinct_events(silver).withColumn("amount", money("amount", MONEY))


def session_events(silver: DataFrame) -> DataFrame:
    """The event columns that the session facts read, without dimension attributes."""
    return distinct_events(silver).select(
        "event_id", "event_type", F.col("event_time_ts").alias("event_timestamp"), "event_date", "event_hour",
        "session_id", "user_id", "device_type", "product_id",
        money("amount", MONEY).alias("amount"),
    )


def session_grain_audit(events_facts: DataFrame) -> DataFrame:
    """Per event date: sessions at the declared grain, rows at the hourly grain, and how many sessions
    span more than one hour or more than one device (null values count as values).

    Each declared session is reduced to its distinct (hour, device) pairs first, then counted per day.
    """
    per_session = events_facts.groupBy(*SESSION_KEYS).agg(
        F.count_distinct(F.struct("event_hour", "device_type")).alias("hourly_rows"),
        F.count_distinct(F.struct("event_hour")).alias("hours"),
        F.count_distinct(F.struct("device_type")).alias("devices"),
    )
    per_day = per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hourly_rows").alias("hourly_rows"),
        F.count_if(F.col("hours") > 1).alias("multi_hour_sessions"),
        F.count_if(F.col("devices") > 1).alias("multi_device_sessions"),
    )
    return per_day.select("event_date", *[F.col(c).cast("bigint") for c in
                                          ("sessions", "hourly_rows", "multi_hour_sessions", "multi_device_sessions")])
