"""Every query as a function of ``(spark, root)``.

``root`` is a folder holding the source tables (``event_messages``,
``bronze_events``, ``silver_events``, ``app_users``, ``app_products``,
``incoming_users``, ``incoming_products``) as Parquet.  Each function reads
what it needs lazily and returns a DataFrame; nothing is collected.  Optional
parameters default to values taken from the data (the latest event date, for
example), so each function also runs unattended.  Jobs that write tables put
them in a fresh folder under the session's shared checkpoint folder unless an
output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import active_users, cleaning, dimensions, facts, history, journeys, order_lines, reports, views
from clicklake.plans import jobs, late_events
from clicklake.schemas import BRONZE_COLUMNS, EVENT_COLUMNS, PRODUCT_SCHEMA, USER_SCHEMA
from clicklake.session import checkpoint_root, configure, fresh_folder
from clicklake.sources import json_codec, lake, message_profile, tables


def _silver(spark, root):
    return tables.silver_events(configure(spark), root)


def _bronze(spark, root):
    return tables.bronze_events(configure(spark), root)


def _purchases(spark, root):
    events_facts = facts.facts_events(_silver(spark, root), tables.app_users(spark, root),
                                      tables.app_products(spark, root))
    return facts.facts_purchases(events_facts)


def _history(spark, root):
    events = facts.measured_events(_silver(spark, root)).where("event_type = 'purchase'")
    purchases = dimensions.enrich_products(events, tables.app_products(spark, root), ["product_category"])
    return views.user_purchase_history(purchases.withColumnRenamed("amount", "purchase_amount"),
                                       tables.app_users(spark, root))


def _performance(spark, root):
    return views.product_performance(facts.measured_events(_silver(spark, root)), tables.app_products(spark, root))


def _channel_perf(spark, root):
    return views.channel_performance(facts.measured_events(_silver(spark, root)), tables.app_users(spark, root))


def _sessions(spark, root):
    return facts.sessions(facts.session_events(_silver(spark, root)), tables.app_users(spark, root))


def _as_of(spark, root, as_of):
    """``as_of`` as given, or the latest UTC event date in silver (a one-column scalar subquery)."""
    if as_of is not None:
        return as_of
    return _silver(spark, root).select(F.max(F.to_date("event_time_ts"))).scalar()


def _both_or_neither(date, hour) -> bool:
    """Whether an hour is left to its default; a date or an hour alone does not name one."""
    if (date is None) != (hour is None):
        raise ValueError("give both the date and the hour, or neither")
    return date is None


def _latest(df: DataFrame, column: str):
    """The latest value of ``column`` as a Python value (one small aggregate)."""
    return df.agg(F.max(column)).first()[0]


def _public(df: DataFrame, drop: tuple[str, ...] = ("avg_order_value_exact",)) -> DataFrame:
    return df.drop(*[c for c in drop if c in df.columns])


# --- decoding, validation and cleaning ---------------------------------------------------------

def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode every queue message body into a typed 22-field event row (``msg_seq`` carried)."""
    return json_codec.decode_messages(tables.event_messages(configure(spark), root))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Serialise every silver event back to one JSON message with all 22 fields."""
    return json_codec.encode_events(_silver(spark, root))


def message_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields and value types that messages carry, to notice new fields and changed types."""
    return message_profile.field_profile(tables.event_messages(configure(spark), root))


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows that pass validation, with parsed event and ingest timestamps."""
    return cleaning.valid_events(_bronze(spark, root))


def invalid_event_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bronze rows that fail validation with the failing check, written to a quarantine table by ingest hour."""
    out = out_root or fresh_folder(spark, "quarantine")
    written = jobs.quarantine_job(spark, _bronze(spark, root), out)
    return written.select(*BRONZE_COLUMNS, "reason")


def quarantine_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined bronze rows per ingest date and failure reason, for data-quality alerting."""
    return cleaning.quarantine_reasons_daily(_bronze(spark, root))


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Silver with repeated deliveries removed: one row per ``event_id``, earliest ingest."""
    silver = _silver(spark, root)
    return cleaning.earliest_delivery(silver).select(*silver.columns)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of not-null and key-rule violations in silver events."""
    return cleaning.constraint_audit(_silver(spark, root))


def processing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Whole seconds from event time to ingest time for each distinct event."""
    return cleaning.processing_latency(cleaning.earliest_delivery(_silver(spark, root)))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour gap between event hour and first ingest hour."""
    first = cleaning.earliest_delivery(cleaning.valid_events(_bronze(spark, root)))
    return cleaning.late_arrival_profile(first)


# --- scans ------------------------------------------------------------------------------------

def silver_scan(spark: SparkSession, root: str, date=None, hour: int | None = None) -> DataFrame:
    """Silver events of one event day (default: the latest), or of one hour of it."""
    silver = _silver(spark, root)
    day = date or _latest(silver, "event_date")
    return lake.silver_scan(silver, day, hour)


def bronze_hour_scan(spark: SparkSession, root: str, date=None, hour: int | None = None) -> DataFrame:
    """Bronze events of one ingest hour (default: the latest ingest hour present)."""
    bronze = _bronze(spark, root)
    if _both_or_neither(date, hour):
        latest = bronze.agg(F.max(F.struct("event_date", "event_hour")).alias("m")).first()["m"]
        date, hour = latest["event_date"], latest["event_hour"]
    return lake.bronze_hour_scan(bronze, date, hour)


# --- dimensions -------------------------------------------------------------------------------

def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct silver events with user and product attributes; unmatched keys keep the event."""
    enriched = facts.enriched_events(_silver(spark, root), tables.app_users(spark, root),
                                     tables.app_products(spark, root))
    return enriched.select(
        *EVENT_COLUMNS, "ingest_time", "event_time_ts", "event_date", "event_hour",
        *dimensions.USER_ATTRIBUTES.values(), *dimensions.PRODUCT_ATTRIBUTES.values(),
    )


def orphan_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """User and product keys used by events but missing from their dimension."""
    events = cleaning.earliest_delivery(_silver(spark, root))
    return dimensions.orphan_keys(events, tables.app_users(spark, root), tables.app_products(spark, root))


def active_keys(spark: SparkSession, root: str, n_users: int = 500, n_products: int = 500) -> DataFrame:
    """Up to ``n`` smallest keys of active users and of active products."""
    configure(spark)
    return dimensions.active_keys(tables.app_users(spark, root), tables.app_products(spark, root), n_users,
                                  n_products)


# --- gold facts -------------------------------------------------------------------------------

def facts_events(spark: SparkSession, root: str) -> DataFrame:
    """One enriched fact row per distinct event."""
    return facts.facts_events(_silver(spark, root), tables.app_users(spark, root), tables.app_products(spark, root))


def facts_purchases(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per distinct purchase event."""
    return _purchases(spark, root)


def facts_user_sessions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Session facts at the written (hourly, per device and channel) grain, exact distinct products."""
    return facts.sessions_hourly(facts.session_events(_silver(spark, root)), users=tables.app_users(spark, root))


def session_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly session facts with the distinct product count estimated by a sketch."""
    return facts.sessions_hourly(facts.session_events(_silver(spark, root)), exact=False,
                                 users=tables.app_users(spark, root))


def facts_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session facts at the declared (date, session, user) grain with duration and conversion rate."""
    return _sessions(spark, root)


def session_grain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how far the hourly session grain splits declared sessions across hours and devices."""
    return facts.session_grain_audit(facts.session_events(_silver(spark, root)))


def daily_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day, purchase revenue from event, purchase and session facts, and whether they agree.

    The event facts are checkpointed to the shared checkpoint folder once, so the
    three fact tables derive from one deduplication and enrichment instead of three.
    """
    checkpoint_root(spark)
    needed = ["event_id", "event_type", "event_timestamp", "event_date", "event_hour", "order_id", "user_id",
              "user_signup_channel", "user_country", "user_device_preference", "product_id", "product_category",
              "product_brand", "session_id", "device_type", "amount", "currency", "payment_method"]
    events_facts = facts_events(spark, root).select(*needed).checkpoint()
    return reports.daily_revenue_reconciliation(events_facts, facts.facts_purchases(events_facts),
                                                facts.sessions(events_facts))


# --- views --------------------------------------------------------------------------------------

def user_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-buyer purchase history."""
    return _public(_history(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-product engagement and sales."""
    return _performance(spark, root)


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity and revenue per signup channel."""
    return _channel_perf(spark, root)


# --- reports ------------------------------------------------------------------------------------

def revenue_by_category_brand(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Revenue per product category and brand over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.revenue_by_category_brand(_purchases(spark, root), as_of, days)


def daily_revenue(spark: SparkSession, root: str, as_of=None, days: int = 90) -> DataFrame:
    """Daily revenue trend over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    purchases = facts.measured_events(_silver(spark, root)).where(F.col("event_type") == "purchase")
    return reports.daily_revenue(purchases.withColumnRenamed("amount", "purchase_amount"), as_of, days)


def top_products(spark: SparkSession, root: str, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """The products with most purchase revenue over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    purchases = facts.measured_events(_silver(spark, root)).where(F.col("event_type") == "purchase")
    return reports.top_products(purchases.withColumnRenamed("amount", "purchase_amount"),
                                tables.app_products(spark, root), as_of, days, k)


def channel_funnel(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """View, cart and purchase funnel of distinct users per signup channel."""
    as_of = _as_of(spark, root, as_of)
    return reports.channel_funnel(facts.measured_events(_silver(spark, root)), tables.app_users(spark, root), as_of, days)


def session_conversion(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily session conversion over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.session_conversion(_sessions(spark, root), as_of, days)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per value tier."""
    return reports.customer_segments(_history(spark, root))


def channel_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Customer lifetime value per signup channel."""
    return reports.channel_lifetime_value(_history(spark, root))


def top_customers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The buyers with the highest total spend."""
    return reports.top_customers(_history(spark, root), k)


def product_dashboard(spark: SparkSession, root: str, min_views: int = 10, k: int = 20) -> DataFrame:
    """Top products by revenue among those viewed more than ``min_views`` times."""
    return reports.product_dashboard(_performance(spark, root), min_views, k)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-category products, viewers, views, purchases, revenue and purchase rate."""
    return reports.category_performance(_performance(spark, root))


def channel_daily(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily channel report over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.channel_daily(_channel_perf(spark, root), as_of, days)


def channel_efficiency(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Per signup channel conversion and revenue per buyer over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.channel_efficiency(facts.measured_events(_silver(spark, root)), tables.app_users(spark, root), as_of, days)


def device_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time activity and revenue per device type."""
    return reports.device_performance(facts.measured_events(_silver(spark, root)))


def geo_performance(spark: SparkSession, root: str) -> DataFrame:
    """All-time activity, orders and revenue per event country."""
    return reports.geo_performance(facts.measured_events(_silver(spark, root)))


def session_quality(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily session depth and duration over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.session_quality(_sessions(spark, root), as_of, days)


def cart_abandonment(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily cart abandonment over the trailing window."""
    as_of = _as_of(spark, root, as_of)
    return reports.cart_abandonment(_sessions(spark, root), as_of, days)


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sketched median and 90th percentile session duration."""
    return reports.approx_session_duration_quantiles(_sessions(spark, root))


def repeated_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders carried by more than one distinct purchase event."""
    events = cleaning.earliest_delivery(_silver(spark, root)).withColumn("amount", F.col("amount").try_cast(
        "decimal(12,2)"))
    return reports.repeated_order_audit(events)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and exact distinct events per silver event date."""
    return reports.approx_daily_active_users(_silver(spark, root), cleaning.earliest_delivery(_silver(spark, root)))


# --- sessions and cohorts -----------------------------------------------------------------------

def related_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most often share a session with it, for recommendations."""
    return journeys.related_products(_silver(spark, root), k)


def purchase_product_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with its product, or the one its session last put in the cart or viewed."""
    return journeys.purchase_attribution(facts.measured_events(_silver(spark, root)), tables.app_products(spark, root))


def facts_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase broken down into the products of its basket, with quantities and shares of the amount."""
    return order_lines.order_lines(facts.distinct_events(_silver(spark, root)), tables.app_products(spark, root))


def search_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per search phrase how often it is used, finds nothing, and is followed by a cart add or purchase."""
    return journeys.search_performance(facts.distinct_events(_silver(spark, root)))


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Activity, buyers and revenue of each monthly signup cohort by months since signup."""
    activity = journeys.monthly_user_activity(facts.measured_events(_silver(spark, root)))
    return journeys.signup_cohorts(activity, tables.app_users(spark, root))


def rolling_active_users(spark: SparkSession, root: str, summary_root: str | None = None) -> DataFrame:
    """Weekly and monthly active users and buyers as of each day, from stored daily summaries."""
    folder = summary_root or fresh_folder(spark, "daily_users")
    silver = _silver(spark, root).select("user_id", "event_type", F.to_date("event_time_ts").alias("event_date"))
    active_users.store_summaries(active_users.daily_summaries(silver), folder)
    return active_users.rolling(active_users.read_summaries(spark, folder))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Event facts with the user and product attributes that held at each event's time, as earlier gold shows them.

    Writes a table of periods for users and one for products first.
    """
    gold, silver = tables.gold_facts(configure(spark), root, "facts_events"), _silver(spark, root)
    events = facts.distinct_events(silver)
    sides = (("user_id", dimensions.user_attributes(tables.app_users(spark, root))),
             ("product_id", dimensions.product_attributes(tables.app_products(spark, root)).drop("product_is_active")))
    for key, current in sides:
        periods = history.validity_periods(gold, current, key, [c for c in current.columns if c != key])
        events = history.enrich_as_of(events, lake.stored(periods, f"{key[:-3]}_history"), key, seen=silver)
    return facts.facts_events_from_enriched(events)


# --- seeding ------------------------------------------------------------------------------------

def user_dimension_seed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load ``incoming_users`` into a copy of ``app_users`` (insert if absent) and return the whole table."""
    from clicklake.sources import dimension_store
    out = out_root or fresh_folder(spark, "app_users")
    return dimension_store.seed_table(spark, tables.app_users(configure(spark), root),
                                      tables.incoming_users(spark, root), out, "user_id", USER_SCHEMA)


def product_dimension_seed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load ``incoming_products`` into a copy of ``app_products`` (insert if absent) and return the whole table."""
    from clicklake.sources import dimension_store
    out = out_root or fresh_folder(spark, "app_products")
    return dimension_store.seed_table(spark, tables.app_products(configure(spark), root),
                                      tables.incoming_products(spark, root), out, "product_id", PRODUCT_SCHEMA)


# --- jobs ---------------------------------------------------------------------------------------

def _latest_event_hour(events: DataFrame):
    """UTC date and hour of the latest ``event_time_ts``, computed in Spark (session zone UTC)."""
    latest = events.agg(F.max("event_time_ts").alias("t")).select(
        F.to_date("t").alias("d"), F.hour("t").alias("h")).first()
    return latest["d"], latest["h"]


def silver_hour_job(spark: SparkSession, root: str, date=None, hour: int | None = None, policy: str = "reassign",
                    max_lateness: int = 3, silver_root: str | None = None) -> DataFrame:
    """Clean one event hour (default: the hour of the latest valid event) from bronze into silver."""
    bronze = _bronze(spark, root)
    if _both_or_neither(date, hour):
        date, hour = _latest_event_hour(cleaning.valid_events(bronze))
    out = silver_root or fresh_folder(spark, "silver")
    return jobs.silver_hour_job(spark, bronze, out, date, hour, policy, max_lateness)


def gold_day_job(spark: SparkSession, root: str, date=None, gold_root: str | None = None) -> DataFrame:
    """Build gold for one event day (default: the latest) and return its event facts."""
    silver = _silver(spark, root)
    day = date or _latest(silver, "event_date")
    out = gold_root or fresh_folder(spark, "gold")
    return jobs.gold_day_job(spark, silver, tables.app_users(spark, root), tables.app_products(spark, root), out,
                             day)


def gold_hour_job(spark: SparkSession, root: str, date=None, hour: int | None = None,
                  gold_root: str | None = None) -> DataFrame:
    """Refresh one event hour of gold (default: the latest) and return its event facts."""
    silver = _silver(spark, root)
    if _both_or_neither(date, hour):
        date, hour = _latest_event_hour(silver)
    out = gold_root or fresh_folder(spark, "gold")
    return jobs.gold_hour_job(spark, silver, tables.app_users(spark, root), tables.app_products(spark, root), out,
                              date, hour)


def day_backfill(spark: SparkSession, root: str, start=None, end=None, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver and gold for a range of event days (default: every day bronze holds)."""
    bronze = _bronze(spark, root)
    if start is None or end is None:
        span = cleaning.valid_events(bronze).agg(F.min(F.to_date("event_time_ts")).alias("a"),
                                                   F.max(F.to_date("event_time_ts")).alias("b")).first()
        start, end = start or span["a"], end or span["b"]
    base = lake_root or fresh_folder(spark, "lake")
    return jobs.day_backfill(spark, bronze, tables.app_users(spark, root), tables.app_products(spark, root),
                             f"{base}/silver", f"{base}/gold", start, end)


def late_event_refresh(spark: SparkSession, root: str, date="2026-11-23", lake_root: str | None = None) -> DataFrame:
    """Take in one ingest day of bronze, however late its events are, and rebuild gold of every day it touches."""
    out = lake_root or fresh_folder(spark, "lake")
    return late_events.refresh(spark, _bronze(spark, root), tables.app_users(spark, root), tables.app_products(spark, root), out, date)


def gold_catalog_register(spark: SparkSession, root: str, gold_root: str | None = None,
                          database: str = "analytics") -> DataFrame:
    """Build gold from all of silver, register it in the SQL catalog and count rows through the catalog."""
    silver = _silver(spark, root)
    out = gold_root or fresh_folder(spark, "gold")
    written = jobs.build_gold(spark, silver, tables.app_users(spark, root), tables.app_products(spark, root), out,
                              F.lit(True))
    names = lake.register_gold_catalog(spark, out, {t: df.schema for t, df in written.items()}, database)
    counts = None
    for name in names:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
