"""Schemas and column lists of every layer.

The event message has 22 nullable fields.  Bronze adds the ingest stamp and the
ingest date and hour it is partitioned by; silver adds the parsed timestamps and
re-keys the partition columns on event time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 22 fields of one event message, in message order, with their types.
EVENT_FIELDS: list[tuple[str, object]] = [
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("event_time", StringType()),
    ("user_id", StringType()),
    ("session_id", StringType()),
    ("ingest_source", StringType()),
    ("device_type", StringType()),
    ("ip", StringType()),
    ("user_agent", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("cart_value", DoubleType()),
    ("cart_item_count", IntegerType()),
    ("order_id", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("payment_method", StringType()),
    ("items", StringType()),
    ("search_term", StringType()),
    ("results_count", IntegerType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in EVENT_FIELDS])

# The four event kinds silver accepts; matched exactly (case and spaces count).
VALID_EVENT_TYPES: tuple[str, ...] = ("product_view", "add_to_cart", "purchase", "search")

# Queue message as the consumer sees it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_seq", LongType(), False),
        StructField("delivered_at", TimestampType(), False),
        StructField("redelivered", BooleanType(), False),
        StructField("body", StringType(), False),
    ]
)

# Bronze: the event, the ingest stamp and the ingest partition columns.
BRONZE_COLUMNS: list[str] = EVENT_COLUMNS + ["ingest_time", "event_date", "event_hour"]

BRONZE_SCHEMA = StructType(
    list(EVENT_SCHEMA.fields)
    + [
        StructField("ingest_time", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("event_hour", IntegerType(), True),
    ]
)

# Silver rows written by this library: partitioned by the UTC event date and hour.
SILVER_COLUMNS: list[str] = EVENT_COLUMNS + [
    "ingest_time",
    "event_time_ts",
    "event_date",
    "event_hour",
]

SILVER_SCHEMA = StructType(
    list(EVENT_SCHEMA.fields)
    + [
        StructField("ingest_time", TimestampType(), True),
        StructField("event_time_ts", TimestampType(), True),
        StructField("event_date", DateType(), True),
        StructField("event_hour", IntegerType(), True),
    ]
)

USER_COLUMNS: list[str] = [
    "user_id",
    "created_at",
    "updated_at",
    "country",
    "city",
    "signup_channel",
    "device_preference",
    "is_active",
]

USER_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
        StructField("country", StringType(), False),
        StructField("city", StringType(), False),
        StructField("signup_channel", StringType(), False),
        StructField("device_preference", StringType(), False),
        StructField("is_active", BooleanType(), False),
    ]
)

PRODUCT_COLUMNS: list[str] = [
    "product_id",
    "created_at",
    "updated_at",
    "category",
    "brand",
    "price",
    "is_active",
    "currency",
    "inventory_status",
]

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", StringType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
        StructField("category", StringType(), False),
        StructField("brand", StringType(), False),
        StructField("price", DecimalType(10, 2), False),
        StructField("is_active", BooleanType(), False),
        StructField("currency", StringType(), False),
        StructField("inventory_status", StringType(), False),
    ]
)

# Money types of the gold layer.
MONEY = DecimalType(12, 2)
CART_MONEY = DecimalType(10, 2)
PRICE = DecimalType(10, 2)
