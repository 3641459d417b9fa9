"""Builders for small hand-made event, user and product frames (made-up values for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clicklake.schemas import BRONZE_SCHEMA, PRODUCT_SCHEMA, USER_SCHEMA
from pyspark.sql.types import StructField, StructType, TimestampType

UTC = dt.timezone.utc

SILVER_INPUT_SCHEMA = StructType(list(BRONZE_SCHEMA.fields)[:22] + [
    StructField("ingest_time", TimestampType()), StructField("event_time_ts", TimestampType())])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def bronze_row(**kw) -> dict:
    row = {f.name: None for f in BRONZE_SCHEMA.fields}
    row.update({"event_id": "e1", "event_type": "product_view", "event_time": "2026-09-01T10:00:00Z",
                "user_id": "U_1", "session_id": "S_1", "device_type": "web"})
    row.update(kw)
    if row.get("ingest_time") is None:
        row["ingest_time"] = ts(row["event_time"].replace("Z", "")) + dt.timedelta(seconds=5)
    row["event_date"] = row["ingest_time"].astimezone(UTC).date()
    row["event_hour"] = row["ingest_time"].astimezone(UTC).hour
    return row


def bronze(spark, rows: list[dict]):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def silver_row(**kw) -> dict:
    row = {f.name: None for f in SILVER_INPUT_SCHEMA.fields}
    row.update({"event_id": "e1", "event_type": "product_view", "event_time": "2026-09-01T10:00:00Z",
                "user_id": "U_1", "session_id": "S_1", "device_type": "web"})
    row.update(kw)
    if row.get("event_time_ts") is None:
        row["event_time_ts"] = ts(row["event_time"].replace("Z", ""))
    if row.get("ingest_time") is None:
        row["ingest_time"] = row["event_time_ts"] + dt.timedelta(seconds=5)
    return row


def silver(spark, rows: list[dict]):
    return spark.createDataFrame(rows, SILVER_INPUT_SCHEMA)


def users(spark, rows: list[dict]):
    base = {"created_at": ts("2026-01-01T00:00:00"), "updated_at": ts("2026-01-02T00:00:00"), "country": "PK",
            "city": "c", "signup_channel": "ads", "device_preference": "web", "is_active": True}
    return spark.createDataFrame([{**base, **r} for r in rows], USER_SCHEMA)


def products(spark, rows: list[dict]):
    base = {"created_at": ts("2026-01-01T00:00:00"), "updated_at": ts("2026-01-02T00:00:00"), "category": "cat",
            "brand": "b", "price": Decimal("10.00"), "is_active": True, "currency": "PKR",
            "inventory_status": "in_stock"}
    return spark.createDataFrame([{**base, **r} for r in rows], PRODUCT_SCHEMA)
