"""User and product dimensions: attributes, enrichment joins and seeding.

Enrichment is two left equi-joins, users then products.  An unknown or null key
keeps the event with null attributes; inactive dimension rows still match.  No
broadcast is forced: Spark broadcasts a side only when its size estimate is
under ``spark.sql.autoBroadcastJoinThreshold`` (the fixed product catalogue
always is), re-checks actual sizes at runtime with adaptive execution, and
otherwise uses a sort-merge join whose skewed partitions (a hot account, the
many purchases without a product) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.cleaning import earliest_delivery

USER_ATTRIBUTES = {
    "country": "user_country",
    "city": "user_city",
    "signup_channel": "user_signup_channel",
    "device_preference": "user_device_preference",
    "created_at": "user_created_at",
    "is_active": "user_is_active",
}

PRODUCT_ATTRIBUTES = {
    "category": "product_category",
    "brand": "product_brand",
    "price": "product_price",
    "currency": "product_currency",
    "inventory_status": "product_inventory_status",
    "is_active": "product_is_active",
}


def user_attributes(users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The user key and the chosen attributes, renamed with the ``user_`` prefix."""
    wanted = columns or list(USER_ATTRIBUTES.values())
    return users.select("user_id", *[F.col(src).alias(dst) for src, dst in USER_ATTRIBUTES.items() if dst in wanted])


def product_attributes(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The product key and the chosen attributes, renamed with the ``product_`` prefix."""
    wanted = columns or list(PRODUCT_ATTRIBUTES.values())
    return products.select(
        "product_id", *[F.col(src).alias(dst) for src, dst in PRODUCT_ATTRIBUTES.items() if dst in wanted]
    )


def enrich_users(events: DataFrame, users: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left-join user attributes on ``user_id``; every event is kept exactly once."""
    return events.join(user_attributes(users, columns), on="user_id", how="left")


def enrich_products(events: DataFrame, products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Left-join product attributes on ``product_id``; every event is kept exactly once."""
    return events.join(product_attributes(products, columns), on="product_id", how="left")


def enrich(events: DataFrame, users: DataFrame | None = None, products: DataFrame | None = None,
           user_columns: list[str] | None = None, product_columns: list[str] | None = None) -> DataFrame:
    """Attach user and then product attributes; pass ``None`` to skip a dimension the caller does not use."""
    out = events
    if users is not None:
        out = enrich_users(out, users, user_columns)
    if products is not None:
        out = enrich_products(out, products, product_columns)
    return out


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str, order: str = "seed_seq") -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not in ``existing``, one per key (smallest ``order``).

    Existing rows always win a key conflict; loading the same batch twice adds
    nothing the second time.  The result has the columns of ``existing``.
    """
    first = earliest_delivery(incoming, key, order)
    new_rows = first.join(existing.select(key), on=key, how="left_anti")
    return new_rows.select(*existing.columns)


def active_keys(users: DataFrame, products: DataFrame, n_users: int = 500, n_products: int = 500) -> DataFrame:
    """Up to ``n`` smallest keys (byte order) of active users and of active products.

    Each side is a top-n without a global sort (Spark keeps n rows per task and merges them).
    """
    u = (users.where(F.col("is_active")).select(F.lit("user").alias("dimension"), F.col("user_id").alias("key_value"))
         .orderBy("key_value").limit(int(n_users)))
    p = (products.where(F.col("is_active"))
         .select(F.lit("product").alias("dimension"), F.col("product_id").alias("key_value"))
         .orderBy("key_value").limit(int(n_products)))
    return u.unionByName(p)


def orphan_keys(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys used by events but missing from their dimension, with use count and first time.

    Every event gives its user and its product key to one aggregate, which reduces them before the
    shuffle, so events are read once and the anti-join sees one row per key.
    """
    keys = F.array(*[F.struct(F.lit(dimension).alias("dimension"), F.col(key).alias("key_value"))
                     for dimension, key in (("user", "user_id"), ("product", "product_id"))])
    used = events.select("event_time_ts", F.inline(keys)).where("key_value is not null").groupBy("dimension", "key_value").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time_ts").alias("first_seen"))
    known = users.select(F.lit("user").alias("dimension"), F.col("user_id").alias("key_value")).unionAll(
        products.select(F.lit("product"), "product_id"))
    return used.join(known, ["dimension", "key_value"], "left_anti")
