"""Purchases broken down into the products of their baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.operators.dimensions import enrich_products


def basket_lines(items: Column) -> Column:
    """The usable lines of a basket in JSON text as an array of ``product_id`` and ``quantity``.

    A line is an object with a text ``product_id`` and a ``qty`` written as a whole number above 0.
    Text that is no JSON array gives null.
    """
    def part(line: Column, name: str, kind: str) -> Column:
        value = F.try_variant_get(line, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(line, f"$.{name}", kind))

    lines = F.transform(F.try_variant_get(F.try_parse_json(items), "$", "array<variant>"), lambda line: F.struct(
        part(line, "product_id", "STRING").alias("product_id"), part(line, "qty", "BIGINT").alias("quantity")))
    return F.filter(lines, lambda line: line["product_id"].isNotNull() & (line["quantity"] > 0))


def order_lines(events: DataFrame, products: DataFrame) -> DataFrame:
    """One row per purchase and product of its basket, with quantity, unit price and share of the amount.

    ``events`` are distinct events.  The amount is shared in proportion to quantity times unit price,
    or to quantity where a price is missing.  A purchase without usable basket has one row with its
    own product.
    """
    purchases = events.where("event_type = 'purchase'").select(
        F.col("event_id").alias("purchase_event_id"), "event_date", "order_id", "amount", F.struct(
            "product_id", F.col("quantity").cast("bigint").alias("quantity")).alias("own"), basket_lines(F.col("items")).alias("lines"))
    held = F.when(F.size("lines") > 0, F.col("lines")).otherwise(F.array("own"))
    lines = purchases.select("purchase_event_id", "event_date", "order_id", "amount", F.inline(held)).groupBy(
        "purchase_event_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), *[F.first(c).alias(c) for c in ("event_date", "order_id", "amount")])
    priced = enrich_products(lines, products, ["product_category", "product_brand", "product_price"])
    purchase = Window.partitionBy("purchase_event_id")
    unpriced = F.count_if(F.coalesce(F.col("product_price") <= 0, F.lit(True))).over(purchase) > 0
    weight = F.col("quantity").cast("double") * F.when(unpriced, 1.0).otherwise(F.col("product_price").cast("double"))
    weighed = priced.withColumn("weight", weight).withColumns({"all": F.sum("weight").over(purchase), "count": F.count("*").over(purchase)})
    return weighed.select(
        "purchase_event_id", "event_date", "order_id", "product_id", "product_category", "product_brand", "quantity",
        F.col("product_price").alias("unit_price"),
        F.when(F.col("count") == 1, F.col("amount")).otherwise(F.col("amount") * F.col("weight") / F.col("all")).alias("line_amount"))
