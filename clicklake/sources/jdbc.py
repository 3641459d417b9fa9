"""Dimension tables in an operational database over JDBC.

Reading takes optional partition bounds so a large dimension is fetched by many
tasks in parallel instead of one.  Writing appends with a fixed batch size and
creates the table with the declared column types when it is absent.  The
connection URL, driver and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators.dimensions import insert_if_absent

# Declared column types of the two dimension tables, used when the writer creates them.
USER_COLUMN_TYPES = (
    "user_id VARCHAR(64), created_at TIMESTAMP, updated_at TIMESTAMP, country VARCHAR(8), city VARCHAR(128), "
    "signup_channel VARCHAR(32), device_preference VARCHAR(32), is_active BOOLEAN"
)
PRODUCT_COLUMN_TYPES = (
    "product_id VARCHAR(64), created_at TIMESTAMP, updated_at TIMESTAMP, category VARCHAR(64), "
    "brand VARCHAR(64), price DECIMAL(10,2), is_active BOOLEAN, currency VARCHAR(8), inventory_status VARCHAR(32)"
)


def read_dimension(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                   partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Read a whole dimension table, in parallel ranges of ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def append_dimension(rows: DataFrame, url: str, table: str, column_types: str,
                     properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append ``rows`` in batches of ``batch_size``; the table is created with ``column_types`` if absent."""
    writer = (rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("createTableColumnTypes", column_types))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def seed_dimension(spark: SparkSession, incoming: DataFrame, url: str, table: str, key: str, column_types: str,
                   properties: dict[str, str] | None = None, order: str = "seed_seq") -> DataFrame:
    """Insert the keys of ``incoming`` absent from the database table; returns the rows appended.

    Assumes a single writer: the anti-join and the append are not one transaction.
    """
    existing = read_dimension(spark, url, table, properties)
    new_rows = insert_if_absent(existing, incoming, key, order)
    append_dimension(new_rows, url, table, column_types, properties)
    return new_rows
