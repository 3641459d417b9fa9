"""Reading named tables under a root folder.

A root holds one Parquet table per name, either as ``<name>.parquet`` (a file or
folder) or as a plain ``<name>`` folder.  Reads are lazy, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.session import configure


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (with UTC pinned for the session)."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def bronze_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_events")


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_events")


def app_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_users")


def app_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_products")


def incoming_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incoming_users")


def incoming_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incoming_products")


def gold_facts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published gold table, stored beside the source tables as ``gold_<name>``."""
    return read_table(spark, root, f"gold_{name}")
