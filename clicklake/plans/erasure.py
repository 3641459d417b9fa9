"""Erasure of users from every layer, as a privacy request demands.

The dimension, bronze, silver and gold are kept in releases, so all of them lose the users at
once.  Only event dates that hold rows of the users are written anew.  Folders of earlier
releases still hold the erased rows: remove those that ``superseded`` lists once no reader is left
on them, as the last step of a request.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklake.session import configure, fresh_folder
from clicklake.sources import releases, tables

#: Every table that holds a ``user_id``.
PERSONAL_TABLES = ("app_users", "bronze_events", "silver_events", "gold_facts_events", "gold_facts_purchases",
                   "gold_facts_user_sessions")


def with_date(rows: DataFrame) -> DataFrame:
    """Rows with their event date, which is null in tables that have none."""
    return rows if "event_date" in rows.columns else rows.withColumn("event_date", F.lit(None).cast("date"))


def publish(spark: SparkSession, held: dict[str, DataFrame], root: str) -> None:
    """Publish whole tables as the first release under ``root``."""
    written = {name: (releases.write(with_date(rows), root, name, 1), None) for name, rows in held.items()}
    releases.switch(spark, root, 1, written)


def _on_dates(dates: list) -> Column:
    """Whether a row's event date is among ``dates``, which may include null."""
    date = F.col("event_date").cast("date")
    known = date.isin([d for d in dates if d is not None])
    return known | date.isNull() if None in dates else known


def erase_users(spark: SparkSession, root: str, schemas: dict[str, StructType], users: DataFrame) -> DataFrame:
    """Remove all rows of ``users`` from the published tables and report, per table and date, rows removed and left.

    ``schemas`` names the tables and their columns, ``event_date`` included.  Ids match exactly; rows without a
    user stay.  Nothing changes for readers before the last step, so a run that stopped is completed by running it
    again.  Where no row belongs to the users, no release is made and the report is empty.
    """
    ids = users.select("user_id").where("user_id is not null").distinct()
    release = releases.latest(spark, root) + 1
    written, replaced = {}, []
    for table, schema in schemas.items():
        rows = releases.read(spark, root, table, schema)
        # One entry per event date, like the manifest.
        dates = [row.event_date for row in rows.join(ids, "user_id", "left_semi").select(
            F.col("event_date").cast("date").alias("event_date")).distinct().collect()]
        if dates:
            kept = rows.where(_on_dates(dates)).join(ids, "user_id", "left_anti").select(*schema.names)
            written[table] = releases.write(kept, root, table, release), None
            replaced.append((F.col("table_name") == table) & _on_dates(dates))
    if not written:
        return spark.createDataFrame([], "table_name string, event_date date, rows_removed bigint, rows_left bigint")
    releases.switch(spark, root, release, written, reduce(Column.__or__, replaced))
    changed = releases.changes(spark, root, release).where("rows_before > rows_after")
    return changed.select("table_name", "event_date", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                          F.col("rows_after").alias("rows_left"))


def superseded(spark: SparkSession, root: str) -> DataFrame:
    """The folders under ``root`` that held rows in an earlier release and are no part of the latest."""
    last = releases.latest(spark, root)
    every = spark.read.schema(releases.MANIFEST_SCHEMA).parquet(*[f"{root}/manifests/release={n}" for n in range(1, last + 1)])
    folder = F.concat_ws("/", F.lit(root), "table_name", F.concat(F.lit("release="), "release"),
                         F.concat(F.lit("event_date="), F.coalesce(F.col("event_date").cast("string"), F.lit(releases.NO_DATE))))
    return every.select(folder.alias("folder")).distinct().join(
        releases.manifest(spark, root, last).select(folder.alias("folder")), "folder", "left_anti")


def user_erasure(spark: SparkSession, root: str, user_ids: Iterable[str] | None = None, out_root: str | None = None) -> DataFrame:
    """Remove given users (default: all inactive ones) from the dimension, bronze, silver and gold.

    The tables under ``root`` are published under ``out_root`` first, unless that was done before.
    """
    held = {name: tables.read_table(configure(spark), root, name) for name in PERSONAL_TABLES}
    out = out_root or fresh_folder(spark, "releases")
    if releases.latest(spark, out) == 0:
        publish(spark, held, out)
    users = (held["app_users"].where("not is_active") if user_ids is None else
             spark.createDataFrame([(user,) for user in user_ids], "user_id string"))
    return erase_users(spark, out, {name: with_date(rows).schema for name, rows in held.items()}, users)
