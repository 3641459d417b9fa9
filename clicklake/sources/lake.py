"""The lake layers on any Hadoop filesystem: scans, partition-exact overwrites and the SQL catalog.

Bronze is partitioned by ingest date and hour, silver and three gold tables by
event date and hour, and the declared-grain session table by event date.
Reads go through the table root with typed partition predicates, so Spark
prunes folders instead of the caller building paths.  Writes replace exactly
the partitions a job owns:

* one hour or one day is replaced by overwriting its folder, which also clears
  it when the job produced no rows;
* a range of days is replaced with dynamic partition overwrite, after which any
  partition inside the range that received no rows is overwritten with an empty
  frame, so nothing stale survives.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from clicklake.session import fresh_folder

GOLD_TABLES = ("facts_events", "facts_purchases", "facts_user_sessions_hourly", "facts_user_sessions")
HOURLY = ("event_date", "event_hour")
DAILY = ("event_date",)
GOLD_PARTITIONS = {
    "facts_events": HOURLY,
    "facts_purchases": HOURLY,
    "facts_user_sessions_hourly": HOURLY,
    "facts_user_sessions": DAILY,
}


# Smallest partition adaptive execution may coalesce to while writing partitioned tables.  Many small
# partition folders (hours with little data) then spread over all cores instead of being written one
# after another by a single task; large tables are unaffected, as their partitions are far bigger.
WRITE_MIN_PARTITION_SIZE = "64k"


@contextlib.contextmanager
def spread_small_writes(spark: SparkSession):
    """Write small partition folders on all cores while this is open."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, WRITE_MIN_PARTITION_SIZE)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later steps then neither compute it again nor depend on what it was computed from.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + list(parts))


def partition_path(root: str, date, hour: int | None = None) -> str:
    """Folder of one date (and optionally one hour) under a table partitioned by event_date/event_hour."""
    parts = [f"event_date={dt.date.fromisoformat(str(date)).isoformat()}"]
    if hour is not None:
        parts.append(f"event_hour={int(hour)}")
    return _join(root, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_partitioned(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """A partitioned table root, or None when nothing has been written there yet."""
    if not path_exists(spark, root):
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def bronze_hour_scan(bronze: DataFrame, date, hour: int) -> DataFrame:
    """Every bronze row of ingest hour ``hour`` of ``date`` (hour 0 is valid); empty when there is none."""
    day = dt.date.fromisoformat(str(date))
    return bronze.where((F.col("event_date") == F.lit(day)) & (F.col("event_hour") == F.lit(int(hour))))


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A bronze table (a partitioned folder or one file) with the fixed bronze schema."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def append_bronze(events: DataFrame, bronze_root: str) -> None:
    """Batch-append stamped events to bronze by ingest date and hour.

    Use it only for a bronze root the streaming ingest does not write: the
    streaming file sink owns its folder through its commit log.
    """
    (events.select(*BRONZE_SCHEMA.fieldNames()).write.mode("append")
     .partitionBy("event_date", "event_hour").parquet(bronze_root))


def silver_scope(silver: DataFrame, date, hour: int | None = None) -> Column:
    """The predicate for event day ``date`` of silver, or for one hour of it.

    Dates and hours stored as text (``2026-09-01``, ``05``) are compared with text, so that
    the filter reaches the files.
    """
    day, types = dt.date.fromisoformat(str(date)), dict(silver.dtypes)
    scope = F.col("event_date") == F.lit(day.isoformat() if types["event_date"] == "string" else day)
    if hour is not None:
        text = [f"{int(hour):02d}", str(int(hour))]
        scope = scope & F.col("event_hour").isin(text if types["event_hour"] == "string" else [int(hour)])
    return scope


def silver_scan(silver: DataFrame, date, hour: int | None = None) -> DataFrame:
    """Silver rows of event day ``date``, or of one hour of it; ``hour=None`` means the whole day."""
    return silver.where(silver_scope(silver, date, hour))


def read_silver(spark: SparkSession, root: str) -> DataFrame | None:
    """The silver table written by the silver jobs, or None when it is empty."""
    return read_partitioned(spark, root, SILVER_SCHEMA)


def overwrite_folder(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace one partition folder with ``df`` (written without the columns the folder name encodes)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_hour(df: DataFrame, root: str, date, hour: int) -> None:
    """Replace partition (``date``, ``hour``) of a date/hour table; no rows leaves it empty."""
    body = df.drop("event_date", "event_hour")
    overwrite_folder(body, partition_path(root, date, hour))


def overwrite_day(df: DataFrame, root: str, date, hourly: bool = True) -> None:
    """Replace every partition of day ``date``; hours that got no rows disappear."""
    body = df.drop("event_date")
    if hourly:
        with spread_small_writes(df.sparkSession):
            overwrite_folder(body.hint("rebalance", "event_hour"), partition_path(root, date), ("event_hour",))
    else:
        overwrite_folder(body, partition_path(root, date))


def _existing_partitions(spark: SparkSession, root: str, scope: Column, schema: StructType,
                         partition_by: tuple[str, ...]) -> set[tuple[str, ...]]:
    """Partitions under ``root`` that ``scope`` selects and that hold rows, as text values.

    The scope predicate prunes folders before any file is opened, and only the
    partition columns are read, so the cost grows with the partitions in scope,
    not with the table.
    """
    table = read_partitioned(spark, root, schema)
    if table is None:
        return set()
    keys = table.where(scope).select(*[F.col(c).cast("string") for c in partition_by]).distinct().collect()
    return {tuple(str(v) for v in row) for row in keys}


def overwrite_range(df: DataFrame, root: str, partition_by: tuple[str, ...], scope: Column) -> None:
    """Replace every partition of the table at ``root`` selected by ``scope`` with the rows of ``df``.

    Partitions that receive rows are replaced by one dynamic-overwrite write.
    Partitions in scope that existed before but receive no rows are then
    overwritten with an empty frame, so they read as empty.  ``scope`` must be a
    predicate on the partition columns only.  ``df`` is persisted for the
    duration, so the partition list and the write share one computation.
    """
    spark = df.sparkSession
    if not path_exists(spark, root):
        # A new table: nothing to replace, so write it directly without dynamic-overwrite staging.
        with spread_small_writes(spark):
            (df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
             .parquet(root))
        return
    before = _existing_partitions(spark, root, scope, df.schema, partition_by)
    if not before:
        with spread_small_writes(spark):
            (df.hint("rebalance", *partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(root))
        return
    data = df.persist()
    try:
        keys = data.select(*[F.col(c).cast("string") for c in partition_by]).distinct().collect()
        fresh = {tuple(str(v) for v in row) for row in keys}
        with spread_small_writes(spark):
            (data.hint("rebalance", *partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(root))
        empty_schema = data.drop(*partition_by).schema
        for part in sorted(before - fresh):
            path = _join(root, *[f"{c}={v}" for c, v in zip(partition_by, part)])
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(path)
    finally:
        data.unpersist()


def register_gold_catalog(spark: SparkSession, gold_root: str, schemas: dict[str, StructType],
                          database: str = "analytics") -> list[str]:
    """Create ``database`` and one external Parquet table per gold folder, then discover partitions.

    Tables are created only if absent; partitions are recovered on every call so
    newly written hours become visible.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for table in GOLD_TABLES:
        schema = schemas[table]
        parts = GOLD_PARTITIONS[table]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = _join(gold_root, table)
        if spark.catalog.tableExists(f"{database}.{table}"):
            about = {row["col_name"]: row["data_type"] for row in
                     spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{table}").where("col_name in ('Location', 'Type')").collect()}
            if about.get("Location", "").rstrip("/") not in (location, f"file:{location}"):
                if about.get("Type") != "EXTERNAL":
                    raise ValueError(f"{database}.{table} holds its own data; move or drop it before registering {location}")
                # Registered over another folder: drop the catalog entry, which leaves the data of an external
                # table, and register it again here, so no partition of the old folder stays listed.
                spark.sql(f"DROP TABLE {database}.{table}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'"
        )
        spark.sql(f"ALTER TABLE {database}.{table} RECOVER PARTITIONS")
        names.append(f"{database}.{table}")
    return names
