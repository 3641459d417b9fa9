"""Taking events into silver once, however late they are and whichever run brings them.

Next to silver lies an index of first deliveries: the id, event date and event hour of every
event, a few bytes for each.  A run compares the ids of its own events with the index instead of
reading silver, so the work on old data is one column of small values, of which Spark's runtime
filters drop most rows before the shuffle.

A run is an ingest day or a micro-batch of a stream.  It writes folders of its own only
(``taken_in=<run>``), within them by event date and hour, so rows of other runs are never
rewritten.  The index entry of a run is written last and marks it complete: a run that was
stopped is repeated whole by running it again, and a complete run finds nothing to add.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clicklake.operators import cleaning
from clicklake.plans.jobs import build_gold
from clicklake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from clicklake.session import configure
from clicklake.sources import lake

RUN = StructField("taken_in", StringType())
INDEX_SCHEMA = StructType([SILVER_SCHEMA["event_id"], SILVER_SCHEMA["event_date"], SILVER_SCHEMA["event_hour"], RUN])


def rows_of_runs(spark: SparkSession, lake_root: str, table: str, schema: StructType) -> DataFrame:
    """A table written run by run, with the run of each row in ``taken_in``; empty before the first run."""
    whole = schema if RUN.name in schema.names else StructType([*schema.fields, RUN])
    found = lake.read_partitioned(spark, f"{lake_root}/{table}", whole)
    return spark.createDataFrame([], whole) if found is None else found


def write_run(rows: DataFrame, lake_root: str, table: str, run: str, *partition_by: str) -> DataFrame:
    """Write what a run adds to a table, in place of what an earlier attempt of the same run wrote, and return it."""
    folder = f"{lake_root}/{table}/{RUN.name}={run}"
    (rows.hint("rebalance", *partition_by) if partition_by else rows).write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def silver_of(spark: SparkSession, lake_root: str) -> DataFrame:
    """Silver as the runs keep it: each valid event once."""
    return rows_of_runs(spark, lake_root, "silver", SILVER_SCHEMA)


def take_in(spark: SparkSession, valid: DataFrame, lake_root: str, run: str, *order: str) -> DataFrame:
    """Add the events of ``valid`` rows that silver lacks, and return the added silver rows.

    Of several deliveries in one run the first by the columns in ``order`` counts.  Runs must follow
    the order of delivery, so that the first delivery of an event is the one kept.  Call ``complete``
    once everything that depends on the added rows is written.
    """
    index = rows_of_runs(spark, lake_root, "first_deliveries", INDEX_SCHEMA)
    rows = cleaning.to_silver_rows(cleaning.earliest_delivery(valid, "event_id", *order))
    known = index.join(valid.select("event_id").distinct(), "event_id", "left_semi").select(
        "event_id", (F.col(RUN.name) == run).alias("mine"))
    dealt = lake.stored(rows.join(known, "event_id", "left"), "deliveries").where("mine is null or mine")
    added = dealt.where("mine is null").select(*SILVER_COLUMNS)
    if not added.isEmpty():
        write_run(dealt.select(*SILVER_COLUMNS), lake_root, "silver", run, *lake.HOURLY)
    return added


def complete(spark: SparkSession, lake_root: str, run: str) -> None:
    """Enter what a run added to silver into the index."""
    rows = silver_of(spark, lake_root).where(F.col(RUN.name) == run).select("event_id", "event_date", "event_hour")
    write_run(rows, lake_root, "first_deliveries", run)


def refresh(spark: SparkSession, bronze: DataFrame, users: DataFrame, products: DataFrame, lake_root: str, date) -> DataFrame:
    """Take in ingest day ``date`` and rebuild all gold facts of the event dates that gained rows.

    Into a new lake all earlier ingest days are taken in first, as one run without gold.
    Silver holds each event once, so gold of a date is built from that date's silver alone.
    Returns the added silver rows; none if the day was taken in before.
    """
    configure(spark)
    day = dt.date.fromisoformat(str(date))

    def taken(days) -> DataFrame:
        return cleaning.valid_events(bronze.where(days))

    order = ("ingest_time", "event_time_ts")
    if not lake.path_exists(spark, f"{lake_root}/first_deliveries"):
        before = f"before-{day.isoformat()}"
        if not take_in(spark, taken(F.col("event_date") < F.lit(day)), lake_root, before, *order).isEmpty():
            complete(spark, lake_root, before)
    added = take_in(spark, taken(F.col("event_date") == F.lit(day)), lake_root, day.isoformat(), *order)
    dates = [row[0] for row in added.select("event_date").distinct().collect()]
    if dates:
        touched = F.col("event_date").isin(dates)
        build_gold(spark, silver_of(spark, lake_root).where(touched), users, products, f"{lake_root}/gold", touched)
        complete(spark, lake_root, day.isoformat())
    return added
