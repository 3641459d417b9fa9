"""Batch jobs that move data between the lake layers.

Each job is one Spark application step with explicit dates and paths, safe to
rerun: it replaces exactly the partitions it owns and leaves every other
partition untouched.  Gold jobs write ``facts_events`` first and derive the
purchase and session facts from the written table, which cuts the lineage
(deduplication and joins run once) and lets a lost executor recompute from
files rather than from the whole plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import cleaning, facts
from clicklake.session import configure
from clicklake.sources import lake
from clicklake.schemas import SILVER_COLUMNS


def _day(date) -> dt.date:
    return dt.date.fromisoformat(str(date))


def silver_hour_job(spark: SparkSession, bronze: DataFrame, silver_root: str, date, hour: int,
                    policy: str = "reassign", max_lateness: int = 3) -> DataFrame:
    """Clean event hour ``hour`` of ``date`` from bronze into silver and return the written rows.

    Reads only the ingest hours the late-event ``policy`` allows (one hour before
    to ``max_lateness`` after under ``reassign``, the same hour under ``drop``),
    validates, keeps events of that hour, deduplicates by ``event_id`` and
    overwrites just that silver partition; an hour left with no rows is cleared.
    """
    configure(spark)
    hours = cleaning.ingest_hours_to_read(date, hour, policy, max_lateness)
    scanned = bronze.where(cleaning.ingest_partition_filter(hours))
    kept = cleaning.keep_event_hour(cleaning.valid_events(scanned), date, hour, policy, max_lateness)
    rows = cleaning.to_silver_rows(cleaning.earliest_delivery(kept))
    lake.overwrite_hour(rows, silver_root, date, hour)
    return lake.silver_scan(lake.read_silver(spark, silver_root), date, hour).select(*SILVER_COLUMNS)


def quarantine_job(spark: SparkSession, bronze: DataFrame, quarantine_root: str, scope: Column | None = None) -> DataFrame:
    """Write bronze rows that fail validation, with their reason, to a table by ingest date and hour.

    ``scope`` selects the ingest partitions to (re)process; None means all of
    them.  Returns the quarantine table restricted to the same scope.
    """
    configure(spark)
    source = bronze if scope is None else bronze.where(scope)
    bad = cleaning.quarantine(source)
    lake.overwrite_range(bad, quarantine_root, lake.HOURLY, F.lit(True) if scope is None else scope)
    written = lake.read_partitioned(spark, quarantine_root, bad.schema)
    if written is None:
        return spark.createDataFrame([], bad.schema)
    return written if scope is None else written.where(scope)


def _gold_frames(events_facts: DataFrame) -> dict[str, DataFrame]:
    return {
        "facts_purchases": facts.facts_purchases(events_facts),
        "facts_user_sessions_hourly": facts.sessions_hourly(events_facts),
        "facts_user_sessions": facts.sessions(events_facts),
    }


def _read_gold(spark: SparkSession, gold_root: str, table: str, schema) -> DataFrame:
    """A written gold table with the columns in their declared order."""
    return lake.read_partitioned(spark, f"{gold_root.rstrip('/')}/{table}", schema).select(*schema.names)


def _first_delivered_here(silver: DataFrame, date, hour: int | None = None) -> DataFrame:
    """Silver rows of a day or hour, without events that another day or hour received earlier.

    An event id that was delivered under two event times belongs where its earliest delivery
    is, as when gold is built from all of silver.  Elsewhere only ids and times are read.
    """
    silver = cleaning.ensure_timestamps(silver)
    scope = lake.silver_scope(silver, date, hour)
    rows = silver.where(scope)
    elsewhere = silver.where(~scope).select("event_id", "ingest_time").join(
        rows.select("event_id").distinct(), "event_id", "left_semi")
    earlier = elsewhere.groupBy("event_id").agg(F.min("ingest_time").alias("_elsewhere"))
    here = F.col("_elsewhere").isNull() | (F.col("ingest_time") <= F.col("_elsewhere"))
    return rows.join(earlier, "event_id", "left").where(here).select(silver.columns)


def gold_day_job(spark: SparkSession, silver: DataFrame, users: DataFrame, products: DataFrame, gold_root: str,
                 date) -> DataFrame:
    """Build gold for event day ``date``: event, purchase and both session facts; returns that day's event facts."""
    configure(spark)
    day = _day(date)
    day_events = facts.facts_events(_first_delivered_here(silver, day), users, products)
    schema = day_events.schema
    lake.overwrite_day(day_events, f"{gold_root}/facts_events", day, hourly=True)
    written = _read_gold(spark, gold_root, "facts_events", schema).where(F.col("event_date") == F.lit(day))
    for table, frame in _gold_frames(written).items():
        hourly = lake.GOLD_PARTITIONS[table] == lake.HOURLY
        lake.overwrite_day(frame, f"{gold_root}/{table}", day, hourly=hourly)
    return _read_gold(spark, gold_root, "facts_events", schema).where(F.col("event_date") == F.lit(day))


def gold_hour_job(spark: SparkSession, silver: DataFrame, users: DataFrame, products: DataFrame, gold_root: str,
                  date, hour: int) -> DataFrame:
    """Refresh event hour (``date``, ``hour``) of the three hourly gold tables; returns its event facts.

    The declared-grain session table needs the whole day and is not written.
    """
    configure(spark)
    day = _day(date)
    hour_events = facts.facts_events(_first_delivered_here(silver, day, hour), users, products)
    schema = hour_events.schema
    lake.overwrite_hour(hour_events, f"{gold_root}/facts_events", day, hour)
    here = (F.col("event_date") == F.lit(day)) & (F.col("event_hour") == F.lit(int(hour)))
    written = _read_gold(spark, gold_root, "facts_events", schema).where(here)
    frames = _gold_frames(written)
    for table in ("facts_purchases", "facts_user_sessions_hourly"):
        lake.overwrite_hour(frames[table], f"{gold_root}/{table}", day, hour)
    return _read_gold(spark, gold_root, "facts_events", schema).where(here)


def build_gold(spark: SparkSession, silver: DataFrame, users: DataFrame, products: DataFrame, gold_root: str,
               scope: Column) -> dict[str, DataFrame]:
    """Rebuild all four gold tables for the event dates ``scope`` selects (a predicate on ``event_date``).

    Silver rows must already be restricted to that scope.  Returns each written
    table restricted to the scope.
    """
    configure(spark)
    events_facts = facts.facts_events(silver, users, products)
    schema = events_facts.schema
    lake.overwrite_range(events_facts, f"{gold_root}/facts_events", lake.HOURLY, scope)
    written = _read_gold(spark, gold_root, "facts_events", schema).where(scope)
    out = {"facts_events": written}
    for table, frame in _gold_frames(written).items():
        lake.overwrite_range(frame, f"{gold_root}/{table}", lake.GOLD_PARTITIONS[table], scope)
        out[table] = _read_gold(spark, gold_root, table, frame.schema).where(scope)
    return out


def day_backfill(spark: SparkSession, bronze: DataFrame, users: DataFrame, products: DataFrame, silver_root: str,
                 gold_root: str, start, end) -> DataFrame:
    """Rebuild silver (all 24 hours of each day) and gold for event days ``start`` to ``end`` inclusive.

    One bronze scan, one deduplication and one dynamic overwrite per table, with
    no loop over hours.  Any failure raises, failing the whole run; a rerun
    repeats it from scratch.  Returns the rebuilt silver rows.
    """
    configure(spark)
    first, last = _day(start), _day(end)
    if last < first:
        raise ValueError("end date precedes start date")
    in_range = F.col("event_date").between(F.lit(first), F.lit(last))
    valid = cleaning.valid_events(bronze)
    dated = cleaning.with_event_partitions(valid).where(in_range)
    rows = cleaning.to_silver_rows(cleaning.earliest_delivery(dated))
    lake.overwrite_range(rows, silver_root, lake.HOURLY, in_range)
    rebuilt = lake.read_silver(spark, silver_root).where(in_range)
    build_gold(spark, rebuilt, users, products, gold_root, in_range)
    return lake.read_silver(spark, silver_root).where(in_range).select(*SILVER_COLUMNS)
