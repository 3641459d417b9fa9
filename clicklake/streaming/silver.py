"""Streaming silver: validation with repeat suppression, and live hourly counts.

``first_deliveries`` keeps, per ``event_id``, the first valid copy by ingest
time and drops later copies that arrive within the horizon (24 hours) of the
kept one; a copy arriving after the horizon starts a new kept copy.  Ids are
dealt into buckets by hash, and the state of a bucket holds the ids kept within
the horizon.  So a micro-batch costs one Python call per bucket rather than one
per id.  Rows are packed into one JSON text for the stateful step, so every type
crosses the Python boundary unchanged.

``hourly_event_counts`` counts these first deliveries per UTC event hour and
kind.  An event counts only when it reaches ingest at most three hours after it
happened.  The watermark (three hours) follows the earlier of event and ingest
time, so an event dated in the future closes no hour early; it is emitted as its
own part of its hour, and ``read_hourly_counts`` adds the parts up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clicklake.functions.eventtime import parse_event_time
from clicklake.operators.cleaning import valid_events, with_event_partitions
from clicklake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

HORIZON_HOURS = 24
_PACKED = StructType([StructField("event_id", StringType()), StructField("ingest_time", TimestampType()),
                      StructField("payload", StringType()), StructField("ingest_us", LongType())])
_STATE = StructType([StructField("kept", StringType())])
_COUNTS = "hour_start timestamp, event_type string, events bigint"


def _keep_first_copies(horizon_us: int):
    def keep(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True)
        ids, times = rows["event_id"].tolist(), rows["ingest_us"].tolist()
        kept = json.loads(state.get[0]) if state.exists else {}
        chosen = []
        for i in np.argsort(times, kind="stable").tolist():
            last = kept.get(ids[i])
            if last is None or times[i] > last + horizon_us:
                kept[ids[i]] = times[i]
                chosen.append(i)
        watermark_ms = state.getCurrentWatermarkMs()
        newest = max(kept.values())
        kept = {event_id: t for event_id, t in kept.items() if t == newest or t + horizon_us >= watermark_ms * 1000}
        state.update((json.dumps(kept),))
        state.setTimeoutTimestamp(max((newest + horizon_us) // 1000, watermark_ms) + 1)
        if chosen:
            yield rows.iloc[chosen][_PACKED.names]
    return keep


def first_deliveries(bronze: DataFrame, horizon_hours: int = HORIZON_HOURS, watermark: str = "1 hour",
                     buckets: int = 64) -> DataFrame:
    """Valid bronze rows with repeated deliveries of an event within ``horizon_hours`` removed.

    ``bronze`` must be a streaming DataFrame read in ingest-time order; a bucket's
    rows within a micro-batch are bounded by the batch size.  Choose ``buckets`` so
    that each holds some ten thousand ids a day; a checkpoint is tied to its number.
    Output: the 22 fields, ``ingest_time``, ``event_time_ts`` and the UTC
    ``event_date``/``event_hour``.
    """
    valid = valid_events(bronze)
    packed = valid.select(
        "event_id", "ingest_time",
        F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"}).alias("payload"),
        F.unix_micros("ingest_time").alias("ingest_us"),
        F.pmod(F.xxhash64("event_id"), F.lit(int(buckets))).alias("bucket"),
    ).withWatermark("ingest_time", watermark)
    kept = packed.groupBy("bucket").applyInPandasWithState(
        _keep_first_copies(int(horizon_hours) * 3600 * 1_000_000), _PACKED, _STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    fields = F.from_json("payload", EVENT_SCHEMA)
    rows = kept.select(fields.alias("e"), F.timestamp_micros("ingest_us").alias("ingest_time"))
    # ingest_time is rebuilt from exact microseconds rather than taken from the pandas round trip.
    rows = rows.select(*[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS], "ingest_time")
    return with_event_partitions(rows.withColumn("event_time_ts", parse_event_time("event_time")))


def hourly_event_counts(silver: DataFrame, lateness_hours: int = 3) -> DataFrame:
    """Per UTC event hour and kind, the events that reached ingest within ``lateness_hours``.

    ``silver`` holds first deliveries, read as a stream in ingest-time order.  In append
    mode each hour is emitted once the watermark passes it.  Events ingested before they
    claim to have happened form rows of their own, one per hour in which they arrived.
    """
    lateness = F.make_dt_interval(F.lit(0), F.lit(int(lateness_hours)))
    on_time = silver.where(F.col("ingest_time") - F.col("event_time_ts") <= lateness).select(
        "event_type", F.date_trunc("hour", "event_time_ts").alias("hour_start"),
        F.least("event_time_ts", "ingest_time").alias("seen"))
    counts = on_time.withWatermark("seen", f"{int(lateness_hours)} hours").groupBy(
        F.window("seen", "1 hour"), "hour_start", "event_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("hour_start", "event_type", "events")


def read_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts written so far, one row per event hour and kind."""
    parts = spark.read.schema(_COUNTS).parquet(out_root)
    return parts.groupBy("hour_start", "event_type").agg(F.sum("events").alias("events"))


def start_silver_dedup(bronze_stream: DataFrame, silver_root: str, checkpoint: str,
                       trigger_seconds: float = 1.0, available_now: bool = False,
                       partition_by: tuple[str, ...] = ("event_date", "event_hour")):
    """Run ``first_deliveries`` continuously, appending to silver by event date and hour.

    An empty ``partition_by`` writes a few files per micro-batch, for streams that read them on.
    """
    writer = (first_deliveries(bronze_stream).writeStream.format("parquet").outputMode("append")
              .option("path", silver_root).option("checkpointLocation", checkpoint)
              .partitionBy(*partition_by))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_hourly_counts(silver_stream: DataFrame, out_root: str, checkpoint: str, trigger_seconds: float = 1.0,
                        available_now: bool = False):
    """Run ``hourly_event_counts`` continuously, appending each closed hour to ``out_root``."""
    writer = (hourly_event_counts(silver_stream).writeStream.format("parquet").outputMode("append")
              .option("path", out_root).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()
