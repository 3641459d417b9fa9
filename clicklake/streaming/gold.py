"""Queue messages through bronze, silver and gold as one stream.

Every micro-batch appends its messages to bronze, adds the events that silver lacks, and brings
gold up to date for them: event and purchase facts are added, and the sessions that gained events
are computed anew.  Nothing that earlier batches wrote is read as a whole or rewritten.  Each batch
writes folders named after it and enters its events into the index last, so a batch that the
checkpoint repeats after a stop replaces what it left unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicklake.operators import cleaning, facts
from clicklake.plans import late_events
from clicklake.session import configure
from clicklake.streaming.ingest import bronze_rows


def current_sessions(spark: SparkSession, lake_root: str, schema: StructType) -> DataFrame:
    """Session facts as of the last batch: of each session's rows the latest one."""
    latest = Window.partitionBy(*facts.SESSION_KEYS).orderBy(F.col("taken_in").desc())
    rows = late_events.rows_of_runs(spark, lake_root, "gold/facts_user_sessions", schema)
    return rows.withColumn("_age", F.row_number().over(latest)).where("_age = 1").select(*schema.names)


def bring_up_to_date(batch: DataFrame, batch_id: int, users: DataFrame, products: DataFrame, lake_root: str) -> None:
    """Write one micro-batch of decoded messages to all three layers."""
    spark, run = configure(batch.sparkSession), f"{batch_id:012d}"
    bronze = late_events.write_run(batch, lake_root, "bronze", run, "event_date", "event_hour")
    added = late_events.take_in(spark, cleaning.valid_events(bronze), lake_root, run, "msg_seq")
    dates = [row[0] for row in added.select("event_date").distinct().collect()]
    if not dates:
        return
    events = late_events.write_run(facts.facts_events(added, users, products), lake_root, "gold/facts_events", run, "event_date")
    late_events.write_run(facts.facts_purchases(events), lake_root, "gold/facts_purchases", run, "event_date")
    touched = events.select(*[F.col(c).alias(f"_{c}") for c in facts.SESSION_KEYS]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in facts.SESSION_KEYS]
    known = late_events.rows_of_runs(spark, lake_root, "gold/facts_events", events.schema).where(F.col("event_date").isin(dates))
    late_events.write_run(facts.sessions(known.join(touched, same, "left_semi")), lake_root, "gold/facts_user_sessions", run, "event_date")
    late_events.complete(spark, lake_root, run)


def start_messages_to_gold(messages: DataFrame, users: DataFrame, products: DataFrame, lake_root: str, checkpoint: str,
                           trigger_seconds: float = 60.0, available_now: bool = False) -> StreamingQuery:
    """Keep all layers under ``lake_root`` up to date with a stream of messages read in ``msg_seq`` order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        bring_up_to_date(batch, batch_id, users, products, lake_root)

    writer = bronze_rows(messages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
