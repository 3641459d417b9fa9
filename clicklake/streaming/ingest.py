"""Bronze ingest as a Structured Streaming query.

Messages (``msg_seq``, ``delivered_at``, ``body``) from any streaming source are
decoded with the fixed 22-field schema, stamped with their delivery time as
``ingest_time`` and appended to bronze, partitioned by ingest date and hour,
through the file sink.  The sink commits each micro-batch's files and the
checkpoint's offsets together, so a stop or crash at any point neither loses
nor repeats a message on restart.  Micro-batches are size-capped by the
source (``maxFilesPerTrigger`` for a landing folder, ``maxOffsetsPerTrigger``
for a queue) and fired on a processing-time trigger, or drained once with
``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklake.schemas import MESSAGE_SCHEMA
from clicklake.session import configure
from clicklake.sources.json_codec import decode


def message_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Queue messages landed as Parquet files in ``landing``, read as a stream in arrival order."""
    configure(spark)
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .parquet(landing))


def bronze_rows(messages: DataFrame) -> DataFrame:
    """Decoded, stamped bronze rows: ``msg_seq``, the 22 fields, ``corrupt_record`` and ingest date and hour."""
    decoded = decode(messages, "body", keep=("msg_seq", "delivered_at"))
    ingest = F.col("delivered_at")
    return decoded.select(
        "msg_seq", *[c for c in decoded.columns if c not in ("msg_seq", "delivered_at")],
        ingest.alias("ingest_time"), F.to_date(ingest).alias("event_date"), F.hour(ingest).alias("event_hour"),
    )


def start_bronze_ingest(messages: DataFrame, bronze_root: str, checkpoint: str, trigger_seconds: float = 1.0,
                        available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the ingest query: decode, stamp and append to bronze by ingest date and hour.

    ``available_now=True`` processes everything waiting when the query starts and
    then stops by itself; it shares the checkpoint of the continuous query, so
    messages already ingested are not written again.
    """
    writer = (bronze_rows(messages).writeStream.format("parquet").outputMode("append")
              .option("path", bronze_root).option("checkpointLocation", checkpoint)
              .partitionBy("event_date", "event_hour"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def drain_backlog(messages: DataFrame, bronze_root: str, checkpoint: str) -> None:
    """Ingest every waiting message, append it to bronze, update the checkpoint and stop."""
    query = start_bronze_ingest(messages, bronze_root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
