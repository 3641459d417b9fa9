"""Global shuffling into shards of equal row counts, by a two-pass external shuffle.

The first pass scatters rows over buckets that fit in memory, by a seeded hash of their
key.  The second shuffles each bucket with Spark's Fisher-Yates ``shuffle``, deals the rows
out in turn and writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shuffled_shards(rows: DataFrame, key: str, text: str, shards: int, seed: int = 17,
                    bucket_bytes: int = 16 << 20) -> DataFrame:
    """Every row with all its columns, plus its ``shard`` (from 0) and ``slot`` (its place there, from 0).

    Shard sizes differ by one row at most and slots have no gaps.  ``text`` is the column
    that decides how many rows fit in a bucket; it may be null.  Rows that share a key stay
    apart rows but fall in one bucket.  All columns must be of types that can be sorted,
    since each bucket is put in a fixed order before it is shuffled.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).alias("bucket")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(bucket).count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    held = rows.select(bucket, F.struct(F.col(key).alias("key"), F.struct("*").alias("row")).alias("held"))
    mixed = held.groupBy("bucket").agg(F.array_sort(F.collect_list("held")).alias("held")).join(offsets, "bucket")
    dealt = mixed.select("offset", F.posexplode(F.shuffle("held", seed)).alias("place", "held"))
    position = F.col("offset") + F.col("place")
    return dealt.select("held.row.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
                        F.floor(position / shards).alias("slot"))


def write_shards(dealt: DataFrame, folder: str) -> DataFrame:
    """Write shuffled rows to a new folder, a subfolder per shard, and return them as stored.

    Each file holds the rows of one or a few buckets in the order of their slots.
    """
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return dealt.sparkSession.read.schema(dealt.schema).parquet(folder)
