"""Merging of the many small files that continuous ingest leaves in each hour of bronze.

Merged hours lie beside the ingest folder, which is never written: a running ingest goes on, and
what it adds to an hour later is merged by the next run.  Each run ends with a list of the files
that it replaced, which Spark marks complete when it is in place.  Readers leave out what complete
lists name, so they find an hour's old files or its new ones, and a run that stopped changes
nothing.  Replaced files stay until you remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from clicklake.sources import lake, releases

TARGET_BYTES = 128 * 1024 * 1024


def live_files(spark: SparkSession, bronze_root: str, merged_root: str) -> DataFrame:
    """The files that hold bronze now: path, length, hour folder, and whether a merge wrote them."""
    def listed(folder: str, merged: bool) -> DataFrame:
        # Without the column of contents, no file is opened.
        return spark.read.format("binaryFile").load(folder).select(
            "path", "length", F.regexp_extract("path", "event_date=[^/]+/event_hour=[^/]+", 0).alias("hour"), F.lit(merged).alias("merged"))

    files, runs = listed(bronze_root, False), range(1, releases.latest(spark, merged_root) + 1)
    if not runs:
        return files
    for run in runs:
        files = files.unionAll(listed(f"{merged_root}/hours/release={run}", True))
    replaced = spark.read.schema("path string").parquet(*[f"{merged_root}/manifests/release={run}" for run in runs])
    return files.join(replaced, "path", "left_anti")


def _rows(spark: SparkSession, files: DataFrame, bronze_root: str, merged_root: str) -> DataFrame:
    """The bronze rows of some files, each with the path of its file.  Spark's own file index is as long as this list."""
    found = files.select("path", "merged").collect()
    rows = spark.createDataFrame([], BRONZE_SCHEMA).withColumn("file", F.lit(""))
    for merged, base in ((False, bronze_root), (True, f"{merged_root}/hours")):
        paths = [row.path for row in found if row.merged == merged]
        if paths:
            rows = rows.unionAll(spark.read.schema(BRONZE_SCHEMA).option("basePath", base).parquet(*paths).select(
                *BRONZE_COLUMNS, F.col("_metadata.file_path").alias("file")))
    return rows


def read(spark: SparkSession, bronze_root: str, merged_root: str) -> DataFrame:
    """Bronze with its merged hours."""
    return _rows(spark, live_files(spark, bronze_root, merged_root), bronze_root, merged_root).select(*BRONZE_COLUMNS)


def merge_hours(spark: SparkSession, bronze_root: str, merged_root: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of every hour that has more of them than its size needs; return the number of runs it took.

    Merged files can turn out smaller than the sum of their parts.  Hours that then need still fewer files are merged
    once more, so that a second call finds nothing to do.
    """
    runs = 0
    while True:
        files = live_files(spark, bronze_root, merged_root)
        hours = files.groupBy("hour").agg(F.count("*").alias("held"), F.ceil(F.greatest(F.sum("length"), F.lit(1)) / target_bytes).alias("needed"))
        # Stored, because ingest may add files while the run goes on: it replaces exactly those that it read.
        chosen = lake.stored(files.join(hours.where("held > needed"), "hour"), "files_to_merge")
        plan = chosen.select("hour", "needed").distinct()
        total = plan.agg(F.sum("needed")).first()[0]
        if total is None:
            return runs
        release = releases.latest(spark, merged_root) + 1
        rows = _rows(spark, chosen, bronze_root, merged_root).withColumn(
            "hour", F.regexp_extract("file", "event_date=[^/]+/event_hour=[^/]+", 0))
        # All rows of a file go to one of the hour's new files, so an hour gets no more of them than planned.
        large = chosen.agg(F.sum("length")).first()[0] // target_bytes
        tasks = max(int(large), int(spark.conf.get("spark.sql.shuffle.partitions")))
        (rows.join(plan, "hour").repartition(tasks, "hour", F.pmod(F.xxhash64("file"), "needed")).select(*BRONZE_COLUMNS)
         .write.mode("overwrite").partitionBy("event_date", "event_hour").parquet(f"{merged_root}/hours/release={release}"))
        chosen.select("path").write.mode("overwrite").parquet(f"{merged_root}/manifests/release={release}")
        runs += 1
