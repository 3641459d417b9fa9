"""Releases of a set of tables: readers switch from one release to the next in all tables at once.

A release writes only the event dates it rebuilds, into folders of its own.  Its manifest lists,
for every table and event date, the release whose folder holds the rows, with their number and
total amount.  The manifest is written last, and Spark marks it complete when its last file is in
place; until then readers find the release before.  So dates that did not change are never copied,
a run that stops leaves the old release readable, and changes between releases need no data read.
A table without dates of its own has the single event date null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklake.sources.lake import spread_small_writes

# The name that Spark gives to the folder of rows whose partition column is null.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

MANIFEST_SCHEMA = "table_name string, event_date date, release int, row_count bigint, amount decimal(22,2)"


def latest(spark: SparkSession, root: str) -> int:
    """The number of the latest complete release; 0 if there is none."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/release=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((int(status.getPath().getParent().getName().split("=")[1]) for status in found), default=0)


def manifest(spark: SparkSession, root: str, release: int) -> DataFrame:
    """Where each table and event date of a release lies; empty for release 0."""
    if release == 0:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifests/release={release}")


def read(spark: SparkSession, root: str, table: str, schema: StructType, release: int | None = None) -> DataFrame:
    """A table as of a release, by default the latest.  The list of its folders has one entry per event date."""
    held = manifest(spark, root, latest(spark, root) if release is None else release).where(F.col("table_name") == table)
    folders = [f"{root}/{table}/release={row.release}/event_date={row.event_date or NO_DATE}" for row in held.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders).select(*schema.names)


def write(rows: DataFrame, root: str, table: str, release: int) -> DataFrame:
    """Write a table's rebuilt event dates for a release that is not complete yet, and return them."""
    folder = f"{root}/{table}/release={release}"
    with spread_small_writes(rows.sparkSession):
        rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def switch(spark: SparkSession, root: str, release: int, written: dict[str, tuple[DataFrame, str | None]],
           replaced: Column | None = None) -> None:
    """Make a release the latest.  ``written`` has the rows of each table and the name of their amount, if they have one.

    ``replaced`` is a condition on ``table_name`` and ``event_date``.  What it selects comes from this release alone,
    all else from the one before; without a condition everything comes from this release.
    """
    entries = manifest(spark, root, release - 1).where(~F.coalesce(F.lit(True) if replaced is None else replaced, F.lit(False)))
    for table, (rows, amount) in written.items():
        entries = entries.unionAll(rows.groupBy(F.col("event_date").cast("date").alias("event_date")).agg(
            F.count("*").alias("row_count"), F.sum(amount or F.lit(None)).cast("decimal(22,2)").alias("amount")).select(
            F.lit(table), "event_date", F.lit(release), "row_count", "amount"))
    entries.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifests/release={release}")


def changes(spark: SparkSession, root: str, release: int) -> DataFrame:
    """Per table and event date: rows and total amount in the release before and in ``release``."""
    both = manifest(spark, root, release - 1).unionAll(manifest(spark, root, release).withColumn("release", F.lit(release + 1)))
    after = F.col("release") > release

    def side(new: bool, suffix: str) -> list[Column]:
        own = after if new else ~after
        return [F.coalesce(F.sum(F.when(own, F.col("row_count"))), F.lit(0)).cast("bigint").alias(f"rows_{suffix}"),
                F.max(F.when(own, F.col("amount"))).alias(f"amount_{suffix}")]

    (rows_before, amount_before), (rows_after, amount_after) = side(False, "before"), side(True, "after")
    return both.groupBy("table_name", "event_date").agg(rows_before, rows_after, amount_before, amount_after)
