"""Insert-only loading of seeded dimension rows into a Parquet dimension table.

The table is created from the current dimension, with declared column types, when its folder
does not exist.
Loading appends only rows whose key is absent (the first by ``seed_seq`` for a
key repeated in the batch) and never rewrites existing files, so existing rows
keep their values and a repeated load adds nothing.  A null in any column fails the
load, as every column of a dimension is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklake.operators.dimensions import insert_if_absent
from clicklake.sources.lake import path_exists


def _declared(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows in their declared types; a null, or a value that does not fit its type, raises an error."""
    def refused(column: str, why: Column) -> Column:
        return F.raise_error(F.concat(F.lit(f"column {column} of a dimension "), why))

    return rows.select(*[
        F.coalesce(F.col(f.name).try_cast(f.dataType), refused(f.name, F.when(F.col(f.name).isNull(), "must not be null").otherwise(
            f"must hold a {f.dataType.simpleString()}")).cast(f.dataType)).alias(f.name)
        for f in schema])


def seed_table(spark: SparkSession, current: DataFrame, incoming: DataFrame, table_root: str, key: str,
               schema: StructType, order: str = "seed_seq", batch_size: int = 1000) -> DataFrame:
    """Insert the absent keys of ``incoming`` into the table at ``table_root`` and return the whole table.

    New rows are written in batches of at most ``batch_size``, each a file of its own.
    """
    if not path_exists(spark, table_root):
        _declared(current, schema).write.parquet(table_root)
    elif not path_exists(spark, f"{table_root}/_SUCCESS"):
        raise ValueError(f"{table_root} has no success marker: its last load was cut short; remove it or restore it")
    existing = spark.read.schema(schema).parquet(table_root)
    new_rows = insert_if_absent(existing, incoming, key, order)
    _declared(new_rows, schema).write.mode("append").option("maxRecordsPerFile", batch_size).parquet(table_root)
    return spark.read.schema(schema).parquet(table_root)
