"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklake.session import fresh_folder


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs one read and later steps do not
    compute the table again.
    """
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
