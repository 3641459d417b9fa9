"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked id: ``(id, component)``, named by its smallest member.

    Takes links ``(a, b)`` in any direction; repeated links and links to oneself do no harm.
    Each pass first ties the larger neighbours of every id to its smallest neighbour, then
    does the same with the smaller ones, until only stars around the smallest members are
    left.  The number of passes grows with the logarithm of a component's size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "links")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A checksum of the links that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
