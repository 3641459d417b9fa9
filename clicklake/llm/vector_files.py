"""Exact search for the largest inner products with vector-approximation files.

Every dimension of a slice of vectors is cut into cells of one byte at most, which are stored apart
from the vectors.  A scan of the cells bounds each inner product from both sides.  The kth largest
lower bound over all slices then rules out nearly all vectors, and only those that can still reach
it are read exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.storage import stored

_CELLS = "length int, slice long, ids array<long>, low array<long>, width array<long>, cells binary"
_BOUNDS = "query_id long, vec_id long, lower long, upper long"


def approximated(vectors: pd.DataFrame, bits: int) -> pd.DataFrame:
    """The cells of one slice of integer vectors in one row; the bytes are those of a table, a row per vector."""
    vectors = vectors.drop_duplicates("id")
    table = np.stack(vectors["vector"].to_list())
    low = table.min(0)
    width = (table.max(0) - low) // (1 << bits) + 1
    cells = ((table - low) // width).astype(np.uint8)
    return pd.DataFrame({"length": [table.shape[1]], "slice": [vectors["slice"].iloc[0]], "ids": [vectors["id"].to_numpy()],
                         "low": [low], "width": [width], "cells": [cells.tobytes()]})


def within_reach(query_ids: np.ndarray, queries: np.ndarray, part: pd.Series, k: int) -> pd.DataFrame:
    """Bounds of the inner products of queries with a slice, where they can be among the ``k`` largest of the slice."""
    ids, low, width = part["ids"], part["low"], part["width"]
    cells = np.frombuffer(part["cells"], np.uint8).reshape(len(ids), -1)
    least = ((queries * width).astype(np.float64) @ cells.T.astype(np.float64)).astype(np.int64) + (queries @ low)[:, None]
    slack = queries * (width - 1)
    lower = least + np.minimum(slack, 0).sum(1)[:, None]
    upper = least + np.maximum(slack, 0).sum(1)[:, None]
    own = query_ids[:, None] == ids[None, :]
    lower[own] = np.iinfo(np.int64).min
    count = min(k, len(ids))
    sure = np.partition(lower, len(ids) - count, axis=1)[:, len(ids) - count]
    query, row = np.nonzero((upper >= sure[:, None]) & ~own)
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "lower": lower[query, row], "upper": upper[query, row]})


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of integers floor(scale * component).

    Leaves out vectors that are null or empty, or that hold a null or non-finite component.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    return usable.select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_products(queries: DataFrame, vectors: DataFrame, k: int, bits: int = 8, slice_rows: int = 8192,
                 block_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query.

    Both tables have ``id`` and an integer ``vector``; equal rows of one id count once.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller id.  A
    query does not find the row of its own id, and vectors of another length are not compared.  A
    query that nothing is compared with has no rows.

    Queries are dealt into blocks, which meet the cells of one slice at a time; the vectors
    themselves move once, to meet the few pairs that are left.
    """
    slices, blocks = vectors.count() // slice_rows + 1, queries.count() // block_rows + 1
    length, part = F.size("vector").alias("length"), F.xxhash64("id")
    held = vectors.select("id", "vector", length, F.pmod(part, F.lit(slices)).alias("slice"))
    cells = stored(held.groupBy("length", "slice").applyInPandas(lambda rows: approximated(rows, bits), _CELLS), "cells")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block")
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")).alias("slice")
    asked = queries.select("id", "vector", length, F.pmod(part, F.lit(blocks)).alias("block"), every_slice)

    def scanned(block: pd.DataFrame, approximation: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "lower": [], "upper": []}, dtype=np.int64)]
        if len(block):
            ids, table = block["id"].to_numpy(), np.stack(block["vector"].to_list())
            found += [within_reach(ids, table, row, k) for _, row in approximation.iterrows()]
        return pd.concat(found)

    keys = ("length", "block", "slice")
    bounds = asked.groupBy(*keys).cogroup(cells.select("*", every_block).groupBy(*keys)).applyInPandas(scanned, _BOUNDS).distinct()
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    bounds = stored(bounds, "bounds")
    sure = bounds.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("lower")).alias("sure"))
    left = bounds.join(sure, "query_id").where("sure is null or upper >= sure").select("query_id", "vec_id")
    exact = vectors.groupBy(F.col("id").alias("vec_id")).agg(F.max("vector").alias("vector"))
    asked_once = queries.groupBy(F.col("id").alias("query_id")).agg(F.max("vector").alias("query"))
    product = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    scores = left.join(exact, "vec_id").join(asked_once, "query_id").select("query_id", "vec_id", product.alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
