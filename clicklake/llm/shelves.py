"""Finding keys that several documents share, on memory-sized groups of documents.

Documents are dealt by a hash of their id into shelves of a few MB of text, and keys by
their own value into buckets of a similar size.  A shelf sends each different key to its
bucket once, so a key that a third of all documents hold arrives once per shelf, not once
per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import slices

#: Finds the keys of several texts: the keys, and the index of the text that holds each.
KeyFinder = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]


def shelved(documents: DataFrame, shelf_bytes: int) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` (bytes; null counts as empty) and ``shelf``, and the number of shelves."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(total // shelf_bytes) + 1
    return documents.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("shelf")), count


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the keys of each bucket."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(starts)):
        yield int(i), order[starts[i]:starts[i + 1]]


def contained(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted table; most misses are settled by a small bitmap."""
    if not len(table) or not len(keys):
        return np.zeros(len(keys), bool)
    bits = np.uint64(max(16, min(24, int(len(table)).bit_length() + 4)))
    low = np.uint64((1 << int(bits)) - 1)
    seen = np.zeros(1 << int(bits), bool)
    seen[table & low] = True
    found = seen[keys & low]
    at = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(table, keys[at]), len(table) - 1)
    found[at] = table[place] == keys[at]
    return found


def folded(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Each key's bucket and its upper 32 bits, which is all that is sent of it."""
    return ((keys % np.uint64(buckets)) << np.uint64(32)) | (keys >> np.uint64(32))


def shared_keys(shelves: DataFrame, count: int, find: KeyFinder) -> DataFrame:
    """Per shelf, those of its keys that more than one document holds: ``shelf`` and ``keys``, ``folded`` over ``count``.

    Very rarely, two different keys are alike when folded; a key is then taken for a shared
    one, and the comparison of what it stands for settles the matter.
    """

    def gathered(shelf: pd.DataFrame) -> pd.DataFrame:
        texts = shelf["text"].tolist()
        keys, owners = [], []
        for a, b in slices(texts, 1 << 20):
            found, text = find(texts[a:b])
            order = np.argsort(found, kind="stable")
            found, text = found[order], text[order] + a
            new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])] if len(found) else np.zeros(0, bool)
            keys.append(found[new])
            owners.append(text[new])
        merged, holders = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(merged, kind="stable")
        merged, holders = merged[order], holders[order]
        first = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]]) if len(merged) else np.zeros(0, np.int64)
        several = np.maximum.reduceat(holders, first) != np.minimum.reduceat(holders, first) if len(first) else first > 0
        merged, rows = merged[first], []
        for bucket, at in by_bucket(merged, count):
            rows.append((bucket, int(shelf["shelf"].iloc[0]), (merged[at] >> np.uint64(32)).astype(np.uint32).tobytes(), np.packbits(several[at]).tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "shelf", "keys", "several"])

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(keys, np.uint32).astype(np.uint64) for keys in bucket["keys"]]
        place = np.uint64(int(bucket["bucket"].iloc[0]) << 32)
        several = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(keys)).astype(bool)
                   for bits, keys in zip(bucket["several"], held)]
        merged = np.sort(np.concatenate([*held, *(keys[more] for keys, more in zip(held, several))]))
        shared = merged[:-1][merged[1:] == merged[:-1]]
        found = [(keys[contained(keys, shared)] | place).tobytes() for keys in held]
        return pd.DataFrame({"shelf": bucket["shelf"], "keys": found})

    sent = shelves.groupBy("shelf").applyInPandas(gathered, "bucket int, shelf int, keys binary, several binary")
    return sent.groupBy("bucket").applyInPandas(compared, "shelf int, keys binary")


def merged_keys(parts: Sequence[bytes]) -> np.ndarray:
    """The sorted keys of several rows."""
    return np.sort(np.frombuffer(b"".join(parts), np.uint64))
