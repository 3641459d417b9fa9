"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once.  Its hash picks a bin and a value in it, and each bin keeps
its smallest value.  Empty bins are filled by optimal densification: each draws other bins,
in an order that only its own number decides, until it meets a filled one and copies it.
Only the low bits of each bin are stored; ``likeness`` corrects for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import Words, mix, shingles, slices

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: Sequence[bytes], bins: int = 256, words: int = 5) -> np.ndarray:
    """The lowest byte of every bin, a row per text; a text without words gets zeros in all bins."""
    out = np.zeros((len(texts), bins), np.uint8)
    for a, b in slices(texts, 1 << 19):
        found = Words(texts[a:b])
        hashes, bounds = shingles(found.hashes, found.bounds, words)
        table = np.full((b - a, bins), _EMPTY)
        text = np.repeat(np.arange(b - a), np.diff(bounds))
        np.minimum.at(table.reshape(-1), text * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes // np.uint64(bins))
        filled = np.diff(bounds) > 0
        rows, cells = np.nonzero((table == _EMPTY) & filled[:, None])
        source, turn = table.copy(), 0
        while len(rows):
            drawn = mix((cells + bins * turn).astype(np.uint64)) % np.uint64(bins)
            values = source[rows, drawn.astype(np.int64)]
            table[rows, cells] = values
            rows, cells, turn = rows[values == _EMPTY], cells[values == _EMPTY], turn + 1
        out[a:b] = np.where(filled[:, None], mix(table) & np.uint64(255), 0)
    return out


def pack_bits(prints: np.ndarray, bits: int) -> list[bytes]:
    """The low ``bits`` of every bin as packed bytes."""
    low = np.unpackbits(prints[:, :, None], axis=2)[:, :, 8 - bits:]
    return [row.tobytes() for row in np.packbits(low.reshape(len(prints), -1), axis=1)]


def likeness(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """Estimated Jaccard likeness of fingerprints, row by row, from the low ``bits`` of their bins."""
    chance = 0.5 ** bits
    agree = (((one ^ other) & np.uint8((1 << bits) - 1)) == 0).mean(1)
    return np.clip((agree - chance) / (1 - chance), 0.0, 1.0)


def fingerprint(documents: DataFrame, bins: int = 256, bits: int = 4, words: int = 5) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (packed bytes) of every document; equal texts get equal ones.

    Takes ``doc_id`` and ``text`` and ignores other columns.  A text of fewer words than a
    shingle is one shingle; a null, empty or blank text has an all-zero fingerprint.
    """

    def printed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = fingerprints(batch["text"].tolist(), bins, words)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": pack_bits(prints, bits)})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(printed, "doc_id long, fingerprint binary")


def with_next(documents: DataFrame, use: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
              part_bytes: int = 16 << 20) -> DataFrame:
    """Apply ``use`` to batches of documents and their successors by ``doc_id``; the last is followed by the first.

    Both frames have ``doc_id`` and ``text`` (null counts as empty).  Documents are sorted in
    ranges of ids, and each range also gets the first document of the next one, so every
    text moves once.  Among rows of one id the order is that of their texts.  A range is read as a
    stream, so there are never more ranges than shuffle partitions, and the list of their first
    ids stays as short.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(int(total // part_bytes) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = documents.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="part", handleInvalid="keep").transform(
        texts.withColumn("place", F.col("doc_id").cast("double"))).drop("place").withColumn("part", F.col("part").cast("int"))
    heads = ranged.groupBy("part").agg(F.min("doc_id")).orderBy("part").collect()
    before = [(head[1], heads[i - 1][0]) for i, head in enumerate(heads)]
    sent = ranged.join(F.broadcast(spark.createDataFrame(before, "doc_id long, earlier int")), "doc_id", "left")
    copies = sent.select("doc_id", "text", F.explode(F.when(F.col("earlier").isNull(), F.array(F.struct("part", F.lit(False).alias("guest"))))
                         .otherwise(F.array(F.struct("part", F.lit(False).alias("guest")),
                                            F.struct(F.col("earlier").alias("part"), F.lit(True).alias("guest"))))).alias("at"))

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            waiting = rows.tail(1)
            own = np.flatnonzero(~rows["guest"].to_numpy()[:-1])
            follows = own + 1
            if len(own):
                yield use(rows.iloc[own][["doc_id", "text"]].reset_index(drop=True),
                          rows.iloc[follows][["doc_id", "text"]].reset_index(drop=True))

    ordered = (copies.select("doc_id", "text", "at.part", "at.guest").repartitionById(len(splits), F.col("part"))
               .sortWithinPartitions("guest", "doc_id", "text"))
    return ordered.mapInPandas(paired, schema)
