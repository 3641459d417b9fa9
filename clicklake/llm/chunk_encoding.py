"""BPE encoding that reuses the tokens of passages shared between documents.

A rolling hash cuts each text into content-defined chunks, so a passage that several
documents share gives the same chunks in all of them.  Documents with chunks in common
are brought to the same task, where each different chunk is encoded once.

Tokens near a cut can depend on the text across it.  A space between two visible
characters always starts a new token and hides what stands before it from what follows.
So only the part of a chunk between its first and last such space is reused; the stretch
around each join is encoded again from the last such space before the cut to the first
one after it, where both sides agree with the encoding of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import mix, slices
from clicklake.llm.vocabulary import default_ranks, encoding

_WINDOW = 16
#: A space after and before a character that is no white space: visible ASCII, or a lead
#: byte under which Unicode has no white space.
_JOINT = re.compile(
    rb"(?:(?<=[!-~])|(?<=[\xC3-\xDF][\x80-\xBF])|(?<=[\xE4-\xEC][\x80-\xBF]{2})) (?=[!-~\xC3-\xDF\xE4-\xEC])"
)


def cut_points(texts: Sequence[bytes], mean_bytes: int) -> list[np.ndarray]:
    """Where each text is cut, and the hash at each cut, as arrays of two rows."""
    joined = b"".join(texts) + bytes(_WINDOW)
    count = len(joined) - _WINDOW
    low, high = (np.ndarray((count,), "<u8", joined, offset, (1,)) for offset in (0, 8))
    rolled = (low * np.uint64(0x9E3779B97F4A7C15)) ^ (high * np.uint64(0xC2B2AE3D27D4EB4F))
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(rolled < np.uint64((1 << 64) // mean_bytes))
    begins = np.cumsum([0, *map(len, texts)])
    first = np.searchsorted(at, begins[:-1])
    last = np.maximum(first, np.searchsorted(at, begins[1:] - _WINDOW + 1))
    return [np.array([at[a:b] - begin + _WINDOW, mix(rolled[at[a:b]]) >> np.uint64(1)]).astype(np.int64)
            for a, b, begin in zip(first, last, begins)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; keeps up to ``cache_bytes`` of encoded chunks."""

    def __init__(self, ranks_path: str, mean_bytes: int, cache_bytes: int):
        self._encoding = encoding(ranks_path)
        self._mean_bytes = mean_bytes
        self._limit, self._held = cache_bytes, 0
        self._chunks: dict[bytes, tuple[int, int, np.ndarray] | None] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), allowed_special="all")

    def _chunk(self, chunk: bytes) -> tuple[int, int, np.ndarray] | None:
        """The reusable part of a chunk: its start, its end and its tokens."""
        if chunk in self._chunks:
            return self._chunks[chunk]
        found, first = None, _JOINT.search(chunk)
        if first:
            start = end = first.start()
            for back in (64, len(chunk)):
                for joint in _JOINT.finditer(chunk, max(start, len(chunk) - back)):
                    end = joint.start()
                if end > start:
                    break
            found = (start, end, self._ids(chunk[start:end]))
        if self._held > self._limit:
            self._chunks.clear()
            self._held = 0
        self._chunks[chunk] = found
        self._held += 5 * len(chunk) + 300
        return found

    def encode(self, text: bytes, cuts: Sequence[int]) -> np.ndarray:
        """The tokens of a whole text cut at ``cuts``."""
        parts, waiting = [], b""
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            chunk = text[start:end]
            reused = self._chunk(chunk) if cuts else None
            if reused is None:
                waiting += chunk
                continue
            parts += [self._ids(waiting + chunk[:reused[0]]), reused[2]]
            waiting = chunk[reused[1]:]
        parts.append(self._ids(waiting))
        return np.concatenate(parts)

    def encode_all(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The tokens of each text."""
        found: list[np.ndarray] = []
        for a, b in slices(texts):
            cuts = cut_points(texts[a:b], self._mean_bytes)
            found += [self.encode(text, at[0].tolist()) for text, at in zip(texts[a:b], cuts)]
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence, special tokens included; broken characters are replaced."""
        return self._encoding.decode_bytes(ids.tolist()).decode(errors="replace")


def encode(documents: DataFrame, mean_bytes: int = 1024, cache_bytes: int = 64 << 20,
           ranks_path: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``ids`` (array of int) and ``decoded``.
    The tokens are those of encoding the text in one go, and the end-of-text marker in a
    text is its special token.  A null or empty text has no tokens; repeated rows stay.

    Rows are ordered by the smallest chunk hash of each document before they are encoded.
    Near copies mostly agree in it and so meet in one task.  Range partitioning splits a
    large group of copies over several tasks, each of which encodes its chunks once.
    """
    ranks = ranks_path or default_ranks()

    @F.pandas_udf("long")
    def smallest_chunk(texts: pd.Series) -> pd.Series:
        data = texts.tolist()
        return pd.Series([int(cut[1].min()) if cut.size else len(text)
                          for a, b in slices(data) for text, cut in zip(data[a:b], cut_points(data[a:b], mean_bytes))])

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(ranks, mean_bytes, cache_bytes)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                ids = encoder.encode_all(texts[a:b])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(),
                    "ids": [x.astype(np.int32) for x in ids],
                    "decoded": [encoder.decode(x) for x in ids],
                })

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    near = texts.withColumn("chunk", smallest_chunk("text")).repartitionByRange("chunk", F.xxhash64("doc_id"))
    return near.sortWithinPartitions("chunk").drop("chunk").mapInPandas(encoded, "doc_id long, ids array<int>, decoded string")
