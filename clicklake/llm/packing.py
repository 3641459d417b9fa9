"""Packing documents into training sequences of balanced attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n ** 2``: the feed-forward part
grows with its length, attention with its square.  Each block of documents is packed by
itself: the longest pieces come first, and each goes to the sequence of lowest cost that
has room for it.  When no sequence has room for a whole piece, the piece is cut to fit,
so that only the last sequence of a block can have padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.vocabulary import default_ranks, encoding

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def plan(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given token counts: (document, start, length, sequence, offset) of each piece.

    Full sequences are cut off first.  The rest of each document follows in descending
    length, into as few sequences as the remaining tokens need.
    """
    pieces, rests, sequence = [], [], 0
    for i, n in enumerate(lengths.tolist()):
        full = n // capacity
        pieces += [(i, k * capacity, capacity, sequence + k, 0) for k in range(full)]
        sequence += full
        if n % capacity:
            rests.append((n % capacity, i, full * capacity))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    count = -(-sum(rest[0] for rest in rests) // capacity)
    cost, free = np.zeros(count), np.full(count, capacity)
    for n, i, start in rests:
        while n:
            at = int(np.where(free >= n, cost, np.inf).argmin())
            if free[at] < n:
                at = int(np.where(free > 0, cost, np.inf).argmin())
            part = min(n, int(free[at]))
            pieces.append((i, start, part, sequence + at, capacity - int(free[at])))
            cost[at] += linear * part + quadratic * part * part
            free[at] -= part
            start, n = start + part, n - part
    return pieces


def pack(documents: DataFrame, capacity: int = 1024, end_token: int = 0, linear: float = 1.0,
         quadratic: float = 1 / 1024, block_tokens: int = 1 << 21, ranks_path: str | None = None) -> DataFrame:
    """Pack every document, followed by ``end_token``, into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row per piece:
    its ``start`` and ``length`` in the document's tokens, its ``ids`` (little-endian
    unsigned 32-bit), the document's ``doc_tokens``, and the ``sequence_id`` and ``offset``
    where it lies.  Every token is in exactly one piece.  A null or empty text gives one
    piece that holds the end token; repeated rows are packed each by itself.

    Documents are packed in the task that reads them, in blocks of about ``block_tokens``
    tokens, so nothing is shuffled and memory does not grow with the input.
    """
    ranks = ranks_path or default_ranks()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, base = encoding(ranks), TaskContext.get().partitionId() << 32
        end = np.array([end_token], np.uint32)
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        waiting = 0

        def flush() -> pd.DataFrame:
            nonlocal base, waiting
            lengths = np.array([len(x) for x in ids])
            rows = plan(lengths, capacity, linear, quadratic)
            out = pd.DataFrame({
                "doc_id": [doc_ids[i] for i, *_ in rows],
                "start": [start for _, start, *_ in rows],
                "length": [n for _, _, n, *_ in rows],
                "ids": [ids[i][start:start + n].tobytes() for i, start, n, *_ in rows],
                "doc_tokens": [lengths[i] for i, *_ in rows],
                "sequence_id": [base + sequence for *_, sequence, _ in rows],
                "offset": [offset for *_, offset in rows],
            })
            base += max(sequence for *_, sequence, _ in rows) + 1
            doc_ids.clear()
            ids.clear()
            waiting = 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = tokens.encode_to_numpy(text, allowed_special="all")
                doc_ids.append(doc_id)
                ids.append(np.concatenate([found.astype("<u4", copy=False), end]))
                waiting += len(found) + 1
                if waiting >= block_tokens:
                    yield flush()
        if ids:
            yield flush()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(packed, _PIECES)
