"""Repeated byte strings found by building Burrows-Wheeler transforms column by column.

All windows of a text that have the same minimiser (the byte string of smallest hash in
the window) form one piece, a window's length plus a few bytes long.  Equal windows have
equal minimisers, so only pieces whose minimiser several documents hold can contain a
repeat, and pieces with different minimisers need not meet.

Each bucket of pieces is a small collection, aligned at the minimisers.  Its transform is
built from the last column to the first: a round reads one more symbol of every piece in
the order of the suffixes so far, which is that column of the transform, and a stable sort
by those symbols gives the order of the longer suffixes.  Neighbours in that order have
the longest common prefixes, so equal windows lie side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clicklake.llm.arrays import distinct, mix, slices
from clicklake.llm.shelves import by_bucket, contained, folded, merged_keys, shared_keys, shelved

#: Bytes of the strings that minimisers are chosen from.
_SEED = 20
_BASE = 0x9FB21C651E98DF25


class Pieces(NamedTuple):
    """Pieces of several texts: ``data[start:end]``, the minimiser's place and key, and the text it is from."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    text: np.ndarray


def pieces(texts: Sequence[bytes], window: int) -> Pieces:
    """Cut texts into pieces: the runs of windows with one minimiser, the leftmost of equal ones."""
    joined = b"".join(texts) + bytes(window + 8)
    size = len(joined) - window - 8
    begins = np.cumsum([0, *map(len, texts)])
    low, middle, high = (np.ndarray((size + window - _SEED,), "<u8", joined, offset, (1,)) for offset in (0, 8, _SEED - 8))
    hashes = mix(low * np.uint64(0x9E3779B97F4A7C15) + middle * np.uint64(0xC2B2AE3D27D4EB4F) + high * np.uint64(_BASE))
    best = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, window - _SEED + 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    best = (best[:size] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(size + 1, np.int32)
    long = np.diff(begins) >= window
    inside[begins[:-1][long]] += 1
    inside[begins[1:][long] - window + 1] -= 1
    first = np.flatnonzero(np.cumsum(inside[:-1]))
    anchor = best[first]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)][:len(first)])
    last = np.append(new[1:], len(first))[:len(new)] - 1
    return Pieces(np.frombuffer(joined, np.uint8), first[new], first[last] + window, anchor[new], hashes[anchor[new]],
                  np.searchsorted(begins, first[new], "right") - 1)


def _contents(found: Pieces) -> np.ndarray:
    """A hash of each piece's bytes and of where its minimiser lies."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(found.data), _BASE, np.uint64)])
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(found.data), pow(_BASE, -1, 1 << 64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum((found.data + np.uint64(1)) * powers[:-1])]
    shape = ((found.anchor - found.start) * 4096 + found.end - found.start).astype(np.uint64)
    return mix((sums[found.end] - sums[found.start]) * inverse[found.start] + mix(shape))


def smallest_owners(rows: np.ndarray, first: np.ndarray, last: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For every piece and column, the smallest owner of the window that starts there; -1 where none does.

    ``rows`` holds one aligned piece a row; windows start in its columns ``first`` to ``last``.
    """
    columns = rows.shape[1]
    found = np.full((len(rows), columns - window + 1), -1, np.int64)
    order = np.arange(len(rows))
    for column in range(columns - 1, -1, -1):
        order = order[np.argsort(rows[order, column], kind="stable")]
        if column > columns - window:
            continue
        held = order[(first[order] <= column) & (last[order] >= column)]
        if not len(held):
            continue
        strings = rows[held, column:column + window]
        new = np.flatnonzero(np.r_[True, (strings[1:] != strings[:-1]).any(1)])
        found[held, column] = np.repeat(np.minimum.reduceat(owners[held], new), np.diff(np.append(new, len(held))))
    return found


def remove_repeats(documents: DataFrame, window: int = 50, shelf_bytes: int = 8 << 20) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which a document of smaller id also holds.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Texts are their UTF-8 bytes, and
    no string crosses documents.  All strings are judged on the input, so a passage stays in
    the document of smallest id.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``
    (start and end of each maximal removed run) and ``kept`` (the bytes left, which may cut
    a character).  A null or empty text, and one shorter than the window, loses nothing; rows
    of one id do not count against each other.
    """
    if window < _SEED + 1:
        raise ValueError(f"the window must be longer than {_SEED} bytes")
    shelves, count = shelved(documents, shelf_bytes)
    lead = window - _SEED
    columns = lead + window

    def minimisers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = pieces(texts, window)
        return found.key, found.text

    def gathered(key: tuple, shelf: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shared, texts, ids = merged_keys(keys["keys"]), shelf["text"].tolist(), shelf["doc_id"].to_numpy()
        parts: list[tuple[np.ndarray, ...]] = []
        for a, b in slices(texts, 1 << 20):
            found = pieces(texts[a:b], window)
            contents, at = _contents(found), np.flatnonzero(contained(folded(found.key, count), shared))
            owners = ids[a + found.text[at]]
            order = np.lexsort((owners, contents[at]))
            at, owners = at[order], owners[order]
            new = np.flatnonzero(np.r_[True, contents[at][1:] != contents[at][:-1]][:len(at)])
            largest = owners[np.append(new[1:], len(at)) - 1] if len(new) else owners[:0]
            at, owners = at[new], owners[new]
            first = lead - (found.anchor[at] - found.start[at])
            width = found.end[at] - found.start[at]
            place = np.arange(columns)[None, :] - first[:, None]
            filled = (place >= 0) & (place < width[:, None])
            rows = np.where(filled, found.data[np.minimum(found.start[at][:, None] + np.maximum(place, 0), len(found.data) - 1)], 0)
            parts.append((contents[at], found.key[at], owners, largest, first.astype(np.uint8),
                          (first + width - window).astype(np.uint8), rows.astype(np.uint8)))
        contents, anchors, smallest, largest, first, last, rows = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((smallest, contents))
        new = np.flatnonzero(np.r_[True, contents[order][1:] != contents[order][:-1]][:len(order)])
        if len(new):
            largest = np.maximum.reduceat(largest[order], new)
        at = order[new]
        sent = [(bucket, int(key[0]), *(x.tobytes() for x in (
            contents[at[i]], smallest[at[i]], largest[i], first[at[i]], last[at[i]], rows[at[i]])))
            for bucket, i in by_bucket(anchors[at], count)]
        return pd.DataFrame(sent, columns=["bucket", "shelf", "contents", "smallest", "largest", "first", "last", "rows"])

    def owned(bucket: pd.DataFrame) -> pd.DataFrame:
        contents, smallest, largest, first, last, rows = (
            np.frombuffer(b"".join(bucket[c]), t) for c, t in (
                ("contents", np.uint64), ("smallest", np.int64), ("largest", np.int64),
                ("first", np.uint8), ("last", np.uint8), ("rows", np.uint8)))
        owner = smallest_owners(rows.reshape(-1, columns), first, last, smallest, window)
        owner[owner >= largest[:, None]] = -1
        change = np.ones((len(owner), owner.shape[1] + 1), bool)
        change[:, 1:-1] = owner[:, 1:] != owner[:, :-1]
        piece, edge = np.nonzero(change)
        run = np.flatnonzero((edge[:-1] < owner.shape[1]) & (piece[1:] == piece[:-1]))
        run = run[owner[piece[run], edge[run]] >= 0]
        out = np.zeros(len(run), _RUNS)
        out["piece"], out["owner"] = contents[piece[run]], owner[piece[run], edge[run]]
        out["first"], out["last"] = edge[run], edge[run + 1] - 1
        part = np.cumsum([0, *(len(x) // 8 for x in bucket["contents"])])
        cuts = np.searchsorted(piece[run], part)
        return pd.DataFrame({"shelf": bucket["shelf"], "runs": [out[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    def cleaned(shelf: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(repeats["runs"]), _RUNS)
        runs = runs[np.argsort(runs["piece"])]
        known = distinct(runs["piece"])
        texts, ids, out = shelf["text"].tolist(), shelf["doc_id"].to_numpy(), []
        for a, b in slices(texts, 1 << 20):
            found = pieces(texts[a:b], window)
            contents = _contents(found)
            at = np.flatnonzero(contained(contents, known))
            low, high = (np.searchsorted(runs["piece"], contents[at], side) for side in ("left", "right"))
            own = np.repeat(at, high - low)
            run = runs[np.arange(len(own)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            later = run["owner"] < ids[a + found.text[own]]
            own, run = own[later], run[later]
            zero = found.anchor[own] - lead
            begins = np.cumsum([0, *map(len, texts[a:b])])
            change = np.zeros(begins[-1] + 1, np.int64)
            np.add.at(change, zero + run["first"], 1)
            np.subtract.at(change, zero + run["last"] + window, 1)
            removed = np.cumsum(change)[:-1] > 0
            for i in range(a, b):
                gone = removed[begins[i - a]:begins[i - a + 1]]
                kept, spans = texts[i], []
                if gone.any():
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    spans = edges.reshape(-1, 2).tolist()
                    kept = np.frombuffer(kept, np.uint8)[~gone].tobytes()
                out.append((ids[i], len(gone), int(gone.sum()), [{"start": s, "end": e} for s, e in spans], kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    keys = shared_keys(shelves, count, minimisers)
    sent = shelves.groupBy("shelf").cogroup(keys.groupBy("shelf")).applyInPandas(
        gathered, "bucket int, shelf int, contents binary, smallest binary, largest binary, "
                  "first binary, last binary, rows binary")
    repeats = sent.groupBy("bucket").applyInPandas(owned, "shelf int, runs binary")
    return shelves.groupBy("shelf").cogroup(repeats.groupBy("shelf")).applyInPandas(
        cleaned, "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")


#: Windows of one piece in consecutive columns that have the same smallest owner.
_RUNS = np.dtype([("piece", "<u8"), ("owner", "<i8"), ("first", "u1"), ("last", "u1")])
