"""Long repeated word runs found by recompression.

Each text is rewritten in rounds.  A run of one word becomes a single symbol, then pairs of
neighbouring symbols become one symbol wherever the left one is of class 0 and the right
one of class 1.  A symbol's class and name follow from its content alone, so every task
names equal runs and pairs alike, and two equal passages are rewritten alike but for the
few symbols at their ends.  Spark then finds the names that several documents share.  Only
a window whose inner symbols are all shared can be repeated; those windows are verified by
their own hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clicklake.llm.arrays import Words, mix, odd_factors, slices
from clicklake.llm.shelves import by_bucket, contained, folded, merged_keys, shared_keys, shelved

_ROUNDS = 4
#: Words at either end of a passage whose symbols can depend on what stands beside it: one
#: symbol a round, of at most 1, 2, 4 and 8 words.
_MARGIN = (1 << _ROUNDS) - 1
_BASE = 0xD1342543DE82EF95
_RUN = np.uint64(0xA24BAED4963EE407)


class Parse:
    """The symbols of several texts after all rounds.

    ``place`` maps each word to its position once runs are single symbols; ``names`` and
    ``starts`` give each final symbol's name and first position, ``texts`` the text it is in.
    """

    def __init__(self, words: Words):
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        hashes = words.hashes
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)]
        self.place = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        long = np.diff(np.append(heads, len(hashes))) > 1
        names = np.where(long, mix(hashes[heads] + _RUN), hashes[heads])
        texts, starts = text[heads], np.arange(len(heads))
        for salt, left, right in odd_factors(3 * _ROUNDS, seed=7).reshape(_ROUNDS, 3):
            upper = (mix(names * salt) >> np.uint64(63)).astype(bool)
            joined = np.zeros(len(names), bool)
            joined[1:] = ~upper[:-1] & upper[1:] & (texts[1:] == texts[:-1])
            at = np.flatnonzero(joined)
            names[at - 1] = mix(names[at - 1] * left + names[at] * right)
            names, texts, starts = names[~joined], texts[~joined], starts[~joined]
        self.names, self.texts, self.starts = names, texts, starts
        self.length = len(heads)


def _window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window of ``size`` words, and the window's hash."""
    count = len(words)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(count, _BASE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words.hashes * powers[:-1])]
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)])
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.flatnonzero(np.arange(count) + size <= ends)
    return first, mix((sums[first + size] - sums[first]) * inverse[first])


def _possible(parse: Parse, first: np.ndarray, size: int, shared: np.ndarray, buckets: int) -> np.ndarray:
    """Which windows have only shared symbols between their margins."""
    dead = np.r_[0, np.cumsum(~contained(folded(parse.names, buckets), shared))]
    begun = np.searchsorted(parse.starts, np.arange(parse.length + 1))
    low = np.minimum(parse.place[first] + _MARGIN, parse.length)
    high = np.maximum(parse.place[first + size - 1] + 1 - _MARGIN, 0)
    inner = begun[low]
    closed = np.where(high == parse.length, len(parse.starts), np.searchsorted(parse.starts, high, "right") - 1)
    return (closed <= inner) | (dead[np.maximum(closed, inner)] == dead[inner])


def remove_repeats(documents: DataFrame, window: int = 50, shelf_bytes: int = 8 << 20) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which a document of smaller id also holds.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Words are compared as they are.
    All windows are judged on the input, so a passage stays in the document of smallest id
    and goes from all others.  Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by one space.  A null or empty text, and one
    shorter than the window, loses nothing; rows of one id do not count against each other.
    """
    if window <= 2 * _MARGIN:
        raise ValueError(f"the window must be longer than {2 * _MARGIN} words")
    shelves, count = shelved(documents, shelf_bytes)

    def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parse = Parse(Words(texts))
        return parse.names, parse.texts

    def windows(key: tuple, shelf: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        shared, rows = merged_keys(names["keys"]), []
        texts, ids = shelf["text"].tolist(), shelf["doc_id"].to_numpy()
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in slices(texts, 1 << 20):
            words = Words(texts[a:b])
            first, found = _window_hashes(words, window)
            possible = _possible(Parse(words), first, window, shared, count) if len(first) else first > 0
            hashes.append(found[possible])
            owners.append(ids[a + np.searchsorted(words.bounds, first[possible], "right") - 1])
        merged, holders = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((holders, merged))
        merged, holders = merged[order], holders[order]
        new = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]]) if len(merged) else np.zeros(0, np.int64)
        last = holders[np.append(new[1:], len(merged)) - 1] if len(new) else holders[:0]
        merged, smallest = merged[new], holders[new]
        for bucket, at in by_bucket(merged, count):
            rows.append((bucket, int(key[0]), merged[at].tobytes(), smallest[at].tobytes(), last[at].tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "shelf", "keys", "smallest", "largest"])

    def owned(bucket: pd.DataFrame) -> pd.DataFrame:
        keys, smallest, largest = (np.frombuffer(b"".join(bucket[c]), t) for c, t in
                                   (("keys", np.uint64), ("smallest", np.int64), ("largest", np.int64)))
        part = np.repeat(np.arange(len(bucket)), [len(k) // 8 for k in bucket["keys"]])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        owner = np.empty(len(keys), np.int64)
        owner[order] = np.repeat(np.minimum.reduceat(smallest[order], first), np.diff(np.append(first, len(keys))))
        told = owner < largest
        cuts = np.searchsorted(part, np.arange(len(bucket) + 1))
        return pd.DataFrame({
            "shelf": bucket["shelf"],
            "keys": [keys[a:b][told[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
            "owners": [owner[a:b][told[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
        })

    def cleaned(shelf: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        keys, owners = (np.frombuffer(b"".join(repeats[c]), t) for c, t in (("keys", np.uint64), ("owners", np.int64)))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        texts, ids, rows = shelf["text"].tolist(), shelf["doc_id"].to_numpy(), []
        for a, b in slices(texts, 1 << 20):
            words = Words(texts[a:b])
            first, found = _window_hashes(words, window)
            hit = contained(found, keys)
            first, found = first[hit], found[hit]
            holder = ids[a + np.searchsorted(words.bounds, first, "right") - 1]
            first = first[owners[np.searchsorted(keys, found)] < holder]
            change = np.zeros(len(words) + 1, np.int64)
            change[first] += 1
            np.subtract.at(change, first + window, 1)
            removed = np.cumsum(change)[:-1] > 0
            for i in range(a, b):
                low, high = words.bounds[i - a], words.bounds[i - a + 1]
                gone, kept = removed[low:high], texts[i].split()
                if gone.any():
                    kept = [kept[k] for k in np.flatnonzero(~gone)]
                rows.append((ids[i], high - low, int(gone.sum()), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    names = shared_keys(shelves, count, symbols)
    sent = shelves.groupBy("shelf").cogroup(names.groupBy("shelf")).applyInPandas(
        windows, "bucket int, shelf int, keys binary, smallest binary, largest binary")
    repeats = sent.groupBy("bucket").applyInPandas(owned, "shelf int, keys binary, owners binary")
    return shelves.groupBy("shelf").cogroup(repeats.groupBy("shelf")).applyInPandas(
        cleaned, "doc_id long, n_words long, n_removed long, kept_text string")
