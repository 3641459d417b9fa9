"""Vectorised hashing of words and shingles over batches of UTF-8 texts.

Words are maximal runs of bytes other than space and the controls 0x09 to 0x0D.  All
hashes depend on content only, so equal words get equal values in every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BASE = 0x5851F42D4C957F2D
_SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_factors(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers drawn from a seed."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    ordered = np.sort(values)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]]] if len(ordered) else ordered


def slices(texts: Sequence[bytes], limit: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` of about ``limit`` bytes, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of several texts: where each starts and ends, its hash, and the bounds of each text.

    ``text`` is the texts joined by newlines; ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.text = b"\n".join(texts)
        data = np.frombuffer(self.text, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.begins = begins[:-1]
        self.bounds = np.searchsorted(self.starts, begins)
        self.hashes = self._hash(data)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        cuts = distinct(np.searchsorted(self.starts, np.arange(0, len(data) + _SLICE_BYTES, _SLICE_BYTES)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            first, last = self.starts[a], self.ends[b - 1]
            starts = self.starts[a:b] - first
            longest = int((self.ends[a:b] - self.starts[a:b]).max())
            powers = np.cumprod(np.full(longest, _BASE, np.uint64))
            part = data[first:last]
            place = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))
            terms = powers[np.minimum(place, longest - 1)] * (part.astype(np.uint64) + np.uint64(1))
            terms[~_IS_WORD[part]] = 0
            out[a:b] = np.add.reduceat(terms, starts)
        return mix(out)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the bounds of each text in them.

    A text with fewer words is one shingle; a text without words has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.r_[0, np.cumsum(per_text)]
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], per_text)
    end = np.repeat(bounds[1:], per_text)
    total = np.zeros(len(first), np.uint64)
    for j, factor in enumerate(odd_factors(size, seed=size)):
        at = first + j
        within = at < end
        total += np.where(within, words[np.where(within, at, 0)] * factor, np.uint64(0)) if len(words) else 0
    return mix(total), out_bounds


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts)
    found, bounds = shingles(words.hashes, words.bounds, size)
    return [distinct(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
