"""Spelling variants: frequent words that differ from a far more frequent word by one letter.

One edit changes the counts of at most two letters of the alphabet.  So the squared distance
between the letter counts of two such words is 2 at most, and among three classes of letters
there is one in which both words hold the same letters.  Words meet by the letters of one class
and by length; the products of their letter counts (a Gram matrix per block) give all distances
of a block at once, and the few pairs within reach are compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import slices
from clicklake.llm.storage import stored

#: Letters of words: A to Z in either case and the letters of Latin-1.
LETTERS = "a-zÀ-ÿ"
_CLASSES = 3
_BUCKET_WORDS = 20000


def word_counts(documents: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A to Z are lower-cased; null texts hold none."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, 16 << 20):
                found = Counter()
                for text in texts[a:b]:
                    found.update(pattern.findall(text.lower().decode()))
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = documents.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count)


class _Block:
    """Words of two neighbouring lengths as letter codes and letter counts."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(word) for word in words])
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters, place = np.unique(self.codes, return_inverse=True)
        owner = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(owner * len(letters) + place, minlength=len(words) * len(letters)).reshape(
            len(words), -1).astype(np.float32)
        self.squares = (self.counts ** 2).sum(1)
        self.classes = letters % _CLASSES

    def one_edit(self, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
        """Whether the words ``one`` (of ``length``) and ``other`` (as long, or one longer) differ by one edit."""
        at = np.arange(length)
        left = self.codes[self.starts[one][:, None] + at]
        longer = (self.sizes[other] - length)[:, None]
        ahead = self.codes[self.starts[other][:, None] + at] == left
        behind = self.codes[self.starts[other][:, None] + at + longer] == left
        same_start = np.logical_and.accumulate(ahead, axis=1).sum(1)
        same_end = np.logical_and.accumulate(behind[:, ::-1], axis=1).sum(1)
        return same_start + same_end >= length - 1 + longer[:, 0]

    def near(self, rows: slice, columns: slice, length: int, letter_class: int) -> np.ndarray:
        """Pairs of near words, one of ``rows`` and one of ``columns``, whose first equal class is ``letter_class``."""
        apart = self.squares[rows, None] + self.squares[columns] - 2 * (self.counts[rows] @ self.counts[columns].T)
        one, other = np.nonzero(apart == 1 + (self.sizes[rows, None] == self.sizes[columns]))
        one, other = one + rows.start, other + columns.start
        swap = self.sizes[one] > self.sizes[other]
        one, other = np.where(swap, other, one), np.where(swap, one, other)
        kept = self.sizes[one] == length
        one, other = one[kept], other[kept]
        found = []
        step = max(1, (1 << 21) // length)
        for a in range(0, len(one), step):
            x, y = one[a:a + step], other[a:a + step]
            fits = self.one_edit(x, y, length)
            x, y = x[fits], y[fits]
            changed = self.counts[x] != self.counts[y]
            for earlier in range(letter_class):
                differs = changed[:, self.classes == earlier].any(1)
                x, y, changed = x[differs], y[differs], changed[differs]
            found.append(np.c_[x, y])
        return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


    def near_in_group(self, start: int, split: int, end: int, length: int, letter_class: int, block: int) -> Iterator[np.ndarray]:
        """Near words among ``start:end``, or between ``start:split`` and ``split:end`` if ``split`` is not the end."""
        for a in range(start, split, block):
            for b in range(a if split == end else split, end, block):
                pairs = self.near(slice(a, min(a + block, split)), slice(b, min(b + block, end)), length, letter_class)
                yield np.unique(np.sort(pairs, axis=1), axis=0) if a == b else pairs


def near_words(counts: DataFrame, block: int = 2048) -> DataFrame:
    """Every pair of words that differ by exactly one inserted, deleted or replaced letter.

    ``counts`` has distinct words and their ``n``.  Returns ``word``, ``near`` and ``near_n``, a row each way.
    A group of more than twice ``block`` words is split into parts that meet two at a time in tasks of their own.
    """
    classes = range(_CLASSES)
    members = "".join(chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
    others = ["".join(c for c in members if ord(c) % _CLASSES != k) for k in classes]
    keys = [F.struct(F.lit(k).alias("letter_class"), F.array_join(F.array_sort(F.split(F.translate("word", others[k], ""), "")), "").alias(
        "letters")) for k in classes]
    size = F.length("word")
    keyed = counts.select("word", "n", F.explode(F.array(*keys)).alias("key"), size.alias("size")).select(
        "word", "n", "key.*", F.explode(F.array(F.col("size") - 1, F.col("size"))).alias("length"))
    group = ["letter_class", "letters", "length"]
    crowded = keyed.groupBy(*group).count().where(F.col("count") > 2 * block).select(
        *group, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = keyed.join(crowded, group, "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda p: F.struct(F.least("part", p).alias("own"), F.greatest("part", p).alias("other")))
    rows = dealt.withColumn("pair", F.explode(pair)).select("word", "n", *group, "part", "pair.*")
    total = counts.count() * 2 * _CLASSES
    buckets = max(1, -(-total // _BUCKET_WORDS))
    names = [*group, "own", "other"]

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket[bucket.duplicated(names, keep=False)].sort_values([*names, "part"])
        if bucket.empty:
            return pd.DataFrame({"word": [], "near": [], "near_n": []})
        held, words, counts = _Block(bucket["word"].tolist()), bucket["word"].to_numpy(), bucket["n"].to_numpy()
        ends = np.flatnonzero(~bucket.duplicated(names, keep="last").to_numpy()) + 1
        first = bucket["part"].to_numpy() == bucket["own"].to_numpy()
        found = []
        for start, end, letter_class, length in zip(np.r_[0, ends[:-1]], ends, *bucket.iloc[ends - 1][["letter_class", "length"]].to_numpy().T):
            found.extend(held.near_in_group(start, start + int(first[start:end].sum()), end, length, letter_class, block))
        pairs = np.concatenate(found)
        one, other = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        return pd.DataFrame({"word": words[one], "near": words[other], "near_n": counts[other]})

    bucket = F.pmod(F.xxhash64(*names), F.lit(buckets))
    return rows.groupBy(bucket.alias("bucket")).applyInPandas(compared, "word string, near string, near_n long")


def variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5, block: int = 2048) -> DataFrame:
    """Group the spelling variants among the words of all texts.

    A word's ``form`` is its most frequent near word (ties: the smallest), if that occurs at least
    ``dominance`` (2 or more) times as often.  ``root`` is where following forms ends, the word
    itself if it has none; counts grow along the forms, which bounds their number.  Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    if dominance < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    counts = stored(word_counts(documents, least_length, least_count), "words")
    best = near_words(counts, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    forms = stored(counts.join(best, "word", "left").withColumn("has_form", F.coalesce(form_n >= dominance * F.col("n"), F.lit(False))).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("has_form"), F.col("best.near")).alias("form"),
        F.when(F.col("has_form"), form_n).alias("form_n")), "forms")
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    longest = 63 / math.log2(dominance)
    for _ in range(math.ceil(math.log2(longest))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
