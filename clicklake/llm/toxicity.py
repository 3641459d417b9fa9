"""Toxicity scores learned by weak supervision.

Voters are lexicon entries (word beginnings that mark insults) and writing patterns.  A
generative label model estimates how often each voter is right and how far voters repeat
one another, and turns their votes into posterior labels.  A linear classifier trained on
those labels scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.arrays import Words, distinct, mix, slices
from clicklake.llm.shelves import contained
from clicklake.llm.storage import stored

#: English insults that vote without having been learned.
INSULTS = (
    "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
#: Byte lengths of the word beginnings that are looked at.
_STEMS = (4, 5, 6, 8)
#: Patterns: repeated exclamation marks, masked letters, and texts mostly in capitals.
_PATTERNS = np.array([1, 2, 3], np.uint64)
#: Folds A-Z to lower case and signs to spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _stems(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word beginnings of several texts, and the text each is from."""
    words = Words([text.translate(_FOLD) for text in texts])
    data = words.text + bytes(8)
    heads = np.ndarray((len(words.text) + 1,), "<u8", data, 0, (1,))[words.starts]
    lengths = np.minimum(words.ends - words.starts, 8)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    stems = [mix(heads & masks[np.minimum(lengths, n)]) for n in _STEMS]
    return np.concatenate(stems), np.tile(text, len(_STEMS))


def _patterns(text: bytes) -> np.ndarray:
    capitals = np.count_nonzero(np.frombuffer(text, np.uint8) != np.frombuffer(text.lower(), np.uint8))
    return _PATTERNS[[b"!!" in text, b"***" in text, 2 * capitals > len(text)]]


def _all_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word beginnings and patterns of several texts, and the text each is from."""
    found, text = _stems(texts)
    patterns = [_patterns(t) for t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(p) for p in patterns])
    return np.concatenate([found, *patterns]), np.concatenate([text, owners])


def features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """The sorted distinct features of each text: word beginnings and patterns."""
    found, text = _all_features(texts)
    order = np.argsort(text, kind="stable")
    cuts = np.searchsorted(text[order], np.arange(len(texts) + 1))
    return [distinct(found[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The posterior probability of a toxic text from a table of votes, a row per text.

    A voter votes "toxic" or abstains.  Expectation maximisation, held near the labels in ``start``,
    estimates how often each voter is right and how far voters are correlated given the class.
    Votes that repeat each other count as the number of independent votes they are worth.
    """
    posterior = start.astype(np.float64)
    for _ in range(rounds):
        base = (posterior.sum() + 0.5) / (len(posterior) + 1)
        right = (posterior @ votes + 2 * base) / (votes.sum(0) + 2)
        on_toxic, on_clean = (side @ votes / (side.sum() + 1) for side in (posterior, 1 - posterior))
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
        alike = np.abs(rest.T @ rest) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(alike, 1)
        independent = votes.sum(1) ** 2 / np.maximum(1e-9, ((votes @ alike) * votes).sum(1))
        prior = np.log(base / (1 - base))
        evidence = votes @ (np.log(right / (1 - right)) - prior) / np.maximum(1, votes.sum(1))
        odds = prior + np.where(votes.any(1), independent * evidence, -2)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        posterior, found = (posterior + start) / 2, posterior
    return found


@dataclass
class ToxicityModel:
    """A linear classifier over sorted features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """The probability that each whole text is toxic."""
        total = np.full(len(texts), self.bias)
        for a, b in slices(texts, 1 << 20):
            found, text = _all_features(texts[a:b])
            at = np.flatnonzero(contained(found, self.features))
            place = np.searchsorted(self.features, found[at]).astype(np.uint64)
            pairs = distinct(text[at].astype(np.uint64) * np.uint64(len(self.features) + 1) + place)
            owner, place = np.divmod(pairs, np.uint64(len(self.features) + 1))
            np.add.at(total, a + owner.astype(np.int64), self.weights[place.astype(np.int64)])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents that ``train`` learns from, stored.

    Only ids and hashes of texts are joined with ``labels`` (``doc_id`` and ``toxic``); of the texts
    themselves at most ``sample_rows`` are fetched, one for each different text and label.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = documents.select("doc_id", F.xxhash64(text).alias("hash")).join(known, "doc_id").groupBy("hash", "toxic").agg(
        F.min("doc_id").alias("doc_id")).orderBy("hash", "toxic").limit(sample_rows)
    return stored(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select(
        "text", "toxic"), "labelled")


def train(labelled: DataFrame, sample_rows: int = 8000, voters: int = 96, terms: int = 768) -> ToxicityModel:
    """Fit the model on ``text`` and ``toxic`` (0 or 1); null texts count as empty, null labels are left out.

    Training uses at most ``sample_rows`` different pairs of text and label, those whose texts
    hash lowest; copies count once, so that none of them takes another text's place.  The labels
    choose the lexicon: up to ``voters`` word beginnings found almost only in toxic texts, and
    more often there than chance allows among so many, and the ``terms`` that the classifier
    may use.  Voters that are wrong more often than right are left out.  Without toxic rows every text gets a low score.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sample = labelled.where("toxic is not null").select(text.alias("text"), F.col("toxic").cast("int").alias("toxic"))
    hashed = sample.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash", "toxic").distinct().orderBy("hash", "toxic").limit(sample_rows).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).distinct().orderBy("hash", "toxic").limit(sample_rows).drop("hash")

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, 1 << 20):
                yield pd.DataFrame({"toxic": batch["toxic"].iloc[a:b], "found": [x.tobytes() for x in features(texts[a:b])]})

    rows = sample.mapInPandas(featured, "toxic int, found binary").toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    if not toxic.any():
        return none
    held = [np.frombuffer(x, np.uint64) for x in rows["found"]]
    bad = np.sort(np.concatenate([x for x, t in zip(held, toxic) if t]))
    first = np.flatnonzero(np.r_[True, bad[1:] != bad[:-1]])
    known, in_toxic = bad[first], np.diff(np.append(first, len(bad)))
    in_clean = np.zeros(len(known), np.int64)
    for found, label in zip(held, toxic):
        if not label:
            in_clean[np.searchsorted(known, found[contained(found, known)])] += 1
    rate = (in_toxic / toxic.sum()) / ((in_clean + 0.5) / ((~toxic).sum() + 1))
    order = np.lexsort((known, -np.log(rate) * np.sqrt(in_toxic)))
    least = (np.log(len(known)) + 1) / -np.log(toxic.mean()) if not toxic.all() else 1
    order = order[(rate[order] > 10) & (in_toxic[order] >= least)]
    own = distinct(np.r_[_PATTERNS, _stems([" ".join(INSULTS).encode()])[0]])
    own = own[contained(own, known)]
    chosen, lexicon = distinct(np.r_[known[order[:terms]], own]), distinct(np.r_[known[order[:voters]], own])
    votes = np.array([contained(lexicon, found) for found in held], np.float64)
    votes = votes[:, (toxic @ votes + 0.2) / (votes.sum(0) + 1) > 0.5]
    if not votes.size:
        return none
    posterior = label_model(votes, toxic)
    table = np.array([contained(chosen, found) for found in held], np.float64)
    return ToxicityModel(chosen, *_logistic(table, posterior))


def _logistic(table: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by accelerated gradient descent."""
    weights = ahead = np.zeros(table.shape[1] + 1)
    table = np.c_[table, np.ones(len(table))]
    rate = 4 / (np.linalg.norm(table, 2) ** 2 / len(table) + penalty)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(table @ ahead, -30, 30))) - target
        new = ahead - rate * (table.T @ error / len(table) + penalty * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights[:-1], float(weights[-1])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher means more likely toxic) of every whole text; null counts as empty."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"].tolist())})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(scored, "doc_id long, score double")
