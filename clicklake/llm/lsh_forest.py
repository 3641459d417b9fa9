"""Near duplicates by an LSH forest over MinHash signatures.

Every document gets a signature of 64 values.  Each tree of the forest is one sorted
order of all signatures, read from a different value on.  Documents next to each other in
an order share the longest prefixes, so the depth at which neighbours meet adapts to how
crowded a region is.  The nearest neighbours that share at least ``min_depth`` values and
look similar are compared on their full shingle sets first, and pairs that pass are linked.
Then all documents of a region that are still apart are compared in the same way, so that
no link depends on how many others are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.arrays import Words, distinct, mix, odd_factors, shingles, shingle_sets, slices
from clicklake.llm.components import components
from clicklake.llm.storage import stored

_VALUES = 64


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    """Per document its number of shingles, a hash of the whole set and its signature of one byte a value."""
    factors = odd_factors(_VALUES, seed=1)

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.lower() for text in batch["text"]]
            for a, b in slices(texts, 1 << 18):
                found = Words(texts[a:b])
                hashes, bounds = shingles(found.hashes, found.bounds, words)
                sets = [distinct(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                signature = np.zeros((b - a, _VALUES), np.uint8)
                sums = np.zeros((2, b - a), np.uint64)
                if sizes.any():
                    filled, members = np.flatnonzero(sizes), np.concatenate(sets)
                    starts = (np.cumsum(sizes) - sizes)[filled]
                    for k, factor in enumerate(factors):
                        signature[filled, k] = mix(np.minimum.reduceat(members * factor, starts)) & np.uint64(255)
                    sums[0, filled] = np.add.reduceat(members, starts)
                    sums[1, filled] = np.add.reduceat(mix(members), starts)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "n_shingles": sizes,
                                    "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                                    "signature": [row.tobytes() for row in signature]})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(signed, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _candidates(signatures: DataFrame, trees: int, min_depth: int, least_alike: float, reach: int,
                partners: int) -> DataFrame:
    """Pairs of each document and its ``partners`` most alike neighbours within ``reach`` places."""
    step = _VALUES // trees

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            tail = rows.tail(reach)
            keys = np.frombuffer(b"".join(rows["key"]), np.uint8).reshape(len(rows), _VALUES)
            ids, tree = (rows[c].to_numpy() for c in ("doc_id", "tree"))
            best, partner = np.zeros(len(rows)), np.full(len(rows), -1)
            for k in range(1, min(reach, len(rows) - 1) + 1):
                near = np.flatnonzero((tree[k:] == tree[:-k]) & (keys[k:, :min_depth] == keys[:-k, :min_depth]).all(1))
                if not len(near):
                    break
                alike = (keys[near] == keys[near + k]).mean(1)
                for own, other in ((near, near + k), (near + k, near)):
                    better = alike > np.maximum(best[own], least_alike)
                    best[own[better]], partner[own[better]] = alike[better], other[better]
            found = np.flatnonzero(partner >= 0)
            yield pd.DataFrame({"own": ids[found], "a": np.maximum(ids[found], ids[partner[found]]),
                                "b": np.minimum(ids[found], ids[partner[found]]), "alike": best[found]})

    ordered = signatures.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    first = f"tree * {step}"
    turned = ordered.select("doc_id", "tree", F.expr(
        f"concat(substring(signature, {first} + 1), substring(signature, 1, {first}))").alias("key"))
    found = (turned.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "doc_id")
             .mapInPandas(neighbours, "own long, a long, b long, alike double"))
    nearest = Window.partitionBy("own").orderBy(F.desc("alike"), "a", "b")
    ranked = found.groupBy("own", "a", "b").agg(F.max("alike").alias("alike")).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= partners).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = ([text.lower() for text in batch[c]] for c in ("text_a", "text_b"))
            linked = []
            for a, b in slices(first, 1 << 18):
                for one, other in zip(shingle_sets(first[a:b], words), shingle_sets(second[a:b], words)):
                    union = len(distinct(np.concatenate([one, other])))
                    linked.append(100 * (len(one) + len(other) - union) >= percent * union)
            yield batch.loc[linked, ["a", "b"]]

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return (first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInPandas(compared, "a long, b long"))


def _apart(signatures: DataFrame, trees: int, min_depth: int, least_alike: float, block: int) -> DataFrame:
    """Blocks of at most ``block`` documents of one region that may have links to other components.

    Takes ``doc_id``, ``component`` and ``signature``; returns ``region``, ``block``, ``doc_id`` and
    ``component``.  A region that lies whole in one batch keeps only documents that look similar
    to one of another component; any other region keeps all.
    """
    step = _VALUES // trees

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            ids, component, region = (batch[c].to_numpy() for c in ("doc_id", "component", "region"))
            values = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(-1, _VALUES)
            starts = np.flatnonzero(np.r_[True, region[1:] != region[:-1]])
            sizes = np.diff(np.append(starts, len(batch)))
            number = np.repeat(np.arange(len(starts)), sizes)
            place = np.arange(len(batch)) - starts[number]
            kept = (number == 0) | (number == number[-1]) | (sizes[number] > block)
            whole = ~kept
            for k in range(1, block):
                near = np.flatnonzero(whole[k:] & (place[k:] >= k))
                if not len(near):
                    break
                near = near[component[near] != component[near + k]]
                same = values[near] == values[near + k]
                first = same.reshape(-1, trees, step)[:, :, :min_depth].all(2).argmax(1)
                near = near[(same.mean(1) > least_alike) & (first == batch["tree"].to_numpy()[near])]
                kept[near] = kept[near + k] = True
            head = starts[number] + place // block * block
            yield pd.DataFrame({"region": region, "block": ids[head], "doc_id": ids, "component": component})[kept]

    trees_of = signatures.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    regions = trees_of.withColumn("region", F.expr(
        f"tree * {1 << 8 * min_depth}L + conv(hex(substring(signature, tree * {step} + 1, {min_depth})), 16, 10)").cast("long"))
    return (regions.repartitionByRange("region", "component", "doc_id").sortWithinPartitions("region", "component", "doc_id")
            .mapInPandas(cut, "region long, block long, doc_id long, component long"))


def _all_links(apart: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the components of all documents in a region that are alike enough.

    Every block meets every block of its region, itself included, unless all their documents are
    in one component already.  The documents of two blocks are compared in one task, without a row per pair.
    """

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        texts, component = [text.lower() for text in rows["text"]], rows["component"].to_numpy()
        sets = [s for a, b in slices(texts, 1 << 18) for s in shingle_sets(texts[a:b], words)]
        sizes = np.array([len(s) for s in sets])
        second = np.flatnonzero(rows["block"] == rows["b"])
        first = np.flatnonzero(rows["block"] == rows["a"])
        keys, owner = np.concatenate([sets[i] for i in second]), np.repeat(np.arange(len(second)), sizes[second])
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        found = set()
        for i in first:
            start, end = np.searchsorted(keys, sets[i]), np.searchsorted(keys, sets[i], "right")
            held = end - start
            at = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
            shared = np.bincount(owner[at], minlength=len(second))
            alike = 100 * shared >= percent * (sizes[i] + sizes[second] - shared)
            found.update((component[i], other) for other in component[second[alike]] if other != component[i])
        return pd.DataFrame(list(found), columns=["a", "b"], dtype=np.int64)

    blocks = apart.groupBy("region", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    one, other = (blocks.select("region", *(F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high"))) for side in "ab")
    meeting = one.join(other, "region").where(
        "block_a <= block_b and least(low_a, low_b) < greatest(high_a, high_b)").select(
        "region", F.col("block_a").alias("a"), F.col("block_b").alias("b"),
        F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (meeting.join(apart, ["region", "block"]).join(texts, "doc_id")
            .groupBy("region", "a", "b").applyInPandas(linked, "a long, b long"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``class_id`` and ``component_id`` after linking components."""
    merged = components(links).select(F.col("id").alias("component_id"), F.col("component").alias("to"))
    return stored(groups.join(merged, "component_id", "left").select(
        "class_id", F.coalesce("to", "component_id").alias("component_id")), "groups")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, trees: int = 16, min_depth: int = 3,
                    least_alike: float = 0.55, reach: int = 32, partners: int = 6, block: int = 1024) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Texts are compared in lower case
    (A to Z) on their distinct runs of ``words`` words; a shorter text is one run.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the row's own id).  A null, empty or blank
    text has no shingles and is linked with nothing.

    Texts with equal shingle sets form one class and take part once.  Every class is first linked
    to its ``partners`` most alike neighbours within ``reach`` places, which brings large groups
    together cheaply.  Then every two classes that share a region and are still apart are
    compared, ``block`` by ``block``, however many there are.  With
    16 trees of depth 3, a pair at the limit of 80 percent shares no region with a probability of
    0.00001, and looks too different by its signature (``least_alike``) with one of 0.000004; it
    is compared with a probability over 0.9999.
    """
    signed = stored(_signatures(documents, words), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    groups = classes.select("class_id", F.col("class_id").alias("component_id"))
    near = _candidates(classes.select(F.col("class_id").alias("doc_id"), "signature"), trees, min_depth, least_alike, reach, partners)
    groups = _merged(groups, _confirmed(stored(near, "pairs"), documents, words, percent))
    rest = classes.join(groups, "class_id").select(
        F.col("class_id").alias("doc_id"), F.col("component_id").alias("component"), "signature")
    apart = stored(_apart(rest, trees, min_depth, least_alike, block), "apart")
    groups = _merged(groups, _all_links(apart, documents, words, percent))
    members = classes.select(*same_set, "class_id").join(groups, "class_id").drop("class_id")
    return signed.join(members, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
