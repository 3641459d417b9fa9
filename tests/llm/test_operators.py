"""The text, vector and archive operators against brute force, on small and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklake.llm import (
    chunk_encoding, column_bwt, components, lsh_forest, one_permutation, packing, recompression, shuffle_sharding,
    toxicity, vector_files, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + str(draw.randrange(900)) for _ in range(count)]


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, runs, nulls, blanks and a very long one."""
    base, passage = _words(1, 400), _words(2, 80)
    near = base[:200] + ["changed"] + base[201:]
    return [
        " ".join(base), None, "", " \t\n", "one", "Ünï çødé 漢字 🙂 <|endoftext|> done", " ".join(base), " ".join(near),
        " ".join(_words(3, 60) + passage + _words(4, 30)), "\n".join(passage), " ".join(passage[:49]),
        " ".join(["x"] * 120), " ".join(["y"] + ["x"] * 70), " ".join(["a", "b"] * 90), " ".join(["b", "a"] * 60),
        " ".join(_words(5, 20000)), "z" * 3000, "q" + "z" * 200,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with extra columns whose names operators use themselves."""
    rows = [(i, text, "en", i, "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, shelf string, bucket int, component string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def test_packing_places_every_token_once(documents, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(documents).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist()
        assert ids == tokenizer.encode(_texts()[doc_id] or "", add_special_tokens=False).ids + [0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 1024
    assert packing.pack(empty).count() == 0


def test_packing_balances_cost():
    lengths = np.random.default_rng(0).integers(1, 1500, 400)
    pieces = packing.plan(lengths, 1024, 1.0, 1 / 1024)
    assert sum(p[2] for p in pieces) == lengths.sum()
    assert len({p[3] for p in pieces}) == -(-int(lengths.sum() - 1024 * (lengths // 1024).sum()) // 1024) + (lengths // 1024).sum()


def test_encoding_equals_encoding_in_one_go(documents, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in chunk_encoding.encode(documents, mean_bytes=64).collect():
        text = _texts()[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids and row.decoded == text
    assert chunk_encoding.encode(empty).count() == 0


def test_near_duplicates_equal_comparing_all_pairs(documents, empty):
    sets = {}
    for i, text in enumerate(_texts()):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in lsh_forest.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert lsh_forest.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [100, 1024])
def test_near_duplicates_in_a_crowd_of_similar_texts(spark, block):
    """Pairs over the limit are found among many texts that are nearly as alike but under it."""
    draw, base = random.Random(7), [f"w{i}" for i in range(300)]

    def changed(words: list[str], places: int, name: str) -> list[str]:
        at = set(draw.sample(range(len(words)), places))
        return [f"{name}x{i}" if i in at else word for i, word in enumerate(words)]

    crowd = [changed(base, 5, f"c{i}") for i in range(300)]
    texts = [*crowd, *(changed(words, 5, f"d{i}") for i, words in enumerate(crowd[:60]))]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in texts]
    expected = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert 10 < len(texts) - len(set(expected)) < 300
    found = {r.doc_id: r.component_id for r in lsh_forest.near_duplicates(table, block=block).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_near_duplicates_with_unlike_signatures(spark):
    """Two texts that share 81 percent of their runs, but only 39 of 64 signature values."""
    one = [f"s7325w{i}" for i in range(100)]
    other = [{30: "x", 60: "y"}.get(i, word) for i, word in enumerate(one)]
    table = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(other))], "doc_id long, text string")
    assert {r.component_id for r in lsh_forest.near_duplicates(table).collect()} == {1}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3}


@pytest.mark.parametrize("shelf_bytes", [2000, 8 << 20])
def test_repeated_words_go_from_later_documents(documents, empty, shelf_bytes):
    owner, wanted = {}, {}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        gone = np.zeros(len(words), bool)
        for j in range(len(words) - 49):
            if owner.setdefault(tuple(words[j:j + 50]), i) < i:
                gone[j:j + 50] = True
        wanted[i] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    found = recompression.remove_repeats(documents, shelf_bytes=shelf_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == wanted
    assert recompression.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("shelf_bytes", [2000, 8 << 20])
def test_repeated_bytes_go_from_later_documents(documents, empty, shelf_bytes):
    owner, wanted = {}, {}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 49):
            if owner.setdefault(data[j:j + 50], i) < i:
                gone[j:j + 50] = True
        wanted[i] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    found = column_bwt.remove_repeats(documents, shelf_bytes=shelf_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == wanted
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)
    assert column_bwt.remove_repeats(empty).count() == 0


def test_fingerprints_estimate_likeness(documents):
    words = _words(9, 4000)
    one = " ".join(words[:2000]).encode()
    for start in (0, 500, 1000, 1900):
        other = " ".join(words[start:start + 2000]).encode()
        prints = one_permutation.fingerprints([one, other])
        assert one_permutation.likeness(prints[:1], prints[1:], 4)[0] == pytest.approx((2000 - start) / (2000 + start), abs=0.12)
    found = {r.doc_id: bytes(r.fingerprint) for r in one_permutation.fingerprint(documents).collect()}
    assert found[0] == found[6] != found[8] and found[1] == found[2] == found[3] == bytes(128)


@pytest.mark.parametrize("part_bytes", [3000, 16 << 20])
def test_every_document_meets_the_next(documents, empty, part_bytes):
    def pair(own: pd.DataFrame, following: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": own["doc_id"], "b": following["doc_id"]})

    found = one_permutation.with_next(documents, pair, "a long, b long", part_bytes).collect()
    count = len(_texts())
    assert sorted(map(tuple, found)) == [(i, (i + 1) % count) for i in range(count)]
    assert one_permutation.with_next(empty, pair, "a long, b long").count() == 0


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(3)
    table = draw.integers(-3, 4, (300, 8)) / 7
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [])]
    vectors = vector_files.integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", 256)
    whole = np.floor(table.astype(np.float32).astype(float) * 256).astype(np.int64)
    scores, wanted = whole @ whole.T, {}
    for i in range(0, 300, 50):
        best = [j for j in np.lexsort((np.arange(300), -scores[i])) if j != i][:5]
        wanted[i] = [(int(j), int(scores[i, j])) for j in best]
    for bits in (2, 8):
        found = vector_files.top_products(vectors.where("id % 50 = 0"), vectors, 5, bits, slice_rows=40, block_rows=2).orderBy("rank").collect()
        assert {i: [(r.vec_id, r.score) for r in found if r.query_id == i] for i in wanted} == wanted
    again = vector_files.top_products(vectors.where("id = 0"), vectors.where("id < 4").unionAll(vectors.where("id < 2")), 5).collect()
    assert sorted((r.vec_id, r.score) for r in again) == [(j, int(scores[0, j])) for j in (1, 2, 3)]
    assert vector_files.top_products(vectors.limit(0), vectors, 5).count() == vector_files.top_products(vectors, vectors.limit(0), 5).count() == 0


def test_toxicity_on_texts_not_seen(spark):
    # Invented texts; every toxic one holds an insult or a made-up slur.
    rows = []
    for i in range(600):
        words = _words(i, 40)
        if i % 5 == 0:
            words[i % 37] = ("idiot", "grobbelnix", "worthless")[i % 3]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 400"))
    found = toxicity.score(table.where("doc_id >= 400").unionByName(
        spark.createDataFrame([(1000, None, 0), (1001, "", 0)], table.schema)), model).toPandas()
    assert ((found["score"] >= 0.3) == (found["doc_id"] % 5 == 0) & (found["doc_id"] < 1000)).mean() > 0.97
    assert found["score"].between(0, 1).all()
    assert toxicity.train(table.limit(0)).scores([b"idiot"])[0] < 0.3


def test_toxicity_learns_from_each_text_once(spark):
    # Invented texts; every toxic one holds an insult.
    rows = [(" ".join([*_words(i, 20), "idiot" if i % 4 == 0 else "friend"]), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    copied = table.orderBy(F.xxhash64(F.col("text").cast("binary"))).limit(1).crossJoin(spark.range(300)).drop("id")
    once, often = (toxicity.train(t, sample_rows=150) for t in (table, table.unionAll(copied)))
    assert len(once.features) and np.array_equal(once.features, often.features)
    assert np.allclose(once.weights, often.weights)


def test_toxicity_scores_weigh_every_feature():
    # Invented texts: plain, repeated exclamation marks, masked letters, capitals, all of them, and none.
    texts = [b"you are here", b"go away!!", b"what a f***", b"GO AWAY NOW", b"WHAT A F***!!", b""]
    held = toxicity.features(texts)
    known = np.unique(np.concatenate(held))
    model = toxicity.ToxicityModel(known, np.random.default_rng(1).normal(size=len(known)), -0.5)
    total = [model.weights[np.isin(known, found)].sum() + model.bias for found in held]
    assert np.allclose(model.scores(texts), 1 / (1 + np.exp(-np.array(total))))


def test_shards_hold_every_row_once(documents, empty):
    for bucket_bytes in (3000, 16 << 20):
        found = shuffle_sharding.shuffled_shards(documents, "doc_id", "text", 4, bucket_bytes=bucket_bytes).toPandas()
        assert sorted(found["doc_id"]) == list(range(len(_texts())))
        assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))
        assert found["shard"].value_counts().agg(["min", "max"]).diff().iloc[1] <= 1
    assert shuffle_sharding.shuffled_shards(empty, "doc_id", "text", 4).count() == 0


def test_shard_files_hold_their_rows_in_order(spark, documents, scratch):
    dealt = shuffle_sharding.shuffled_shards(documents, "doc_id", "text", 3, bucket_bytes=3000)
    stored = shuffle_sharding.write_shards(dealt, f"{scratch}/shards")
    assert sorted(map(repr, stored.select(dealt.columns).collect())) == sorted(map(repr, dealt.collect()))
    for name in os.listdir(f"{scratch}/shards"):
        for part in os.listdir(f"{scratch}/shards/{name}") if name.startswith("shard=") else []:
            if part.endswith(".parquet"):
                slots = pq.read_table(f"{scratch}/shards/{name}/{part}", partitioning=None)["slot"].to_pylist()
                assert slots == sorted(slots)
    assert shuffle_sharding.write_shards(dealt.limit(0), f"{scratch}/none").count() == 0


def test_archives_give_back_what_was_written(spark, scratch):
    rows = [(f"urn:page:{i}", "revisit" if i == 3 else "response", f"http://a/{i}", f"2026-01-0{i + 1}T00:00:00Z", hashlib.sha1(bytes([i]) * i * 9000).hexdigest(),
             i * 9000, "urn:page:2" if i == 3 else None, None if i == 3 else bytearray(bytes([i]) * i * 9000)) for i in range(6)]
    table = spark.createDataFrame(rows, warc.SCHEMA)
    warc.archive(table.repartition(2), f"{scratch}/archives")
    read = warc.read(spark, f"{scratch}/archives")
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    assert [r.record_id for r in read.where(F.col("record_type") == "revisit").collect()] == ["urn:page:3"]
    assert all(r.payload is None for r in warc.read(spark, f"{scratch}/archives", payloads=False).collect())


def test_archives_are_valid_for_other_readers(spark, scratch):
    page = ("urn:page:1", "response", "http://a/1", None, "sha1:0", 5, None, bytearray(b"<p>\r\n\r\n"))
    again = ("urn:page:2", "revisit", "http://a/2", "2026-01-01T00:00:00Z", "sha1:0", 5, "urn:page:1", None)
    warc.archive(spark.createDataFrame([page, again], warc.SCHEMA).coalesce(1), f"{scratch}/archives")
    [name] = [name for name in os.listdir(f"{scratch}/archives") if name.endswith(".warc.gz")]
    with gzip.open(f"{scratch}/archives/{name}") as archive:
        first, second = archive.read().split(b"WARC/1.1\r\n")[1:]
    assert b"WARC-Record-ID: <urn:page:1>" in first and re.search(rb"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", first)
    head, _, block = first.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert b"Content-Type: application/http; msgtype=response" in head and block[length:] == b"\r\n\r\n"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block[:length].endswith(b"\r\n\r\n<p>\r\n\r\n")
    assert b"WARC-Refers-To: <urn:page:1>" in second and b"WARC-Profile: " in second
    assert [bytes(r.payload) for r in warc.read(spark, f"{scratch}/archives").where("record_type = 'response'").collect()] == [b"<p>\r\n\r\n"]


def test_archive_paths_follow_the_cluster(spark, monkeypatch):
    assert warc._qualified(spark, "/shared/archives") == "file:/shared/archives"
    asked = []
    with monkeypatch.context() as patch:
        patch.setattr(warc, "fs", type("Arrow", (), {"FileSystem": type("Systems", (), {"from_uri": staticmethod(asked.append)})}))
        warc._located("s3a://bucket/archives")
        warc._located("hdfs://name/archives")
    assert asked == ["s3://bucket/archives", "hdfs://name/archives"]
