"""The text jobs over whole tables, and the cleaning pipeline, against plain versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicklake.llm import packing, table_jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PAYLOADS = {1: "<p>" + "a" * 997, 2: "<p>" + "a" * 997, 3: "<p>" + "a" * 996, 4: "<p>" + "a" * 996, 5: None, 6: "", 7: "<p>" + "a" * 997,
            8: "é" * 500, 9: "é" * 500}


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + str(draw.randrange(900)) for _ in range(count)]


def _texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, passages that repeat, insults, nulls, blanks and a long one."""
    base, passage = _words(1, 300), _words(2, 70)
    texts = [" ".join(base), " ".join(base), " ".join(["new", *base]), None, "", " \n ", "Ünï 漢字 🙂", " ".join(_words(3, 40) + passage),
             " ".join(_words(4, 30) + passage + _words(5, 9)), " ".join(passage), "x " * 5000, "three words only"]
    texts += [" ".join([*_words(i, 30), *(["idiot", "moron", "scum"] if i % 3 == 0 else ["friend"])]) for i in range(100, 220)]
    return {7 * i + 3: text for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, texts = str(tmp_path_factory.mktemp("tables")), _texts()
    rows = [(i, text, "en", "own", len(text or ""), 1) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_removed int")
    documents.repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int("idiot" in (text or ""))) for i, text in texts.items()] + [(10 ** 6, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    pages = [(i, f"http://a/{i}", html) for i, html in PAYLOADS.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2).write.parquet(f"{root}/pages.parquet")
    return root


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_pieces_and_encodings_are_those_of_the_tokenizer(spark, folder, tokenizer):
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in _texts().items()}
    packed = table_jobs.packed_documents(spark, folder).collect()
    for r in packed:
        own = [*ids[r.doc_id], 0]
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes()) and r.doc_tokens == len(own)
    assert sum(r.length for r in packed) == sum(len(own) + 1 for own in ids.values())
    encoded = {r.doc_id: tuple(r)[1:] for r in table_jobs.encoded_documents(spark, folder).collect()}
    assert encoded == {i: (len(own), _sha(",".join(map(str, own))), _sha(_texts()[i] or "")) for i, own in ids.items()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_packing_evens_out_cost():
    """Attention makes long pieces dear; packing in the order of input would pile them up."""
    lengths = np.array(([300] * 3 + [30] * 4) * 40 + [10] * 300)
    plans = packing.plan(lengths, 1024, 1.0, 1 / 1024)
    cost: dict[int, float] = {}
    for _, _, length, sequence, *_ in plans:
        cost[sequence] = cost.get(sequence, 0) + length + length ** 2 / 1024
    in_order, filled = [0.0], 0
    for length in lengths:
        if filled + length > 1024:
            in_order.append(0.0)
            filled = 0
        in_order[-1] += length + length ** 2 / 1024
        filled += length
    assert np.std(list(cost.values())) < 0.6 * np.std(in_order)


def test_near_duplicates_share_four_word_runs(spark, folder):
    sets = {}
    for i, text in _texts().items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: min(j for j in sets if j == i or sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in table_jobs.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (len(own), group[i], group[i] == i) for i, own in sets.items()}


@pytest.mark.parametrize("unit", ["words", "bytes"])
def test_repeats_go_and_the_rest_has_its_digest(spark, folder, unit):
    owner, wanted = {}, {}
    for i, text in _texts().items():
        parts = WORD.findall(text or "") if unit == "words" else list((text or "").encode())
        gone = np.zeros(len(parts) + 1, bool)
        for j in range(len(parts) - 49):
            if owner.setdefault(tuple(parts[j:j + 50]), i) < i:
                gone[j:j + 50] = True
        kept = [part for part, g in zip(parts, gone) if not g]
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        wanted[i] = (len(parts), int(gone.sum()), _sha(" ".join(kept))) if unit == "words" else (
            len(parts), int(gone.sum()), spans, hashlib.sha256(bytes(kept)).hexdigest())
    job = table_jobs.documents_without_repeated_words if unit == "words" else table_jobs.documents_without_repeated_bytes
    assert {r.doc_id: tuple(r)[1:] for r in job(spark, folder).collect()} == wanted


def test_fingerprints_compare_documents_with_edited_copies(spark, folder):
    texts = {i: text or "" for i, text in _texts().items()}
    ids = list(texts)
    found = {r.doc_id: r for r in table_jobs.document_fingerprints(spark, folder).collect()}
    assert set(found) == set(ids)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        cut = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        assert found[i].n_chars == len(texts[i]) and found[i].edited_sha256 == _sha(edited)
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[ids[0]].fingerprint == found[ids[1]].fingerprint and found[ids[0]].near_next == 1


def test_toxicity_holds_a_quarter_out(spark, folder):
    found = table_jobs.document_toxicity(spark, folder).collect()
    assert len(found) == len(_texts())
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    assert all(r.predicted == ("idiot" in (_texts()[r.doc_id] or "")) for r in found)


def test_shards_tell_sizes_and_checksums(spark, folder):
    texts = {i: (text or "").encode() for i, text in _texts().items()}
    found = table_jobs.sharded_documents(spark, folder).toPandas()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found.itertuples()} == {
        i: (len(text) + 1, zlib.crc32(text)) for i, text in texts.items()}
    counts = found.groupby("shard").size()
    assert len(counts) == 8 and counts.max() - counts.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def test_the_last_of_equal_large_pages_is_stored(spark, folder):
    holder = {1: 7, 2: 7, 8: 9}
    wanted = {}
    for i, html in PAYLOADS.items():
        data = (html or "").encode()
        wanted[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if i in holder else "response", holder.get(i))
    assert {r.page_id: tuple(r)[1:] for r in table_jobs.archived_pages(spark, folder).collect()} == wanted


def test_pipeline_keeps_clean_documents_once(spark, folder, tokenizer):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept, texts = documents, _texts()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns, name
    found = {r.doc_id: r for r in kept.collect()}
    ids = list(texts)
    gone = {i for i in ids if "idiot" in (texts[i] or "")} | {ids[1], ids[2], ids[9]}
    assert set(found) == set(ids) - gone and kept.count() == len(found)
    later = found[ids[8]]
    assert later.text == " ".join(_words(4, 30) + _words(5, 9)) and later.n_chars == len(later.text) and later.n_removed == 1
    assert all(found[i].text == texts[i] for i in found if i != ids[8])
    assert sum(r.length for r in corpus_pipeline.run(spark, folder).collect()) == sum(
        len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in found.values())
