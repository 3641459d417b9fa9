"""The operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import (
    chunk_encoding, column_bwt, fill_in_middle, lsh_forest, main_text, one_permutation, packing, recompression,
    shuffle_sharding, toxicity, vector_files, warc,
)
from clicklake.llm.storage import stored
from clicklake.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; one row per piece with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return lsh_forest.near_duplicates(_table(spark, folder, "documents"), words=4)


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 words of an earlier one, and a digest of the words left."""
    cleaned = recompression.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the document, the copy and the next one are.

    The copy ends with the beginning of the next document instead of its own last quarter.
    """
    bits = 4

    def compared(own: pd.DataFrame, following: pd.DataFrame) -> pd.DataFrame:
        texts, others = own["text"].tolist(), following["text"].tolist()
        edited = [(a[:len(a) - len(a) // 4] + b[:len(a) // 4]).encode() for a, b in zip(texts, others)]
        prints, changed, later = (one_permutation.fingerprints(x) for x in (
            [t.encode() for t in texts], edited, [t.encode() for t in others]))
        return pd.DataFrame({
            "doc_id": own["doc_id"], "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
            "fingerprint": [p.hex() for p in one_permutation.pack_bits(prints, bits)],
            "edited_fingerprint": [p.hex() for p in one_permutation.pack_bits(changed, bits)],
            "near_edited": one_permutation.likeness(prints, changed, bits),
            "near_next": one_permutation.likeness(prints, later, bits),
        })

    return one_permutation.with_next(
        _table(spark, folder, "documents"), compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    encoded = chunk_encoding.encode(_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, in integers of 1/256."""
    vectors = stored(vector_files.integer_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 256), "vectors")
    return vector_files.top_products(vectors.where("id % 50 = 0"), vectors, k=5)


def _held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled documents outside the held-out quarter."""
    labels = _table(spark, folder, "labels").where(~_held_out("doc_id")).select("doc_id", "toxic")
    return toxicity.train(toxicity.labelled_sample(documents, labels))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document and whether it reaches the threshold."""
    documents = _table(spark, folder, "documents")
    scores = toxicity.score(documents, toxicity_model(spark, documents, folder))
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled and written to eight shards whose row counts differ by one at most."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    dealt = shuffle_sharding.write_shards(
        shuffle_sharding.shuffled_shards(documents, "doc_id", "text", shards=8), fresh_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes of an earlier one, and a digest of the bytes left."""
    cleaned = column_bwt.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Every page written to WARC archives and read back; large pages with equal content are stored once.

    The page of largest id holds the content, and the others are records that refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = _table(spark, folder, "pages").select("page_id", "url", payload.alias("payload"))
    digests = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")), "digests")
    holders = digests.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stored(digests.join(holders, ["digest", "size"]).where("page_id <> holder").select("page_id", "holder"), "revisits")
    record = F.concat(F.lit("urn:page:"), F.col("page_id"))
    again = F.col("holder").isNotNull()
    rows = pages.join(revisits, "page_id", "left").select(
        record.alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.concat(F.lit("urn:page:"), F.col("holder")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"))
    archives = fresh_folder(spark, "archives")
    warc.archive(rows, archives)

    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    return warc.read(spark, archives).select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at two line ends with its middle moved last, and a digest of the text restored from that."""
    made = fill_in_middle.transform(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))
