"""A cleaning pipeline from raw documents to training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder
of tables, and returns a DataFrame; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm import lsh_forest, packing, recompression, table_jobs, toxicity
from clicklake.llm.storage import stored

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold."""
    model = table_jobs.toxicity_model(spark, docs, sf_dir)
    toxic = toxicity.score(docs, model).where(F.col("score") >= TOXIC).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    copies = lsh_forest.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document holds; documents with nothing left go.

    Documents without such passages keep their text as it is.
    """
    cut = recompression.remove_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
    both = docs.alias("own").join(cut.alias("cut"), "doc_id", "left")
    left = both.where("cut.n_removed is null or cut.n_removed < cut.n_words")
    new = {"text": F.coalesce("cut.kept_text", "own.text"), "n_chars": F.coalesce(F.length("cut.kept_text"), "own.n_chars")}
    return left.select(*[new.get(c, F.col("doc_id" if c == "doc_id" else f"own.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; one row per piece with its token ids."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
