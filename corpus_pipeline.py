"""Prepare a folder's documents for training: clean, deduplicate, mix and tokenize.

Each stage gets what the one before kept, written as Parquet and read again, so that
a failed run can go on from the last stage that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revalloc.llm import mixing, queries, repeats, simhash, toxicity
from revalloc.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject. It learns from the folder's labels."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of the documents whose SimHash fingerprints link, the one with the smallest doc_id; repeated rows stay once."""
    groups = materialize(simhash.near_duplicates(docs))
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = materialize(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once."""
    new = {"text": F.coalesce("kept", "text"), "n_chars": F.coalesce(F.length("kept").cast("long"), "n_chars")}
    return repeats.cut_repeated_wording(docs).select(*(new.get(c, F.col(c)).alias(c) for c in docs.columns))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``position`` in the mix, by which files, and rows within them, ascend."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*", "position")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its position in the mix and its token count, with digests of its ids and of the bytes they decode to."""
    # Positions are unique even where a doc_id is not.
    placed = docs.select(F.col("position").alias("doc_id"), "text")
    digests = queries.token_digests(placed, queries.tokenizer_file("byte_bpe_50k.tiktoken")).withColumnRenamed("doc_id", "position")
    return docs.select("doc_id", "position").join(digests, "position").select("doc_id", *digests.columns)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", interleave_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns what the last one made."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
