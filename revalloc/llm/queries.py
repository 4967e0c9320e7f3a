"""The operators of this package over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revalloc.llm import byte_bpe, embedding_dedup, lexical, licenses, mixing, neighbours, numbering, repeats, sharding, simhash, token_files, toxicity, warc

SHARDS = 8
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _page_id(record_id: str) -> Column:
    return F.split(record_id, ":")[2].try_cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and read them back: each page's payload size, digest, and what it revisits."""
    found = warc.read_payloads(warc.write_archives(_table(spark, folder, "pages")))
    return found.select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", _page_id("refers_to").alias("refers_to")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on eight shards by doc_id, with their places there and after adding a ninth."""
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(_table(spark, folder, "documents"), tree, sharding.grown(tree))
    slotted = numbering.number_within(placed, "shard", F.col("doc_id"), ["doc_id", "size", "text_crc32"], "slot")
    return slotted.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.col("next_shard").alias("grown_shard"),
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all passages of 400 bytes that occur again from all documents; what went and a digest of the rest."""
    gone = F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", gone.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(doc_id) -> Column:
    """The fifth of documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Learn from the labelled documents that aren't held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_model(*toxicity.labelled_sample(_table(spark, folder, "documents"), labels))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, with the toxic words' places."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints link."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as byte-level BPE and decode them again; digests of both."""
    return token_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of its ids, and SHA-256 of the ids in decimal and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(rank_path)
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find all near-duplicate embeddings and the one to keep of each group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def tokenized_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    files = token_files.write_token_files(_table(spark, folder, "documents"), definition, END_ID)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave all documents, whole, by source, small sources more often than their share of rows."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("row.*", "slot", "position")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Look for licence wording in all documents: how often and where licences are named, and all labels found."""
    found = licenses.find_licenses(_table(spark, folder, "documents"))
    named = F.filter("spans", lambda s: s["template"] < len(licenses.PHRASES))
    starts = F.transform("named", lambda s: s["start"])

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels("named").alias("base_labels"), labels("spans").alias("labels"), "score",
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by their words."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
