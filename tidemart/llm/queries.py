"""The corpus operators over a folder of corpus tables.

Each function takes the session and the folder, applies one operator to its whole table
with production settings, and derives compact result columns (digests instead of texts).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (byte_bpe, chunk_bpe, decontamination, exact_dedup, lexical_search, lm_scoring, packing, quality, secret_scan,
                          sharding, simhash, vector_dedup, warc)
from tidemart.llm.rows import read_table, stored
from tidemart.session import job_folder

END_ID = 1
ACCEPTED = 0.7


def fold(modulus: int) -> Column:
    """A fixed fold of the documents, by the checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    held_out = fold(10) == 0
    scores = lm_scoring.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    held_out = fold(4) == 2
    scores = quality.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), may_learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings with the same label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts by format and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train_markov(secret_scan.labelled_samples(docs, "doc_id", "text"))
    spans = F.col("secret_spans")
    known = F.filter(spans, lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secret_scan.find_secrets(docs, ratios).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(spans).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a word-level BPE vocabulary and decoded again, as digests."""
    encoded = chunk_bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files and read back: type, size and digest of each payload."""
    path = job_folder(spark, "warc-files")
    pages = read_table(spark, folder, "pages")
    warc.write_warc(pages, path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    kind = pages.schema["page_id"].dataType
    return warc.read_warc(spark, path).where("last").select(
        F.col("page_id").cast(kind).alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its component of near-duplicates."""
    prints = stored(simhash.fingerprints(read_table(spark, folder, "documents")), "simhash-prints")
    return simhash.near_duplicates(prints).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark passages, and a digest of the items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    found = lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("found_id").alias("doc_id"), "score")
