"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stages before it left, and the folder
of corpus tables. All but the last return documents with the columns they came with.

    python corpus_pipeline.py /data/corpus /data/out
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import exact_dedup, packing, quality, secret_scan, simhash
from tidemart.llm.queries import ACCEPTED, END_ID, tokenizer_file
from tidemart.llm.rows import read_table, stored, without
from tidemart.session import build_session, job_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, null and empty texts like any others. Without labels none goes."""
    labels = read_table(spark, folder, "labels")
    trees = quality.fit_quality(quality.document_statistics(quality.labelled_documents(docs, labels)), labels)
    return quality.good_documents(docs, trees, ACCEPTED)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts; all null and empty ones are one group."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("not kept"), "exact-copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words are one group."""
    prints = stored(simhash.fingerprints(docs), "simhash-prints")
    return without(docs, simhash.near_duplicates(prints).where("not kept"), "near-copies")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; documents without any, null texts among them, stay as they are."""
    ratios = secret_scan.train_markov(secret_scan.labelled_samples(docs, "doc_id", "text"))
    found = secret_scan.find_secrets(docs, ratios, output="secret_spans_")
    masked = found.withColumn("text", secret_scan.masked_text("secret_spans_"))
    hit = F.size("secret_spans_") > 0
    return masked.withColumn("n_chars", F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared job folder and read again."""
    docs, path = read_table(spark, folder, "documents"), job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
