"""Exact duplicates, screened by static filters of earlier snapshots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.fuse_filter import build_filter, contains
from tidemart.llm.rows import ROW, identified, python_ready, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass
class Snapshot:
    """Texts known so far: one row per distinct text, and filters over their keys."""

    classes: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: str | None) -> bytes:
    """What two equal texts have in common: the UTF-8 bytes without ASCII white space."""
    return (text or "").encode().translate(None, WHITE_SPACE)


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ROW``, ``id``, ``points`` (code points), ``sha`` (of the normalised text) and ``key``, its first 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(3)]
            shas = [hashlib.sha256(normalised(t)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(t or "") for t in texts], pa.int64()), pa.array(shas, pa.binary()),
                 pa.array(np.frombuffer(b"".join(s[:8] for s in shas), "<i8"))],
                names=[*ROW, "id", "points", "sha", "key"])

    source = python_ready(identified(docs, id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"{ROW[0]} long, {ROW[1]} long, id {kind}, points long, sha binary, key long")


def group_batch(rows: DataFrame) -> DataFrame:
    """One row per distinct text of a batch: ``sha, key``, the row to keep and the group's size.

    The longest original text stays, then the smallest id (null ids last), then the first row.
    """
    best = F.min(F.struct((-F.col("points")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", *ROW))
    return rows.groupBy("sha", "key").agg(best.alias("best"), F.count("*").alias("size"))


def snapshot(classes: DataFrame, bucket_rows: int = 200_000) -> Snapshot:
    """Freeze distinct texts: their table and one binary fuse filter for each bucket of keys."""
    buckets = classes.count() // bucket_rows + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        seed, size, cells = build_filter(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": [key[0]], "seed": [seed], "size": [size], "cells": [cells.tobytes()]})

    filters = (python_ready(classes).select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
               .groupBy("bucket").applyInPandas(build, "bucket long, seed long, size long, cells binary"))
    return Snapshot(classes, stored(filters, "dedup-filters"), buckets)


def screen(batch: DataFrame, known: Snapshot) -> DataFrame:
    """Digests ``sha`` of the batch that the snapshot's filters may hold: all that it has, and 1 in 256 others."""
    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or filters.empty:
            return rows[["sha"]].iloc[:0]
        found = filters.iloc[0]
        hit = contains(rows["key"].to_numpy().view(np.uint64), int(found["seed"]), int(found["size"]),
                       np.frombuffer(found["cells"], np.uint8))
        return rows.loc[hit, ["sha"]]

    keyed = batch.select("sha", "key", F.pmod("key", F.lit(known.buckets)).alias("bucket"))
    return keyed.groupBy("bucket").cogroup(known.filters.groupBy("bucket")).applyInPandas(probe, "sha binary")


def ingest(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """Merge a batch's distinct texts into those of a snapshot.

    Only digests that pass the filters are looked up in the exact table; the others are new.
    """
    if known is None:
        return stored(batch, "dedup-classes")
    positive = stored(screen(batch, snapshot(known)), "dedup-positives")
    again = batch.join(positive, "sha", "left_semi").select("sha", F.col("best").alias("best2"), F.col("size").alias("size2"))
    grown = known.join(again, "sha", "left").select(
        "sha", "key", F.least("best", "best2").alias("best"), (F.col("size") + F.coalesce("size2", F.lit(0))).alias("size"))
    matched = known.join(positive, "sha", "left_semi").select("sha")
    fresh = batch.join(matched, "sha", "left_anti").select("sha", "key", "best", "size")
    return stored(grown.unionByName(fresh), "dedup-classes")


def check_bytes(docs: DataFrame, text_column: str, classes: DataFrame, map_bits: int = 1 << 26) -> None:
    """Compare every duplicate's bytes with those of the row that stays; stop the job if any differ.

    The texts of duplicates alone are moved: a bit map of their keys, ``map_bits`` long however
    many there are, sorts out nearly all other rows where they are read.
    """
    repeated = classes.where("size > 1").select("sha", "key", F.col("best")[ROW[0]].alias("f"), F.col("best")[ROW[1]].alias("n"))
    block = 1 << 16

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(block, bool)
        bits[rows["bit"].to_numpy() % block] = True
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    blocks = (repeated.select(F.pmod("key", F.lit(map_bits)).alias("bit")).distinct()
              .withColumn("block", F.expr(f"bit div {block}")).groupBy("block")
              .applyInPandas(fill, "block long, bits binary").collect())
    table = np.zeros(map_bits // 8, np.uint8)
    for b in blocks:
        table[b["block"] * block // 8:(b["block"] + 1) * block // 8] = np.frombuffer(b["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            texts = [normalised(t.as_py()) for t in batch.column(2)]
            shas = [hashlib.sha256(t).digest() for t in texts]
            bits = np.frombuffer(b"".join(s[:8] for s in shas), "<i8") % map_bits
            rows = np.flatnonzero(marked[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns[:2], pa.array([shas[i] for i in rows], pa.binary()), pa.array([texts[i] for i in rows], pa.binary())],
                names=[*ROW, "sha", "bytes"])

    seen = stored(identified(docs, text_column).mapInArrow(suspects, f"{ROW[0]} long, {ROW[1]} long, sha binary, bytes binary")
                  , "dedup-texts")
    keepers = seen.join(repeated.select("f", "n", "sha"), (F.col(ROW[0]) == F.col("f")) & (F.col(ROW[1]) == F.col("n")), "left_semi")
    differing = (seen.join(keepers.select("sha", F.col("bytes").alias("kept_bytes")), "sha")
                 .where("bytes <> kept_bytes").count())
    if differing:
        raise RuntimeError(f"{differing} rows have the digest of another text; no row was removed")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", batches: int = 2) -> DataFrame:
    """Group rows whose texts are equal but for ASCII white space; a null text counts as empty.

    The table is taken in as ``batches`` batches. Each batch's own duplicates are grouped, then
    its distinct texts are screened against the snapshot of those before it.

    Returns for every row ``ROW, id_column, keep_id, group_size, kept, text_sha256``. Exactly
    one row of a group is kept: the longest original text, then the smallest id, then the
    first of repeated rows.
    """
    rows = stored(digests(docs, id_column, text_column), "dedup-digests")
    classes = None
    for n in range(batches):
        part = rows.where(F.pmod(F.col(ROW[1]), F.lit(batches)) == n)
        classes = ingest(stored(group_batch(part), "dedup-batch"), classes)
    check_bytes(docs, text_column, classes)
    best = F.col("best")
    return rows.join(classes.select("sha", "best", "size"), "sha").select(
        *ROW, F.col("id").alias(id_column), best["id"].alias("keep_id"), F.col("size").alias("group_size"),
        ((F.col(ROW[0]) == best[ROW[0]]) & (F.col(ROW[1]) == best[ROW[1]])).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
