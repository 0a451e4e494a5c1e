"""SimHash near-duplicates by meet-in-the-middle ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.components import connected_components, spanning_links
from tidemart.llm.rows import ROW, identified, python_ready, stored

BITS = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are split at ASCII white space with A-Z in lower case. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, repeated shingles included. Fewer words
    than ``shingle`` make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    last = ends[min(shingle, len(words)) - 1:]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[s:e], seed) for s, e in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, n, 65536):  # bounded memory for very long texts
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4) -> DataFrame:
    """``ROW`` columns, the id and ``fingerprint`` (long, the 64 bits as a signed number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(3)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(values.view(np.int64))],
                                             names=[*ROW, id_column, "fingerprint"])

    source = python_ready(identified(docs, id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {kind}, fingerprint long")


def ball(width: int, radius: int, shift: int = 0) -> np.ndarray:
    """Every mask of at most ``radius`` bits among ``width`` bits that begin at bit ``shift``."""
    masks = [sum(1 << (shift + b) for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return np.array(masks, np.uint64)


def variants(prints: DataFrame, radius: int, parts: int) -> DataFrame:
    """Rows ``part, variant, fingerprint``: what each fingerprint emits.

    The bits are cut into ``parts`` equal parts. Two fingerprints within ``radius`` bits have a
    part in which they differ in at most radius/parts bits, so they both have a variant in
    common within half of that: the point between them. With one part this is the whole ball.
    """
    width = BITS // parts
    near = -(-(radius // parts) // 2)
    masks = [(p, np.uint64(((1 << width) - 1) << (p * width)), ball(width, near, p * width)) for p in range(parts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(whole), 4096):
                own = whole[at:at + 4096]
                for part, keep, flips in masks:
                    keys = ((own & keep)[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), part, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(np.repeat(own, len(flips)).view(np.int64))], names=["part", "variant", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "part int, variant long, fingerprint long")


def _sorted_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut sorted rows into pieces (keys, fingerprints) that split no key, unless a key has over ``most`` rows."""
    rest = None
    for batch in batches:
        part, variant, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        rows = np.stack([part.astype(np.int64), variant, prints])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        if not rows.shape[1]:
            continue
        same = (rows[:2] == rows[:2, -1:]).all(axis=0)
        cut = rows.shape[1] - int(same[::-1].argmin() if not same.all() else len(same))
        if rows.shape[1] - cut > most + 1:  # a crowded key is only marked, so its start is enough
            yield rows[:2], rows[2]
            rest = rows[:, -(most + 1):]
            continue
        if cut:
            yield rows[:2, :cut], rows[2, :cut]
        rest = rows[:, cut:]
    if rest is not None and rest.shape[1]:
        yield rest[:2], rest[2]


def colliding_pairs(emitted: DataFrame, radius: int, crowd: int) -> DataFrame:
    """Links ``a, b`` that connect what the verified pairs of fingerprints with a variant in common connect.

    A variant shared by over ``crowd`` fingerprints isn't compared pair by pair: each of them
    comes out once with a null ``b``, to be linked by ``link_crowded``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _sorted_runs(batches, crowd):
            first = np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            run_of = np.cumsum(first) - 1
            size = np.bincount(run_of)[run_of]
            crowded = np.unique(prints[size > crowd])
            pairs = [(prints[:0], prints[:0])]
            small = np.flatnonzero((size > 1) & (size <= crowd))
            for step in range(1, crowd):
                left = small[:-step] if len(small) > step else small[:0]
                right = small[step:]
                together = run_of[left] == run_of[right]
                if not together.any():
                    break
                a, b = prints[left[together]], prints[right[together]]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= radius
                pairs.append((a[near], b[near]))
            a, b = spanning_links(*(np.concatenate(x) for x in zip(*pairs)))
            a, b = a[a != b], b[a != b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a, crowded])), pa.concat_arrays([pa.array(b), pa.nulls(len(crowded), pa.int64())])], names=["a", "b"])

    return (emitted.repartition("part", "variant").sortWithinPartitions("part", "variant", "fingerprint")
            .mapInArrow(run, "a long, b long"))


def link_crowded(prints: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of crowded variants, one row at most for each of a variant's fingerprints.

    Here each fingerprint emits its whole ball of half the radius. Any two that meet at a
    point are then within the radius, so all can be tied to the smallest one there.
    """
    emitted = variants(prints, radius, 1)
    least = emitted.groupBy("variant").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return emitted.join(least, "variant").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(prints: DataFrame, id_column: str = "doc_id", radius: int = 4, parts: int = 2,
                    crowd: int = 512) -> DataFrame:
    """Add ``component_id``, the smallest id among the documents reachable by links, and ``kept``.

    One row of each component is kept: the one with that id, the first if the id is repeated.

    ``prints`` comes from ``fingerprints``. Documents are linked if their fingerprints differ in
    at most ``radius`` (even) bits; equal ones are joined first, so a group of copies counts once.
    Null ids are ignored for the smallest id unless a component has no other.
    """
    if radius % 2:
        raise ValueError("the radius must be even, so that two balls of half of it meet")
    own = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), *ROW)
    classes = stored(prints.groupBy("fingerprint").agg(F.min(own).alias("least")), "simhash-classes")
    pairs = stored(colliding_pairs(variants(classes, radius, parts), radius, crowd).distinct(), "simhash-pairs")
    crowded = pairs.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    links = pairs.where("b is not null").union(link_crowded(crowded, radius))
    found = connected_components(links)
    named = classes.join(found, classes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("best"))
    labels = stored(named.join(smallest, "component").select("fingerprint", "best"), "simhash-components")
    return prints.join(labels, "fingerprint").select(
        *ROW, id_column, "fingerprint", F.col("best")["id"].alias("component_id"),
        ((F.col(ROW[0]) == F.col("best")[ROW[0]]) & (F.col(ROW[1]) == F.col("best")[ROW[1]])).alias("kept"))
