"""Language-model scores from a log-frequency Bloom filter of quantised n-gram counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.rows import ROW, identified, python_ready, stored

PROBES = 6
BITS_PER_ENTRY = 9  # with 6 probes about 1 in 75 absent entries is held to be present
#: Least counts of the levels: every number up to 4, then steps of two fifths.
LEVELS = np.unique(np.concatenate([[1, 2, 3], np.ceil(4 * 1.4 ** np.arange(100))]))
#: The count that a level stands for: the middle of those that it covers.
COUNTS = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2, LEVELS[-1:]])
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


#: Keys have 48 bits: the chance that two are equal stays far below the filter's own error.
KEY_BYTES, KEY_SHIFT = 6, np.uint64(16)


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Each text's words, parted by ASCII white space and with A-Z in lower case, then an empty one for its end."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise(plain, "", " ")))


def mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _B
    return keys ^ (keys >> np.uint64(29))


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, the way in which they compress best."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(KEY_BYTES, -1).T
    return keys.view("<u8").ravel()


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The filter block of each key. Blocks are ranges of keys, so sorted keys use one after another."""
    return ((keys >> np.uint64(16)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def numbered(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of some texts, their 64-bit hashes, all tokens as positions among them, and each text's length."""
    tokens = tokens_of(texts)
    coded = tokens.flatten().dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(t, 7) for t in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return coded.dictionary, hashes, coded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy().astype(np.int64)


def pair_keys(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; a text's first token follows the end of another."""
    own = hashes[places]
    return mix(np.roll(own, 1) * _A + own) >> KEY_SHIFT


@dataclass
class CountFilter:
    """A Bloom filter in blocks. A key of level q is entered as (key, 1) to (key, q)."""

    starts: np.ndarray  # of each block, in bits; one more than there are blocks
    bits: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for an absent one: probe 1, 2, ... until an entry is missing.

        Repeated keys are looked up once, in sorted order, which keeps to one block at a time.
        """
        keys, place_of = np.unique(keys, return_inverse=True)
        found = np.zeros(len(keys), np.int64)
        block = block_of(keys, len(self.starts) - 1)
        start, size = self.starts[block], (self.starts[1:] - self.starts[:-1])[block]
        left = np.flatnonzero(size > 0)
        level = 0
        while len(left) and level < len(LEVELS):
            level += 1
            present = np.arange(len(left))
            for place in entry_bits(keys[left], level, size[left]):
                at = start[left[present]] + place[present]
                present = present[(self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1) > 0]
            left = left[present]
            found[left] = level
        return found[place_of]


def entry_bits(keys: np.ndarray, level: int, size: np.ndarray) -> Iterator[np.ndarray]:
    """The ``PROBES`` bits of the entry (key, level) in blocks of ``size`` bits."""
    place = mix(keys + np.uint64(level * int(_A) & 0xFFFFFFFFFFFFFFFF))
    step = place * _B | np.uint64(1)
    size, half = size.astype(np.uint64), np.uint64(32)
    for _ in range(PROBES):
        yield ((place >> half) * size >> half).astype(np.int64)
        place = place + step


def packed_blocks(keys: np.ndarray, counts: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Rows ``block, keys, counts`` with the keys of each filter block in order."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype("<u4")
    block = block_of(keys, blocks)
    cuts = np.flatnonzero(np.diff(block)) + 1
    return pa.RecordBatch.from_arrays(
        [pa.array(block[np.append(0, cuts)]), pa.array([pack_keys(k) for k in np.split(keys, cuts)], pa.binary()),
         pa.array([c.tobytes() for c in np.split(counts, cuts)], pa.binary())], names=["block", "keys", "counts"])


def build_filters(counted: DataFrame, blocks: int, max_bytes: int) -> list[tuple[int, int, DataFrame]]:
    """Build the blocks of a filter from rows ``block, keys, counts`` (packed arrays) where Spark has grouped them.

    Returns runs of blocks, each at most ``max_bytes`` in size (or one block): first, end, and their table.
    """
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack_keys(k) for k in rows["keys"]])
        counts = np.concatenate([np.frombuffer(c, "<u4") for c in rows["counts"]])
        distinct, place = np.unique(keys, return_inverse=True)
        level = np.searchsorted(LEVELS, np.bincount(place, counts), side="right")
        size = int(level.sum() * BITS_PER_ENTRY // 8 + 1) * 8
        bits = np.zeros(size, bool)
        for q in range(1, int(level.max()) + 1):
            own = distinct[level >= q]
            for place in entry_bits(own, q, np.full(len(own), size)):
                bits[place] = True
        return pd.DataFrame({"block": [key[0]], "size": [size], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    table = stored(counted.groupBy("block").applyInPandas(build, "block long, size long, bits binary"), "lm-filter")
    total = table.agg(F.sum("size")).first()[0] or 0
    slices = min(blocks, int(total // 8 // max_bytes) + 1)
    borders = [blocks * i // slices for i in range(slices + 1)]
    return [(a, b, table.where(F.col("block").between(a, b - 1))) for a, b in zip(borders, borders[1:])]


def collect_filter(table: DataFrame, blocks: int) -> CountFilter:
    """Bring some blocks of a filter together; absent ones are empty."""
    sizes, parts = np.zeros(blocks, np.int64), {}
    for row in table.collect():
        sizes[row["block"]], parts[row["block"]] = row["size"], row["bits"]
    bits = b"".join(parts[b] for b in sorted(parts))
    return CountFilter(np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(bits or b"\0", np.uint8))


def count_tokens(texts: DataFrame, flush: int = 300_000) -> DataFrame:
    """``token, n``: exact counts over one column of texts, added up in the tasks before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                counted = tokens_of(batch.column(0).slice(at, 1000)).flatten().value_counts()
                held.append(pa.RecordBatch.from_arrays(counted.flatten(), names=["token", "n"]))
                size += len(counted)
                if size > 4 * flush:
                    held = added(held)
                    size = sum(len(h) for h in held)
                    if size > flush:
                        yield from held
                        held, size = [], 0
        if held:
            yield from added(held)

    def added(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by("token", use_threads=False).aggregate([("n", "sum")])
        return table.select(["token", "n_sum"]).rename_columns(["token", "n"]).to_batches()

    return texts.mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, blocks: int, flush: int = 2_000_000) -> DataFrame:
    """Packed counts of token pairs by filter block, added up in the tasks before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                _, hashes, places, _ = numbered(batch.column(0).slice(at, 1000))
                held.append(pair_keys(hashes, places))
                size += len(held[-1])
                if size > flush:
                    yield packed(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    def packed(keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        return packed_blocks(keys, counts, blocks)

    return texts.mapInArrow(run, "block long, keys binary, counts binary")


def with_levels(source: DataFrame, filters: list[tuple[int, int, DataFrame]], blocks: int) -> DataFrame:
    """Add ``levels``: each token's level in a filter of single tokens that is too large to be sent as one.

    Every slice of the filter reads the tokens that belong to it, one byte each. A text's
    bytes are listed by slice and then by place; ``in_place`` puts them back.
    """
    def read(part: int, singles, first: int, end: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    _, hashes, places, lengths = numbered(batch.column(2))
                    keys = hashes >> KEY_SHIFT
                    own = block_of(keys, blocks)
                    mine = (own >= first) & (own < end)
                    found = np.zeros(len(keys), np.uint8)
                    found[mine] = singles.value.levels(keys[mine])
                    taken = mine[places]
                    ends = np.cumsum(np.add.reduceat(taken.astype(np.int64), np.cumsum(lengths) - lengths))
                    levels = pa.array([x.tobytes() for x in np.split(found[places[taken]], ends[:-1])], pa.binary())
                    rows = pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([part] * batch.num_rows, pa.int32()), levels],
                                                      names=[*ROW, "part", "levels"])
                    yield rows.filter(pc.greater(pc.binary_length(levels), 0))
        return run

    context, parts = source.sparkSession.sparkContext, None
    texts = source.select(*ROW, F.col(f"`{source.columns[-1]}`"))
    for part, (first, end, table) in enumerate(filters):
        singles = context.broadcast(collect_filter(table, blocks))
        found = texts.mapInArrow(read(part, singles, first, end), f"{ROW[0]} long, {ROW[1]} long, part int, levels binary")
        parts = found if parts is None else parts.union(found)
    levels = parts.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("part", "levels")))["levels"].alias("levels"))
    return stored(source.join(levels, ROW).select(*(F.col(f"`{c}`") for c in source.columns), "levels"), "lm-levels")


def in_place(levels: pa.ListArray, own: np.ndarray, lengths: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The level of each token from the column of ``with_levels``; ``own`` is its filter block, ``borders`` where slices end."""
    placed = np.zeros(len(own), np.uint8)
    order = np.lexsort((np.searchsorted(borders, own, side="right"), np.repeat(np.arange(len(lengths)), lengths)))
    placed[order] = np.frombuffer(b"".join(levels.flatten().to_pylist()), np.uint8)
    return placed


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                prior: float = 200.0, common: int = 1_000_000, max_filter_bytes: int = 256 << 20,
                block_tokens: int = 1_000_000) -> DataFrame:
    """Score every text by a token-pair model of the rows where ``learn_from`` holds.

    The model: p(w | v) = (c(vw) + prior * p(w)) / (c(v) + prior), p(w) = (c(w) + 0.1) / (N + 0.1 (V + 1)),
    with all counts read from filters, where they are rounded to ``LEVELS``. The filter of pairs
    grows with the number of distinct pairs. It is broadcast in slices of at most
    ``max_filter_bytes``, and each slice scores the pairs that belong to it. The filter of single
    tokens goes along with every slice; if it is larger than that size, it is read in slices
    first, and the texts carry their tokens' levels. Scores don't depend on the number of slices.

    ``base_score`` uses the exact counts for p(w) alone. The at most ``common`` tokens that make up
    over 1/``common`` of the corpus each are sent to all workers; the others, none of which can
    crowd a partition, are joined.

    Null and empty texts consist of the end token. Rows with null or repeated ids are scored
    one by one. Without any row to learn from all tokens are equally likely. Other columns of
    ``docs`` aren't returned.

    Returns ``ROW``, the id, ``n_tokens, n_known, train_tokens, base_score, score`` (log10).
    """
    python_ready(docs)
    training = docs.where(learn_from).select(text_column)
    vocabulary = stored(count_tokens(training), "lm-tokens")
    size, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = total // block_tokens + 1

    def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            keys = np.fromiter((xxhash.xxh64_intdigest(t, 7) for t in batch.column(0).to_pylist()), np.uint64, batch.num_rows) >> KEY_SHIFT
            counts = np.minimum(batch.column(1).to_numpy(), 2 ** 32 - 1).astype("<u4")
            yield packed_blocks(keys, counts, blocks)

    packed = vocabulary.mapInArrow(pack_tokens, "block long, keys binary, counts binary")
    context = docs.sparkSession.sparkContext
    source = identified(docs, id_column, text_column)
    filters = build_filters(packed, blocks, max_filter_bytes)
    borders = np.array([end for _, end, _ in filters])
    carried = len(filters) > 1
    singles = None if carried else context.broadcast(collect_filter(filters[0][2], blocks))
    if carried:
        source = with_levels(source, filters, blocks)
    often = context.broadcast({r["token"]: r["n"] for r in vocabulary.where(F.col("n") * common > total).collect()})
    unseen, scale = 0.1, np.log10(total + 0.1 * (size + 1))

    def score(pairs, first: int, end: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    distinct, hashes, places, lengths = numbered(batch.column(3))
                    starts = np.cumsum(lengths) - lengths
                    alone = hashes >> KEY_SHIFT
                    if carried:
                        one = COUNTS[in_place(batch.column(4), block_of(alone, blocks)[places], lengths, borders)]
                    else:
                        one = COUNTS[singles.value.levels(alone)][places]
                    keys = pair_keys(hashes, places)
                    before = np.roll(one, 1)
                    own = block_of(keys, blocks)
                    mine = (own >= first) & (own < end)
                    both = np.zeros(len(keys))
                    both[mine] = COUNTS[pairs.value.levels(keys[mine])]
                    both = np.minimum(both, np.minimum(before, one))
                    chance = (one + unseen) / 10 ** scale
                    logs = np.where(mine, np.log10((both + prior * chance) / (before + prior)), 0)
                    columns = [*batch.columns[:3], pa.array(np.add.reduceat(logs, starts))]
                    if first:  # the exact part is done with the first slice
                        nothing = [pa.array([0] * batch.num_rows, t) for t in (pa.int64(), pa.int64(), pa.float64())]
                        yield pa.RecordBatch.from_arrays([*columns, *nothing, pa.nulls(batch.num_rows, pa.list_(pa.string()))], names=names)
                        continue
                    counts = np.fromiter((often.value.get(t, 0) for t in distinct.to_pylist()), np.int64, len(distinct))
                    frequent = counts[places] > 0
                    base = np.where(frequent, np.log10(counts[places] + unseen) - scale, 0)
                    known_in = np.add.reduceat(frequent.astype(np.int64), starts)
                    ends = np.cumsum(lengths - known_in)
                    rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                    distinct.take(pa.array(places[~frequent])))
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(lengths), pa.array(known_in), pa.array(np.add.reduceat(base, starts)), rare], names=names)
        return run

    names = [*ROW, id_column, "score", "n_tokens", "n_known", "base_score", "rare"]
    kind = source.schema[id_column].dataType.simpleString()
    schema = (f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {kind}, score double, n_tokens long, n_known long, "
              "base_score double, rare array<string>")
    scored = None
    for first, end, table in build_filters(count_pairs(training, blocks), blocks, max_filter_bytes):
        pairs = context.broadcast(collect_filter(table, blocks))
        part = source.mapInArrow(score(pairs, first, end), schema)
        scored = part if scored is None else scored.union(part)
    scored = stored(scored, "lm-scores")

    rare = (scored.select(*ROW, F.explode("rare").alias("token")).join(vocabulary, "token", "left")
            .groupBy(*ROW).agg(F.count("n").alias("n_known"),
                               F.sum(F.log10(F.coalesce("n", F.lit(0)) + unseen) - float(scale)).alias("base_score")))
    parts = scored.select(*ROW, id_column, "score", "n_tokens", "n_known", "base_score").unionByName(rare, allowMissingColumns=True)
    return parts.groupBy(*ROW).agg(
        F.max(id_column).alias(id_column), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
