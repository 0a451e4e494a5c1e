"""Pack tokenized documents into training sequences of several lengths."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidemart.llm.byte_bpe import byte_bpe
from tidemart.llm.rows import python_ready

FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tier", pa.int64()), ("step_group", pa.int64())]


class Packer:
    """Fills sequences from pieces ``(length, number, start, ids)`` of documents.

    The tiers are powers of two up to the context length. The longest piece at hand opens a
    sequence of its tier; the gap is filled with the longest pieces that fit, mostly from
    shorter tiers, and closed with a cut piece. Once the long pieces are used up, the shorter
    ones fill sequences of their own tiers. So every sequence is full.
    """

    def __init__(self, tiers: list[int]):
        self.tiers = tiers
        self.pool: list[tuple] = []
        self.tokens = 0
        self.number = 0

    def add(self, number: int, ids: np.ndarray) -> Iterator[tuple[int, list[tuple]]]:
        """Take a document; whole context windows of a long one are sequences at once."""
        top = self.tiers[-1]
        whole = len(ids) // top * top
        for start in range(0, whole, top):
            yield top, [(top, number, start, ids[start:start + top])]
        if len(ids) > whole:
            self.keep(number, whole, ids[whole:])

    def keep(self, number: int, start: int, ids: np.ndarray) -> None:
        self.number += 1
        insort(self.pool, (len(ids), self.number, number, start, ids), key=lambda p: p[:2])
        self.tokens += len(ids)

    def take(self, index: int) -> tuple:
        length, _, number, start, ids = self.pool.pop(index)
        self.tokens -= length
        return length, number, start, ids

    def fill(self, size: int) -> list[tuple]:
        """One full sequence of ``size`` tokens, which the pool must have."""
        pieces, gap = [], size
        while gap:
            fitting = bisect_right(self.pool, gap, key=lambda p: p[0])
            length, number, start, ids = self.take(fitting - 1 if fitting else 0)
            if length > gap:
                self.keep(number, start + gap, ids[gap:])
                length, ids = gap, ids[:gap]
            pieces.append((length, number, start, ids))
            gap -= length
        return pieces

    def drain(self, last: bool) -> Iterator[tuple[int, list[tuple]]]:
        """Sequences from the pool. At the very end the rest is cut at its binary digits, which leaves no padding."""
        while self.pool:
            size = next(t for t in self.tiers if t >= self.pool[-1][0])
            if self.tokens < size:
                if not last:
                    return
                size = 1 << (self.tokens.bit_length() - 1)
            yield size, self.fill(size)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                   context: int = 2048, shortest: int = 256, step_tokens: int = 1 << 16, pool_tokens: int = 1 << 21) -> DataFrame:
    """Encode every document and lay its ids out in sequences of at most ``context`` tokens.

    ``tokenizer`` is the text of a byte-level BPE file (``byte_bpe.read_tokenizer``); ``end_id``
    is appended to each document. Each partition packs its own documents, holding about
    ``pool_tokens`` tokens at a time, so no ids are moved between machines. Sequences are as long
    as their tier: ``context`` or a power of two from ``shortest`` up. A partition's last tokens
    fill still shorter powers of two. Nothing is padded.

    Null and empty texts are documents of the end id alone; null and repeated ids are kept. An
    empty table gives an empty result; other columns are ignored.

    Returns a row per piece: the id, ``start`` (in the document), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence), ``tier`` (the sequence's length) and ``step_group``. The sequences of a step group
    hold ``step_tokens`` tokens together, but for the last group of each partition.
    """
    tiers = [1 << n for n in range(shortest.bit_length() - 1, context.bit_length())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_bpe(tokenizer), Packer(tiers)
        first = TaskContext.get().partitionId() << 32
        known: dict[int, tuple] = {}  # id and number of tokens of documents with pieces in the pool
        count = tokens = 0

        def rows(sequences: Iterator[tuple[int, list[tuple]]]) -> list[tuple]:
            nonlocal count, tokens
            out = []
            for size, pieces in sequences:
                offset = 0
                for length, number, start, ids in pieces:
                    out.append((known[number][0], start, length, zlib.crc32(ids), known[number][1], first + count, offset,
                                size, first + tokens // step_tokens))
                    offset += length
                count += 1
                tokens += size
            return out

        def table(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, t) for c, (_, t) in zip(columns[1:], FIELDS))],
                names=[id_column, *(n for n, _ in FIELDS)])

        number, id_type = 0, pa.int64()
        for batch in batches:
            id_type, found = batch.schema.field(0).type, []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                known[number] = (doc_id, len(ids))
                found += rows(packer.add(number, ids))
                number += 1
                if packer.tokens >= pool_tokens:
                    found += rows(packer.drain(last=False))
                    known = {p[2]: known[p[2]] for p in packer.pool}
            if found:
                yield table(found)
        if found := rows(packer.drain(last=True)):
            yield table(found)

    source = python_ready(docs.select(id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, " + ", ".join(f"{n} long" for n, _ in FIELDS))
