"""BPE encoding with content-defined chunks that documents share."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemart.llm.rows import python_ready

WINDOW = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def cut_points(data: np.ndarray, mean: int) -> np.ndarray:
    """Chunk borders in UTF-8 bytes: where a rolling hash of the last ``WINDOW`` bytes hits one value in ``mean``.

    They depend on the text around them alone, so a passage is cut alike wherever it stands.
    Borders never split a character.
    """
    if len(data) <= WINDOW:
        return np.array([len(data)])
    rolling = np.zeros(len(data) - WINDOW, np.uint64)
    for i in range(WINDOW):
        rolling = rolling * np.uint64(257) + data[i:i + len(rolling)]
    hit = ((rolling * _MULTIPLIER) >> np.uint64(40)) % np.uint64(mean) == 0
    hit &= data[WINDOW:] & 0xC0 != 0x80
    return np.append(np.flatnonzero(hit) + WINDOW, len(data))


class Recent(OrderedDict):
    """A mapping that forgets its oldest entries beyond ``most``."""

    def __init__(self, most: int):
        super().__init__()
        self.most = most

    def put(self, key: bytes, value: object) -> None:
        self[key] = value
        if len(self) > self.most:
            self.popitem(last=False)


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once, and repairs the joins.

    Made for tokenizers that drop white space and never merge across it. New words are
    encoded by the library many at a time, parted by one of its special tokens.
    """

    def __init__(self, source: str, chunk_bytes: int, chunks: int = 50_000, words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in special.values()]
        self.divider, self.divider_id = next((t.content, i) for i, t in special.items())
        self.chunk_bytes = chunk_bytes
        self.chunks, self.words = Recent(chunks), words
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that aren't known yet."""
        if len(self.known) > self.words:
            self.known = {}
        new = list(words.difference(self.known))
        plain = new
        if any(s in b" ".join(new) for s in self.special):
            plain = [w for w in new if not any(s in w for s in self.special)]
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            ids = np.array(self.encode_text(self.divider.encode().join(part).decode()), "<u4")
            ends = np.append(np.flatnonzero(ids == self.divider_id), len(ids))
            starts = np.append(0, ends[:-1] + 1)
            data = ids.tobytes()
            for word, a, b in zip(part, (4 * starts).tolist(), (4 * ends).tolist()):
                self.known[word] = data[a:b]
        for word in set(new) - set(plain):
            self.known[word] = np.array(self.encode_text(word.decode()), "<u4").tobytes()

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, data: bytes) -> bytes:
        words = data.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.known.__getitem__, words))

    def chunk(self, data: bytes) -> tuple[bytes | None, bytes, bytes]:
        """A chunk's ids without its first and last word, which may go on in the next chunk, and these words.

        None stands for the ids of a chunk that is part of one word.
        """
        if (found := self.chunks.get(data)) is not None:
            return found
        at = np.flatnonzero(SPACE[np.frombuffer(data, np.uint8)])
        found = (None, data, b"") if not len(at) else (
            self.encode_words(data[at[0]:at[-1]]), data[:at[0]], data[at[-1] + 1:])
        self.chunks.put(data, found)
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers, equal to those of one call for the whole text.

        At a join the words on both sides are encoded again as one, which takes in as many
        chunks as it needs to begin and end at white space; there both encodings agree.
        """
        data = text.encode()
        ids, word, start = [], b"", 0
        for end in cut_points(np.frombuffer(data, np.uint8), self.chunk_bytes).tolist():
            inner, first, last = self.chunk(data[start:end])
            start = end
            word += first
            if inner is not None:
                ids += [self.encode_words(word), inner]
                word = last
        ids.append(self.encode_words(word))
        return b"".join(ids)


@lru_cache(maxsize=2)
def chunk_encoder(source: str, chunk_bytes: int) -> ChunkEncoder:
    """One encoder for each worker process, so that chunks are shared by all its tasks."""
    return ChunkEncoder(source, chunk_bytes)


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                     chunk_bytes: int = 1024) -> DataFrame:
    """Encode every text with a BPE tokenizer that drops white space, and decode it again.

    ``tokenizer`` is the text of a ``tokenizers`` file. Rows keep their order and partition. Null
    and empty texts have no ids and decode to an empty text; null and repeated ids are kept, an
    empty table gives an empty result, other columns are ignored.

    Returns ``id_column, ids`` (binary, little-endian 32-bit integers) and ``decoded`` (the text that
    the ids stand for, special tokens included).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer, chunk_bytes)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [t.as_py() or "" for t in batch.column(1)]
                encoder.learn(set(" ".join(texts).encode().split()))
                ids = [encoder.encode(text) for text in texts]
                texts = [encoder.tokenizer.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False) for i in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                                 names=[id_column, "ids", "decoded"])

    source = python_ready(docs.select(id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded string")
