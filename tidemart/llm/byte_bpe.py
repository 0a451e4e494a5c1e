"""Byte-level BPE with the ids of a ``tokenizers`` file, at the speed of ``tiktoken``."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that every Unicode version puts in the same class; other texts take the slower library.
COMMON = re.compile(r"[\t\n\r\x20-\x7e¡-¬®-ȳ‐-‧€]*")

#: The fast encoder gives up within a million white-space characters in a row; the other one takes them.
LONG_BLANK = re.compile(r"\s{100000}")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts exactly as ``tokenizers`` does with a byte-level BPE file and no special tokens added."""

    def __init__(self, source: str):
        self.exact = Tokenizer.from_str(source)
        self.exact.no_padding()
        self.exact.no_truncation()
        model = json.loads(source)
        self.special = [t["content"] for t in model["added_tokens"]]
        to_byte = _byte_of_char()
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        blank = len(text) >= 100_000 and LONG_BLANK.search(text)
        if not blank and COMMON.fullmatch(text) and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), "<u4")
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def byte_bpe(source: str) -> ByteBpe:
    """One encoder for each worker process and tokenizer file."""
    return ByteBpe(source)
