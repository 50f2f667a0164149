"""Byte-level BPE encoding from a ``tokenizers`` JSON file.

``tiktoken`` runs the same vocabulary several times faster than ``tokenizers``
and yields the same ids.  Texts that it cannot split, such as those with a
million spaces in a row, are encoded by ``tokenizers``.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD = regex.compile(SPLIT_PATTERN)
UNSURE = regex.compile("[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7C0-\uA7FF\uAB6C\uAB6D"
                       "\U00010000-\U0001EFFF\U00020000-\U0010FFFF]")
"""Characters that are letters in some versions of Unicode only, and rare planes."""


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies, inverted."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts; special strings inside a text become their special ids."""

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_of_symbol()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._encoding = tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.token_bytes = [b""] * (max([*ranks.values(), *self.special.values()]) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.token_bytes[i] = token

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids as unsigned 32-bit integers; a null text has none."""
        try:
            return self._encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # its regular expressions ran out of stack
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_word(self, data: bytes) -> list[int]:
        """Token ids of bytes that are not split into words first."""
        return self._encoding._encode_single_piece(data)

    def words(self, text: str) -> list[str]:
        """The words that are encoded one by one, of a text without special strings."""
        if not text.isascii() and UNSURE.search(text):
            return [text[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return WORD.findall(text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer definition."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, to be shipped to the executors (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
