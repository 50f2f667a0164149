"""Exact token counts, stored for every prefix of a text.

Words are encoded one by one, so the count of a prefix is that of the words
before plus that of the word it ends in.  Inside a word, the last token of a
prefix is the only one that ends there and does not merge with the last token before it.  So
each count is one more than that of a shorter prefix.  Truncation and budget questions
are then lookups.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from activity_analytics.llm.bpe import Encoder, default_tokenizer, encoder, read_definition

KEPT_WORDS = 300_000
KEPT_LENGTH = 40
SPACES_BEFORE_WORD = regex.compile(r"\s{2,}(?=\S)")


class WordSteps(dict):
    """Per word: by how much each of its characters changes the token count, as 16-bit integers."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self._encoder = encoder
        self._follows = lru_cache(maxsize=1 << 18)(self._stay_apart)
        self._tokens = ahocorasick.Automaton()
        for number, token in enumerate(encoder.token_bytes):
            if token and number not in encoder.special.values():
                self._tokens.add_word(token.decode("latin-1"), (number, len(token)))
        self._tokens.make_automaton()

    def __missing__(self, word: str) -> bytes:
        counts = self._prefix_counts(word)
        steps = array("h", map(sub, counts, [0, *counts])).tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = steps
        return steps

    def total(self, word: str) -> int:
        return int(np.frombuffer(self[word], np.int16).sum(dtype=np.int64))

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether the bytes of two tokens, or of one at the beginning, are encoded as these."""
        tokens = [right] if left is None else [left, right]
        return self._encoder.encode_word(b"".join(self._encoder.token_bytes[t] for t in tokens)) == tokens

    def _prefix_counts(self, word: str) -> list[int]:
        if word in ("'re", "'ve", "'ll"):  # without its last letter, the apostrophe is a word of its own
            return [1, 2, len(self._encoder.encode_word(word.encode()))]
        data = word.encode("utf-8")
        counts: list[int] = [0] * (len(data) + 1)
        last: list[int | None] = [None] * (len(data) + 1)
        for at, (token, size) in self._tokens.iter(data.decode("latin-1")):
            if not counts[at + 1] and self._follows(last[at + 1 - size], token):
                counts[at + 1], last[at + 1] = counts[at + 1 - size] + 1, token
        if len(data) == len(word):
            return counts[1:]
        return [n for n, following in zip(counts[1:], [*data[1:], 0]) if following & 0xC0 != 0x80]


@lru_cache(maxsize=2)
def _word_steps(definition: str) -> WordSteps:
    return WordSteps(encoder(definition))


class PrefixCounts:
    """Token counts of all prefixes of one text; ``ends`` are their lengths in UTF-8 bytes."""

    def __init__(self, text: str | None, definition: str):
        text = text or ""
        self._encoder: Encoder = encoder(definition)
        self._steps = _word_steps(definition)
        special = [s for s in self._encoder.special if s in text]
        parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text) if special else [text]
        counts, total, before, last_word = [np.zeros(1, np.int64)], 0, 0, ""
        for part in filter(None, parts):
            if part in special:
                # Until it is complete, a special string is plain text that may join the word before.
                counts.append(np.array([before + len(self._encoder.encode(last_word + part[:n]))
                                        for n in range(1, len(part))] + [total + 1]))
                total, last_word = total + 1, ""
                before = total
            else:
                words = self._encoder.words(part)
                found = total + np.cumsum(np.frombuffer(b"".join(map(self._steps.__getitem__, words)), np.int16), dtype=np.int64)
                start, total, last_word = total, int(found[-1]), words[-1]
                before = total - self._steps.total(last_word)
                # The last of several spaces belongs to the next word, but to the other spaces where the prefix ends.
                runs = [(m.start(), m.end(), m.group()) for m in SPACES_BEFORE_WORD.finditer(part)]
                for first, end, spaces in runs:
                    found[end - 1] = (found[first - 1] if first else start) + self._steps.total(spaces)
                counts.append(found)
        self.counts = np.concatenate(counts)
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        self.ends = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))

    @property
    def total(self) -> int:
        return int(self.counts[-1])

    def count_at(self, n_bytes: int) -> int:
        """Tokens of the first ``n_bytes`` bytes, which must end between characters."""
        return int(self.counts[np.searchsorted(self.ends, n_bytes)])

    def fit(self, max_tokens: int) -> int:
        """Bytes of the longest prefix of at most ``max_tokens`` tokens."""
        return int(self.ends[np.flatnonzero(self.counts <= max_tokens)[-1]])


def count_tokens(docs: DataFrame, max_tokens: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit, fit_bytes.

    ``fit_bytes`` is the length of the longest prefix that ends between
    characters and has at most ``max_tokens`` tokens.  A null text counts as empty: no
    bytes, no tokens.  Repeated rows give repeated results.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                table = PrefixCounts(text.as_py(), definition.value)
                rows.append((int(table.ends[-1]), table.total, table.total > max_tokens, table.fit(max_tokens)))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(),
                                                                            pa.int64())))],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with 1,024 tokens as the limit."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
