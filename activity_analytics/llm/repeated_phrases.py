"""Removes phrases that an earlier document already has.

A phrase is a window of 13 consecutive words.  Shards of window hashes
confirm which windows of a block recur in other documents.  Each block
compiles the recurring windows that it holds more than once into an
Aho-Corasick automaton and streams its documents through it, which locates
every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.blocks import NO_ID, Block, judge_keys, read_flags, text_blocks, unpack
from activity_analytics.llm.hashing import ngram_hashes, word_hashes

WINDOW = 13


class Phrases:
    """The words of a block and its distinct windows in order of their hash."""

    def __init__(self, block: Block, window: int):
        self.words = [t.split() for t in block.texts]
        self.owner = np.repeat(np.arange(len(self.words)), [len(w) for w in self.words])
        self.hashes = word_hashes([w for words in self.words for w in words])
        keys = ngram_hashes(self.hashes, window)
        start = np.flatnonzero(self.owner[:len(keys)] == self.owner[window - 1:]) if len(keys) else np.zeros(0, dtype=int)
        order = np.argsort(keys[start], kind="stable")
        start, ordered = start[order], keys[start][order]
        new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else order
        self.keys, self.start = ordered[new], start[new]
        self.first = self.owner[self.start]
        self.last = self.owner[start[np.append(new[1:], len(start)) - 1]] if len(new) else self.first
        self.times = np.diff(np.append(new, len(start)))
        self.next_id = np.searchsorted(block.doc_ids, block.doc_ids, side="right")
        """Per document, the first one of the block with a greater id."""


def letters(numbers: np.ndarray, highest: int) -> np.ndarray:
    """Each number as a few letters of small alphabets, one alphabet per place.

    The automaton searches a node's branches one by one, so it needs few per node.
    """
    places = range(max(1, -(-int(highest).bit_length() // 6)))
    return np.stack([(numbers >> 6 * p & 63) + 64 * p for p in places], axis=-1)


def repeated_words(phrases: Phrases, earlier: np.ndarray, window: int) -> list[np.ndarray]:
    """Per document, which words are covered by a window that starts in an earlier one.

    ``earlier`` tells for each key whether a document before the block's first holder has it.
    """
    edge = np.zeros(len(phrases.hashes) + 1, dtype=np.int64)
    edge[phrases.start[earlier]] += 1
    np.subtract.at(edge, phrases.start[earlier] + window, 1)
    ends = np.cumsum([len(w) for w in phrases.words])
    # Windows that the block holds once are marked above; the automaton finds all places of the others.
    several = np.flatnonzero((phrases.times > 1) & (earlier | (phrases.last >= phrases.next_id[phrases.first])))
    if len(several):
        places = phrases.start[several][:, None] + np.arange(window)
        known = np.unique(phrases.hashes[places])
        at = np.minimum(np.searchsorted(known, phrases.hashes), len(known) - 1)
        numbers = letters(np.where(known[at] == phrases.hashes, at + 1, 0), len(known))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        # The value is the first document whose occurrence is a repeat.
        repeats_from = np.where(earlier, 0, phrases.next_id[phrases.first])[several].tolist()
        for word_letters, value in zip(numbers[places].reshape(len(several), -1).tolist(), repeats_from):
            automaton.add_word(tuple(word_letters), value)
        automaton.make_automaton()
        width = numbers.shape[-1]
        for document, (begin, end) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist())):
            hits = [last // width for last, value in automaton.iter(tuple(numbers[begin:end].reshape(-1).tolist()))
                    if document >= value]
            hits = np.array(hits, dtype=int) + begin
            np.add.at(edge, hits - window + 1, 1)
            np.subtract.at(edge, hits + 1, 1)
    return np.split(np.cumsum(edge)[:-1] > 0, ends[:-1])


def flagged_blocks(docs: DataFrame, window: int, whole_rows: bool = False) -> DataFrame:
    """Blocks of documents with ``flags``: which of their windows an earlier document of another block has."""

    def keys_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
        block = unpack(row["doc_ids"], row["sizes"], row["data"])
        phrases = Phrases(block, window)
        return phrases.keys, block.doc_ids[phrases.first]

    def has_earlier(starts: np.ndarray, times: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(first, starts), times) < first

    blocks = text_blocks(docs, whole_rows)
    return blocks.join(judge_keys(blocks, keys_of, has_earlier), "block", "left")


def cut_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[dict, Block, list[np.ndarray], list[str]]]:
    """Per block: its row, its documents, which of their words are repeated, and what stays of their texts."""
    for row in (r for batch in batches for r in batch.to_pylist()):
        block = unpack(row["doc_ids"], row["sizes"], row["data"])
        phrases = Phrases(block, window)
        covered = repeated_words(phrases, read_flags(row["flags"]), window)
        yield row, block, covered, [b" ".join([w for w, gone in zip(words, c.tolist()) if not gone]).decode()
                                    for words, c in zip(phrases.words, covered)]


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, its remaining words joined by spaces.

    Words are separated by ASCII white space and compared unchanged.  A word
    goes if a window that covers it also starts in a document with a smaller
    doc_id.  Null, empty and shorter texts lose nothing.  Rows with the same
    doc_id don't count as earlier than each other; a null doc_id is the last.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, covered, kept in cut_blocks(batches, window):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.doc_ids, mask=block.doc_ids == NO_ID),
                "n_words": pa.array([len(c) for c in covered], pa.int64()),
                "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()), "kept": pa.array(kept, pa.string())})

    return flagged_blocks(docs, window).mapInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated phrases cut from their texts; a document left without words goes.

    A text that loses nothing stays exactly as it is, a null one too.  ``n_chars``, where there is one, follows the text.
    """
    text_at = docs.columns.index("text")
    length_at = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, covered, kept in cut_blocks(batches, window):
            rows = pa.ipc.open_stream(row["rows"]).read_all()
            changed = pa.array([bool(c.any()) for c in covered])
            texts = pa.array([t.decode() for t in block.texts], pa.string())
            texts = pc.if_else(rows.column(text_at), pc.if_else(changed, pa.array(kept, pa.string()), texts), None)
            rows = rows.set_column(text_at, "text", texts)
            if length_at is not None:
                lengths = rows.column(length_at)
                rows = rows.set_column(length_at, "n_chars", pc.if_else(
                    changed, pc.utf8_length(texts).cast(lengths.type), lengths))
            emptied = pc.and_(changed, pa.array([not k for k in kept]))
            yield from rows.filter(pc.invert(emptied)).to_batches()

    return flagged_blocks(docs, window, whole_rows=True).mapInArrow(cut, docs.schema)


def documents_without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once phrases of earlier documents are removed, as a digest."""
    return remove_repeated_phrases(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
