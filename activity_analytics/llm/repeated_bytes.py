"""Removes byte strings of 50 bytes or more that an earlier document already has.

1. Every 50-byte string has an anchor, the 16-byte string of least hash in it.
   Equal strings have equal anchors, so only passages around anchors that
   several documents share can recur.
2. These passages meet in the shard of their anchor.  Where all passages of an
   anchor are the same, so are their strings.  A suffix array of the others
   puts equal 50-byte strings side by side, and the common prefixes of
   neighbours show where they begin and end.
3. The answer goes back to the documents' blocks as one bit for each place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.blocks import Block, judge_keys, read_flags, text_blocks, unpack
from activity_analytics.llm.hashing import BASE, mix
from activity_analytics.llm.storage import saved, shuffle_partitions
from activity_analytics.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50
ANCHOR = 16
BLOCKS_PER_SHARD = 2


class Passages:
    """The stretches of a block's text whose 50-byte strings share one anchor."""

    def __init__(self, block: Block, length: int):
        self.block, self.length = block, length
        self.data = b"".join(block.texts)
        self.sizes = np.array([len(t) for t in block.texts], dtype=np.int64)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        places = max(0, len(owner) - length + 1)
        grams, factor, n = np.frombuffer(self.data, dtype=np.uint8).astype(np.uint64) + np.uint64(1), BASE, 1
        while n < ANCHOR:
            grams = grams[:-n] * factor + grams[n:]
            factor, n = np.uint64(int(factor) ** 2 % (1 << 64)), n * 2
        least, n = mix(grams), 1
        width = length - ANCHOR + 1
        while n < width:
            step = min(n, width - n)
            least, n = np.minimum(least[:-step], least[step:]), n + step
        inside = owner[:places] == owner[length - 1:] if places else np.zeros(0, dtype=bool)
        new = np.ones(places, dtype=bool)
        new[1:] = (least[1:places] != least[:places - 1]) | (owner[1:places] != owner[:places - 1]) | ~inside[:-1]
        self.start = np.flatnonzero(new & inside)
        self.anchor = mix(least[:places][self.start])  # least values crowd near zero; shards are ranges of hashes
        breaks = np.append(np.flatnonzero(new | ~inside), places)
        self.places = breaks[np.searchsorted(breaks, self.start, side="right")] - self.start
        self.owner = owner[self.start]

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct anchors with the first and last document holding each."""
        order = np.argsort(self.anchor, kind="stable")
        ordered = self.anchor[order]
        new = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(order) else order
        last = order[np.append(new[1:], len(order)) - 1] if len(new) else new
        ids = self.block.doc_ids[self.owner]
        return ordered[new], ids[order[new]], ids[last]

    def shared(self, flags: np.ndarray, shards: int) -> tuple[dict[int, dict[bytes, int]], np.ndarray]:
        """Per shard, the distinct passages at shared anchors with the number of the first; and all their numbers."""
        found = np.flatnonzero(flags[np.searchsorted(self.keys()[0], self.anchor)]) if len(flags) else self.start[:0]
        contents: dict[int, dict[bytes, int]] = {}
        shard = ((self.anchor[found] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).tolist()
        begins, ends = self.start[found].tolist(), (self.start + self.places + self.length - 1)[found].tolist()
        for s, begin, end, number in zip(shard, begins, ends, found.tolist()):
            contents.setdefault(s, {}).setdefault(self.data[begin:end], number)
        return dict(sorted(contents.items())), found


def first_holders(contents: dict[bytes, int], length: int) -> np.ndarray:
    """For each 50-byte string of the passages, in order, the least document among all that hold it."""
    if not contents:
        return np.zeros(0, dtype=np.int64)
    text = np.frombuffer(b"".join(contents), dtype=np.uint8)
    sizes = np.array([len(c) for c in contents])
    holder = np.repeat(np.array(list(contents.values()), dtype=np.int64), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    holder[left < length] = np.iinfo(np.int64).max  # such a string would run into the next passage
    order = suffix_array(text, depth=length)
    groups = np.flatnonzero(common_prefixes(text, order, length)[order] < length)
    holder[order] = np.repeat(np.minimum.reduceat(holder[order], groups), np.diff(np.append(groups, len(order))))
    return holder[left >= length]


def in_several_documents(starts: np.ndarray, times: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(first, starts) < np.maximum.reduceat(last, starts), times)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller doc_id.  Null, empty and shorter texts lose
    nothing.  ``kept`` is binary, as a cut may fall inside a character.
    doc_id must be unique.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Passages]]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield row, Passages(unpack(row["doc_ids"], row["sizes"], row["data"]), length)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, passages in rows(batches):
            contents = passages.shared(read_flags(row["flags"]), shards)[0]
            numbers = [list(part.values()) for part in contents.values()]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(list(contents), pa.int32()), "block": pa.array([row["block"]] * len(contents), pa.int64()),
                "sizes": pa.array([[len(c) for c in part] for part in contents.values()], pa.list_(pa.int32())),
                "first": pa.array([passages.block.doc_ids[passages.owner[n]] for n in numbers], pa.list_(pa.int64())),
                "anchors": pa.array([passages.anchor[n].view(np.int64) for n in numbers], pa.list_(pa.int64())),
                "data": pa.array([b"".join(part) for part in contents.values()], pa.binary())})

    def judge(sent: pd.DataFrame) -> pd.DataFrame:
        least: dict[int, dict[bytes, int]] = {}
        """Per anchor, its distinct passages with the least document holding each."""
        entries = []
        for sizes, first, anchors, data in zip(sent["sizes"], sent["first"], sent["anchors"], sent["data"]):
            ends = np.cumsum(sizes).tolist()
            entries.append([(data[e - s:e], document, least.setdefault(anchor, {}))
                            for s, e, document, anchor in zip(sizes.tolist(), ends, first.tolist(), anchors.tolist())])
            for part, document, same_anchor in entries[-1]:
                same_anchor[part] = min(document, same_anchor.get(part, document))
        differing = {part: document for parts in least.values() if len(parts) > 1 for part, document in parts.items()}
        holders = first_holders(differing, length)
        ends = np.cumsum([len(c) - length + 1 for c in differing]).tolist()
        place = {c: slice(e - len(c) + length - 1, e) for c, e in zip(differing, ends)}
        flags = [np.concatenate([holders[place[part]] < document if len(same_anchor) > 1
                                 else np.full(len(part) - length + 1, same_anchor[part] < document)
                                 for part, document, same_anchor in parts]) for parts in entries]
        return pd.DataFrame({"block": sent["block"], "shard": sent["shard"], "size": [len(f) for f in flags],
                             "bits": [np.packbits(f).tobytes() for f in flags]})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, passages in rows(batches):
            contents, found = passages.shared(read_flags(row["flags"]), shards)
            repeated = read_flags(row["repeats"])
            of, at = {}, 0
            for content, number in (item for part in contents.values() for item in part.items()):
                of[content] = (passages.owner[number], at)
                at += len(content) - length + 1
            edge = np.zeros(len(passages.data) + 1, dtype=np.int64)
            for begin, places, owner in zip(*(x[found].tolist() for x in (passages.start, passages.places, passages.owner))):
                first, at = of[passages.data[begin:begin + places + length - 1]]
                # A later document of the block repeats the first one's whole passage.
                hits = begin + (np.flatnonzero(repeated[at:at + places]) if owner == first else np.arange(places))
                edge[hits] += 1
                edge[hits + length] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            ends = np.cumsum(passages.sizes)
            parts = np.split(gone, ends[:-1])
            data = np.frombuffer(passages.data, dtype=np.uint8)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(passages.block.doc_ids), "n_bytes": pa.array(passages.sizes),
                "n_removed": pa.array([int(p.sum()) for p in parts], pa.int64()),
                "n_spans": pa.array([int(np.count_nonzero(np.diff(p.astype(np.int8), prepend=0) == 1)) for p in parts], pa.int64()),
                "kept": pa.array([d[~p].tobytes() for d, p in zip(np.split(data, ends[:-1]), parts)], pa.binary())})

    blocks = text_blocks(docs)
    # A suffix array takes about a hundred times its text, so a shard gets the passages of a few blocks' worth of text.
    shards = max(shuffle_partitions(docs.sparkSession), blocks.count() // BLOCKS_PER_SHARD)
    shared = judge_keys(blocks, lambda row: Passages(unpack(row["doc_ids"], row["sizes"], row["data"]), length).keys(),
                        in_several_documents)
    shared = saved(shared, "shared-anchors")
    passages = blocks.join(shared, "block", "left").mapInArrow(
        send, "shard int, block long, sizes array<int>, first array<long>, anchors array<long>, data binary")
    repeats = passages.groupBy("shard").applyInPandas(judge, "block long, shard int, size int, bits binary").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("shard", "size", "bits"))).alias("repeats"))
    # Both answers are bits; joined first, they move the texts only once more.
    return blocks.join(shared.join(repeats, "block", "left"), "block", "left").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of earlier documents are removed, as a digest."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
