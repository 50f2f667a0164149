"""Finds text shared between documents without comparing documents.

Documents are stored in blocks of about a megabyte.  Each block sends the
distinct hashes of its pieces of text, with the first document that holds
each, to the shard of the hash.  The answer for a piece is a single bit.  A
piece that every document holds is thus sent once per block, not once per
document, and no hash is ever joined back to single documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm.storage import saved, shuffle_partitions

BLOCK_BYTES = 1 << 20
SHARDS_PER_PARTITION = 4
NO_ID = (1 << 63) - 1


@dataclass
class Block:
    """Documents in ascending order of doc_id, so a smaller index is an earlier document."""

    doc_ids: np.ndarray
    texts: list[bytes]


def text_blocks(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The documents as rows (block, doc_ids, sizes, data), the texts compressed together; null texts are empty.

    A null doc_id counts as ``NO_ID``, the last.  With ``whole_rows`` a block also has ``rows``: its documents
    with all columns, ``text`` telling only whether there is one.  No join then has to fetch them again.
    """
    docs = docs if whole_rows else docs.select("doc_id", "text")
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, rows, size = [], [], 0
        for batch in batches:
            begin, texts = 0, batch.column(text_at)
            batch = batch.set_column(text_at, "text", texts.is_valid())
            for at, (doc_id, text) in enumerate(zip(batch.column(id_at).to_pylist(), texts)):
                held.append((NO_ID if doc_id is None else doc_id, (text.as_py() or "").encode()))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield packed(number, held, [*rows, batch.slice(begin, at + 1 - begin)])
                    number, held, rows, size, begin = number + 1, [], [], 0, at + 1
            rows.append(batch.slice(begin))
        if held:
            yield packed(number, held, rows)

    def packed(number: int, held: list[tuple[int, bytes]], rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        order = sorted(range(len(held)), key=lambda i: held[i][0])
        held = [held[i] for i in order]
        data = pa.compress(b"".join(t for _, t in held), codec="zstd", asbytes=True)
        columns = {
            "block": pa.array([number], pa.int64()), "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
            "sizes": pa.array([[len(t) for _, t in held]], pa.list_(pa.int64())), "data": pa.array([data], pa.binary())}
        if whole_rows:
            columns["rows"] = pa.array([to_bytes(pa.Table.from_batches(rows).take(order))], pa.binary())
        return pa.RecordBatch.from_pydict(columns)

    return saved(docs.mapInArrow(build, "block long, doc_ids array<long>, sizes array<long>, data binary"
                                 + ", rows binary" * whole_rows), "text-blocks")


def to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(doc_ids: list[int], sizes: list[int], data: bytes) -> Block:
    whole = pa.decompress(data, decompressed_size=sum(sizes), codec="zstd", asbytes=True) if sum(sizes) else b""
    ends = np.cumsum(sizes).tolist()
    return Block(np.array(doc_ids, dtype=np.int64), [whole[e - s:e] for s, e in zip(sizes, ends)])


def planes(values: np.ndarray) -> bytes:
    """64-bit values with their bytes regrouped by place value, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: pa.Buffer, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).reshape(-1).view(dtype)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where sorted hashes pass from one shard to the next."""
    return np.searchsorted(keys, np.array([(1 << 64) * s // shards for s in range(1, shards)], dtype=np.uint64))


def judge_keys(blocks: DataFrame, keys_of: Callable[[dict], tuple[np.ndarray, ...]],
               verdict: Callable[..., np.ndarray]) -> DataFrame:
    """Per block: ``flags``, one bit for each of its keys in ascending order.

    ``keys_of`` gives a block's sorted distinct keys and arrays of 64-bit integers
    that belong to them.  ``verdict`` gets those of all blocks, ordered by key, after
    two arrays: where each distinct key begins and how many blocks hold it.
    """
    # Several shards a partition: a task judges them one after another and holds one at a time.
    shards = SHARDS_PER_PARTITION * shuffle_partitions(blocks.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            keys, *values = keys_of(row)
            bounds = shard_bounds(keys, shards)
            parts = [[planes(p) for p in np.split(x, bounds)] for x in (keys, *values)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(shards), pa.int32()), pa.array([row["block"]] * shards, pa.int64()),
                 pa.array(parts[0], pa.binary()), pa.array(list(zip(*parts[1:])), pa.list_(pa.binary()))],
                names=["shard", "block", "keys", "values"])

    def judge(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([from_planes(k.as_buffer(), np.uint64) for k in rows["keys"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        times = np.diff(np.append(starts, len(keys)))
        sizes = [len(k.as_buffer()) // 8 for k in rows["keys"]]
        del keys
        values = [np.concatenate([from_planes(row[i].as_buffer(), np.int64) for row in rows["values"]])[order]
                  for i in range(len(rows["values"][0]))]
        flags = np.zeros(len(order), dtype=bool)
        flags[order] = verdict(starts, times, *values)
        return pa.table({"block": rows["block"], "shard": rows["shard"], "size": pa.array(sizes, pa.int32()),
                         "bits": pa.array([np.packbits(f).tobytes() for f in np.split(flags, np.cumsum(sizes)[:-1])], pa.binary())})

    answers = blocks.mapInArrow(send, "shard int, block long, keys binary, values array<binary>").where(
        "length(keys) > 0").groupBy("shard").applyInArrow(judge, "block long, shard int, size int, bits binary")
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "size", "bits"))).alias("flags"))


def read_flags(flags: list[dict] | None) -> np.ndarray:
    """The bits of ``judge_keys`` for one block."""
    return np.concatenate([np.zeros(0, dtype=bool), *(
        np.unpackbits(np.frombuffer(f["bits"], dtype=np.uint8), count=f["size"]).astype(bool) for f in flags or [])])
