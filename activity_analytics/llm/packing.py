"""Packs documents into training sequences with as little padding as possible.

Minimum bin slack: for each sequence, a subset-sum table over the available
lengths finds the fullest combination, which is then removed.  Documents of
equal length are interchangeable, so the search runs on the histogram of
lengths: at most ``capacity`` numbers, however many documents there are.  A
combination is used as often as the histogram allows, so the plan stays small
too.  Each piece then looks up its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.llm.bpe import default_tokenizer, encoder, read_definition
from activity_analytics.llm.storage import saved

CAPACITY = 2048
PLAN_SCHEMA = "length int, first_rank long, pieces long, per_sequence int, first_sequence long, first_offset int"


def fullest_combination(available: dict[int, int], capacity: int) -> Counter:
    """The lengths, with repeats, whose sum comes closest to ``capacity`` from below.

    The longest available length is always part of it.  Bit ``s`` of
    ``reachable`` is set if some combination of the lengths seen so far sums to ``s``.
    """
    longest = max(available)
    room = capacity - longest
    chosen = Counter({longest: 1})
    reachable, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(available, reverse=True):
        left = min(available[length] - (length == longest), room // length)
        copies = 1
        while left > 0 and not reachable >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, reachable))
            reachable |= reachable << length * copies & mask
            left -= copies
            copies *= 2
    total = reachable.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """Where the pieces of each length go, as rows of ``PLAN_SCHEMA``."""
    available = {length: n for length, n in histogram.items() if n}
    placed: Counter = Counter()
    plan, next_sequence = [], 0
    while available:
        combination = fullest_combination(available, capacity)
        times = min(available[length] // n for length, n in combination.items())
        offset = 0
        for length, n in combination.items():
            plan.append((length, placed[length], times * n, n, next_sequence, offset))
            offset += length * n
            placed[length] += times * n
            available[length] -= times * n
            if not available[length]:
                del available[length]
        next_sequence += times
    return plan


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 end_token: int = 0, keep_ids: bool = False) -> DataFrame:
    """Each document's tokens and an end token, cut only where longer than ``capacity``.

    Of a cut document only the first piece is shorter than ``capacity``.
    ``task`` and ``nth`` number the pieces of one length within a writing task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())]
                       + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder(definition.value).encode(text.as_py()), end_token).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), task,
                                 seen[end - start]) + ((part.astype("i4"),) if keep_ids else ()))
                    seen[end - start] += 1
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
        + ", ids array<int>" * keep_ids)


def pack(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset (and its ids).

    A null or empty text is a single end token.  Repeated rows are packed
    each.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, capacity, tokenizer, keep_ids=keep_ids), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    # At most ``capacity`` rows reach the driver.
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA).withColumnRenamed("pieces", "planned")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("nth")
    nth_planned = F.col("rank") - F.col("first_rank")
    return (
        pieces.join(before, ["length", "task"]).withColumn("rank", rank)
        .join(F.broadcast(plan), "length")
        .where((nth_planned >= 0) & (nth_planned < F.col("planned")))
        .select("doc_id", "piece", "start", "length", "ids_crc32",
                (F.col("first_sequence") + F.floor(nth_planned / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("first_offset") + nth_planned % F.col("per_sequence") * F.col("length")).alias("offset"),
                *["ids"] * keep_ids)
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Per sequence: its token ids, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
