"""Finds the nearest vectors of many queries by inner product, without an index.

1. Queries and vectors are packed into blocks, and each pair of a query block and a
   vector block is a tile of the product matrix.
2. A tile multiplies the vectors rounded to 8-bit integers.  What rounding can have changed
   is bounded, so only pairs that may be among the nearest survive.
3. Survivors are computed again from the original vectors.  A heap merges the
   sorted results of a query's tiles.
"""

from __future__ import annotations

import heapq
import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.llm.storage import saved

QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
STRIP = 256
"""Queries of a tile that are multiplied at once."""
EXACT_SUM = 1024
"""So many products of 8-bit integers add up exactly in 32-bit floating point."""


class Rounded:
    """Vectors as 8-bit integers times a scale, with the lengths that bound the error."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.integers = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.integers * self.scale[:, None]
        self.length, self.rounded_length, self.error = (
            np.linalg.norm(x, axis=1) for x in (vectors, rounded, vectors - rounded))


def products(queries: Rounded, rows: slice, vectors: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products of some queries with all vectors, and how far off each can be."""
    total = np.zeros((len(queries.scale[rows]), len(vectors.scale)))
    for at in range(0, vectors.integers.shape[1], EXACT_SUM):
        total += (queries.integers[rows, at:at + EXACT_SUM].astype(np.float32)
                  @ vectors.integers[:, at:at + EXACT_SUM].astype(np.float32).T)
    total *= queries.scale[rows, None] * vectors.scale
    off = queries.rounded_length[rows, None] * vectors.error + queries.error[rows, None] * vectors.length
    off += 1e-12 * queries.length[rows, None] * vectors.length  # for the rounding of this arithmetic itself
    return total, off


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query in a tile, as (query number, id, score) from the nearest."""
    found = []
    small_queries, small_vectors = Rounded(queries), Rounded(vectors)
    for at in range(0, len(queries), STRIP):
        near, off = products(small_queries, slice(at, at + STRIP), small_vectors)
        own = query_ids[at:at + STRIP, None] == ids
        near[own] = -np.inf
        least = near - off
        limit = np.partition(least, -k, axis=1)[:, -k, None] if least.shape[1] > k else -np.inf
        query, vector = np.nonzero((near + off >= limit) & ~own)
        score = np.concatenate([np.zeros(0), *(
            (queries[at + query[i:i + STRIP * k]] * vectors[vector[i:i + STRIP * k]]).sum(axis=1)
            for i in range(0, len(query), STRIP * k))])
        order = np.lexsort((ids[vector], -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((at + query[rank < k], ids[vector[order]][rank < k], score[order][rank < k]))
    return tuple(np.concatenate(part) for part in zip(*found))


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of every query row: query_id, rank, vec_id, score.

    ``vectors`` has the columns vec_id and embedding.  The score is the inner product in double
    precision; ties go to the smaller vec_id.  A query is not its own neighbour and
    gets fewer than ``k`` rows only if there are no more.  Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without vec_id.  Vectors of different
    lengths are not compared.  vec_id must be unique.
    """
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("width"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    counted = vectors.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    vector_blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in zip(counted, (VECTOR_BLOCK, QUERY_BLOCK)))
    # Of equal vectors, only those with the smallest ids can be among the nearest, one more than k as one may be the query.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        data = np.concatenate([c.flatten().to_numpy() for c in rows["embedding"].chunks])
        return pa.table({"block": [key[0].as_py()], "width": pa.array([key[1].as_py()], pa.int32()),
                         "ids": [rows["vec_id"].to_numpy().tobytes()], "data": [data.tobytes()]})

    def blocks(rows: DataFrame, number: int, purpose: str) -> DataFrame:
        packed = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias("block"), "width", "vec_id", "embedding")
        return saved(packed.groupBy("block", "width").applyInArrow(
            pack, "block long, width int, ids binary, data binary"), purpose)

    def unpack(ids: pa.Scalar, data: pa.Scalar, width: int) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(data.as_buffer(), np.float64).reshape(-1, width)

    def multiply(key: tuple, rows: pa.Table) -> pa.Table:
        sides = {q.as_py(): unpack(ids, data, key[2].as_py()) for q, ids, data in zip(rows["queries"], rows["ids"], rows["data"])}
        query, ids, scores = (nearest_in_tile(*sides[True], *sides[False], k) if len(sides) == 2
                              else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        offsets = np.append(starts, len(query)).astype(np.int32)
        return pa.table({"query_id": pa.array(sides[True][0][query[starts]] if len(starts) else [], pa.int64()),
                         "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                         "scores": pa.ListArray.from_arrays(offsets, pa.array(scores))})

    def merge(rows: pa.Table) -> pa.Table:
        tiles: dict[int, list] = {}
        for query, ids, scores in zip(*(rows[c].to_pylist() for c in ("query_id", "ids", "scores"))):
            tiles.setdefault(query, []).append([(-s, i) for s, i in zip(scores, ids)])
        nearest = [(query, rank, i, -s) for query, lists in tiles.items()
                   for rank, (s, i) in enumerate(islice(heapq.merge(*lists), k), 1)]
        columns = list(zip(*nearest)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                        names=["query_id", "rank", "vec_id", "score"])

    def tiles(packed: DataFrame, queries: bool, others: int) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        mine, theirs = ("q", "v") if queries else ("v", "q")
        return packed.select(F.col("block").alias(mine), other.alias(theirs), "width", F.lit(queries).alias("queries"), "ids", "data")

    grid = tiles(blocks(vectors.where("is_query"), query_blocks, "query-blocks"), True, vector_blocks).unionByName(
        tiles(blocks(candidates, vector_blocks, "vector-blocks"), False, query_blocks))
    found = grid.groupBy("q", "v", "width").applyInArrow(multiply, "query_id long, ids array<long>, scores array<double>")
    # A query has a row from each tile, so groups of a block's queries are as many times smaller.
    part = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks * vector_blocks)).alias("part")
    return found.groupBy(part).applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
