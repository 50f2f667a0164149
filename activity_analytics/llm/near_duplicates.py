"""Groups documents that share most of their word shingles.

1. Documents with the same set of shingles are copies; one stands for all.
2. SuperMinHash signatures of these sets are cut into bands.  Sets that agree
   in a band may be similar; bands join them into loose clusters.  Two sets of
   similarity 0.85 miss each other in all bands with probability 4e-7.
3. Within a cluster the full sets are compared, which confirms links exactly.
   Clusters of different texts beyond ``BLOCK`` are split into pairs of blocks, so
   no task holds more than two blocks.
4. Union-find within the tasks and a distributed contraction group the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.components import connected_components
from activity_analytics.llm.hashing import BASE, mix, ngram_hashes, word_hashes
from activity_analytics.llm.storage import saved
from activity_analytics.llm.superminhash import signatures

SHINGLE = 5
BANDS, ROWS = 25, 5
BLOCK = 2000


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles, or of the whole of a shorter text."""
    words = word_hashes((text or "").encode().lower().split())
    return np.unique(ngram_hashes(words, min(size, max(1, len(words)))))


def set_prints(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, key (equal for equal sets, null for empty ones) and bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            full = [s for s in sets if len(s)]
            values = signatures(full, BANDS * ROWS)
            bands = iter(ngram_hashes(values.reshape(-1), ROWS)[::ROWS].reshape(-1, BANDS).view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([_key(s) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key binary, bands array<long>")


def _key(elements: np.ndarray) -> bytes:
    return np.array([np.add.reduce(mix(elements)), np.add.reduce(mix(elements ^ BASE))]).tobytes()


def link_within(cluster: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning forest of the links between the sets of a cluster, or between those of two blocks.

    Each set in turn is compared with the later ones not yet connected to it.
    """
    ids, sets = cluster["doc_id"].to_numpy(), cluster["elements"].to_numpy()
    block, two_blocks = cluster["block"].to_numpy(), cluster["lo"].iloc[0] != cluster["hi"].iloc[0]
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        rest = later[(group[later] != group[i]) & (100 * np.minimum(sizes[later], sizes[i])
                                                   >= percent * np.maximum(sizes[later], sizes[i]))]
        if two_blocks:
            rest = rest[block[rest] != block[i]]
        if not len(rest):
            continue
        mine = np.zeros(len(values), dtype=np.int64)
        mine[parts[i]] = 1
        starts = np.concatenate(([0], np.cumsum(sizes[rest])[:-1]))
        shared = np.add.reduceat(mine[np.concatenate([parts[j] for j in rest])], starts)
        for j in rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets share at least ``percent`` % of their
    union.  ``component_id`` is the least doc_id reachable over links, and that
    document is the one kept.  Null, empty and wordless texts have no shingles
    and are linked with nothing.  doc_id must be unique.
    """
    prints = saved(set_prints(docs), "set-prints")
    originals = saved(prints.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("original"), F.first("bands").alias("bands")), "distinct-sets")

    banded = originals.select("original", F.posexplode("bands").alias("band", "value"))
    least = banded.groupBy("band", "value").agg(F.min("original").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    clusters = saved(connected_components(
        banded.join(least, ["band", "value"]).select(F.col("original").alias("a"), "b")), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))

    elements = F.pandas_udf(lambda texts: texts.map(lambda t: shingles(t).view(np.int64)), "array<long>")
    members = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("vertex"), "blocks"))
    sets = docs.select(F.col("doc_id"), "text").join(saved(members, "cluster-members"), F.col("doc_id") == F.col("vertex"))
    sets = sets.select("doc_id", "component", "block", "blocks", elements("text").alias("elements")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = sets.select("doc_id", "component", "block", F.least("block", "other").alias("lo"),
                        F.greatest("block", "other").alias("hi"), "elements").groupBy("component", "lo", "hi").applyInPandas(
        lambda cluster: link_within(cluster, percent), "a long, b long")
    groups = connected_components(links)

    known = saved(originals.select("key", "original").join(groups, F.col("original") == F.col("vertex"), "left").select(
        "key", F.coalesce("component", "original").alias("component_id")), "components")
    component = F.coalesce("component_id", "doc_id")
    return prints.join(known, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group; the columns stay as they are."""
    copies = near_duplicates(docs, percent).where("NOT kept").select("doc_id")
    return docs.join(saved(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents, linked from 85 % of their shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
