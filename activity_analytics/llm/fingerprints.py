"""I-Match fingerprints: hashes of the terms that are neither common nor rare.

A lexicon keeps the terms whose document frequency lies in a band, that is,
whose inverse document frequency does.  Each of the fingerprint's parts
belongs to one randomised, nested family of lexicon subsets, each subset half
as large as the one around it.  The part hashes the document's terms in the
smallest subset that holds any.  A small edit leaves most parts as they were,
and the share of equal parts measures likeness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.hashing import BASE, PLAIN, mix, word_hashes
from activity_analytics.llm.storage import shuffle_partitions

MIN_SHARE, MAX_SHARE = 0.005, 0.3
PARTS = 64
LEAST_TERMS = 4
"""A document with fewer lexicon terms is described by all its terms."""
TERMS_AT_ONCE = 1 << 12
"""A document with more terms has its parts computed a few at a time, which bounds memory."""


def terms(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct words of a text."""
    return np.unique(word_hashes((text or "").encode().translate(PLAIN).split()))


def build_lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Hashes of the terms held by between ``min_share`` and ``max_share`` of all documents.

    There are at most (mean distinct terms of a document) / ``min_share`` of
    them, however many documents there are, so the lexicon may be broadcast.
    """
    shards = shuffle_partitions(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        n = 0
        for batch in batches:
            n += len(batch)
            more, times = np.unique(
                np.concatenate([values[:0], *map(terms, batch.column(0).to_pylist())]), return_counts=True)
            values, counts = _summed(np.concatenate([values, more]), np.concatenate([counts, times]))
        bounds = np.searchsorted(values, [np.uint64((1 << 64) * s // shards) for s in range(1, shards)])
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(range(shards), pa.int32()),
            "terms": pa.array([v.view(np.int64) for v in np.split(values, bounds)], pa.list_(pa.int64())),
            "counts": pa.array(np.split(counts.astype(np.int32), bounds), pa.list_(pa.int32()))})

    def in_band(parts: pd.DataFrame) -> pd.DataFrame:
        values, counts = _summed(np.concatenate(parts["terms"].to_numpy()).view(np.uint64),
                                 np.concatenate(parts["counts"].to_numpy()))
        return pd.DataFrame({"term": values[(counts >= least) & (counts <= most)].view(np.int64)})

    total = docs.count()
    least, most = min_share * total, max_share * total
    found = (docs.select("text").mapInArrow(count, "shard int, terms array<long>, counts array<int>")
             .groupBy("shard").applyInPandas(in_band, "term long").toPandas())
    return np.sort(found["term"].to_numpy(dtype=np.int64).view(np.uint64))


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, each with the sum of its counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return values[first], np.add.reduceat(counts, first)


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits for each part; all zero for a text without words."""
    found = terms(text)
    at = np.searchsorted(lexicon, found)
    known = found[lexicon[np.minimum(at, len(lexicon) - 1)] == found] if len(lexicon) else found[:0]
    known = known if len(known) >= LEAST_TERMS else found
    if not len(known):
        return "0000" * PARTS
    values = mix(known)
    parts = np.concatenate([_parts(known, values, numbers) for numbers in np.array_split(
        np.arange(1, PARTS + 1, dtype=np.uint64), min(PARTS, 1 + len(known) // TERMS_AT_ONCE))])
    return np.maximum(parts, 1).astype(">u2").tobytes().hex()


def _parts(known: np.ndarray, values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The parts with these numbers: 16 bits of the combined values of each one's smallest subset."""
    ranks = mix(known + BASE * numbers[:, None])
    # The subsets of a family are the terms with at least so many leading zero bits in their rank.
    zeros = np.clip(64 - np.frexp(ranks.min(axis=1).astype(np.float64))[1], 0, 63).astype(np.uint64)
    inside = ranks <= (np.uint64(2**64 - 1) >> zeros)[:, None]
    return np.bitwise_xor.reduce(np.where(inside, values, np.uint64(0)), axis=1) >> np.uint64(48)


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column that ``columns`` maps to its name.

    Null and empty texts share one fingerprint.  Equal texts have equal ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shared.value))

    return docs.withColumns({name: of(F.col(text)) for text, name in columns.items()})


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts of two fingerprints, from 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)),
                    lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(PARTS))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return add_fingerprints(docs.select("doc_id", "text"), build_lexicon(docs), {"text": "fingerprint"}).drop("text")
