"""Finds license notices in documents.

Notices are grouped by length.  Each group cuts the texts into windows of its
own and looks only at shingles of its own notices, so that neither other text
nor a longer notice nearby dilutes the similarity of a short one.  Each band is
the least value of one hash function over a window's set.  A group has so many
bands that a notice which makes up the least possible share of its window is
missed with a probability of at most ``MISSED``.  Exact containment of the
notice's shingles then decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.license_notices import NOTICES
from activity_analytics.llm.native_words import plain_words, shingle_hashes

SHINGLE = 5
MISSED = 1e-6
CONTAINMENT = 0.8
STRIDE = 128
"""Least stride of notices that can be found with words inserted; windows are twice as long as their stride."""


def _bands(shingles: Column, bands: Column) -> Column:
    """One row per band of a shingle set: its number and least hash."""
    return F.posexplode(F.transform(F.sequence(F.lit(0), bands - 1), lambda band: F.array_min(
        F.transform(shingles, lambda h: F.xxhash64(h, band))))).alias("band", "least")


def notice_shingles(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Per notice with a word: its distinct shingle hashes, their size in words and the notice's length in shingles.

    A notice of fewer than five words is one shingle.
    """
    words = spark.createDataFrame(list(notices.items()), "notice string, text string").select(
        "notice", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    hashes = F.lit(None).cast("array<bigint>")
    for size in range(1, SHINGLE + 1):
        fits = F.size("words") == size if size < SHINGLE else F.size("words") >= size
        hashes = F.when(fits, shingle_hashes(F.col("words"), size)).otherwise(hashes)
    return words.select("notice", F.least(F.size("words"), F.lit(SHINGLE)).alias("size"), hashes.alias("hashes")).select(
        "notice", "size", F.array_distinct("hashes").alias("wanted"), F.size("hashes").alias("length"))


def window_stride(length: int, containment: float) -> int:
    """The stride for notices of a length, equal for all of a group.

    A word put into a notice breaks ``SHINGLE - 1`` shingles.  Where too few
    would be left, a notice is found only in one piece and needs no more room.
    """
    group = 1 << (length - 1).bit_length()
    return group if (SHINGLE - 1) > (1 - containment) * group else max(STRIDE, group)


def bands_needed(wanted: int, known: int, stride: int, containment: float) -> int:
    """Bands for a notice of ``wanted`` shingles in windows that hold at most ``known`` different ones."""
    held = max(1, math.ceil(containment * wanted - 1e-9))
    share = held / (max(held, min(known, 2 * stride)) + wanted - held)
    return 1 if share == 1 else math.ceil(math.log(MISSED) / math.log(1 - share))


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and notice found: doc_id, notice, containment, first_word.

    ``containment`` is the share of the notice's shingles in the best window,
    ``first_word`` the first word there that matches a notice of its length.
    Documents without a notice or with a null text give no rows.
    """
    spark = docs.sparkSession
    templates = notice_shingles(spark, notices).collect()  # the notices are part of the program
    known: dict[tuple[int, int], set[int]] = {}
    for t in templates:
        known.setdefault((t.size, window_stride(t.length, containment)), set()).update(t.wanted)
    bands = dict.fromkeys(known, 1)
    for t in templates:
        group = t.size, window_stride(t.length, containment)
        bands[group] = max(bands[group], bands_needed(len(t.wanted), len(known[group]), group[1], containment))
    groups = spark.createDataFrame(
        [(h, *group, bands[group]) for group, hashes in known.items() for h in hashes],
        "hash long, size int, stride int, bands int")
    wanted = spark.createDataFrame(
        [(t.notice, t.wanted, t.size, stride, bands[t.size, stride]) for t in templates
         for stride in [window_stride(t.length, containment)]],
        "notice string, wanted array<bigint>, size int, stride int, bands int")

    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    hashes = [F.transform(shingle_hashes(F.col("words"), size), lambda h, at: F.struct(
        at.alias("at"), h.alias("hash"), F.lit(size).alias("size"))) for size in sorted({size for size, _ in known} or {SHINGLE})]
    every = [h for hashes_of_group in known.values() for h in hashes_of_group]
    found = words.select("doc_id", F.explode(F.concat(*hashes)).alias("found")).select("doc_id", "found.*").where(
        F.col("hash").isin(every)).join(F.broadcast(groups), ["hash", "size"])
    window = F.floor(F.col("at") / F.col("stride"))
    windows = found.withColumn("window", F.explode(F.array(window, window - 1))).groupBy(
        "doc_id", "size", "stride", "bands", "window").agg(
        F.collect_set("hash").alias("shingles"), F.min("at").alias("first_word"))
    banded = windows.select("*", _bands(F.col("shingles"), F.col("bands"))).drop("bands")
    retrieved = banded.join(F.broadcast(wanted.select(
        "notice", "wanted", "size", "stride", _bands(F.col("wanted"), F.col("bands")))), ["size", "stride", "band", "least"])
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (
        retrieved.withColumn("containment", share).where(F.col("containment") >= containment)
        .groupBy("doc_id", "notice")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("at"))).alias("best"))
        .select("doc_id", "notice", "best.containment", (-F.col("best.at")).alias("first_word"))
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
