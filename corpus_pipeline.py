"""Turns a table of raw documents into packed training sequences.

Each stage gets the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns the packed pieces.  The
result of each stage is stored before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from activity_analytics.llm.decontamination import without_contaminated
from activity_analytics.llm.language import with_known_language
from activity_analytics.llm.near_duplicates import without_near_duplicates
from activity_analytics.llm.packing import pack
from activity_analytics.llm.repeated_phrases import without_repeated_phrases
from activity_analytics.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no recognisable language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles."""
    return without_near_duplicates(docs)


def cut_repeated_phrases(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut phrases that an earlier document already has."""
    return without_repeated_phrases(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens; each piece comes with its token ids."""
    return pack(docs, keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated phrases", cut_repeated_phrases),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stored and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
