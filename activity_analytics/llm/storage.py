"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from activity_analytics.session import checkpoint_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, scheme included."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}
"""By default 10,000 texts at a time go to a Python worker, which holds them several times over."""


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While this lasts, queries that start send texts to Python workers in small batches."""
    before = {name: spark.conf.get(name) for name in SMALL_BATCHES}
    try:
        for name, limit in SMALL_BATCHES.items():
            spark.conf.set(name, limit)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it read back.

    Later steps then neither recompute it nor depend on the executors that did.
    """
    path = shared_folder(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
