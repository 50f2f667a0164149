"""Exactly-once micro-batch output.

``foreachBatch`` may run a micro-batch again after a failure, with the same
id and the same rows.  Writing each batch's result to its own
``batch_id=N`` folder, replacing that folder, makes such a replay
harmless: the stored result is a function of the committed batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``root`` (the ``batch_id`` column is dropped)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(root).drop("batch_id")


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, resuming from ``checkpoint``, and wait."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
