"""Loading uploaded export files as they arrive.

Each micro-batch of ``export_files`` rows is validated, split into loaded
and quarantined records exactly as the batch import does, and stored under
its batch id.  A file arrives in one batch only, and a replayed batch
replaces its own output, so every record is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.plans import exports
from activity_analytics.streaming.batches import read_batches, run_available, write_batch

QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
VALIDATION = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("header_present", T.BooleanType()), T.StructField("record_count", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def consume(files: DataFrame, store: str, checkpoint: str) -> None:
    """Consume the ``export_files`` stream into ``store``/{loaded,quarantine,validation}."""
    root = store.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(exports.export_file_validation(batch), f"{root}/validation", batch_id)
        rows = exports.classified_records(batch).persist()
        try:
            write_batch(rows.where(F.col("reason").isNotNull()).select("file_id", "record_no", "reason"),
                        f"{root}/quarantine", batch_id)
            write_batch(rows.where(F.col("reason").isNull()).drop("reason"), f"{root}/loaded", batch_id)
        finally:
            rows.unpersist()

    run_available(files.writeStream.foreachBatch(each), checkpoint)


def loaded(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store.rstrip('/')}/loaded", exports.IMPORT_SCHEMA)


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store.rstrip('/')}/quarantine", QUARANTINE)


def validation(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store.rstrip('/')}/validation", VALIDATION)
