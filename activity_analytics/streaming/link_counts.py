"""Running per-role link counts over a stream of participant links.

Each micro-batch is reduced to distinct (role, activity, contact) triples
with their copies and stored under its batch id; the running counts are an
ordinary aggregation over the stored triples, so repeats are counted, and
distinct activities and contacts are exact across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.operators.sizes import dealt_out
from activity_analytics.streaming.batches import read_batches, run_available, write_batch

TRIPLES = T.StructType([
    T.StructField("record_type_id", T.IntegerType()), T.StructField("activity_id", T.LongType()),
    T.StructField("contact_id", T.LongType()), T.StructField("copies", T.LongType()),
])


def consume(links: DataFrame, store: str, checkpoint: str) -> None:
    """Consume the link stream ``links`` into ``store``, resuming from ``checkpoint``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        # Dealt out first: few links repeat, so counting them where they are read only fills memory.
        key = ["record_type_id", "activity_id", "contact_id"]
        triples = dealt_out(batch, *key).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        write_batch(triples, store, batch_id)

    run_available(links.writeStream.foreachBatch(each), checkpoint)


def role_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per role: links (repeats counted), distinct activities, distinct contacts."""
    return dealt_out(read_batches(spark, store, TRIPLES), "activity_id").groupBy("record_type_id").agg(
        F.sum("copies").cast("bigint").alias("links"),
        F.countDistinct("activity_id").alias("activities"),
        F.countDistinct("contact_id").alias("contacts"),
    )
