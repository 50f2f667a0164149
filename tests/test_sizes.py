"""Tasks of a bounded number of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from activity_analytics.operators import participants, sizes
from activity_analytics.streaming import link_counts


@pytest.fixture
def links(spark, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 100)
    return spark.range(2000).select("id", F.lit(3).alias("record_type_id")).select(
        F.col("id").alias("activity_id"), (F.col("id") % 50).alias("contact_id"), "record_type_id").coalesce(1)


def test_participations_are_told_apart_in_small_tasks(spark, links, monkeypatch):
    monkeypatch.setattr(participants, "resolve", lambda once, *_, **__: once.withColumn("task", F.spark_partition_id()))
    once = participants.participations(links.union(links), links.select(F.col("activity_id").alias("id")), spark.range(50))
    tasks = [r["count"] for r in once.groupBy("task").count().collect()]
    assert sum(tasks) == 2000 and max(tasks) < 200


def test_link_counts_reduce_batches_in_small_tasks(spark, links, tmp_path):
    links.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(links.schema).parquet(f"{tmp_path}/in")
    link_counts.consume(stream, f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    stored = spark.read.parquet(f"{tmp_path}/store")
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) < 200
    assert [tuple(r) for r in link_counts.role_counts(spark, f"{tmp_path}/store").collect()] == [(3, 2000, 2000, 50)]
