"""Keeping the activity report current over a stream of activity records.

Records arrive in modification order, but late rows may belong to any
earlier day and a revision can turn an earlier row non-current, so no
time window can be closed.  Instead each micro-batch recomputes the report
rows of exactly the activities it touches:

1. its records are added to a log, one folder per batch;
2. the latest version of each touched activity (by ``modified_date``) is found
   in the log, and the report rows of those that qualify are stored beside it.

The current report row of an activity is the one that the last batch with a
record of it stored, if any.  Nothing is written twice, so the store grows with what
arrives; a replayed batch replaces its own folders, so a restart neither loses
nor repeats updates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics import REPORTED_TYPES
from activity_analytics.operators import filters
from activity_analytics.plans.reports import activity_report
from activity_analytics.sources.tables import SCHEMAS
from activity_analytics.sources.versioned import path_exists
from activity_analytics.streaming.batches import run_available, write_batch

ACTIVITY = SCHEMAS["activity"]
LOG = T.StructType([*ACTIVITY.fields, T.StructField("batch_id", T.LongType())])


def _latest(log: DataFrame, ids: DataFrame, start: dt.date, end: dt.date, types: Iterable[int]) -> DataFrame:
    """The latest versions of the activities ``ids`` that qualify for the report."""
    # A hash of the whole row breaks ties, so a recomputed task picks the same row.
    log = log.withColumn("_version", F.struct("modified_date", F.xxhash64(*log.columns)))
    newest = log.select("id", "_version").join(ids, "id", "left_semi").groupBy("id").agg(F.max("_version").alias("_newest"))
    # Long texts travel only with rows that qualify.
    return filters.qualifying(log, start, end, types).join(newest, "id").where(
        F.col("_version") == F.col("_newest")).drop("_version", "_newest").dropDuplicates(["id"])


def apply_batch(batch: DataFrame, batch_id: int, store: str, links: DataFrame, contact: DataFrame, email: DataFrame,
                start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES) -> None:
    """Add one batch of activity rows to the log and store the report rows of its activities."""
    types = list(types)
    write_batch(batch.select(ACTIVITY.fieldNames()), f"{store}/log", batch_id)
    log = batch.sparkSession.read.schema(LOG).parquet(f"{store}/log").where(F.col("batch_id") <= batch_id)
    touched = log.where(F.col("batch_id") == batch_id).select("id").distinct()
    latest = _latest(log.drop("batch_id"), touched, start, end, types).persist()
    try:
        write_batch(activity_report(latest, links, contact, email, start, end, types), f"{store}/report", batch_id)
    finally:
        latest.unpersist()


def consume(spark: SparkSession, activity_stream: DataFrame, links: DataFrame, contact: DataFrame,
            email: DataFrame, store: str, checkpoint: str, start: dt.date, end: dt.date,
            types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Consume the activity stream and return the current report."""
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, store.rstrip("/"), links, contact, email, start, end, types)

    run_available(activity_stream.writeStream.foreachBatch(each), checkpoint)
    return current_report(spark, store, links, contact, email)


def current_report(spark: SparkSession, store: str, links: DataFrame, contact: DataFrame,
                   email: DataFrame) -> DataFrame:
    """The report after the batches stored so far."""
    root = store.rstrip("/")
    no_day = dt.date(2000, 1, 1)
    schema = activity_report(spark.createDataFrame([], ACTIVITY), links, contact, email, no_day, no_day).schema
    if not path_exists(spark, f"{root}/report"):
        return spark.createDataFrame([], schema)
    last = spark.read.schema(LOG).parquet(f"{root}/log").groupBy(F.col("id").alias("civicrm_activity_id")).agg(
        F.max("batch_id").alias("batch_id"))
    rows = spark.read.schema(T.StructType([*schema.fields, LOG["batch_id"]])).parquet(f"{root}/report")
    return rows.join(last, ["civicrm_activity_id", "batch_id"], "left_semi").select(schema.fieldNames())
