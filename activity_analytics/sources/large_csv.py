"""Reads one large CSV file by many tasks, also where quoted fields span lines.

A split of the file may begin inside a quoted field.  Whether it does shows in
the number of quotes before it: an odd one leaves a field open.  So each split
counts its quotes, the counts are summed over the splits, and then every line
knows whether it begins a record, and which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.sources.csv_text import csv_records


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of one CSV file as (record_no, fields), from 0 for the header.

    Quotes must be balanced and stand only in quoted fields, as ``write_csv`` writes them.  A
    blank line is a record without fields.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"))
    in_order = Window.partitionBy("split").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes).withColumn("before", F.sum("quotes").over(in_order) - F.col("quotes"))

    def begins(open_before: int) -> F.Column:
        return F.count_if((F.col("before") + open_before) % 2 == 0)

    # One row per split of the file.
    earlier = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("split").agg(F.sum("quotes").alias("quotes"), begins(0).alias("closed"), begins(1).alias("open"))
    splits = splits.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    splits = splits.select("split", "odd", F.coalesce(
        F.sum(F.when(F.col("odd") == 0, F.col("closed")).otherwise(F.col("open"))).over(earlier), F.lit(0)).alias("records"))

    begun = F.sum(F.when((F.col("before") + F.col("odd")) % 2 == 0, 1).otherwise(0)).over(in_order)
    numbered = lines.join(splits, "split").select((F.col("records") + begun - 1).alias("record_no"), "split", "at", "value")
    # The lines of a record may lie in two splits.
    parts = F.array_sort(F.collect_list(F.struct("split", "at", "value")))
    texts = numbered.groupBy("record_no").agg(F.array_join(parts["value"], "\n").alias("text"))
    return texts.select("record_no", F.get(csv_records(F.concat("text", F.lit("\n"))), 0).alias("fields"))
