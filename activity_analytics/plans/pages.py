"""An index of the report's pages, so that a deep page is read like the first one.

Skipping to an offset makes Spark order all rows before it.  The index holds
the ids at which each page begins and ends, so a page is a range of ids, which
the Parquet scan selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_RANGE = 1_000_000
"""Ids are numbered in ranges of this width, so that no task orders more."""


def page_index(ids: DataFrame, size: int = 50) -> DataFrame:
    """Per page of ``size`` ids in ascending order: page_no, first_id, last_id, page_rows.  ``id`` must be unique."""
    if size < 1:
        raise ValueError("a page needs at least one row")
    ranged = ids.select("id", F.floor(F.col("id") / IDS_PER_RANGE).alias("range"))
    # One row per range; database keys are dense enough for these to be few.
    before = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("id")) - 1
    return ranged.join(before, "range").select("id", (F.floor(place / size) + 1).alias("page_no")).groupBy("page_no").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("page_rows"))


def of_page(activity: DataFrame, index: DataFrame, page_no: int) -> DataFrame:
    """The activities in a page's range of ids; none for a page that does not exist."""
    page = index.where(F.col("page_no") == page_no).first()
    return activity.where(F.col("id").between(page.first_id, page.last_id)) if page else activity.limit(0)
