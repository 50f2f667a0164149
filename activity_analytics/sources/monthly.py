"""A keyed table stored by month, where a merge rewrites only the months it touches.

Rows live in month slices chosen by a time column.  One small ``_CURRENT``
file names the folder of each month's live slice.  A merge writes all new
slices of the months it touches in one Spark job, into a fresh staging
folder, and then replaces ``_CURRENT`` by a rename, so a reader sees all of a
merge or nothing of it.  A stopped merge leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.sources.versioned import POINTER, hadoop_fs

NO_MONTH = "none"


def month_of(ts: Column) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(NO_MONTH))


class MonthlyTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, time_col: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema, self.key, self.time_col = schema, key, time_col
        self._fs = hadoop_fs(spark, self.root)
        self._pointer = f"{self.root}/{POINTER}"

    def _slices(self) -> dict[str, str]:
        """The folder of each month's live rows."""
        return json.loads(self._fs.read_text(self._pointer)) if self._fs.exists(self._pointer) else {}

    def read(self) -> DataFrame:
        """The live rows of every month."""
        paths = [f"{self.root}/{folder}" for folder in self._slices().values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, new_rows: DataFrame, touched_keys: DataFrame) -> None:
        """Replace the rows whose key is in ``touched_keys`` by ``new_rows``.

        Only months holding a touched row, before or after, are rewritten,
        each by as many tasks as its rows need.
        """
        cols = self.schema.fieldNames()
        touched = touched_keys.select(self.key).distinct()
        old = self.read().withColumn("_month", month_of(F.col(self.time_col)))
        # Stored once: the months, the range bounds and the write all read the new rows.
        stage = f"stage-{uuid.uuid4().hex}"
        arrived = f"{self.root}/{stage}-new"
        try:
            new_rows.select(cols).withColumn("_month", month_of(F.col(self.time_col))).write.parquet(arrived)
            self._replace(old, self.spark.read.parquet(arrived), touched, stage)
        finally:
            self._fs.delete_tree(arrived)

    def _replace(self, old: DataFrame, new: DataFrame, touched: DataFrame, stage: str) -> None:
        cols = self.schema.fieldNames()
        # One row per month of the data: a bounded list, whatever the row count.
        months = sorted(r[0] for r in (
            old.join(touched, self.key, "left_semi").select("_month")
            .union(new.select("_month")).distinct().collect()))
        if not months:
            return
        kept = old.where(F.col("_month").isin(months)).join(touched, self.key, "left_anti")
        content = kept.select(*cols, "_month").unionByName(new)
        content.repartitionByRange("_month", self.key).write.mode("errorifexists").partitionBy("_month").parquet(
            f"{self.root}/{stage}")
        slices = {m: folder for m, folder in self._slices().items() if m not in months}
        written = {m: f"{stage}/_month={m}" for m in months}
        slices |= {m: folder for m, folder in written.items() if self._fs.exists(f"{self.root}/{folder}")}
        self._fs.write_atomic(self._pointer, json.dumps(slices))
