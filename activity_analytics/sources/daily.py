"""A table stored by day, where a refresh writes only the days that changed.

One small ``_CURRENT`` file names the folder of each day's live rows.  New days
are written to a fresh folder first and become visible, all together, when
``_CURRENT`` is replaced by a rename.  A stopped refresh leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.sources.versioned import POINTER, hadoop_fs

NO_DAY = "none"


class DailyTable:
    """Rows at ``root``, kept by the calendar day of ``time_col``; those without a time have a part of their own."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, time_col: str):
        self.spark, self.root, self.schema, self.time_col = spark, root.rstrip("/"), schema, time_col
        self._fs = hadoop_fs(spark, self.root)
        self._pointer = f"{self.root}/{POINTER}"

    def day(self) -> Column:
        return F.coalesce(F.date_format(self.time_col, "yyyy-MM-dd"), F.lit(NO_DAY))

    def folders(self) -> dict[str, str]:
        """The folder of each day's live rows."""
        return json.loads(self._fs.read_text(self._pointer)) if self._fs.exists(self._pointer) else {}

    def read(self) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in self.folders().values()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace_days(self, rows: DataFrame, written: Collection[str], dropped: Collection[str] = ()) -> None:
        """Make ``rows`` the content of the days ``written`` and drop the days ``dropped``; others stay untouched."""
        folders = {day: folder for day, folder in self.folders().items() if day not in {*written, *dropped}}
        if written:
            stage = f"stage-{uuid.uuid4().hex}"
            # Spread by day and row, so that a busy day is written by several tasks.
            rows.select(self.schema.fieldNames()).withColumn("_day", self.day()).where(
                F.col("_day").isin(list(written))).repartitionByRange("_day", F.xxhash64(self.schema.fieldNames()[0])).write.mode(
                "errorifexists").partitionBy("_day").parquet(f"{self.root}/{stage}")
            folders |= {day: f"{stage}/_day={day}" for day in written}
        if written or dropped:
            self._fs.write_atomic(self._pointer, json.dumps(folders))
