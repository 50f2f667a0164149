"""Broadcasts behind a check of the size, and tasks of a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_BROADCAST_ROWS = 1_000_000
"""For frames of one or two ids per row, some tens of megabytes on each executor."""

ROWS_PER_TASK = 250_000
"""A hash table of so many narrow rows takes about 100 MB."""


def dealt_out(df: DataFrame, *keys: str, rows_of: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out by ``keys`` over one task for each ``ROWS_PER_TASK`` rows of ``rows_of`` (by default of ``df``).

    Spark sizes its own partitions by bytes.  Rows of a few ids compress so well that
    such a partition holds millions of them, which an aggregation keeps in memory.
    """
    rows = (df if rows_of is None else rows_of).count()
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)


def fits_broadcast(narrow: DataFrame, max_rows: int | None = None) -> bool:
    """Whether a frame of narrow rows is small enough to send to every executor.

    Spark's estimate does not know how much a filter removes, so a day of a
    huge table looks huge.  The rows are counted only where that estimate is above
    the broadcast threshold, and only up to the limit.
    """
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    estimate = int(str(narrow._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    threshold = narrow.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimate <= threshold or narrow.limit(limit + 1).count() <= limit
