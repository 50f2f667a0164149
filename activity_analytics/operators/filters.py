"""Row filters over the activity table.

All are plain column predicates, so Catalyst pushes them into the Parquet
scan (``PushedFilters``) and prunes the columns a caller does not select.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics import REPORTED_TYPES
from activity_analytics.functions.dates import in_day_window, ntz


def is_live() -> Column:
    """Not test, not deleted, current revision; a NULL flag is not live."""
    return (
        (F.col("is_test") == 0)
        & (F.col("is_deleted") == 0)
        & (F.col("is_current_revision") == 1)
    )


def live(activity: DataFrame) -> DataFrame:
    """Live rows; ``where`` drops a NULL predicate, so a NULL flag drops the row."""
    return activity.where(is_live())


def time_range(activity: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Activities with ``lo <= activity_date_time <= hi`` at full precision."""
    ts = F.col("activity_date_time")
    return activity.where((ts >= ntz(lo)) & (ts <= ntz(hi)))


def day_window(activity: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Activities dated from ``start`` 00:00 up to, not including, the day after ``end``."""
    return activity.where(in_day_window(F.col("activity_date_time"), start, end))


def type_in(activity: DataFrame, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    return activity.where(F.col("activity_type_id").isin(list(types)))


def qualifying(
    activity: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Live activities of the reported types dated in the window.

    With no window (``start`` and ``end`` both None) every non-NULL time counts.
    """
    df = type_in(live(activity), types)
    if start is None and end is None:
        return df.where(F.col("activity_date_time").isNotNull())
    return day_window(df, start, end)
