"""Date windows and compact timestamps.

Windows are given as ``yyyyMMdd`` day strings and become half-open ranges
``[start 00:00:00, day after end 00:00:00)`` so every fraction of the last
second is inside.  Compact ``yyyyMMddHHmmss`` bounds are inclusive.  Bounds are
validated on the driver before any row is read, and enter plans as zone-less
timestamp literals that Catalyst folds and pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = re.compile(r"\d{8}")
_COMPACT = re.compile(r"\d{14}")


def parse_day(day: str | dt.date) -> dt.date:
    """Parse an eight-digit ``yyyyMMdd`` day; raise ``ValueError`` otherwise."""
    if isinstance(day, dt.datetime):
        raise ValueError(f"expected a day, got a time: {day!r}")
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        raise ValueError(f"day must be eight digits yyyyMMdd: {day!r}")
    try:
        return dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError as exc:
        raise ValueError(f"not a real date: {day!r}") from exc


def parse_compact(ts: str) -> dt.datetime:
    """Parse a 14-digit ``yyyyMMddHHmmss`` time; raise ``ValueError`` otherwise."""
    if not isinstance(ts, str) or not _COMPACT.fullmatch(ts):
        raise ValueError(f"time must be 14 digits yyyyMMddHHmmss: {ts!r}")
    try:
        return dt.datetime.strptime(ts, "%Y%m%d%H%M%S")
    except ValueError as exc:
        raise ValueError(f"not a real time: {ts!r}") from exc


def day_window(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validate a window of whole days and return ``(start, end)`` as dates."""
    lo, hi = parse_day(start), parse_day(end)
    if lo > hi:
        raise ValueError(f"window start {lo} is after its end {hi}")
    return lo, hi


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (a Python datetime would bind as zoned)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_day_window(ts: Column, start: dt.date, end: dt.date) -> Column:
    """``ts`` lies in ``[start 00:00, end + 1 day 00:00)``; NULL is outside."""
    return (ts >= ntz(start)) & (ts < ntz(end + dt.timedelta(days=1)))


def _field(text: Column, pos: int, size: int) -> Column:
    return F.substring(text, pos, size).try_cast("int")


def _make_ntz(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # make_timestamp_ntz rolls second 60 into the next minute; a real time has < 60.
    return F.when(s < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def compact_to_timestamp(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` text into a zone-less time, NULL unless valid.

    Only exactly 14 digits forming a real time parse; anything else is NULL.
    """
    return F.when(
        text.rlike(r"\A[0-9]{14}\z"),
        _make_ntz(_field(text, 1, 4), _field(text, 5, 2), _field(text, 7, 2),
                  _field(text, 9, 2), _field(text, 11, 2), _field(text, 13, 2)),
    )


def dashed_to_timestamp(text: Column, fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-less time, NULL unless valid.

    With ``fraction``, up to six decimals of a second may follow and are kept.
    """
    decimals = r"(\.[0-9]{1,6})?" if fraction else ""
    return F.when(
        text.rlike(rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{decimals}\z"),
        _make_ntz(_field(text, 1, 4), _field(text, 6, 2), _field(text, 9, 2), _field(text, 12, 2),
                  _field(text, 15, 2), F.substring(text, 18, 9).try_cast("decimal(8,6)")),
    )
