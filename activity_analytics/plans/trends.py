"""Counts and distributions over long ranges, for monitoring and dashboards.

Quantiles use the mergeable Greenwald-Khanna summary behind
``percentile_approx``: one partial summary per task plus a small merge,
whatever the size.  Counts and shares are exact two-level aggregations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics import REPORTED_TYPES, TARGET
from activity_analytics.functions.dates import ntz
from activity_analytics.operators import filters, participants as P
from activity_analytics.operators.skew import salted_join


def report_daily_counts(activity: DataFrame, start: dt.date, end: dt.date,
                        types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    return (
        filters.qualifying(activity, start, end, types)
        .groupBy(F.to_date("activity_date_time").alias("report_date"))
        .agg(F.count(F.lit(1)).alias("report_rows"))
    )


def monthly_report_counts(activity: DataFrame, start: dt.date, end: dt.date,
                          types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    return (
        filters.qualifying(activity, start, end, types)
        .groupBy(
            F.trunc(F.to_date("activity_date_time"), "month").alias("month"),
            "activity_type_id", "status_id",
        )
        .agg(F.count(F.lit(1)).alias("activities"))
    )


def approx_daily_distinct_contacts(activity, links, contact, start: dt.date, end: dt.date,
                                   rsd: float | None = None, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per day, the number of distinct participating contacts.

    By default the count is exact: Spark plans a single distinct count as
    two aggregations, first de-duplicating (day, contact) map-side and then
    counting per day, which scales with the data and has no hot key.  A
    HyperLogLog++ sketch (``rsd``) is cheaper on memory but on days with a
    handful of contacts one register collision is already a 25% error.
    """
    acts = filters.qualifying(activity, start, end, types)
    days = acts.select(F.col("id").alias("activity_id"), F.to_date("activity_date_time").alias("day"))
    parts = P.resolve(
        P.links_of(links, acts).select("activity_id", "contact_id"),
        contact.select(F.col("id").alias("contact_id")), all_links=links,
    )
    count = F.count_distinct("contact_id") if rsd is None else F.approx_count_distinct("contact_id", rsd)
    dated = salted_join(parts, days, "activity_id", "inner", spread_by=F.col("contact_id"),
                        heavy_from=links)
    return dated.groupBy("day").agg(
        count.cast("double").alias("contacts_estimate"))


def approx_busiest_contacts(activity, links, start: dt.date, end: dt.date, min_share: float = 0.01,
                            types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Contacts holding at least ``min_share`` of the links of qualifying activities.

    Link counts per contact are map-side combined, so a hot contact costs one
    partial count per task; the shares are exact.
    """
    acts = filters.qualifying(activity, start, end, types)
    counted = P.links_of(links, acts).groupBy("contact_id").agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n")).scalar()
    shares = counted.select("contact_id", (F.col("n") / total).cast("double").alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)


def approx_list_size_quantiles(activity, links, contact, start: dt.date, end: dt.date,
                               accuracy: int = 10000, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per role: approximate 50/90/99th percentiles and exact maximum of list sizes."""
    acts = filters.qualifying(activity, start, end, types)
    counts = P.participations(links, acts, contact).groupBy("activity_id", "record_type_id").agg(
        F.count(F.lit(1)).alias("n"))
    every = P.activity_ids(acts).select(
        "activity_id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("record_type_id"))
    sizes = every.join(counts, ["activity_id", "record_type_id"], "left").select(
        "record_type_id", F.coalesce("n", F.lit(0)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("record_type_id").agg(q.alias("q"), F.max("n").cast("bigint").alias("max_size")).select(
        "record_type_id",
        F.col("q")[0].cast("double").alias("q50"),
        F.col("q")[1].cast("double").alias("q90"),
        F.col("q")[2].cast("double").alias("q99"),
        "max_size",
    )


def stale_report_days(activity: DataFrame, since: dt.datetime, start: dt.date, end: dt.date) -> DataFrame:
    """Activity days of the window holding rows modified at or after ``since``.

    These are the report partitions a daily backfill must rebuild after late
    edits.  Every modified row counts, qualifying or not: an edit can also
    make an activity stop qualifying and so remove its report row.
    """
    modified = filters.day_window(activity, start, end).where(F.col("modified_date") >= ntz(since))
    return modified.groupBy(F.to_date("activity_date_time").alias("report_date")).agg(
        F.count(F.lit(1)).alias("modified_activities"))


def overlapping_window_counts(activity: DataFrame, links: DataFrame, contact: DataFrame, windows: DataFrame,
                              types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per window (window_start, window_end, whole days): report rows and distinct participating contacts.

    The tables are read once for all windows.  A contact counts in a window on its
    first day there, the one whose previous day with an activity lies before the window.  So it is
    enough to know how many contacts have each combination of a day and a previous
    day.  There are at most as many as pairs of days, however large the tables are.
    """
    windows = windows.select("window_start", "window_end").distinct()
    covered = windows.select("*", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    first, last = windows.agg(F.min("window_start"), F.max("window_end")).first()
    if first is None:
        return windows.select("*", F.lit(0).cast("long").alias("report_rows"), F.lit(0).cast("long").alias("contacts"))
    acts = filters.qualifying(activity, first, last, types).select("id", F.to_date("activity_date_time").alias("day"))
    rows = acts.groupBy("day").agg(F.count(F.lit(1)).alias("report_rows"))

    dated = salted_join(
        links.where(F.col("record_type_id").isin(list(P.ROLES))).select("activity_id", "contact_id"),
        acts.withColumnRenamed("id", "activity_id"), "activity_id", spread_by=F.col("contact_id"), heavy_from=links)
    days = dated.select("contact_id", "day").distinct().join(
        contact.select(F.col("id").alias("contact_id")), "contact_id", "left_semi")
    never = F.lit("0001-01-01").cast("date")
    steps = days.select("day", F.coalesce(F.lag("day").over(Window.partitionBy("contact_id").orderBy("day")), never).alias("before"))
    pairs = steps.groupBy("day", "before").agg(F.count(F.lit(1)).alias("n"))
    # How many contacts of a day had their previous day before a window's start: a running sum that meets the starts in order.
    asked = covered.select("day", F.col("window_start").alias("before")).distinct().withColumn("n", F.lit(0).cast("long"))
    running = pairs.withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1)))
    so_far = Window.partitionBy("day").orderBy("before", F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    new = running.withColumn("contacts", F.sum("n").over(so_far)).where("asked = 1").select(
        "day", F.col("before").alias("window_start"), "contacts")
    return covered.join(new, ["day", "window_start"]).join(rows, "day", "left").groupBy("window_start", "window_end").agg(
        F.coalesce(F.sum("report_rows"), F.lit(0)).alias("report_rows"), F.sum("contacts").alias("contacts"))


def contact_retention(activity: DataFrame, links: DataFrame, contact: DataFrame, start: dt.date, end: dt.date,
                      types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per cohort of contacts first reached in a month and each month from then on: how many are reached again.

    A contact is reached by being the target of a qualifying activity.
    """
    month = F.trunc("activity_date_time", "month")
    acts = filters.qualifying(activity, start, end, types).select(F.col("id").alias("activity_id"), month.alias("month"))
    targets = salted_join(links.where(F.col("record_type_id") == TARGET).select("activity_id", "contact_id"), acts, "activity_id",
                          spread_by=F.col("contact_id"), heavy_from=links)
    reached = targets.select("contact_id", "month").distinct().join(
        contact.select(F.col("id").alias("contact_id")), "contact_id", "left_semi")
    # A contact has at most one row per month, so its window stays small.
    cohorts = reached.withColumn("cohort_month", F.min("month").over(Window.partitionBy("contact_id"))).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("reached"))
    sizes = cohorts.where("month = cohort_month").select("cohort_month", F.col("reached").alias("cohort_size"))
    grid = sizes.select("*", F.explode(F.sequence(
        "cohort_month", F.lit(end.replace(day=1)), F.expr("interval 1 month"))).alias("month"))
    back = F.coalesce("reached", F.lit(0))
    return grid.join(cohorts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", back.alias("reached"), (back / F.col("cohort_size")).alias("share"))
