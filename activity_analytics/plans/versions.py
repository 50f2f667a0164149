"""Comparisons of stored report versions and of report partitions with their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_analytics.plans.exports import report_records
from activity_analytics.plans.reports import LIST_COLUMNS, REPORT_COLUMNS
from activity_analytics.sources.daily import NO_DAY, DailyTable

KEY = "civicrm_activity_id"


def elements(value: Column) -> Column:
    """The distinct elements of a stored list; none for NULL, one empty element for an empty text."""
    return F.coalesce(F.array_sort(F.array_distinct(F.split(value, "\n\n;", -1))), F.array().cast("array<string>"))


def comparable(name: str, value: Column) -> Column:
    """A report column's value in a form that is equal where a comparison finds no difference."""
    return elements(value) if name in LIST_COLUMNS else value


def report_diff_by_activity(old: DataFrame, new: DataFrame) -> DataFrame:
    """Activities that were added, removed or changed, with the names of the changed columns.

    List columns compare as sets of their elements, a null list as the empty
    set.  All other columns compare as values.
    """
    columns = sorted(c for c in old.columns if c != KEY)

    def differs(name: str) -> Column:
        return ~comparable(name, F.col(f"a.{name}")).eqNullSafe(comparable(name, F.col(f"b.{name}")))

    names = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    in_old, in_new = F.col(f"a.{KEY}").isNotNull(), F.col(f"b.{KEY}").isNotNull()
    both = old.alias("a").join(new.alias("b"), F.col(f"a.{KEY}") == F.col(f"b.{KEY}"), "full")
    return both.select(
        F.coalesce(f"a.{KEY}", f"b.{KEY}").alias(KEY),
        F.when(~in_old, "added").when(~in_new, "removed").otherwise("changed").alias("change"),
        F.when(in_old & in_new, names).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where("change != 'changed' OR size(changed_columns) > 0")


def report_partition_freshness(activity: DataFrame, builds: DataFrame) -> DataFrame:
    """Per built day: its latest finished build, the newest edit of its activities, and whether it is stale.

    Edits of activities that the report leaves out count too, as an edit can take one out.
    """
    built = builds.where("built_at IS NOT NULL").groupBy("report_date").agg(F.max("built_at").alias("built_at"))
    edited = activity.groupBy(F.to_date("activity_date_time").alias("report_date")).agg(
        F.max("modified_date").alias("newest_modified"))
    return built.join(edited, "report_date", "left").select(
        "report_date", "built_at", "newest_modified",
        F.coalesce(F.col("newest_modified") >= F.col("built_at"), F.lit(False)).alias("stale"))


def exported_report_history(files: DataFrame) -> DataFrame:
    """Every state in which uploaded report files show an activity, with the time from and up to which it held.

    A state holds from the file that first shows it until a file shows another
    one.  Of several records of an activity at one time, the last of the last
    file counts.  A state that returns later is a new row.
    """
    order = ["file_id", "record_no"]
    # One record per activity and time first, so that repeated uploads of a file are gone before times are compared.
    states = report_records(files).groupBy(KEY, "written_at").agg(
        F.max(F.struct(*order, *[c for c in REPORT_COLUMNS if c != KEY])).alias("record"))
    state = F.struct(*[comparable(c, F.col(f"record.{c}")).alias(c) for c in REPORT_COLUMNS if c != KEY])
    times = Window.partitionBy(KEY).orderBy("written_at")
    begun = states.withColumns({"state": state, "before": F.lag(state).over(times)}).where(
        F.col("before").isNull() | (F.col("state") != F.col("before")))
    return begun.withColumn("valid_to", F.lead("written_at").over(times)).select(
        *[F.col(KEY) if c == KEY else F.col(f"record.{c}") for c in REPORT_COLUMNS],
        F.col("written_at").alias("valid_from"), "valid_to")


def day_digests(report: DataFrame, day: Column) -> DataFrame:
    """Per day its number of rows and a digest that does not depend on their order.

    A row's digest is equal where a comparison finds no difference.  Summing two
    60-bit parts of it needs no join and no sort of the rows.
    """
    row = F.sha2(F.to_json(F.struct(*[
        comparable(f.name, F.col(f.name) if f.name in LIST_COLUMNS else F.col(f.name).cast("string")).alias(f.name)
        for f in report.schema.fields])), 256)
    parts = [F.sum(F.conv(F.substring("row", at, 15), 16, 10).cast("decimal(20,0)")) for at in (1, 16)]
    return report.select(day.alias("day"), row.alias("row")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.struct(*parts).alias("digest"))


def refresh_changed_days(table: DailyTable, new: DataFrame) -> DataFrame:
    """Bring a stored daily report to ``new`` by writing only the days that differ; tell what happened to each day."""
    before, after = (day_digests(df, table.day()).alias(side) for side, df in (("b", table.read()), ("a", new)))
    action = (F.when(F.col("b.day").isNull(), "added").when(F.col("a.day").isNull(), "removed")
              .when(F.col("a.digest") == F.col("b.digest"), "unchanged").otherwise("rewritten"))
    days = before.join(after, F.col("a.day") == F.col("b.day"), "full").select(
        F.coalesce("a.day", "b.day").alias("day"), action.alias("action"),
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"), F.coalesce("a.rows", F.lit(0)).alias("rows_after"))
    found = days.collect()  # one row per day
    table.replace_days(new, [r.day for r in found if r.action in ("added", "rewritten")],
                       [r.day for r in found if r.action == "removed"])
    return table.spark.createDataFrame(found, days.schema).select(
        F.when(F.col("day") != NO_DAY, F.col("day")).cast("date").alias("report_date"), "action", "rows_before", "rows_after")
