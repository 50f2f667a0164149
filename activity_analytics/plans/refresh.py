"""Publishing the report: snapshots, backfills, keyed merges and the full refresh.

Every write lands in a new version or partition first and becomes visible
only once complete, so a stopped or failed run leaves the previous state
readable, and rerunning a step gives the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_analytics.functions.dates import ntz
from activity_analytics.plans.reports import DOWNSTREAM_NAMES
from activity_analytics.sources.tables import SCHEMAS, SOURCE_TABLES
from activity_analytics.sources.monthly import MonthlyTable
from activity_analytics.sources.versioned import VersionedTable, path_exists

MAX_TEXT = 255

DOWNSTREAM_SCHEMA = SCHEMAS["report_store"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.DateType()), T.StructField("window_end", T.DateType()),
    T.StructField("extracted_rows", T.LongType()), T.StructField("invalid_rows", T.LongType()),
    T.StructField("written", T.BooleanType()), T.StructField("target_rows", T.LongType()),
])


def invalid_row() -> F.Column:
    """A downstream row the target rejects: NULL code or date, or text over 255 characters."""
    def longer(c: str) -> F.Column:
        return F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))

    return (
        F.col("Activity_Type_act").isNull() | F.col("Activity_Date_act").isNull()
        | F.col("Activity_Status_act").isNull()
        | longer("Subject_act") | longer("Source_Email_act") | longer("Target_Email_act")
    )


def extract_counts(extract: DataFrame) -> tuple[int, int]:
    """(rows, invalid rows) of an extract, in one aggregation."""
    r = extract.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(invalid_row(), True)).alias("bad")).first()
    return int(r["n"]), int(r["bad"])


def _summary(spark, start, end, extracted, invalid, written, target_rows) -> DataFrame:
    return spark.createDataFrame([(start, end, extracted, invalid, written, target_rows)], SUMMARY_SCHEMA)


def sync(spark: SparkSession, extract: DataFrame, target: VersionedTable, start: dt.date,
         end: dt.date, initial: DataFrame | None = None, dry_run: bool = False) -> DataFrame:
    """Validate ``extract`` and replace all rows of ``target`` with it, all or nothing.

    The extract is staged as a new version first and validated from that
    copy, so what is checked is exactly what is published.  An empty or
    invalid extract, or a failed reconciliation, leaves the target unchanged.
    A dry run writes nothing and reports the target's current row count.
    """
    if list(extract.columns) != list(DOWNSTREAM_NAMES):
        raise ValueError(f"extract has columns {extract.columns}, expected {list(DOWNSTREAM_NAMES)}")
    if dry_run:
        extracted, invalid = extract_counts(extract)
        current = target.read() if target.exists() else initial
        rows = current.count() if current is not None else 0
        return _summary(spark, start, end, extracted, invalid, False, rows)
    if extract.isEmpty():
        # Nothing to publish: stop before anything is written, even a staged copy.
        current = target.read() if target.exists() else initial
        rows = current.count() if current is not None else 0
        return _summary(spark, start, end, 0, 0, False, rows)
    target.ensure(DOWNSTREAM_SCHEMA, initial)
    definition = target.schema()
    if definition.fieldNames() != list(DOWNSTREAM_NAMES):
        raise ValueError(f"target has columns {definition.fieldNames()}, expected {list(DOWNSTREAM_NAMES)}")
    sent = Observation()
    version = target.stage(extract.observe(sent, F.count(F.lit(1)).alias("rows")).select(
        [F.col(f.name).cast(f.dataType) for f in definition.fields]))
    staged = target.read_version(version)
    extracted, invalid = extract_counts(staged)
    if sent.get["rows"] != extracted or staged.dtypes != target.read().dtypes:
        target.discard(version)
        raise RuntimeError("the staged rows do not reconcile with the extract; the target is unchanged")
    written = extracted > 0 and invalid == 0
    if written:
        target.publish(version)
    else:
        target.discard(version)
    rows = target.read().count()
    return _summary(spark, start, end, extracted, invalid, written, rows)


def reconcile(extract: DataFrame, target: VersionedTable) -> DataFrame:
    """Load ``extract`` into ``target``, re-read it, and compare counts and column names."""
    target.publish(target.stage(extract))
    back = target.read()
    expected = extract.count()
    got = back.count()
    matching = sum(1 for a, b in zip(back.columns, DOWNSTREAM_NAMES) if a == b)
    return back.sparkSession.createDataFrame(
        [("row_count", got == expected, got), ("column_names", matching == len(DOWNSTREAM_NAMES), matching)],
        "check string, passed boolean, observed bigint")


def store_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows a refresh would add and remove, with copies, comparing all nine columns.

    Both sides are tagged and grouped together in one shuffle; grouping
    treats NULLs as equal, as the comparison requires.
    """
    cols = list(DOWNSTREAM_NAMES)
    tagged = old.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        new.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    counted = tagged.groupBy(*cols).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    changed = counted.where(F.col("a") != F.col("b"))
    return changed.select(
        *cols,
        F.when(F.col("b") > F.col("a"), "added").otherwise("removed").alias("change"),
        F.abs(F.col("b") - F.col("a")).cast("bigint").alias("copies"),
    )


def source_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    snapshot_date: dt.date) -> DataFrame:
    """Land every source table under ``root/snapshot_date=…``, replacing that snapshot whole.

    Tables must already carry their declared types (``conform`` raises
    otherwise).  Activities are partitioned by activity day, each day written
    by up to ``SPREAD`` tasks.  Returns rows read and rows written per table.
    """
    snap = VersionedTable(spark, f"{root.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}")
    version = f"v-{uuid.uuid4().hex}"
    counts = []
    for name in SOURCE_TABLES:
        df = tables[name]
        if df.schema != SCHEMAS[name]:
            raise TypeError(f"{name} does not have its declared schema")
        path = f"{snap.root}/{version}/{name}"
        if name == "activity":
            day = F.to_date("activity_date_time")
            (df.withColumn("activity_day", day)
               .repartitionByRange(F.col("activity_day"), F.col("id"))
               .write.mode("errorifexists").partitionBy("activity_day").parquet(path))
        else:
            df.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path).count()
        counts.append((name, df.count(), written))
    snap.publish(version)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def daily_backfill(spark: SparkSession, report_for: Callable[[dt.date, dt.date], DataFrame],
                   root: str, first: dt.date, last: dt.date, chunk_days: int = 366,
                   rebuild: set[dt.date] | None = None) -> DataFrame:
    """Write the report per activity day under ``root`` and return the days' latest builds.

    Only days without a finished build and those in ``rebuild`` are processed,
    up to ``chunk_days`` consecutive ones per job.  A build's rows count once
    its days are recorded in ``root/_progress``, so a stop loses at most the
    job in flight, and a rebuilt day that lost all its rows is empty.
    """
    progress, stored = f"{root.rstrip('/')}/_progress", f"{root.rstrip('/')}/builds"
    # One row per build of a day: a few thousand for a decade.
    builds = {r["day"]: r["build"] for r in _builds(spark, progress).collect()}
    span = (last - first).days + 1
    missing = [d for d in (first + dt.timedelta(days=i) for i in range(span)) if d not in builds or d in (rebuild or ())]
    number = max(builds.values(), default=-1)
    for days in _consecutive(missing, chunk_days):
        number += 1
        report = report_for(days[0], days[-1]).withColumn(
            "report_date", F.to_date("civicrm_activity_activity_date_time"),
        ).repartitionByRange(F.col("report_date"), F.col("civicrm_activity_id"))
        # A stopped job may have left rows under this number; they were never recorded.
        report.write.mode("overwrite").partitionBy("report_date").parquet(f"{stored}/build={number}")
        spark.createDataFrame([(d, number) for d in days], "day date, build int").write.mode("append").parquet(progress)
    return stored_report(spark, root, report_for(first, first).schema)


def _consecutive(days: list[dt.date], most: int) -> list[list[dt.date]]:
    """Sorted days cut into runs of at most ``most`` without a gap."""
    runs: list[list[dt.date]] = []
    for day in days:
        if runs and len(runs[-1]) < most and (day - runs[-1][-1]).days == 1:
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def _builds(spark: SparkSession, progress: str) -> DataFrame:
    """The latest finished build of each day."""
    if not path_exists(spark, progress):
        return spark.createDataFrame([], "day date, build int")
    return spark.read.parquet(progress).groupBy("day").agg(F.max("build").alias("build"))


def stored_report(spark: SparkSession, root: str, report_schema: T.StructType) -> DataFrame:
    """The rows of each day's latest build, with their ``report_date``."""
    root = root.rstrip("/")
    schema = T.StructType([*report_schema.fields, T.StructField("report_date", T.DateType()),
                           T.StructField("build", T.IntegerType())])
    latest = _builds(spark, f"{root}/_progress").withColumnRenamed("day", "report_date")
    if not path_exists(spark, f"{root}/builds"):
        return spark.createDataFrame([], schema).drop("build")
    rows = spark.read.schema(schema).parquet(f"{root}/builds")
    return rows.join(latest, ["report_date", "build"], "left_semi").select(*report_schema.fieldNames(), "report_date")


def outdated_days(stored: DataFrame, activity: DataFrame, since: dt.datetime) -> DataFrame:
    """Days whose stored rows belong to activities edited since then, or gone from the source."""
    current = activity.select(F.col("id").alias("civicrm_activity_id"), F.coalesce(
        F.col("modified_date") < ntz(since), F.lit(True)).alias("unchanged"))
    return stored.join(current.where("unchanged"), "civicrm_activity_id", "left_anti").select("report_date").distinct()


def merge_window(table: MonthlyTable, window_report: DataFrame, window_ids: DataFrame) -> None:
    """Replace the rows of the window's activities by ``window_report``; keep all others.

    ``window_ids`` holds every activity id dated in the window, qualifying or
    not, so rows of activities that stopped qualifying are removed.  Only the
    months holding a touched row are rewritten, each published whole, so a
    restart sees every month before or after the merge, and merging the
    same window again changes nothing.
    """
    table.merge(window_report, window_ids.select(F.col("id").alias("civicrm_activity_id")))
