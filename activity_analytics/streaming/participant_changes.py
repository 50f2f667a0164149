"""Keeping the activity report current while links, contacts and emails change.

The extracts of the source tables stay as they are.  Changes arrive in any order
and are kept in a log, one folder per micro-batch; the change with the highest number
says what a link, contact or email is now.  A micro-batch

1. stores its changes in the log,
2. finds the activities they affect: those of changed links, and those linked to a contact
   that changed itself or gained, lost or changed a primary email,
3. rebuilds the report rows of these activities alone and merges them into the stored report.

What a batch does depends only on the log up to it, so a batch that runs again
after a failure gives the same rows.  Each batch reads the link table, which has
no index by contact, but shuffles only the links it needs.  The log grows with the changes; start anew in an
empty store after new extracts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics import REPORTED_TYPES
from activity_analytics.operators import participants as P
from activity_analytics.plans.reports import activity_report
from activity_analytics.session import checkpoint_root
from activity_analytics.sources.monthly import MonthlyTable
from activity_analytics.streaming.batches import run_available, write_batch

VALUES = {"contact_id": "bigint", "sort_name": "string", "email": "string", "is_primary": "int"}
LOG = ", ".join(["source string", "key array<bigint>", "change_id bigint", "op string",
                 *(f"{c} {t}" for c, t in VALUES.items()), "batch_id bigint"])
LINK = ("activity_id", "contact_id", "record_type_id")


class Participants(NamedTuple):
    """The tables that say who takes part in an activity."""

    links: DataFrame
    contact: DataFrame
    email: DataFrame


def change_rows(changes: Participants) -> DataFrame:
    """Changes of links, contacts and emails as rows of one form, stored or streamed."""
    def rows(df: DataFrame, source: str, key: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.array(*[F.col(c).cast("bigint") for c in key]).alias("key"), "change_id", "op",
            *[(F.col(c) if c in values else F.lit(None)).cast(t).alias(c) for c, t in VALUES.items()])

    return (rows(changes.links, "link", LINK, ())
            .union(rows(changes.contact, "contact", ("id",), ("sort_name",)))
            .union(rows(changes.email, "email", ("id",), ("contact_id", "email", "is_primary"))))


def latest(changes: DataFrame) -> DataFrame:
    """The last change made to each link, contact and email."""
    rest = [c for c in changes.columns if c not in ("source", "key", "change_id")]
    return changes.groupBy("source", "key").agg(F.max(F.struct("change_id", *rest)).alias("last")).select("source", "key", "last.*")


def _changed(table: DataFrame, last: DataFrame, source: str, key: tuple[str, ...], values: tuple[str, ...] = ()) -> DataFrame:
    """``table`` after the changes: rows without one stay, the others are as their last change says."""
    now = last.where(F.col("source") == source).select(
        *[F.get("key", F.lit(i)).cast(table.schema[c].dataType).alias(c) for i, c in enumerate(key)],
        "op", *[F.col(c) for c in values])
    kept = table.select(*key, *values).join(now.select(*key), list(key), "left_anti")
    return kept.unionByName(now.where("op IS NULL OR op != 'delete'").drop("op"))


def after_changes(tables: Participants, last: DataFrame) -> Participants:
    """The three tables after the changes, with the columns that the report reads."""
    return Participants(
        _changed(tables.links, last, "link", LINK),
        _changed(tables.contact, last, "contact", ("id",), ("sort_name",)),
        _changed(tables.email, last, "email", ("id",), ("contact_id", "email", "is_primary")))


def affected_activities(new: DataFrame, before: Participants, now: Participants) -> DataFrame:
    """Distinct activity_id of the report rows that the changes ``new`` can alter."""
    first = F.get("key", F.lit(0))
    emails = new.where("source = 'email'").select(first.alias("id"))
    contacts = new.where("source = 'contact'").select(first.alias("contact_id"))
    for tables in (before, now):
        contacts = contacts.union(P.primary_email_rows(tables.email.join(emails, "id", "left_semi")).select("contact_id"))
    linked = P.links_with(now.links, contacts.distinct().checkpoint(), "contact_id")
    return new.where("source = 'link'").select(first.alias("activity_id")).union(linked.select("activity_id")).distinct()


def apply_batch(batch: DataFrame, batch_id: int, activity: DataFrame, tables: Participants, log: str, report: MonthlyTable,
                start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES) -> None:
    """Add one batch of changes to the log and renew the report rows they affect."""
    write_batch(latest(batch), log, batch_id)
    changes = batch.sparkSession.read.schema(LOG).parquet(log).where(F.col("batch_id") <= batch_id)
    last = latest(changes)
    before, now = after_changes(tables, latest(changes.where(F.col("batch_id") < batch_id))), after_changes(tables, last)
    # Late changes that a newer one has overtaken affect nothing.
    affected = affected_activities(last.where(F.col("batch_id") == batch_id), before, now).checkpoint()
    fresh = activity_report(activity.join(affected, F.col("id") == F.col("activity_id"), "left_semi"),
                            P.links_with(now.links, affected, "activity_id").checkpoint(), now.contact, now.email, start, end, types)
    report.merge(fresh, affected.select(F.col("activity_id").alias("civicrm_activity_id")))


def consume(spark: SparkSession, changes: Participants, activity: DataFrame, tables: Participants, store: str, checkpoint: str,
            start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Take in all changes that have arrived in the streams ``changes`` and return the current report.

    An empty ``store`` first gets the report over the tables as extracted.
    """
    checkpoint_root(spark)
    extracted = activity_report(activity, *tables, start, end, types)
    report = MonthlyTable(spark, f"{store.rstrip('/')}/report", extracted.schema, "civicrm_activity_id",
                          "civicrm_activity_activity_date_time")
    if report.read().isEmpty():
        report.merge(extracted, activity.select(F.col("id").alias("civicrm_activity_id")))

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, activity, tables, f"{store.rstrip('/')}/changes", report, start, end, types)

    run_available(change_rows(changes).writeStream.foreachBatch(each), checkpoint)
    return report.read()
