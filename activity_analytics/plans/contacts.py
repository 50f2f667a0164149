"""Contact-centred views of the activity data.

All start from participations: distinct (activity, role, contact) triples of
qualifying activities and existing contacts.  De-duplicating first, with a
shuffle on the whole triple, spreads a hot contact's links over all tasks
before any per-contact aggregation, and counts are map-side combined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics import REPORTED_TYPES, TARGET
from activity_analytics.functions.text import email_key
from activity_analytics.operators import filters, participants as P
from activity_analytics.operators.components import linked_by_keys
from activity_analytics.operators.skew import salted_join


def _participations(activity, links, contact, start, end, types) -> DataFrame:
    acts = filters.qualifying(activity, start, end, types)
    return P.participations(links, acts, contact)


def contact_activity_lists(activity, links, contact, start: dt.date, end: dt.date,
                           types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per contact and role: the qualifying activities it takes part in, ascending."""
    return (
        _participations(activity, links, contact, start, end, types)
        .groupBy("contact_id", "record_type_id")
        .agg(F.sort_array(F.collect_list("activity_id")).alias("activity_ids"))
        .select("contact_id", "record_type_id", "activity_ids",
                F.size("activity_ids").cast("bigint").alias("activities"))
    )


def busiest_contacts(activity, links, contact, start: dt.date, end: dt.date, top: int = 100,
                     types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """The ``top`` contacts by distinct qualifying activities in any role."""
    per_contact = (
        _participations(activity, links, contact, start, end, types)
        .select("activity_id", "contact_id").distinct()
        .groupBy("contact_id").agg(F.count(F.lit(1)).alias("activities"))
    )
    leaders = per_contact.orderBy(F.desc("activities"), F.asc("contact_id")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("activities"), F.asc("contact_id"))))
    # ``leaders`` holds at most ``top`` rows, so broadcasting it is bounded.
    named = contact.select(F.col("id").alias("contact_id"), "sort_name").join(
        F.broadcast(ranked), "contact_id", "inner")
    return named.select(F.col("rank").cast("int"), "contact_id", "sort_name", "activities")


def activity_participant_counts(activity, links, contact, start: dt.date, end: dt.date,
                                types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per qualifying activity: distinct assignees, sources and targets (zero when none)."""
    acts = filters.qualifying(activity, start, end, types)
    counts = P.participations(links, acts, contact).groupBy("activity_id").agg(
        *[F.count(F.when(F.col("record_type_id") == r, True)).alias(n)
          for r, n in ((1, "assignees"), (2, "sources"), (3, "targets"))]
    )
    return P.activity_ids(acts).join(counts, "activity_id", "left").select(
        "activity_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                         for n in ("assignees", "sources", "targets")])


def contact_co_participation(activity, links, contact, start: dt.date, end: dt.date,
                             max_participants: int = 50, min_shared: int = 2,
                             types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Contact pairs sharing at least ``min_shared`` non-bulk qualifying activities.

    Bulk activities (more than ``max_participants`` contacts) are dropped first,
    so no activity contributes more than ``max_participants**2 / 2`` pairs, and
    contacts in fewer than ``min_shared`` remaining activities cannot be in a
    pair, so they are dropped before the pairs are formed.
    """
    members = (
        _participations(activity, links, contact, start, end, types)
        .select("activity_id", "contact_id").distinct()
    )
    size = members.groupBy("activity_id").agg(F.count(F.lit(1)).alias("_size"))
    small_ids = size.where(F.col("_size") <= max_participants).select("activity_id")
    # Salted, so a bulk activity's members are spread over tasks before it is dropped.
    small = salted_join(members, small_ids, "activity_id", "inner", spread_by=F.col("contact_id"),
                        heavy_from=links)
    active = small.groupBy("contact_id").agg(F.count(F.lit(1)).alias("_acts")).where(
        F.col("_acts") >= min_shared)
    # ``active`` has one row per contact, so the inner join is the semi-join; salted for hot contacts.
    kept = salted_join(small, active.select("contact_id"), "contact_id", "inner",
                       spread_by=F.col("activity_id"), heavy_from=links)
    a = kept.select("activity_id", F.col("contact_id").alias("contact_a"))
    b = kept.select("activity_id", F.col("contact_id").alias("contact_b"))
    pairs = a.join(b, "activity_id").where(F.col("contact_a") < F.col("contact_b"))
    return (
        pairs.groupBy("contact_a", "contact_b").agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def contact_email_clusters(spark: SparkSession, contact: DataFrame, email: DataFrame) -> DataFrame:
    """Connected components of contacts linked by an equal normalised email."""
    edges = (
        email.select("contact_id", email_key(F.col("email")).alias("key"))
        .where(F.col("key").isNotNull())
        .join(contact.select(F.col("id").alias("contact_id")), "contact_id", "left_semi")
    )
    labels = linked_by_keys(spark, edges, "contact_id", "key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return salted_join(labels, sizes, "label", spread_by=F.col("contact_id")).select(
        "contact_id", F.col("label").alias("cluster_id"), "size").where(F.col("size") >= 2)


def contact_profile(contact: DataFrame, email: DataFrame, address: DataFrame) -> DataFrame:
    """One row per contact with sorted distinct primary emails and primary streets."""
    emails = P.primary_email_rows(email).groupBy("contact_id").agg(
        F.sort_array(F.collect_set("email")).alias("primary_emails"))
    streets = P.primary_address_rows(address).groupBy("contact_id").agg(
        F.sort_array(F.collect_set("street_address")).alias("primary_streets"))
    empty = F.array().cast("array<string>")
    return (
        contact.select(F.col("id").alias("contact_id"), "contact_type", "sort_name")
        .join(emails, "contact_id", "left").join(streets, "contact_id", "left")
        .select("contact_id", "contact_type", "sort_name",
                F.coalesce("primary_emails", empty).alias("primary_emails"),
                F.coalesce("primary_streets", empty).alias("primary_streets"))
    )


def target_mailing_list(activity, links, contact, email, address, start: dt.date, end: dt.date,
                        types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Distinct window targets with each primary email and address, and activity counts."""
    acts = filters.qualifying(activity, start, end, types)
    targeted = (
        P.participations(links, acts, contact)
        .where(F.col("record_type_id") == TARGET)
        .groupBy("contact_id").agg(F.count(F.lit(1)).alias("activities"))
    )
    rows = (
        targeted.join(P.contact_names(contact), "contact_id")
        .join(P.primary_email_rows(email), "contact_id", "left")
        .join(P.primary_address_rows(address), "contact_id", "left")
    )
    return rows.select("contact_id", "sort_name", "email", "street_address", "city",
                       "postal_code", "activities").distinct()


def contact_last_activity(activity, links, contact, types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Per contact and role: the latest qualifying activity time (all dates) and its largest id."""
    acts = filters.qualifying(activity, None, None, types)
    parts = P.participations(links, acts, contact)
    times = acts.select(F.col("id").alias("activity_id"), "activity_date_time")
    timed = salted_join(parts, times, "activity_id", "inner", spread_by=F.col("contact_id"),
                        heavy_from=links)
    latest = timed.groupBy("contact_id", "record_type_id").agg(
        F.max(F.struct("activity_date_time", "activity_id")).alias("m"))
    return latest.select("contact_id", "record_type_id",
                         F.col("m.activity_date_time").alias("last_activity_time"),
                         F.col("m.activity_id").alias("last_activity_id"))
