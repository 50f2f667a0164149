"""Unaggregated participant rows: target detail, assignees, sources, staging union.

These keep one row per link (repeats stay) and multiply by primary emails and
addresses, the shape a row-level export or a staging table needs.  Contact
columns are attached with one salted join; activity columns are joined last,
once, after the role row sets are unioned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics import ASSIGNEE, REPORTED_TYPES, SOURCE, TARGET
from activity_analytics.operators import filters, participants as P
from activity_analytics.operators.skew import salted_join
from activity_analytics.plans.reports import ACTIVITY_COLUMNS, activity_attributes

ADDRESS_COLUMNS = ("street_name", "street_number", "street_address", "city", "postal_code")

TARGET_DETAIL_COLUMNS = (
    ("civicrm_contact_contact_target", "string"),
    ("civicrm_contact_contact_target_id", "bigint"),
    ("civicrm_email_contact_target_email", "string"),
    *((c, None) for _, c in ACTIVITY_COLUMNS),
    *((f"civicrm_address_{c}", None) for c in ADDRESS_COLUMNS),
)

STAGED_EXTRA_COLUMNS = (
    "civicrm_contact_contact_assignee",
    "civicrm_contact_contact_source",
    "civicrm_contact_contact_assignee_id",
    "civicrm_contact_contact_source_id",
    "civicrm_phone_contact_assignee_phone",
    "civicrm_phone_contact_source_phone",
    "civicrm_email_contact_assignee_email",
    "civicrm_email_contact_source_email",
)


def role_links(
    activity: DataFrame, links: DataFrame, start: dt.date, end: dt.date, role: int = TARGET,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Links of one role to qualifying activities; repeats and missing contacts kept."""
    acts = filters.qualifying(activity, start, end, types)
    return P.links_of(links, acts, [role]).select("activity_id", "contact_id", "record_type_id")


def _target_rows(acts, links, contact, email, address) -> DataFrame:
    per_contact = (
        P.contact_names(contact)
        .join(P.primary_email_rows(email), "contact_id", "left")
        .join(P.primary_address_rows(address), "contact_id", "left")
    )
    rows = P.resolve(P.links_of(links, acts, [TARGET]), per_contact, all_links=links)
    return rows.select(
        "activity_id",
        F.col("sort_name").alias("civicrm_contact_contact_target"),
        F.col("contact_id").alias("civicrm_contact_contact_target_id"),
        F.col("email").alias("civicrm_email_contact_target_email"),
        *[F.col(c).alias(f"civicrm_address_{c}") for c in ADDRESS_COLUMNS],
    )


def _assignee_rows(acts, links, contact) -> DataFrame:
    return P.resolve(P.links_of(links, acts, [ASSIGNEE]), P.contact_names(contact), all_links=links)


def _source_rows(acts, links, contact, email) -> DataFrame:
    per_contact = P.contact_names(contact).drop("sort_name").join(
        P.primary_email_rows(email), "contact_id", "left"
    )
    return P.resolve(P.links_of(links, acts, [SOURCE]), per_contact, all_links=links)


def _with_activity(rows: DataFrame, acts: DataFrame, links: DataFrame) -> DataFrame:
    """Attach activity columns; salted, as a bulk activity can hold many rows."""
    attrs = activity_attributes(acts).withColumnRenamed("civicrm_activity_id", "activity_id")
    joined = salted_join(rows, attrs, "activity_id", "inner", spread_by=F.xxhash64(*rows.columns),
                         heavy_from=links)
    return joined.withColumnRenamed("activity_id", "civicrm_activity_id")


def target_detail(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    address: DataFrame, start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """One row per qualifying activity x target link x primary email x primary address."""
    acts = filters.qualifying(activity, start, end, types)
    rows = _with_activity(_target_rows(acts, links, contact, email, address), acts, links)
    return rows.select([c for c, _ in TARGET_DETAIL_COLUMNS])


def assignees(
    activity: DataFrame, links: DataFrame, contact: DataFrame, start: dt.date, end: dt.date,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    acts = filters.qualifying(activity, start, end, types)
    return _assignee_rows(acts, links, contact).select(
        "activity_id",
        F.col("sort_name").alias("contact_assignee"),
        F.col("contact_id").alias("contact_assignee_id"),
    )


def sources(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    acts = filters.qualifying(activity, start, end, types)
    return _source_rows(acts, links, contact, email).select(
        "activity_id",
        F.col("contact_id").alias("contact_source_id"),
        F.col("email").alias("email_source"),
    )


def staged_union(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    address: DataFrame, start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Target rows, then assignee rows, then source rows, under one 23-column schema.

    Columns a row set does not fill are NULL; duplicates stay (a bag union).
    """
    acts = filters.qualifying(activity, start, end, types)
    targets = _target_rows(acts, links, contact, email, address).withColumn(
        "civicrm_contact_contact_target_id", F.col("civicrm_contact_contact_target_id").cast("string")
    )
    assigned = _assignee_rows(acts, links, contact).select(
        "activity_id",
        F.col("sort_name").alias("civicrm_contact_contact_assignee"),
        F.col("contact_id").cast("string").alias("civicrm_contact_contact_assignee_id"),
    )
    sourced = _source_rows(acts, links, contact, email).select(
        "activity_id",
        F.col("contact_id").cast("string").alias("civicrm_contact_contact_source_id"),
        F.col("email").alias("civicrm_email_contact_source_email"),
    )
    union = targets.unionByName(assigned, allowMissingColumns=True).unionByName(
        sourced, allowMissingColumns=True
    )
    rows = _with_activity(union, acts, links)
    string_cols = {"civicrm_contact_contact_target_id", *STAGED_EXTRA_COLUMNS}
    out = []
    for name in [c for c, _ in TARGET_DETAIL_COLUMNS] + list(STAGED_EXTRA_COLUMNS):
        if name in rows.columns:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return rows.select(out).select(
        [F.col(c).cast("string").alias(c) if c in string_cols else F.col(c) for c in
         [c for c, _ in TARGET_DETAIL_COLUMNS] + list(STAGED_EXTRA_COLUMNS)]
    )
