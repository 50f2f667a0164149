"""The activity report and its variants.

Plan shape (the same for every variant): filter ``activity`` once, semi-join
the links to the qualifying ids, attach contact names and primary email sets
with one salted join, aggregate per activity with seven conditional
``collect_set`` lists, and only then join the activity attributes back.
Aggregating before the attribute join means the long ``details`` text is
never multiplied by targets x assignees x sources and never shuffled with
the links.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics import ASSIGNEE, REPORTED_TYPES, SOURCE, TARGET
from activity_analytics.functions.lists import (
    first_per_key,
    id_set,
    keyed_set,
    nested_text_set,
    render,
    text_set,
)
from activity_analytics.functions.text import fold_key
from activity_analytics.operators import filters, participants as P

LIST_COLUMNS = (
    "civicrm_contact_contact_assignee",
    "civicrm_contact_contact_target",
    "civicrm_contact_contact_source_id",
    "civicrm_contact_contact_assignee_id",
    "civicrm_contact_contact_target_id",
    "civicrm_email_contact_source_email",
    "civicrm_email_contact_target_email",
)

# Activity attributes copied into the report, as (source column, report column).
ACTIVITY_COLUMNS = (
    ("id", "civicrm_activity_id"),
    ("source_record_id", "civicrm_activity_source_record_id"),
    ("activity_type_id", "civicrm_activity_activity_type_id"),
    ("subject", "civicrm_activity_activity_subject"),
    ("activity_date_time", "civicrm_activity_activity_date_time"),
    ("status_id", "civicrm_activity_status_id"),
    ("details", "civicrm_activity_details"),
)

REPORT_COLUMNS = LIST_COLUMNS + tuple(c for _, c in ACTIVITY_COLUMNS)

# The downstream table's nine columns, as (report column, downstream column).
DOWNSTREAM_COLUMNS = (
    ("civicrm_contact_contact_assignee", "Assignee_Name_act"),
    ("civicrm_contact_contact_target", "Target_Name_act"),
    ("civicrm_email_contact_source_email", "Source_Email_act"),
    ("civicrm_email_contact_target_email", "Target_Email_act"),
    ("civicrm_activity_activity_type_id", "Activity_Type_act"),
    ("civicrm_activity_activity_subject", "Subject_act"),
    ("civicrm_activity_activity_date_time", "Activity_Date_act"),
    ("civicrm_activity_status_id", "Activity_Status_act"),
    ("civicrm_activity_details", "Activity_Details_act"),
)
DOWNSTREAM_NAMES = tuple(d for _, d in DOWNSTREAM_COLUMNS)


def _role(r: int, value: Column) -> Column:
    return F.when(F.col("record_type_id") == r, value)


def activity_attributes(activities: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return activities.select([F.col(s).alias(d) for s, d in ACTIVITY_COLUMNS] + [F.col(c) for c in extra])


def resolved_participants(
    activities: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    collated: bool = False,
) -> DataFrame:
    """Links of qualifying activities with the contact's name and primary emails.

    With ``collated`` the name and email values carry a fold key as well.
    """
    profiles = P.contact_names(contact)
    emails = P.primary_email_rows(email).where(F.col("email").isNotNull())
    if collated:
        profiles = profiles.withColumn("name_key", fold_key(F.col("sort_name")))
        emails = emails.withColumn("email_key", fold_key(F.col("email")))
        email_sets = emails.groupBy("contact_id").agg(
            F.collect_set(F.struct(F.col("email_key").alias("k"), F.col("email").alias("v"))).alias("emails")
        )
    else:
        email_sets = emails.groupBy("contact_id").agg(F.collect_set("email").alias("emails"))
    profiles = profiles.join(email_sets, "contact_id", "left")
    return P.resolve(P.links_of(links, activities), profiles, all_links=links)


def _names(r: int, collated: bool) -> Column:
    if collated:
        return keyed_set(_role(r, F.col("name_key")), _role(r, F.col("sort_name")))
    return text_set(_role(r, F.col("sort_name")))


def _emails(r: int, collated: bool) -> Column:
    if collated:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(_role(r, F.col("emails"))))))
    return nested_text_set(_role(r, F.col("emails")))


COLLATED_LISTS = (LIST_COLUMNS[0], LIST_COLUMNS[1], LIST_COLUMNS[5], LIST_COLUMNS[6])


def collapse_keys(lists: DataFrame) -> DataFrame:
    """Keep one spelling per fold key in the collated lists.

    A separate projection over materialised columns: inside a lambda, a
    reference to the aggregate expression itself would be re-evaluated for
    every element.
    """
    return lists.select([
        first_per_key(F.col(c)).alias(c) if c in COLLATED_LISTS else F.col(c)
        for c in lists.columns
    ])


def _ids(r: int) -> Column:
    return id_set(_role(r, F.col("contact_id")))


def list_aggregates(collated: bool = False) -> list[Column]:
    """The seven list aggregates over resolved participant rows, as arrays.

    With ``collated`` the name and email lists are sorted (key, value) pairs
    for ``collapse_keys``.
    """
    return [
        _names(ASSIGNEE, collated).alias(LIST_COLUMNS[0]),
        _names(TARGET, collated).alias(LIST_COLUMNS[1]),
        _ids(SOURCE).alias(LIST_COLUMNS[2]),
        _ids(ASSIGNEE).alias(LIST_COLUMNS[3]),
        _ids(TARGET).alias(LIST_COLUMNS[4]),
        _emails(SOURCE, collated).alias(LIST_COLUMNS[5]),
        _emails(TARGET, collated).alias(LIST_COLUMNS[6]),
    ]


def _report(
    acts: DataFrame, ids: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    collated: bool = False, extra: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows of ``acts``, whose ids are ``ids``; NULL lists without participants.

    The columns ``extra`` of ``acts`` follow the report's own.
    """
    lists = (
        resolved_participants(ids, links, contact, email, collated)
        .groupBy(F.col("activity_id").alias("civicrm_activity_id"))
        .agg(*list_aggregates(collated))
    )
    if collated:
        lists = collapse_keys(lists)
    joined = activity_attributes(acts, extra).join(lists, "civicrm_activity_id", "left")
    return joined.select([render(F.col(c)).alias(c) for c in LIST_COLUMNS] + [
        F.col(c) for _, c in ACTIVITY_COLUMNS
    ] + [F.col(c) for c in extra])


def activity_report(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """One row per qualifying activity with its 14 report columns.

    Activities without participants are kept with NULL lists.
    """
    acts = filters.qualifying(activity, start, end, types)
    return _report(acts, acts, links, contact, email)


def collated_activity_report(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """As ``activity_report`` with name and email lists distinct ignoring case,
    accents and trailing spaces; the code-point-smallest spelling is kept."""
    acts = filters.qualifying(activity, start, end, types)
    return _report(acts, acts, links, contact, email, collated=True)


def downstream(report: DataFrame) -> DataFrame:
    """Rename and reduce the report to the downstream table's nine columns."""
    return report.select([F.col(s).alias(d) for s, d in DOWNSTREAM_COLUMNS])


def report_page(ids: DataFrame, total: Column, offset: int = 0, size: int = 50) -> DataFrame:
    """Ids ``offset+1 .. offset+size`` in ascending order, each with the total.

    Spark plans the ordered offset/limit as a per-partition top-k, not a full sort.
    """
    if offset < 0 or size < 0:
        raise ValueError("offset and size must be non-negative")
    return ids.orderBy("id").offset(offset).limit(size).withColumn("total_rows", total.cast("bigint"))


def _paged(
    acts: DataFrame, ids: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    offset: int, size: int, collated: bool,
) -> DataFrame:
    """One page of the report over ``ids``.

    The page is chosen among the ids alone, so attributes and lists are
    fetched for its activities only.
    """
    page = report_page(ids, ids.agg(F.count(F.lit(1))).scalar(), offset, size)
    report = _report(acts.join(page, "id"), page, links, contact, email, collated, ("total_rows",))
    return report.orderBy("civicrm_activity_id").limit(size)


def paged_activity_report(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, offset: int = 0, size: int = 50,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    acts = filters.qualifying(activity, start, end, types)
    return _paged(acts, acts.select("id"), links, contact, email, offset, size, collated=False)


def staged_report(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, size: int = 50, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Activities with a resolvable participant, collated lists, first page plus total."""
    acts = filters.qualifying(activity, start, end, types)
    ids = P.participations(links, acts, contact).select(F.col("activity_id").alias("id")).distinct()
    return _paged(acts, ids, links, contact, email, 0, size, collated=True)


def window_lists(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame,
    start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """The seven lists over the whole window, as one row.

    Values are de-duplicated by a shuffle on (list, value) first, so the single
    final task only merges distinct values.
    """
    acts = filters.qualifying(activity, start, end, types)
    rows = resolved_participants(acts, links, contact, email).select(
        "record_type_id", "contact_id", "sort_name", F.explode_outer("emails").alias("email")
    )
    values = rows.select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("k"), _role(ASSIGNEE, F.col("sort_name")).alias("v")),
            F.struct(F.lit(1).alias("k"), _role(TARGET, F.col("sort_name")).alias("v")),
            F.struct(F.lit(2).alias("k"), _role(SOURCE, F.col("contact_id").cast("string")).alias("v")),
            F.struct(F.lit(3).alias("k"), _role(ASSIGNEE, F.col("contact_id").cast("string")).alias("v")),
            F.struct(F.lit(4).alias("k"), _role(TARGET, F.col("contact_id").cast("string")).alias("v")),
            F.struct(F.lit(5).alias("k"), _role(SOURCE, F.col("email")).alias("v")),
            F.struct(F.lit(6).alias("k"), _role(TARGET, F.col("email")).alias("v")),
        )).alias("kv")
    ).select("kv.k", "kv.v").where(F.col("v").isNotNull()).distinct()
    numeric = {2, 3, 4}
    aggs = []
    for k, name in enumerate(LIST_COLUMNS):
        picked = F.when(F.col("k") == k, F.col("v").cast("bigint") if k in numeric else F.col("v"))
        arr = F.sort_array(F.collect_list(picked))
        aggs.append(render(arr.cast("array<string>") if k in numeric else arr).alias(name))
    return values.agg(*aggs)


def role_lists(
    activity: DataFrame, links: DataFrame, contact: DataFrame, email: DataFrame | None,
    start: dt.date, end: dt.date, types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Per qualifying activity and role: distinct names, ids and primary emails."""
    acts = filters.qualifying(activity, start, end, types)
    profiles = P.contact_profiles(contact, email)
    resolved = P.resolve(P.links_of(links, acts), profiles, all_links=links)
    aggs = [
        render(text_set(F.col("sort_name"))).alias("names"),
        render(id_set(F.col("contact_id"))).alias("contact_ids"),
    ]
    if email is not None:
        aggs.append(render(nested_text_set(F.col("emails"))).alias("emails"))
    return resolved.groupBy("activity_id", "record_type_id").agg(*aggs)
