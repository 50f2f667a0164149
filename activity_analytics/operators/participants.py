"""Participants of activities: links, contacts, primary emails and addresses.

A participant is an ``activity_contact`` link of role 1 (assignee), 2 (source)
or 3 (target) whose contact exists.  Deleted contacts still count.  Contact
attributes are joined to links with ``salted_join`` because one organisation
contact can hold a large share of all links.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics import ASSIGNEE, SOURCE, TARGET
from activity_analytics.operators.sizes import dealt_out, fits_broadcast
from activity_analytics.operators.skew import salted_join

ROLES = (ASSIGNEE, SOURCE, TARGET)


def activity_ids(activities: DataFrame) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"))


def links_with(links: DataFrame, ids: DataFrame, key: str, heavy_from: DataFrame | None = None) -> DataFrame:
    """Link rows whose ``key`` (activity_id or contact_id) is in ``ids``, a column of distinct ids.

    Few ids are sent to the links, which then need no shuffle.  Otherwise the
    join is salted, because one id can hold a large share of all links.
    """
    if fits_broadcast(ids):
        return links.join(F.broadcast(ids), key)
    other = "contact_id" if key == "activity_id" else "activity_id"
    return salted_join(links, ids, key, "inner", spread_by=F.col(other), heavy_from=heavy_from)


def links_of(links: DataFrame, activities: DataFrame, roles: Iterable[int] = ROLES) -> DataFrame:
    """Link rows of the given roles whose activity is in ``activities``; repeats kept.

    Activity ids are unique, so an inner join is the semi-join.
    """
    return links_with(links.where(F.col("record_type_id").isin(list(roles))), activity_ids(activities), "activity_id", links)


def contact_names(contact: DataFrame) -> DataFrame:
    return contact.select(F.col("id").alias("contact_id"), "sort_name")


def primary_email_rows(email: DataFrame) -> DataFrame:
    """Email rows flagged primary, one row each (NULL addresses included)."""
    return email.where((F.col("is_primary") == 1) & F.col("contact_id").isNotNull()).select(
        "contact_id", "email"
    )


def primary_address_rows(address: DataFrame) -> DataFrame:
    return address.where((F.col("is_primary") == 1) & F.col("contact_id").isNotNull()).select(
        "contact_id", "street_name", "street_number", "street_address", "city", "postal_code"
    )


def primary_emails(contact: DataFrame, email: DataFrame) -> DataFrame:
    """Each contact with each of its primary emails; one NULL row when it has none."""
    return contact.select(F.col("id").alias("contact_id")).join(
        primary_email_rows(email), "contact_id", "left"
    )


def primary_addresses(contact: DataFrame, address: DataFrame) -> DataFrame:
    """Each contact with each of its primary addresses; NULL columns when it has none."""
    return contact.select(F.col("id").alias("contact_id")).join(
        primary_address_rows(address), "contact_id", "left"
    )


def email_sets(email: DataFrame) -> DataFrame:
    """One row per contact with a primary email: the distinct non-NULL primary emails."""
    return primary_email_rows(email).groupBy("contact_id").agg(
        F.collect_set("email").alias("emails")
    )


def contact_profiles(contact: DataFrame, email: DataFrame | None = None) -> DataFrame:
    """One row per contact: name and, with ``email``, its primary email set."""
    df = contact_names(contact)
    if email is not None:
        df = df.join(email_sets(email), "contact_id", "left")
    return df


def resolve(
    links: DataFrame, contacts: DataFrame, how: str = "inner", all_links: DataFrame | None = None
) -> DataFrame:
    """Attach per-contact columns to links; ``inner`` drops links to missing contacts.

    ``all_links`` is the unfiltered link table the heavy contacts are counted on.
    """
    return salted_join(
        links, contacts, "contact_id", how, spread_by=F.col("activity_id"), heavy_from=all_links
    )


def participations(links: DataFrame, activities: DataFrame, contact: DataFrame) -> DataFrame:
    """Distinct (activity_id, record_type_id, contact_id) of existing contacts."""
    existing = contact.select(F.col("id").alias("contact_id"))
    # Dealt out first: few links repeat, so looking for repeats where they are read only fills memory.
    once = dealt_out(links_of(links, activities), "activity_id", "contact_id", "record_type_id", rows_of=links).distinct()
    return resolve(once, existing, all_links=links)
