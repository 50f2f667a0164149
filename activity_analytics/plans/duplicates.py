"""Duplicate contacts: which to merge, and participant links after the merge.

Two contacts are one person if they share a name and an email address.  Both
come from the contact table and from sign-ups, and are compared by their
keys.  A name and an address form one combined key, so contacts that share
only a common mailbox never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics.functions.text import email_key, name_key
from activity_analytics.operators.components import linked_by_keys
from activity_analytics.operators.skew import salted_join

MEMBERS_PER_SALT = 1_000
"""So many contacts of one combined key are paired with the key's others in one task."""


def identity_keys(contact: DataFrame, email: DataFrame, signup: DataFrame) -> DataFrame:
    """Distinct (contact_id, name_key, email_key) of contacts that are not deleted, and of sign-ups.

    Contacts without a usable name or address have no row.  Rows of both
    tables with one id are one contact, which may have two names.
    """
    known = contact.where(F.coalesce(F.col("is_deleted") != 1, F.lit(True))).select(F.col("id").alias("contact_id"), "sort_name")
    signed = signup.select(F.col("id").alias("contact_id"), "sort_name")
    names = known.union(signed).where("sort_name IS NOT NULL").select(
        "contact_id", name_key(F.col("sort_name")).alias("name_key")).where("name_key != ''").distinct()
    addresses = email.select("contact_id", "email").union(signup.select("id", "email")).select(
        "contact_id", email_key(F.col("email")).alias("email_key")).where("contact_id IS NOT NULL AND email_key IS NOT NULL").distinct()
    return names.join(addresses, "contact_id")


def contact_merge_candidates(contact: DataFrame, email: DataFrame, signup: DataFrame) -> DataFrame:
    """Pairs of contacts that share a name key and an email key, with all keys both have."""
    members = identity_keys(contact, email, signup)
    sizes = members.groupBy("name_key", "email_key").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    shared = members.join(sizes, ["name_key", "email_key"]).withColumn("_salts", F.ceil(F.col("_size") / MEMBERS_PER_SALT))
    a = shared.select("name_key", "email_key", F.pmod(F.xxhash64("contact_id"), "_salts").alias("_salt"),
                      F.col("contact_id").alias("contact_a"))
    b = shared.select("name_key", "email_key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_salts") - 1)).alias("_salt"),
                      F.col("contact_id").alias("contact_b"))
    pairs = a.join(b, ["name_key", "email_key", "_salt"]).where("contact_a < contact_b")
    # Each has all its names with all its addresses, so the shared combinations hold exactly the shared keys.
    return pairs.groupBy("contact_a", "contact_b").agg(
        F.sort_array(F.collect_set("name_key")).alias("name_keys"), F.sort_array(F.collect_set("email_key")).alias("email_keys"))


def surviving_contacts(contact: DataFrame, email: DataFrame, signup: DataFrame) -> DataFrame:
    """Per contact that is merged away: contact_id and survivor, the smallest id of its group."""
    keys = identity_keys(contact, email, signup).select("contact_id", F.to_json(F.struct("name_key", "email_key")).alias("key"))
    return linked_by_keys(contact.sparkSession, keys, "contact_id", "key").where("label != contact_id").select(
        "contact_id", F.col("label").alias("survivor"))


def merged_participant_links(links: DataFrame, contact: DataFrame, email: DataFrame, signup: DataFrame) -> DataFrame:
    """Distinct participant links with every merged contact replaced by its survivor.

    ``merged_from`` holds the former ids that were replaced in a link, ascending.
    """
    survivors = surviving_contacts(contact, email, signup)
    distinct = links.select("activity_id", "contact_id", "record_type_id").distinct()
    moved = salted_join(distinct, survivors, "contact_id", "left", spread_by=F.col("activity_id"), heavy_from=links)
    return moved.groupBy("activity_id", F.coalesce("survivor", "contact_id").alias("new_id"), "record_type_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("survivor").isNotNull(), F.col("contact_id")))).alias("merged_from")).select(
        "activity_id", F.col("new_id").alias("contact_id"), "record_type_id", "merged_from")
