"""Data-quality findings and pre-publication checks.

Findings list the dirty rows that change report results (repeated and
dangling links, contacts with several primary records, oversize values,
activities the staged report loses).  Checks return ``(check, passed,
observed)`` rows computed by one aggregation; ``require_passed`` turns a
failed check into an error for jobs that must stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics import REPORTED_TYPES
from activity_analytics.functions.text import name_key
from activity_analytics.operators import filters, participants as P
from activity_analytics.operators.skew import salted_join
from activity_analytics.plans.reports import DOWNSTREAM_NAMES

LINK_KEY = ["activity_id", "contact_id", "record_type_id"]
MAX_TEXT = 255


class CheckFailed(RuntimeError):
    """A required check did not pass."""


def check_row(name: str, passed: Column, observed: Column) -> list[Column]:
    return [F.lit(name).alias("check"), passed.alias("passed"), observed.cast("bigint").alias("observed")]


def require_passed(checks: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` naming every failed check; return the checks otherwise.

    Only the (few) check rows are brought to the driver.
    """
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(failed))
    return checks


def repeated_links(links: DataFrame) -> DataFrame:
    """Link triples stored two or more times, with their number of copies."""
    return (
        links.groupBy(*LINK_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dangling_links(activity: DataFrame, links: DataFrame, contact: DataFrame) -> DataFrame:
    """Distinct link triples whose activity or contact does not exist."""
    triples = links.groupBy(*LINK_KEY).agg(F.count(F.lit(1)).alias("copies"))
    acts = activity.select(F.col("id").alias("activity_id"), F.lit(True).alias("_has_activity"))
    contacts = contact.select(F.col("id").alias("contact_id"), F.lit(True).alias("_has_contact"))
    with_activity = salted_join(triples, acts, "activity_id", "left",
                                spread_by=F.col("contact_id"), heavy_from=links)
    flagged = salted_join(with_activity, contacts, "contact_id", "left",
                          spread_by=F.col("activity_id"), heavy_from=links)
    no_act, no_contact = F.col("_has_activity").isNull(), F.col("_has_contact").isNull()
    return flagged.where(no_act | no_contact).select(
        *LINK_KEY,
        F.when(no_act & no_contact, "both").when(no_act, "activity").otherwise("contact").alias("missing"),
        "copies",
    )


def multiple_primary_contacts(contact: DataFrame, email: DataFrame, address: DataFrame) -> DataFrame:
    """Contacts with two or more primary email rows or primary address rows."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("is_primary") == 1).groupBy("contact_id").agg(
            F.count(F.lit(1)).alias(name))

    both = counts(email, "primary_email_rows").join(
        counts(address, "primary_address_rows"), "contact_id", "full")
    flagged = both.where(
        (F.col("primary_email_rows") >= 2) | (F.col("primary_address_rows") >= 2))
    return flagged.join(
        contact.select(F.col("id").alias("contact_id")), "contact_id", "left_semi"
    ).select(
        "contact_id",
        F.coalesce("primary_email_rows", F.lit(0)).cast("bigint").alias("primary_email_rows"),
        F.coalesce("primary_address_rows", F.lit(0)).cast("bigint").alias("primary_address_rows"),
    )


def participantless_activities(
    activity: DataFrame, links: DataFrame, contact: DataFrame, start: dt.date, end: dt.date,
    types: Iterable[int] = REPORTED_TYPES,
) -> DataFrame:
    """Qualifying activities without a resolvable participant; ``has_links`` if any link row exists."""
    acts = filters.qualifying(activity, start, end, types)
    ids = P.activity_ids(acts)
    # Both sides are de-duplicated first, so a bulk activity is one row before each join.
    resolved = P.participations(links, acts, contact).select("activity_id").distinct()
    lonely = ids.join(resolved, "activity_id", "left_anti")
    linked = links.select("activity_id").distinct().join(ids, "activity_id", "left_semi")
    return lonely.join(linked.withColumn("has_links", F.lit(True)), "activity_id", "left").select(
        "activity_id", F.coalesce("has_links", F.lit(False)).alias("has_links"))


def oversize_report_fields(report: DataFrame) -> DataFrame:
    """Report values of the 255-character downstream columns that are longer than 255."""
    checked = (
        "civicrm_activity_activity_subject",
        "civicrm_email_contact_source_email",
        "civicrm_email_contact_target_email",
    )
    cells = report.select(
        F.col("civicrm_activity_id").alias("activity_id"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.length(c).alias("chars")) for c in checked
        ])).alias("cell"),
    )
    return cells.select("activity_id", "cell.column_name", "cell.chars").where(
        F.col("chars") > MAX_TEXT)


def excluded_activity_reasons(activity: DataFrame, start: dt.date, end: dt.date,
                              types: Iterable[int] = REPORTED_TYPES) -> DataFrame:
    """Every activity dated in the window with the first rule that drops it, or 'kept'."""
    t, d, c = F.col("is_test"), F.col("is_deleted"), F.col("is_current_revision")
    ty = F.col("activity_type_id")
    reason = (
        F.when(t.isNull() | d.isNull() | c.isNull(), "null_flag")
        .when(t != 0, "test")
        .when(d != 0, "deleted")
        .when(c != 1, "superseded")
        .when(ty.isNull() | ~ty.isin(list(types)), "type")
        .otherwise("kept")
    )
    return filters.day_window(activity, start, end).select(
        F.col("id").alias("activity_id"), reason.alias("reason"))


def contact_name_variants(contact: DataFrame) -> DataFrame:
    """Name keys shared by two or more spellings, with spelling and contact counts."""
    named = contact.where(F.col("sort_name").isNotNull()).select(
        "sort_name", name_key(F.col("sort_name")).alias("name_key"))
    per_spelling = named.groupBy("name_key", "sort_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("contacts"))
        .where(F.col("spellings") >= 2)
    )


def revision_chains(activity: DataFrame) -> DataFrame:
    """Chains of revisions (original id, or own id) with two or more rows."""
    return (
        activity.groupBy(F.coalesce("original_id", "id").alias("original_id"))
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count(F.when(F.col("is_current_revision") == 1, True)).alias("current_revisions"),
            F.max("id").alias("latest_id"),
        )
        .where(F.col("revisions") >= 2)
    )


def contract_checks(extract: DataFrame) -> DataFrame:
    """Width, NULL and 255-character rules of the downstream table, over every row."""
    def nulls(c: str) -> Column:
        return F.count(F.when(F.col(c).isNull(), True))

    def longer(c: str) -> Column:
        return F.count(F.when(F.length(c) > MAX_TEXT, True))

    width = len(extract.columns)
    counts = extract.agg(
        nulls("Activity_Type_act").alias("type_not_null"),
        nulls("Activity_Date_act").alias("date_not_null"),
        nulls("Activity_Status_act").alias("status_not_null"),
        longer("Subject_act").alias("subject_max_255"),
        longer("Source_Email_act").alias("source_email_max_255"),
        longer("Target_Email_act").alias("target_email_max_255"),
    )
    names = ["type_not_null", "date_not_null", "status_not_null",
             "subject_max_255", "source_email_max_255", "target_email_max_255"]
    rows = counts.select(F.explode(F.array(
        F.struct(*check_row("width", F.lit(width == len(DOWNSTREAM_NAMES)), F.lit(width))),
        *[F.struct(*check_row(n, F.col(n) == 0, F.col(n))) for n in names],
    )).alias("c"))
    return rows.select("c.check", "c.passed", "c.observed")


def count_check(df: DataFrame, name: str) -> DataFrame:
    """One row: ``observed`` is the row count of ``df``, passed when positive."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*check_row(name, F.col("n") > 0, F.col("n")))
