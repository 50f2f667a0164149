"""Runnable jobs: each reads the tables of one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a routine run uses; windows are ``yyyyMMdd`` day strings.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from activity_analytics import REPORTED_TYPES, TARGET
from activity_analytics.functions.dates import day_window, parse_compact, parse_day
from activity_analytics.operators import filters, participants as P
from activity_analytics.plans import contacts, custom_sql, detail, duplicates, exports, mentions, pages, quality, refresh, reports, trends, versions
from activity_analytics.sources.clustered import store_clustered
from activity_analytics.sources.daily import DailyTable
from activity_analytics.sources.monthly import MonthlyTable
from activity_analytics.sources.versioned import VersionedTable
from activity_analytics.session import fresh_folder
from activity_analytics.sources.tables import Tables, stream_table
from activity_analytics.streaming import participant_changes

DEFAULT_START, DEFAULT_END = "20240101", "20241231"


def _report_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.activity, t.activity_contact, t.contact, t.email


def activity_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, types=REPORTED_TYPES) -> DataFrame:
    """One row per live activity of the reported types in the window, with participant lists."""
    lo, hi = day_window(start, end)
    return reports.activity_report(*_report_inputs(spark, data_dir), lo, hi, types)


def clustered_activity_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END, buckets: int | None = None) -> DataFrame:
    """The activity report from tables stored by activity, whose links need no shuffle however long the window is.

    They are stored in a fresh database with as many buckets as there are shuffle partitions, unless told otherwise.
    """
    lo, hi = day_window(start, end)
    location = fresh_folder(spark, "clustered")
    t = store_clustered(Tables(spark, data_dir), os.path.basename(location).replace("-", "_"), location,
                        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return reports.activity_report(t.activity, t.activity_contact, t.contact, t.email, lo, hi)


def collated_activity_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, types=REPORTED_TYPES) -> DataFrame:
    """The activity report with name and email lists distinct ignoring case, accents, trailing spaces."""
    lo, hi = day_window(start, end)
    return reports.collated_activity_report(*_report_inputs(spark, data_dir), lo, hi, types)


def downstream_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """The activity report in the downstream table's nine-column form."""
    return reports.downstream(activity_report(spark, data_dir, start, end))


def report_page(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END, offset: int = 0, size: int = 50) -> DataFrame:
    """One page of the activity report by ascending activity id, with the total row count."""
    lo, hi = day_window(start, end)
    return reports.paged_activity_report(*_report_inputs(spark, data_dir), lo, hi, offset, size)


def staged_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, size: int = 50) -> DataFrame:
    """Activities with a resolvable participant, collated lists, first page and total."""
    lo, hi = day_window(start, end)
    return reports.staged_report(*_report_inputs(spark, data_dir), lo, hi, size)


def window_lists(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """The seven participant lists over the whole window, as one row."""
    lo, hi = day_window(start, end)
    return reports.window_lists(*_report_inputs(spark, data_dir), lo, hi)


def distinct_name_lists(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Per qualifying activity and role: distinct names and primary emails."""
    lo, hi = day_window(start, end)
    return reports.role_lists(*_report_inputs(spark, data_dir), lo, hi).select(
        "activity_id", "record_type_id", "names", "emails")


def distinct_id_lists(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Per qualifying activity and role: distinct contact ids."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return reports.role_lists(t.activity, t.activity_contact, t.contact, None, lo, hi).select(
        "activity_id", "record_type_id", "contact_ids")



def windowed_sql(spark: SparkSession, data_dir: str, statement: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Run ``statement`` over the tables with ``:start`` and ``:end_exclusive`` bound to the window."""
    lo, hi = day_window(start, end)
    return custom_sql.windowed_sql(spark, data_dir, statement, lo, hi)


def windowed_custom_query(
    spark: SparkSession, data_dir: str, statement: str = custom_sql.TARGET_DETAIL_SQL,
    windows=(("20220101000000", "20220101235959"), ("20230601000000", "20230601235959"),
             ("20240101000000", "20241231235959")),
) -> DataFrame:
    """Run ``statement`` for each window of two compact times and check that it returns rows.

    ``custom_sql.timed_sql`` returns a window's rows themselves.
    """
    return custom_sql.window_checks(spark, data_dir, statement, [tuple(map(parse_compact, w)) for w in windows])


def report_partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built report days against the newest edit of their activities, to schedule rebuilds."""
    t = Tables(spark, data_dir)
    return versions.report_partition_freshness(t.activity, t.report_build)


def report_diff_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between the two stored versions of the report, per activity."""
    return versions.report_diff_by_activity(
        spark.read.parquet(f"{data_dir}/report_old.parquet"), spark.read.parquet(f"{data_dir}/report_new.parquet"))


def report_changed_days_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the older report by day, then bring it to the newer one by writing only the days that differ."""
    old, new = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("report_old", "report_new"))
    table = DailyTable(spark, root or fresh_folder(spark, "daily-report"), old.schema, "civicrm_activity_activity_date_time")
    if not table.folders():
        versions.refresh_changed_days(table, old)
    return versions.refresh_changed_days(table, new)


def exported_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state in which earlier exports reported an activity, and from when to when."""
    return versions.exported_report_history(Tables(spark, data_dir).export_files)


# ---------------------------------------------------------------- duplicate contacts


def contact_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of contacts to merge, as they share a name and an email address, with both as evidence."""
    t = Tables(spark, data_dir)
    return duplicates.contact_merge_candidates(t.contact, t.email, t.signup)


def merged_participant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant links with duplicate contacts merged, so that reports name each person once."""
    t = Tables(spark, data_dir)
    return duplicates.merged_participant_links(t.activity_contact, t.contact, t.email, t.signup)


def contact_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities whose subject or notes name a contact, to answer requests for access to or erasure of personal data."""
    t = Tables(spark, data_dir)
    return mentions.contact_mentions(t.activity, t.activity_contact, t.contact)


# ---------------------------------------------------------------- pages


def report_page_index(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      size: int = 50, types=REPORTED_TYPES) -> DataFrame:
    """The activity ids at which each page of the report begins and ends."""
    acts = filters.qualifying(Tables(spark, data_dir).activity, *day_window(start, end), types)
    return pages.page_index(acts, size)


def indexed_report_page(spark: SparkSession, data_dir: str, index: DataFrame, page_no: int, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, types=REPORTED_TYPES) -> DataFrame:
    """The report rows of any page of a stored ``report_page_index``, reading only that page's range of ids."""
    activity, *others = _report_inputs(spark, data_dir)
    return reports.activity_report(pages.of_page(activity, index, page_no), *others, *day_window(start, end), types)


# ---------------------------------------------------------------- selections


def live_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows that are not test, not deleted and the current revision."""
    return filters.live(Tables(spark, data_dir).activity).select(
        "id", "activity_type_id", "activity_date_time", "status_id")


def activity_time_range(spark: SparkSession, data_dir: str, lo: str = "20220101000000",
                        hi: str = "20220101235959") -> DataFrame:
    """Activities timed between two compact yyyyMMddHHmmss bounds, both inclusive."""
    low, high = parse_compact(lo), parse_compact(hi)
    return filters.time_range(Tables(spark, data_dir).activity, low, high).select(
        "id", "activity_date_time")


def day_window_activities(spark: SparkSession, data_dir: str, start: str = "20230601",
                          end: str = "20230601") -> DataFrame:
    """Activities dated inside a window of whole days."""
    lo, hi = day_window(start, end)
    return filters.day_window(Tables(spark, data_dir).activity, lo, hi).select(
        "id", "activity_date_time")


def activity_type_selection(spark: SparkSession, data_dir: str, types=REPORTED_TYPES) -> DataFrame:
    """Activities whose type code is in ``types``."""
    return filters.type_in(Tables(spark, data_dir).activity, types).select("id", "activity_type_id")


def role_links(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
               end: str = DEFAULT_END, role: int = TARGET) -> DataFrame:
    """Participant links of one role to qualifying activities, unaggregated."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return detail.role_links(t.activity, t.activity_contact, lo, hi, role)


def primary_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact with each primary email, NULL where it has none."""
    t = Tables(spark, data_dir)
    return P.primary_emails(t.contact, t.email)


def primary_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact with each primary address, NULL columns where it has none."""
    t = Tables(spark, data_dir)
    return P.primary_addresses(t.contact, t.address)


def assignees(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
              end: str = DEFAULT_END) -> DataFrame:
    """Assignee links of qualifying activities resolved to sort names."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return detail.assignees(t.activity, t.activity_contact, t.contact, lo, hi)


def sources(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
            end: str = DEFAULT_END) -> DataFrame:
    """Source links of qualifying activities with the contacts' primary emails."""
    lo, hi = day_window(start, end)
    return detail.sources(*_report_inputs(spark, data_dir), lo, hi)


def target_detail(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Qualifying activity x target x primary email x primary address rows."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return detail.target_detail(t.activity, t.activity_contact, t.contact, t.email, t.address, lo, hi)


def staged_union(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Target, assignee and source rows under the 23-column staging schema."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return detail.staged_union(t.activity, t.activity_contact, t.contact, t.email, t.address, lo, hi)


# ---------------------------------------------------------------- data quality

LONG_START, LONG_END = "20210101", "20241231"


def repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant links stored more than once, with their copies."""
    return quality.repeated_links(Tables(spark, data_dir).activity_contact)


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose activity or contact does not exist."""
    t = Tables(spark, data_dir)
    return quality.dangling_links(t.activity, t.activity_contact, t.contact)


def multiple_primary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with more than one primary email or primary address."""
    t = Tables(spark, data_dir)
    return quality.multiple_primary_contacts(t.contact, t.email, t.address)


def participantless_activities(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END) -> DataFrame:
    """Qualifying activities without a resolvable participant."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return quality.participantless_activities(t.activity, t.activity_contact, t.contact, lo, hi)


def oversize_report_fields(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Report values longer than the downstream table's 255-character columns."""
    return quality.oversize_report_fields(activity_report(spark, data_dir, start, end))


def excluded_activity_reasons(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                              end: str = DEFAULT_END) -> DataFrame:
    """Every activity dated in the window with the first rule that drops it, or 'kept'."""
    lo, hi = day_window(start, end)
    return quality.excluded_activity_reasons(Tables(spark, data_dir).activity, lo, hi)


def contact_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact names that differ only by case, accents or outer spaces."""
    return quality.contact_name_variants(Tables(spark, data_dir).contact)


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of edited activities with their size, current revisions and latest id."""
    return quality.revision_chains(Tables(spark, data_dir).activity)


def report_contract_checks(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """The downstream extract checked against the target's width, NULL and length rules."""
    return quality.contract_checks(downstream_report(spark, data_dir, start, end))


def empty_extract_guard(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """A check row that fails when the downstream extract for the window is empty."""
    return quality.count_check(downstream_report(spark, data_dir, start, end), "non_empty_extract")


def source_smoke_check(spark: SparkSession, data_dir: str, day: str = "20220101") -> DataFrame:
    """A check row that fails when the activity report for one day is empty."""
    return quality.count_check(activity_report(spark, data_dir, day, day), "source_smoke")


def run_source_smoke_check(spark: SparkSession, data_dir: str, day: str = "20220101") -> DataFrame:
    """As ``source_smoke_check``, raising ``CheckFailed`` when it fails."""
    return quality.require_passed(source_smoke_check(spark, data_dir, day))


# ---------------------------------------------------------------- contacts


def contact_activity_lists(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Per contact and role, the qualifying activities it takes part in."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return contacts.contact_activity_lists(t.activity, t.activity_contact, t.contact, lo, hi)


def busiest_contacts(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, top: int = 100) -> DataFrame:
    """The contacts in the most qualifying activities of the window."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return contacts.busiest_contacts(t.activity, t.activity_contact, t.contact, lo, hi, top)


def activity_participant_counts(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END) -> DataFrame:
    """Distinct contacts per role of each qualifying activity."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return contacts.activity_participant_counts(t.activity, t.activity_contact, t.contact, lo, hi)


def contact_co_participation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END, max_participants: int = 50,
                             min_shared: int = 2) -> DataFrame:
    """Contact pairs that repeatedly share non-bulk qualifying activities."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return contacts.contact_co_participation(
        t.activity, t.activity_contact, t.contact, lo, hi, max_participants, min_shared)


def contact_email_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts connected through shared normalised email addresses."""
    t = Tables(spark, data_dir)
    return contacts.contact_email_clusters(spark, t.contact, t.email)


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact with its primary emails and primary street addresses."""
    t = Tables(spark, data_dir)
    return contacts.contact_profile(t.contact, t.email, t.address)


def target_mailing_list(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Distinct targets of the window with primary email and address."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return contacts.target_mailing_list(
        t.activity, t.activity_contact, t.contact, t.email, t.address, lo, hi)


def contact_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's latest qualifying activity per role, over all dates."""
    t = Tables(spark, data_dir)
    return contacts.contact_last_activity(t.activity, t.activity_contact, t.contact)


# ---------------------------------------------------------------- trends


def report_daily_counts(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Activity report rows per day of the window."""
    lo, hi = day_window(start, end)
    return trends.report_daily_counts(Tables(spark, data_dir).activity, lo, hi)


def monthly_report_counts(spark: SparkSession, data_dir: str, start: str = LONG_START,
                          end: str = LONG_END) -> DataFrame:
    """Report rows per month, type and status."""
    lo, hi = day_window(start, end)
    return trends.monthly_report_counts(Tables(spark, data_dir).activity, lo, hi)


def approx_daily_distinct_contacts(spark: SparkSession, data_dir: str, start: str = LONG_START,
                                   end: str = LONG_END) -> DataFrame:
    """Estimated distinct participating contacts per day."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return trends.approx_daily_distinct_contacts(t.activity, t.activity_contact, t.contact, lo, hi)


def approx_busiest_contacts(spark: SparkSession, data_dir: str, start: str = LONG_START,
                            end: str = LONG_END) -> DataFrame:
    """Contacts holding at least 1% of the links of qualifying activities."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return trends.approx_busiest_contacts(t.activity, t.activity_contact, lo, hi)


def stale_report_days(spark: SparkSession, data_dir: str, since: str = "20240601000000",
                      start: str = LONG_START, end: str = LONG_END) -> DataFrame:
    """Report days with activities modified at or after ``since`` (compact time)."""
    lo, hi = day_window(start, end)
    return trends.stale_report_days(Tables(spark, data_dir).activity, parse_compact(since), lo, hi)


def approx_list_size_quantiles(spark: SparkSession, data_dir: str, start: str = LONG_START,
                               end: str = LONG_END) -> DataFrame:
    """Distribution of distinct participants per qualifying activity and role."""
    lo, hi = day_window(start, end)
    t = Tables(spark, data_dir)
    return trends.approx_list_size_quantiles(t.activity, t.activity_contact, t.contact, lo, hi)


def trailing_windows(first: dt.date, last: dt.date, lengths=(7, 30, 365)) -> list[tuple[dt.date, dt.date]]:
    """For every day of a range, the windows of so many days that end with it."""
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return [(day - dt.timedelta(days=n - 1), day) for day in days for n in lengths]


def overlapping_window_counts(spark: SparkSession, data_dir: str, windows=None) -> DataFrame:
    """Report rows and distinct participating contacts of many overlapping windows, in one pass over the tables.

    ``windows`` are pairs of a first and a last day; by default the week, month and year up to every day.
    """
    if windows is None:
        windows = trailing_windows(*day_window(LONG_START, LONG_END))
    t = Tables(spark, data_dir)
    table = spark.createDataFrame([day_window(*w) for w in windows], "window_start date, window_end date")
    return trends.overlapping_window_counts(t.activity, t.activity_contact, t.contact, table)


def contact_retention(spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END) -> DataFrame:
    """How many of the contacts first reached in a month are reached again in each later month."""
    t = Tables(spark, data_dir)
    return trends.contact_retention(t.activity, t.activity_contact, t.contact, *day_window(start, end))


# ---------------------------------------------------------------- CSV files


def activity_report_csv_export(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, output: str | None = None) -> DataFrame:
    """Write the report as CSV to ``output`` (a fresh folder by default); return the records as text."""
    path = output or fresh_folder(spark, "report-csv")
    return exports.export_report_csv(activity_report(spark, data_dir, start, end), path)


def csv_roundtrip(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Write the report as CSV to a fresh folder and read it back with its types."""
    return exports.roundtrip_csv(activity_report(spark, data_dir, start, end),
                                 fresh_folder(spark, "report-roundtrip"))


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded export file: header present, record count, passed."""
    return exports.export_file_validation(Tables(spark, data_dir).export_files)


def snapshot_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of uploaded two-column snapshot files with their compact times parsed."""
    return exports.snapshot_timestamp_parse(Tables(spark, data_dir).export_files)


def exported_csv_validation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Export the window's report as CSV, then check every written file for a header and records."""
    path = fresh_folder(spark, "report-csv-check")
    exports.export_report_csv(activity_report(spark, data_dir, start, end), path)
    return exports.csv_file_checks(spark, path)


def validate_csv_path(spark: SparkSession, path: str) -> DataFrame:
    """Header and record checks for every CSV file under ``path``."""
    return exports.csv_file_checks(spark, path)


def import_csv_path(spark: SparkSession, path: str, staging: str, quarantine: str) -> DataFrame:
    """Load report-shaped CSV files under ``path`` into ``staging``, quarantining misfits."""
    return exports.load_export_files(spark, exports.csv_files_at(spark, path), staging, quarantine)


def single_file_import(spark: SparkSession, data_dir: str, start: str = LONG_START, end: str = LONG_END,
                       output: str | None = None) -> DataFrame:
    """Export the report to one CSV file, ordered by activity, and import that file by many tasks.

    The file, the staging table and the quarantine are folders in ``output``, a fresh one by default.
    """
    root = output or fresh_folder(spark, "single-file")
    exports.write_csv(activity_report(spark, data_dir, start, end), f"{root}/csv", one_file_by="civicrm_activity_id")
    return exports.load_large_csv(spark, f"{root}/csv", f"{root}/staging", f"{root}/quarantine")


def export_file_import(spark: SparkSession, data_dir: str, staging: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Load report-shaped export records into a staging table, quarantining misfits."""
    staging = staging or fresh_folder(spark, "import-staging")
    quarantine = quarantine or staging.rstrip("/") + "-quarantine"
    return exports.load_export_files(spark, Tables(spark, data_dir).export_files, staging, quarantine)


# ---------------------------------------------------------------- publishing


def report_store_diff(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Rows a refresh of the downstream table would add and remove."""
    new = downstream_report(spark, data_dir, start, end)
    return refresh.store_diff(Tables(spark, data_dir).report_store, new)


def _sync(spark, data_dir, start, end, target, dry_run):
    lo, hi = day_window(start, end)
    table = VersionedTable(spark, target or fresh_folder(spark, "report-target"))
    extract = downstream_report(spark, data_dir, start, end)
    return refresh.sync(spark, extract, table, lo, hi, Tables(spark, data_dir).report_store, dry_run)


def report_sync(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END, target: str | None = None) -> DataFrame:
    """Validate the window's extract and replace the target table's rows all or nothing.

    A new target starts with the current downstream rows (``report_store``).
    """
    return _sync(spark, data_dir, start, end, target, False)


def report_sync_dry_run(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, target: str | None = None) -> DataFrame:
    """The sync's extract and validation summary, writing nothing."""
    return _sync(spark, data_dir, start, end, target, True)


def load_reconciliation(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END, target: str | None = None) -> DataFrame:
    """Load the extract into a fresh target, re-read it and reconcile counts and names."""
    table = VersionedTable(spark, target or fresh_folder(spark, "reconcile-target"))
    return refresh.reconcile(downstream_report(spark, data_dir, start, end), table)


def source_snapshot(spark: SparkSession, data_dir: str, snapshot_date: str = "20250101",
                    root: str | None = None) -> DataFrame:
    """Land the five source tables as a typed snapshot under one date."""
    t = Tables(spark, data_dir)
    tables = {n: getattr(t, n) for n in ("activity", "activity_contact", "contact", "email", "address")}
    return refresh.source_snapshot(spark, tables, root or fresh_folder(spark, "snapshots"),
                                   parse_day(snapshot_date))


def report_daily_backfill(spark: SparkSession, data_dir: str, first: str = LONG_START,
                          last: str = LONG_END, root: str | None = None,
                          chunk_days: int = 366, rebuild_since: str | None = None) -> DataFrame:
    """The report written per activity day over a long range, resumable after a stop.

    With ``rebuild_since`` (compact time), the days that hold activities
    modified since then, held them before or hold ones deleted since are rebuilt.
    """
    lo, hi = day_window(first, last)
    inputs = _report_inputs(spark, data_dir)
    rebuild = None
    if rebuild_since:
        stale = trends.stale_report_days(inputs[0], parse_compact(rebuild_since), lo, hi)
        # At most one row per day of the range.
        days = stale.select("report_date")
        if root:
            schema = reports.activity_report(*inputs, lo, lo).schema
            stored = refresh.stored_report(spark, root, schema)
            days = days.union(refresh.outdated_days(stored, inputs[0], parse_compact(rebuild_since)))
        rebuild = {r["report_date"] for r in days.distinct().collect()}
    return refresh.daily_backfill(
        spark, lambda a, b: reports.activity_report(*inputs, a, b),
        root or fresh_folder(spark, "backfill"), lo, hi, chunk_days, rebuild)


def report_upsert_by_activity(spark: SparkSession, data_dir: str,
                              windows=(("20240101", "20240630"), ("20240401", "20241231")),
                              root: str | None = None) -> DataFrame:
    """Merge report windows, in order, into a table keyed by activity id; return the table."""
    inputs = _report_inputs(spark, data_dir)
    bounds = [day_window(start, end) for start, end in windows]
    schema = reports.activity_report(*inputs, *bounds[0]).schema
    table = MonthlyTable(spark, root or fresh_folder(spark, "report-by-activity"), schema,
                         "civicrm_activity_id", "civicrm_activity_activity_date_time")
    for lo, hi in bounds:
        ids = filters.day_window(inputs[0], lo, hi).select("id")
        refresh.merge_window(table, reports.activity_report(*inputs, lo, hi), ids)
    return table.read()


def report_after_participant_changes(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                                     root: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """The report kept current over streams of changes to participant links, contacts and emails.

    With the ``root`` of an earlier run, only changes that arrived since are taken in.
    """
    root = (root or fresh_folder(spark, "participant-changes")).rstrip("/")
    activity, *tables = _report_inputs(spark, data_dir)
    changes = (stream_table(spark, data_dir, n, files_per_batch) for n in ("link_change", "contact_change", "email_change"))
    return participant_changes.consume(
        spark, participant_changes.Participants(*changes), activity, participant_changes.Participants(*tables),
        f"{root}/store", f"{root}/checkpoint", *day_window(start, end))
