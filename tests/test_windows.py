"""Report history, page index, daily refresh, overlapping windows and retention against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from activity_analytics import jobs
from activity_analytics.plans.reports import LIST_COLUMNS, REPORT_COLUMNS
from activity_analytics.plans.versions import KEY, refresh_changed_days
from activity_analytics.sources.csv_text import parse_records
from activity_analytics.sources.daily import DailyTable

TIME = "civicrm_activity_activity_date_time"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def typed(fields):
    """A record's values, or None if one is not valid."""
    row = dict(zip(REPORT_COLUMNS, (f or None for f in fields)))
    for c in (KEY, "civicrm_activity_activity_type_id", "civicrm_activity_status_id", "civicrm_activity_source_record_id"):
        if row[c] is None and c == "civicrm_activity_source_record_id":
            continue
        if not re.fullmatch("-?[0-9]+", row[c] or ""):
            return None
        row[c] = int(row[c])
    try:
        if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row[TIME] or ""):
            return None
        row[TIME] = dt.datetime.fromisoformat(row[TIME])
    except ValueError:
        return None
    return row


def state(row):
    return {c: set(v.split("\n\n;") if v is not None else []) if c in LIST_COLUMNS else v for c, v in row.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_history(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    shown = defaultdict(dict)
    for f in sorted(spark.read.parquet(f"{d}/export_files.parquet").collect(), key=lambda f: f.file_id):
        records = parse_records((f.body or "").removeprefix("\ufeff"))
        if records and records[0] == list(REPORT_COLUMNS):
            for fields in records[1:]:
                if len(fields) == 14 and (row := typed(fields)):
                    shown[row[KEY]][f.written_at] = row
    want = []
    for times in shown.values():
        runs = []
        for at, row in sorted(times.items()):
            if not runs or state(runs[-1][0]) != state(row):
                runs.append((row, at))
        want += [(*row.values(), at, runs[i + 1][1] if i + 1 < len(runs) else None) for i, (row, at) in enumerate(runs)]
    got = [tuple(r) for r in jobs.exported_report_history(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and want


def test_a_state_that_returns_is_a_new_row(spark):
    # Made-up exports of one activity, whose list changes its order, then its content, and back.
    from activity_analytics.plans.versions import exported_report_history

    def body(names):
        return ",".join(REPORT_COLUMNS) + f'\n"{names}",,,,,,,5,,35,s,2024-01-01 00:00:00,1,\n'

    bodies = ["a\n\n;b", "b\n\n;a", "a", "a\n\n;b", "c"]
    files = spark.createDataFrame([(i, "p", dt.datetime(2024, 1, min(i, 4)), body(b)) for i, b in enumerate(bodies, 1)],
                                  "file_id long, path string, written_at timestamp_ntz, body string")
    got = [(r[0], r.valid_from.day, r.valid_to and r.valid_to.day) for r in exported_report_history(files).orderBy("valid_from").collect()]
    assert got == [("a\n\n;b", 1, 3), ("a", 3, 4), ("c", 4, None)]  # of two files at one time the last counts


def test_page_index_leads_to_the_pages(spark, odd, monkeypatch):
    from activity_analytics.plans import pages

    monkeypatch.setattr(pages, "IDS_PER_RANGE", 37)
    ids = sorted(r[0] for r in jobs.activity_report(spark, odd).select(KEY).collect())
    index = jobs.report_page_index(spark, odd, size=9)
    assert sorted(map(tuple, index.collect())) == [
        (at // 9 + 1, ids[at], ids[min(at + 8, len(ids) - 1)], len(ids[at:at + 9])) for at in range(0, len(ids), 9)]
    last = jobs.indexed_report_page(spark, odd, index, (len(ids) + 8) // 9)
    want = jobs.report_page(spark, odd, offset=(len(ids) - 1) // 9 * 9, size=9).drop("total_rows")
    assert sorted(map(repr, last.collect())) == sorted(map(repr, want.collect()))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(last._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(id," in plan
    assert jobs.indexed_report_page(spark, odd, index, 10 ** 6).count() == 0


def test_only_changed_days_are_written(spark, odd, tmp_path):
    old, new = (spark.read.parquet(f"{odd}/{n}.parquet") for n in ("report_old", "report_new"))

    def by_day(df):
        days = defaultdict(dict)
        for r in df.collect():
            days[r[TIME] and r[TIME].date()][r[KEY]] = state(r.asDict())
        return days

    a, b = by_day(old), by_day(new)
    want = {(d, "added" if d not in a else "removed" if d not in b else "unchanged" if a[d] == b[d] else "rewritten",
             len(a.get(d, ())), len(b.get(d, ()))) for d in a.keys() | b.keys()}
    assert {tuple(r) for r in jobs.report_changed_days_refresh(spark, odd, str(tmp_path / "job")).collect()} == want
    assert len({w[1] for w in want}) > 1

    table = DailyTable(spark, str(tmp_path / "table"), old.schema, TIME)
    refresh_changed_days(table, old)
    before = table.folders()
    moved = old.withColumn(TIME, F.when(F.col(KEY) == old.orderBy(KEY).first()[KEY], F.lit("2030-01-01").cast("timestamp_ntz"))
                           .otherwise(F.col(TIME)))
    actions = {r.report_date: r.action for r in refresh_changed_days(table, moved).collect()}
    same = [day for day, folder in table.folders().items() if before.get(day) == folder]
    assert len(same) == sum(a == "unchanged" for a in actions.values()) and actions[dt.date(2030, 1, 1)] == "added"
    assert by_day(table.read()) == by_day(moved)
    live = table.folders()
    assert {r.action for r in refresh_changed_days(table, moved.repartition(3)).collect()} == {"unchanged"} and table.folders() == live
    with pytest.raises(Exception):  # a refresh that fails leaves the table as it was
        refresh_changed_days(table, moved.withColumn("civicrm_activity_details", F.raise_error(F.lit("made-up failure")).cast("string")))
    assert table.folders() == live


def test_windows_match_single_runs(spark, odd):
    windows = [("20240101", "20241231"), ("20240301", "20240307"), ("20240301", "20240307"), ("20240305", "20240305"),
               ("20210101", "20241231"), ("19990101", "19990102")]
    got = {(r.window_start, r.window_end): (r.report_rows, r.contacts) for r in jobs.overlapping_window_counts(spark, odd, windows).collect()}
    for start, end in windows:
        ids = jobs.activity_report(spark, odd, start, end).count()
        people = {r.contact_id for r in jobs.contact_activity_lists(spark, odd, start, end).collect()}
        assert got[dt.datetime.strptime(start, "%Y%m%d").date(), dt.datetime.strptime(end, "%Y%m%d").date()] == (ids, len(people))
    assert len(got) == 5
    assert jobs.overlapping_window_counts(spark, odd).count() == 4383


def test_retention(spark, odd):
    months = defaultdict(set)
    acts = {r[KEY]: r[TIME].date().replace(day=1) for r in jobs.activity_report(spark, odd, "20210101", "20241231").select(KEY, TIME).collect()}
    known = {r.id for r in spark.read.parquet(f"{odd}/contact.parquet").collect()}
    for r in spark.read.parquet(f"{odd}/activity_contact.parquet").where("record_type_id = 3").collect():
        if r.activity_id in acts and r.contact_id in known:
            months[r.contact_id].add(acts[r.activity_id])
    cohorts = defaultdict(list)
    for reached in months.values():
        cohorts[min(reached)].append(reached)
    every = [dt.date(y, m, 1) for y in range(2021, 2025) for m in range(1, 13)]
    want = {(c, m, len(members), n := sum(m in r for r in members), n / len(members))
            for c, members in cohorts.items() for m in every if m >= c}
    assert {tuple(r) for r in jobs.contact_retention(spark, odd).collect()} == want
